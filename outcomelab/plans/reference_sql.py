"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each ``<job>.sql`` file beside this module computes a job's result directly from the
source tables, registered as views under their table names; tests compare the Spark
job with it. A line ``-- include: cohort_rows`` is replaced by the shared cohort
definitions of ``cohort_rows.sql``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent
INCLUDE = "-- include: "
SHARED = ("cohort_rows", "current_referrals")


def _body(name: str) -> str:
    lines = (HERE / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


def reference_sql(name: str) -> str:
    """The SQL text of one job, with includes expanded."""
    out = []
    for line in (HERE / f"{name}.sql").read_text().splitlines():
        if line.startswith(INCLUDE):
            out.append(_body(line[len(INCLUDE):].strip()))
        else:
            out.append(line)
    return "\n".join(out)


def available() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in SHARED)
