"""Test helpers: run reference SQL on DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("referral_data", "master_patient_index", "employment_data", "patient_index_prior",
          "dq_returns", "employment_record_dates")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def compare(spark, fn, sql: str, sf_dir: str) -> tuple[bool, str]:
    return compare_frame(fn(spark, sf_dir), sql, sf_dir)


def compare_frame(df, sql: str, sf_dir: str) -> tuple[bool, str]:
    cols = df.columns
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    dcols, drows = duck_rows(sf_dir, sql)
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        return False, f"columns differ: spark {cols} vs sql {dcols}"
    want = Counter(tuple(_norm(v) for v in r) for r in drows)
    if got == want:
        return True, f"{sum(got.values())} rows match"
    extra, missing = got - want, want - got
    return False, (f"{sum(extra.values())} rows only in spark e.g. {list(extra)[:2]}; "
                   f"{sum(missing.values())} only in sql e.g. {list(missing)[:2]}")
