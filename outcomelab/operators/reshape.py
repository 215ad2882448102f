"""Small reshaping helpers: wide one-row aggregates to long tables with ``stack``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return "'" + name.replace("'", "\\'") + "'"


def rows_from_measures(wide: DataFrame, names: list[str], order_start: int = 1,
                       with_order: bool = True) -> DataFrame:
    """Unpivot the named columns of ``wide`` into (stage_order, stage, rows) rows."""
    if with_order:
        args = ", ".join(f"{order_start + i}, {_quote(n)}, CAST(`{n}` AS BIGINT)"
                         for i, n in enumerate(names))
        expr = f"stack({len(names)}, {args}) AS (stage_order, stage, rows)"
        return wide.selectExpr(expr).withColumn("stage_order", F.col("stage_order").cast("int"))
    args = ", ".join(f"{_quote(n)}, CAST(`{n}` AS BIGINT)" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {args}) AS (stage, rows)")
