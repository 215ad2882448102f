"""Exact stratified train/test split and min-max scaling.

Split sizes: the test part has ``ceil(test_share * N)`` rows (computed in double
precision, as the common single-machine splitters do) and the train part ``T`` the
rest. A stratum of ``n`` rows gets ``n * T div N`` train rows; the train rows left over
go one each to the strata with the largest remainders ``n * T mod N``, ties to the lower
stratum value. Which rows go to train is decided by the seeded hash rank of
``operators.sampling`` with its own purpose, so it is repeatable and independent of
the sampling draw. Quotas are computed with window functions over the per-stratum
counts (a table of strata, never of rows), optionally within groups so that many
samples can be split at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outcomelab.operators.sampling import SELECTED, mark_first_per_stratum

SPLIT = "split"


def split_quotas(counts: DataFrame, group_cols: Sequence[str], stratum: str,
                 test_share: float) -> DataFrame:
    """Train quota per (group, stratum) from per-stratum row counts ``rows`` (kept)."""
    g = list(group_cols)
    whole = Window.partitionBy(*g)
    n_all = F.sum("rows").over(whole)
    c = counts.select(*g, stratum, F.col("rows").cast("bigint").alias("rows"),
                      n_all.cast("bigint").alias("_N"))
    test = F.ceil(F.lit(float(test_share)) * F.col("_N").cast("double")).cast("bigint")
    c = c.withColumn("_T", F.col("_N") - test)
    c = c.withColumns({
        "_base": F.floor(F.col("rows") * F.col("_T") / F.col("_N")).cast("bigint"),
        "_rem": F.pmod(F.col("rows") * F.col("_T"), F.col("_N")),
    })
    c = c.withColumn("_left", F.col("_T") - F.sum("_base").over(whole))
    order = Window.partitionBy(*g).orderBy(F.col("_rem").desc(), F.col(stratum).asc())
    c = c.withColumn("_pos", F.row_number().over(order))
    extra = F.when(F.col("_pos") <= F.col("_left"), F.lit(1)).otherwise(F.lit(0))
    return c.select(*g, stratum, (F.col("_base") + extra).cast("bigint").alias("quota"), "rows")


def stratified_split(df: DataFrame, stratum: str, key_cols: Sequence[str], seed: int,
                     test_share: float = 0.2, group_cols: Sequence[str] = (),
                     bucket_rows: int = 1 << 16, counts: DataFrame | None = None) -> DataFrame:
    """Every input row once, with ``split`` 'train' or 'test' at exact sizes.

    ``counts`` (group columns, stratum, ``rows``) may give the input's row count per
    stratum when it is already known; otherwise the input is counted.
    """
    g = list(group_cols)
    if counts is None:
        counts = df.groupBy(*g, stratum).agg(F.count(F.lit(1)).alias("rows"))
    quotas = split_quotas(counts, g, stratum, test_share)
    marked = mark_first_per_stratum(df, g + [stratum], quotas, key_cols, seed, "split",
                                    bucket_rows, keep_unselected=True, sizes_in_quotas=True)
    return (marked.withColumn(SPLIT, F.when(F.col(SELECTED), F.lit("train"))
                              .otherwise(F.lit("test")))
            .drop(SELECTED))


# --- min-max scaling -----------------------------------------------------------

def minmax_bounds(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group: min and max of each column (one partially aggregated pass)."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"_min_{c}"),
                 F.max(c).cast("double").alias(f"_max_{c}")]
    return df.groupBy(*group_cols).agg(*aggs)


def scaled(col: str, lo, hi):
    """(x - min) / (max - min), the divisor being 1 when max = min; no clipping."""
    lo_c, hi_c = (F.lit(lo), F.lit(hi)) if not isinstance(lo, str) else (F.col(lo), F.col(hi))
    span = F.when(hi_c == lo_c, F.lit(1.0)).otherwise(hi_c - lo_c)
    return ((F.col(col).cast("double") - lo_c) / span)


def apply_minmax_literal(df: DataFrame, cols: Sequence[str], bounds: dict) -> DataFrame:
    """Scale with bounds known on the driver (one group)."""
    return df.withColumns({c: scaled(c, float(bounds[c][0]), float(bounds[c][1])) for c in cols})


def apply_minmax_grouped(df: DataFrame, cols: Sequence[str], bounds: DataFrame,
                         group_cols: Sequence[str]) -> DataFrame:
    """Scale with per-group bounds; the bounds table has one row per group."""
    joined = df.join(F.broadcast(bounds), list(group_cols), "left")
    out = joined.withColumns({c: scaled(c, f"_min_{c}", f"_max_{c}") for c in cols})
    return out.drop(*[f"_min_{c}" for c in cols], *[f"_max_{c}" for c in cols])


def collect_bounds(bounds: DataFrame, cols: Sequence[str]) -> dict:
    row = bounds.collect()[0]
    return {c: (row[f"_min_{c}"], row[f"_max_{c}"]) for c in cols}


def minmax_scale_split(df: DataFrame, cols: Sequence[str], split_col: str = SPLIT) -> DataFrame:
    """Bounds from train rows only, applied to train and test rows alike."""
    bounds = collect_bounds(minmax_bounds(df.where(F.col(split_col) == "train"), cols), cols)
    return apply_minmax_literal(df, cols, bounds)
