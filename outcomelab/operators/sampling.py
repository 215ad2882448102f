"""Exact, repeatable sampling by seeded hash ranks.

Every row gets a draw value: a 64-bit ``xxhash64`` of the seed, a purpose string and
the row's key columns. Sorting by (draw, key) is a uniformly random order that does not
depend on partitioning or input order, so the same input and seed always give the same
rows, and work lost with an executor is recomputed identically. Different purposes
(``sample``, ``split``) give independent draws. Exact copies of a row share a key and
therefore a draw; they are drawn together, up to the quota.

``mark_first_per_stratum`` selects the ``quota`` rows of lowest draw in each stratum
without sorting any stratum in one task:

1. each stratum is counted in one partially aggregated pass. A stratum no larger than
   its quota is taken whole and needs no ranking at all;
2. a stratum of ``n`` rows larger than its quota gets ``b`` = ceil(log2(n / t))
   hash-prefix bits (at least 1), so its buckets hold about ``t`` rows each, where ``t``
   is sqrt(n) kept between 64 and ``bucket_rows``; one partially aggregated count per
   (stratum, bucket) is taken -- about ``n / t`` rows per stratum;
3. a running sum over those counts finds, per stratum, the one bucket where the quota
   is reached and how many of its rows are still needed;
4. rows in earlier buckets are selected outright, rows in later buckets are not, and
   only the rows of the boundary bucket (about ``t``) are ranked with a window.

Both the count table and the ranked rows are thus about sqrt(n) per stratum (at most
``n / bucket_rows`` and ``bucket_rows`` for very large strata). Any number of bits gives
the same rows; the choice only sets how the work divides.

The per-stratum tables of steps 1 and 3 have one row per stratum. When there are at
most ``max_planned_strata`` of them (checked by counting before anything is sent) they
are collected and broadcast to the passes over the rows; above that bound every step
stays a distributed table joined by shuffle. The input is read up to three times, so
callers pass a materialised table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from outcomelab.session import local_table

DRAW = "_draw"
SELECTED = "selected"
MAX_BITS = 40
# Per-stratum plans up to this many rows are collected and broadcast (a few MB).
MAX_PLANNED_STRATA = 100_000


def draw_value(seed: int, purpose: str, key_cols: Sequence[str]) -> Column:
    """64-bit seeded hash of the row key (NULL-aware)."""
    parts: list[Column] = [F.lit(int(seed)).cast("bigint"), F.lit(purpose)]
    for c in key_cols:
        parts += [F.col(c), F.isnull(F.col(c))]
    return F.xxhash64(*parts)


MIN_BUCKET_ROWS = 64


def _bucket_target(size: Column, bucket_rows: int) -> Column:
    return F.least(F.lit(float(bucket_rows)),
                   F.greatest(F.lit(float(MIN_BUCKET_ROWS)), F.floor(F.sqrt(size))))


def _bits(size: Column, bucket_rows: int) -> Column:
    return F.least(F.lit(MAX_BITS), F.greatest(F.lit(1), F.ceil(
        F.log2(size / _bucket_target(size, bucket_rows))))).cast("int")


def _stratum_plan(df: DataFrame, strata: list[str], quotas: DataFrame | int,
                  sizes_in_quotas: bool) -> DataFrame:
    """strata, _size, _quota: one row per stratum that has a quota and rows."""
    if isinstance(quotas, int):
        return (df.groupBy(*strata).agg(F.count(F.lit(1)).alias("_size"))
                .dropna(subset=strata)
                .withColumn("_quota", F.lit(int(quotas)).cast("bigint")))
    q = quotas.select(*strata, F.col("quota").cast("bigint").alias("_quota"),
                      *([F.col("rows").cast("bigint").alias("_size")] if sizes_in_quotas else []))
    if sizes_in_quotas:
        return q.where(F.col("_size") > 0).dropna(subset=strata)
    sizes = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("_size"))
    return q.join(sizes, strata, "inner")


def _boundary(counts: DataFrame, strata: list[str]) -> DataFrame:
    """Per stratum: the bucket where the quota is reached and the rows needed from it."""
    running = Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    return (counts.where(F.col("_before") + F.col("_n") > F.col("_quota"))
            .groupBy(*strata)
            .agg(F.min(F.struct("_bucket", "_before", "_quota")).alias("_m"))
            .select(*strata, F.col("_m._bucket").alias("_cut"),
                    (F.col("_m._quota") - F.col("_m._before")).alias("_need")))


def _collect_small(df: DataFrame, limit: int) -> list | None:
    """The rows of ``df`` when it has at most ``limit`` of them, else None."""
    rows = df.limit(limit + 1).collect()
    return None if len(rows) > limit else rows


def mark_first_per_stratum(df: DataFrame, strata: Sequence[str], quotas: DataFrame | int,
                           key_cols: Sequence[str], seed: int, purpose: str,
                           bucket_rows: int = 1 << 16, keep_unselected: bool = False,
                           sizes_in_quotas: bool = False,
                           max_planned_strata: int = MAX_PLANNED_STRATA) -> DataFrame:
    """Mark the ``quota`` lowest-draw rows of each stratum.

    ``quotas`` is either a table of the strata columns and a ``quota`` column -- rows of
    strata without a quota row are dropped -- or one whole number, the quota of every
    stratum present. With ``sizes_in_quotas`` the quota table also carries each
    stratum's row count as ``rows`` and the input is not counted again. Rows whose
    stratum has a NULL part are dropped. With ``keep_unselected`` every kept row is
    returned with a boolean ``selected`` column; otherwise only selected rows are
    returned (no ``selected`` column).
    """
    strata = list(strata)
    plan = _stratum_plan(df, strata, quotas, sizes_in_quotas)
    rows = _collect_small(plan, max_planned_strata)
    if rows is None:
        return _mark_distributed(df, strata, plan, key_cols, seed, purpose, bucket_rows,
                                 keep_unselected)
    return _mark_planned(df, strata, rows, key_cols, seed, purpose, bucket_rows,
                         keep_unselected)


def _select(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bits_for(size: int, bucket_rows: int) -> int:
    target = min(bucket_rows, max(MIN_BUCKET_ROWS, math.isqrt(size)))
    return min(MAX_BITS, max(1, math.ceil(math.log2(size / target))))


def _mark_planned(df: DataFrame, strata: list[str], plan_rows: list, key_cols: Sequence[str],
                  seed: int, purpose: str, bucket_rows: int, keep_unselected: bool) -> DataFrame:
    """Selection with the per-stratum plan collected (at most the planned-strata bound)."""
    cols = df.columns
    spark = df.sparkSession
    strata_fields = [df.schema[c] for c in strata]
    whole = [tuple(r[c] for c in strata) for r in plan_rows if r["_size"] <= r["_quota"]]
    over = [(*(r[c] for c in strata), int(r["_quota"]), _bits_for(int(r["_size"]), bucket_rows))
            for r in plan_rows if r["_size"] > r["_quota"]]
    parts = []
    if whole:
        whole_df = local_table(spark, whole, T.StructType(strata_fields))
        taken = df.join(F.broadcast(whole_df), strata, "inner").select(*cols)
        parts.append(taken.withColumn(SELECTED, F.lit(True)) if keep_unselected else taken)
    if over:
        over_df = local_table(spark, over, T.StructType(strata_fields + [
            T.StructField("_quota", T.LongType()), T.StructField("_bits", T.IntegerType())]))

        def bucketed(plan: DataFrame) -> DataFrame:
            return (df.join(F.broadcast(plan), strata, "inner")
                    .withColumn(DRAW, draw_value(seed, purpose, key_cols))
                    .withColumn("_bucket", F.expr(f"shiftright({DRAW}, 64 - _bits)")))

        counts = bucketed(over_df).groupBy(*strata, "_bucket").agg(
            F.count(F.lit(1)).alias("_n"), F.max("_quota").alias("_quota"))
        cut_rows = _boundary(counts, strata).collect()
        cut_df = local_table(
            spark,
            [(*(r[c] for c in strata), int(r["_cut"]), int(r["_need"])) for r in cut_rows],
            T.StructType(strata_fields + [T.StructField("_cut", T.LongType()),
                                          T.StructField("_need", T.LongType())]))
        marked = bucketed(over_df.drop("_quota").join(cut_df, strata, "inner"))
        edge_order = Window.partitionBy(*strata).orderBy(F.col(DRAW),
                                                         *[F.col(c) for c in key_cols])
        edge = (marked.where(F.col("_bucket") == F.col("_cut"))
                .withColumn("_rank", F.row_number().over(edge_order)))
        if keep_unselected:
            parts.append(marked.where(F.col("_bucket") != F.col("_cut")).select(
                *cols, (F.col("_bucket") < F.col("_cut")).alias(SELECTED)))
            parts.append(edge.select(*cols, (F.col("_rank") <= F.col("_need")).alias(SELECTED)))
        else:
            parts.append(marked.where(F.col("_bucket") < F.col("_cut")).select(*cols))
            parts.append(edge.where(F.col("_rank") <= F.col("_need")).select(*cols))
    if not parts:
        empty = df.where(F.lit(False)).select(*cols)
        return empty.withColumn(SELECTED, F.lit(True)) if keep_unselected else empty
    return _select(parts)


def _mark_distributed(df: DataFrame, strata: list[str], plan: DataFrame, key_cols: Sequence[str],
                      seed: int, purpose: str, bucket_rows: int,
                      keep_unselected: bool) -> DataFrame:
    """The same selection with every per-stratum table kept distributed (shuffle joins)."""
    cols = df.columns
    q = plan.select(*strata, "_quota", F.when(F.col("_size") > F.col("_quota"),
                                              _bits(F.col("_size"), bucket_rows))
                    .alias("_bits"))
    d = (df.join(q, strata, "inner")
         .withColumn(DRAW, draw_value(seed, purpose, key_cols))
         .withColumn("_bucket", F.expr(f"shiftright({DRAW}, 64 - coalesce(_bits, 1))")))
    counts = (d.where(F.col("_bits").isNotNull())
              .groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_n"),
                                               F.max("_quota").alias("_quota")))
    marked = d.join(_boundary(counts, strata), strata, "left")
    below = marked.where(F.col("_cut").isNull() | (F.col("_bucket") < F.col("_cut")))
    edge_order = Window.partitionBy(*strata).orderBy(F.col(DRAW), *[F.col(c) for c in key_cols])
    edge = (marked.where(F.col("_bucket") == F.col("_cut"))
            .withColumn("_rank", F.row_number().over(edge_order)))
    if not keep_unselected:
        return below.select(*cols).unionByName(
            edge.where(F.col("_rank") <= F.col("_need")).select(*cols))
    above = marked.where(F.col("_bucket") > F.col("_cut"))
    return (below.select(*cols, F.lit(True).alias(SELECTED))
            .unionByName(edge.select(*cols, (F.col("_rank") <= F.col("_need")).alias(SELECTED)))
            .unionByName(above.select(*cols, F.lit(False).alias(SELECTED))))


def quota_table(spark, strata_col: str, quotas: dict) -> DataFrame:
    """A small quota table from a {stratum value: quota} mapping."""
    rows = [(k, int(v)) for k, v in quotas.items()]
    return local_table(spark, rows, f"{strata_col} int, quota bigint")


def stratified_quota_sample(df: DataFrame, stratum: str, quotas: dict, key_cols: Sequence[str],
                            seed: int, bucket_rows: int = 1 << 16) -> DataFrame:
    """For each listed stratum d take min(n_d, quota_d) rows; other strata are dropped."""
    q = quota_table(df.sparkSession, stratum, quotas)
    return mark_first_per_stratum(df, [stratum], q, key_cols, seed, "sample", bucket_rows)


def stratum_counts(df: DataFrame, stratum: str, values: Sequence[int]) -> DataFrame:
    """Rows per listed stratum value (partial aggregation; one row per value present)."""
    return (df.where(F.col(stratum).isin(*values)).groupBy(stratum)
            .agg(F.count(F.lit(1)).alias("rows")))


def proportional_quotas(counts: DataFrame, stratum: str, total: int) -> DataFrame:
    """Quota floor(total * n_d / N), capped at n_d, from per-stratum counts (small table)."""
    n_all = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        stratum, F.least(F.floor(F.lit(int(total)) * F.col("rows") / n_all).cast("bigint"),
                         F.col("rows")).alias("quota"))


def stratified_proportional_sample(df: DataFrame, stratum: str, values: Sequence[int],
                                   total: int, key_cols: Sequence[str], seed: int,
                                   bucket_rows: int = 1 << 16) -> DataFrame:
    """A sample of about ``total`` rows whose strata keep their observed shares."""
    quotas = proportional_quotas(stratum_counts(df, stratum, values), stratum, total)
    return mark_first_per_stratum(df, [stratum], quotas, key_cols, seed, "sample", bucket_rows)


def random_top_n(df: DataFrame, n: int, key_cols: Sequence[str], seed: int,
                 bucket_rows: int = 1 << 16) -> DataFrame:
    """min(n, N) rows drawn uniformly without replacement, repeatable from the seed.

    Equal rows are numbered first, so that each copy has a draw of its own.
    """
    copies = df.groupBy(*[f"`{c}`" for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    one = (copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
           .drop("_copies").withColumn("_all", F.lit(0)))
    quotas = one.sparkSession.range(1).select(F.lit(0).alias("_all"),
                                              F.lit(int(n)).cast("bigint").alias("quota"))
    return mark_first_per_stratum(one, ["_all"], quotas, [*key_cols, "_copy"], seed, "sample",
                                  bucket_rows).drop("_all", "_copy")


def union_samples(samples: Sequence[DataFrame]) -> DataFrame:
    """All rows of all samples (a multiset union, columns matched by name)."""
    out = samples[0]
    for s in samples[1:]:
        out = out.unionByName(s)
    return out
