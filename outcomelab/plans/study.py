"""Samples, splits and the segment study.

A segment study restricts the feature table to one symptom / gender / age / ethnicity
segment, draws the equal-quota stratified sample by deprivation decile, stores it under
a name derived from the segment and settings (reused on rerun), then splits it 80/20
by decile, scales, fits and evaluates two no-intercept recovery models. Rows are drawn
by seeded hash ranks (``operators.sampling``), so every stage is repeatable and a lost
task recomputes the same rows.

``all_segments_models`` runs the study for all 756 segments in the same Spark passes:
each fine demographic cell is first cut to the quota, the rows kept are expanded into
the (at most 16) segments they belong to, and sampling, splitting, scaling, fitting and
evaluation are all grouped by segment.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.config import DEFAULT, StudyConfig
from outcomelab.operators import evaluation as E
from outcomelab.operators import logit as L
from outcomelab.operators import sampling as SM
from outcomelab.operators.cohort import FEATURE_COLUMNS, LABEL, PREDICTORS, ROW_KEY
from outcomelab.operators.segments import (ALL, CELL_COLS, SEGMENT_COLS, Segment,
                                           all_segments, segment_memberships, with_fine_cell)
from outcomelab.operators.split import (SPLIT, apply_minmax_grouped, collect_bounds,
                                        minmax_bounds, minmax_scale_split, scaled,
                                        stratified_split as split_rows)
from outcomelab.plans.cohort import cohort_base, feature_table
from outcomelab.plans.models import fit_scaled_model, predictors
from outcomelab.session import cut_lineage, local_table, spread, work_root
from outcomelab.sources.tables import save_table as store_table
from outcomelab.sources.tables import STORE_DATABASE, store_database, recover_table

STRATUM = "indices_converted"
VARIANTS = (("without_treatment", False), ("with_treatment", True))


def equal_quotas(cfg: StudyConfig) -> dict[int, int]:
    return {d: cfg.decile_quota for d in cfg.deciles}


# --- samples ---------------------------------------------------------------------

def random_top_n(spark: SparkSession, source_dir: str, n: int = 50_000,
                 cfg: StudyConfig = DEFAULT) -> DataFrame:
    """n feature rows drawn uniformly without replacement (seeded, repeatable)."""
    rows = cut_lineage(feature_table(spark, source_dir, cfg))
    return SM.random_top_n(rows, n, ROW_KEY, cfg.seed, cfg.bucket_rows)


def quota_sample(features: DataFrame, cfg: StudyConfig) -> DataFrame:
    return SM.stratified_quota_sample(features, STRATUM, equal_quotas(cfg), ROW_KEY, cfg.seed,
                                      cfg.bucket_rows)


def stratified_quota_sample(spark: SparkSession, source_dir: str,
                            cfg: StudyConfig = DEFAULT) -> DataFrame:
    """min(n_d, quota) rows of each decile 1-10 of the feature table."""
    return quota_sample(cut_lineage(feature_table(spark, source_dir, cfg)), cfg)


def union_samples(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The per-decile draws of the quota sample concatenated into one table."""
    sample = cut_lineage(stratified_quota_sample(spark, source_dir, cfg))
    return SM.union_samples([sample.where(F.col(STRATUM) == d) for d in cfg.deciles])


def stratified_proportional_sample(spark: SparkSession, source_dir: str, total: int | None = None,
                                   cfg: StudyConfig = DEFAULT) -> DataFrame:
    """A sample of ``total`` rows (default the study total) keeping decile shares."""
    return SM.stratified_proportional_sample(
        cut_lineage(feature_table(spark, source_dir, cfg)), STRATUM, cfg.deciles,
        cfg.sample_total if total is None else total, ROW_KEY, cfg.seed, cfg.bucket_rows)


def sample_recovery_estimate(spark: SparkSession, source_dir: str,
                             cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Recovery rate per decile and overall estimated from the equal-quota sample,
    strata weighted back to their cohort sizes."""
    features = cut_lineage(feature_table(spark, source_dir, cfg))
    cohort = (features.where(F.col(STRATUM).isin(*cfg.deciles)).groupBy(STRATUM)
              .agg(F.count(F.lit(1)).alias("cohort_rows")))
    sampled = (quota_sample(features, cfg).groupBy(STRATUM)
               .agg(F.count(F.lit(1)).alias("sampled_rows"),
                    F.sum(LABEL).cast("double").alias("_rec")))
    per = (cohort.join(sampled, STRATUM, "left")
           .select(F.col(STRATUM).alias("decile"), F.col("cohort_rows").cast("bigint"),
                   F.coalesce(F.col("sampled_rows"), F.lit(0)).cast("bigint").alias("sampled_rows"),
                   F.try_divide(F.col("_rec"), F.col("sampled_rows").cast("double")).alias("estimate")))
    overall = per.agg(
        F.sum("cohort_rows").cast("bigint").alias("cohort_rows"),
        F.sum("sampled_rows").cast("bigint").alias("sampled_rows"),
        F.try_divide(F.sum(F.col("cohort_rows") * F.col("estimate")),
                     F.sum("cohort_rows").cast("double")).alias("estimate"),
    ).select(F.lit(None).cast("int").alias("decile"), "cohort_rows", "sampled_rows", "estimate")
    return per.unionByName(overall)


def segment_sample_of(rows: DataFrame, segment: Segment, cfg: StudyConfig) -> DataFrame:
    """Feature rows of the segment, then the equal-quota sample by decile.

    The segment's rows are materialised first: the sampler reads its input up to three
    times (stratum sizes, bucket counts, selection), and a scan of the materialised rows
    is far cheaper than building the cohort again.
    """
    kept = cut_lineage(rows.where(segment.predicate()).select(*FEATURE_COLUMNS))
    return quota_sample(kept, cfg)


def segment_sample(spark: SparkSession, source_dir: str, segment: Segment = Segment(),
                   cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The equal-quota decile sample of one segment's feature rows."""
    return segment_sample_of(cohort_base(spark, source_dir, cfg), segment, cfg)


def stratified_split(spark: SparkSession, source_dir: str, segment: Segment = Segment(),
                     cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The segment sample with an exact 80/20 train/test split stratified on decile."""
    sample = cut_lineage(segment_sample(spark, source_dir, segment, cfg))
    return split_rows(sample, STRATUM, ROW_KEY, cfg.seed, cfg.test_share,
                      bucket_rows=cfg.bucket_rows)


def minmax_scale(spark: SparkSession, source_dir: str, segment: Segment = Segment(),
                 cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The split sample with the nine predictors scaled by train-row bounds."""
    split = cut_lineage(stratified_split(spark, source_dir, segment, cfg))
    scaled = minmax_scale_split(split, list(PREDICTORS))
    return scaled.select(*ROW_KEY, SPLIT, LABEL, *PREDICTORS)


# --- stored samples --------------------------------------------------------------

def load_or_create_sample(spark: SparkSession, source_dir: str, segment: Segment = Segment(),
                          cfg: StudyConfig = DEFAULT, refresh: bool = False,
                          database: str | None = None) -> DataFrame:
    """The stored sample of a segment; built, written and read back when absent.

    The name encodes the segment and a digest of the settings and source location, so
    samples of other data, dates, providers, quotas or seeds never share a table. The write goes through a
    staging table, so a stopped run leaves no table under the final name and the next
    run builds it again.
    """
    db = database or store_database(spark)
    name = segment.table_name(cfg.digest(source_dir))
    if recover_table(spark, db, name) and not refresh:
        return spark.table(f"`{db}`.`{name}`")
    sample = segment_sample(spark, source_dir, segment, cfg)
    return store_table(sample, db, name, overwrite=True)


def save_table(spark: SparkSession, source_dir: str, name: str | None = None,
               overwrite: bool = False, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Store the feature table under a name and read it back (refuses to overwrite).

    Without a name, each call writes a new table named from the settings and a run id.
    """
    db = store_database(spark)
    target = name or f"cohort_features_{cfg.digest(source_dir)}_{uuid.uuid4().hex[:8]}"
    if "." not in target:
        target = f"{db}.{target}"
    return store_table(feature_table(spark, source_dir, cfg), target, overwrite=overwrite)


# --- model comparison ------------------------------------------------------------

def model_comparison_of(sample: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Split once, then for each variant scale on train, fit, score test and evaluate."""
    spark = sample.sparkSession
    split = cut_lineage(split_rows(sample.select(*FEATURE_COLUMNS), STRATUM, ROW_KEY, cfg.seed,
                                   cfg.test_share, bucket_rows=cfg.bucket_rows))
    train = split.where(F.col(SPLIT) == "train")
    test = split.where(F.col(SPLIT) == "test")
    # One design table of the nine predictors serves both variants: the seven-predictor
    # design is its re-aggregation, and its bounds are a subset of the nine, so the train
    # rows are read once.
    all_feats = predictors(True)
    design = cut_lineage(L.design_table(train, [], all_feats, LABEL))
    bounds = collect_bounds(minmax_bounds(design, all_feats), all_feats)
    models = []
    for variant, with_treatment in VARIANTS:
        feats = predictors(with_treatment)
        models.append((variant, fit_scaled_model(train, feats, cfg, design=design,
                                                 bounds={c: bounds[c] for c in feats})))
    # Both variants are scored and counted in one pass over the test rows; the train
    # size is the fit's row total (every row has weight 1).
    n_train = round(models[0][1].fit.n_obs)
    aggs = [F.count(F.lit(1)).alias("n_test")]
    for i, (variant, m) in enumerate(models):
        pred = F.when(L.probability(scaled_linear_predictor(m)) > 0.5, F.lit(1)).otherwise(F.lit(0))
        a = F.col(LABEL)
        aggs += [F.count_if((a == 0) & (pred == 0)).alias(f"tn{i}"),
                 F.count_if((a == 0) & (pred == 1)).alias(f"fp{i}"),
                 F.count_if((a == 1) & (pred == 0)).alias(f"fn{i}"),
                 F.count_if((a == 1) & (pred == 1)).alias(f"tp{i}")]
    cells = test.agg(*aggs).collect()[0]
    rows = []
    for i, (variant, m) in enumerate(models):
        f = m.fit
        tn, fp, fn, tp = (int(cells[f"{c}{i}"]) for c in ("tn", "fp", "fn", "tp"))
        rows.append((variant, int(n_train), int(cells["n_test"]), list(f.names),
                     [float(v) for v in f.coefficients], [float(v) for v in f.std_errors],
                     float(f.log_likelihood), float(f.pseudo_r2), tn, fp, fn, tp))
    return metrics_rows(spark, rows)


def scaled_linear_predictor(m) -> Column:
    """Linear predictor over raw columns with the model's min-max bounds folded in."""
    eta = F.lit(0.0)
    for name, b in zip(m.fit.names, m.fit.coefficients):
        if name == L.INTERCEPT:
            eta = eta + F.lit(float(b))
            continue
        lo, hi = m.bounds[name]
        span = 1.0 if hi == lo else float(hi) - float(lo)
        eta = eta + F.lit(float(b)) * ((F.col(name).cast("double") - F.lit(float(lo))) / F.lit(span))
    return eta


COMPARISON_SCHEMA = (
    "variant string, n_train bigint, n_test bigint, predictors array<string>, "
    "coefficients array<double>, std_errors array<double>, log_likelihood double, "
    "pseudo_r2 double, tn bigint, fp bigint, fn bigint, tp bigint")


def metrics_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    df = local_table(spark, rows, COMPARISON_SCHEMA)
    return E.metrics_from_cells(df)


def model_comparison(spark: SparkSession, source_dir: str, segment: Segment = Segment(),
                     cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The two recovery models of one segment sample, fitted and evaluated."""
    sample = cut_lineage(segment_sample(spark, source_dir, segment, cfg))
    return model_comparison_of(sample, cfg)


def segment_study(spark: SparkSession, source_dir: str, segment: Segment = Segment(),
                  cfg: StudyConfig = DEFAULT, refresh: bool = False) -> DataFrame:
    """Build or reuse the segment's stored sample, then compare the two models on it."""
    sample = load_or_create_sample(spark, source_dir, segment, cfg, refresh=refresh)
    return model_comparison_of(sample, cfg)


# --- all segments at once --------------------------------------------------------

def segment_memberships_base(spark: SparkSession, source_dir: str, cfg: StudyConfig) -> DataFrame:
    """Model rows (deciles 1-10) with the columns segment membership is decided on."""
    rows = cohort_base(spark, source_dir, cfg).where(F.col(STRATUM).isin(*cfg.deciles))
    return rows.select(*FEATURE_COLUMNS, "PrimaryPresentingComplaint", "gender_groups",
                       "age_groups", "Ethnicity")


def all_segment_samples(rows: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The equal-quota decile sample of every segment at once (see
    ``all_segment_samples_and_sizes``)."""
    return all_segment_samples_and_sizes(rows, cfg)[0]


def all_segment_samples_and_sizes(rows: DataFrame,
                                  cfg: StudyConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """The equal-quota decile sample of every segment at once, as feature rows with the
    segment columns symptom, gender, age and ethnicity.

    A segment's decile stratum is a union of fine cells (one own choice, or none, per
    dimension), and its quota lowest draws are among the quota lowest draws of each of
    those cells. So every (cell, decile) is first cut to the quota with the same draw;
    the result is exact, and the rows expanded into segments are bounded by
    cells x deciles x quota instead of growing with the cohort. Each segment's rows are
    the rows ``segment_sample`` draws for it alone.

    Returns the sample and its row count per (segment, decile) as ``rows`` -- known from
    the stratum sizes, so the sample need not be counted again.
    """
    seg = list(SEGMENT_COLS)
    base = cut_lineage(with_fine_cell(rows))
    kept = SM.mark_first_per_stratum(base, list(CELL_COLS) + [STRATUM], cfg.decile_quota,
                                     ROW_KEY, cfg.seed, "sample", cfg.bucket_rows)
    # Each row expands into up to 16 segments, so the rows are spread over every core
    # before the expansion rather than left in the few partitions their size suggests.
    expanded = cut_lineage(spread(kept, *ROW_KEY))
    members = segment_memberships(expanded.drop(*CELL_COLS)).select(*seg, *FEATURE_COLUMNS)
    # Stratum sizes come from counts per (cell, decile), expanded into the segments each
    # cell belongs to: only that small table is expanded to size the strata, and the
    # rows themselves are expanded once, in the selection.
    cells = expanded.groupBy(*CELL_COLS, STRATUM).agg(F.count(F.lit(1)).alias("rows"))
    for name, cell in zip(seg, CELL_COLS):
        cells = cells.withColumn(name, F.explode(F.array_distinct(F.array(
            F.when(F.col(cell) != "", F.col(cell)).otherwise(F.lit(ALL)), F.lit(ALL)))))
    quotas = (cells.groupBy(*seg, STRATUM).agg(F.sum("rows").alias("rows"))
              .withColumn("quota", F.lit(cfg.decile_quota).cast("bigint")))
    # Equal quota per (segment, decile); a stratum's sample has min(rows, quota) rows.
    sample = SM.mark_first_per_stratum(members, seg + [STRATUM], quotas, ROW_KEY, cfg.seed,
                                       "sample", cfg.bucket_rows, sizes_in_quotas=True)
    sizes = quotas.select(*seg, STRATUM, F.least(F.col("rows"), F.col("quota")).alias("rows"))
    return sample, sizes


def all_segments_models(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The segment study for all 756 segments, grouped by segment in shared passes.

    Rows: one per (segment, variant) with sample and split sizes, coefficients,
    standard errors, fit statistics and test metrics, or an ``error`` naming why a
    segment's model could not be fitted.
    """
    seg = list(SEGMENT_COLS)
    sample, sample_sizes = all_segment_samples_and_sizes(
        segment_memberships_base(spark, source_dir, cfg), cfg)
    sample = cut_lineage(sample)
    split = cut_lineage(split_rows(sample, STRATUM, ROW_KEY, cfg.seed, cfg.test_share,
                                   group_cols=seg, bucket_rows=cfg.bucket_rows,
                                   counts=sample_sizes))
    train = split.where(F.col(SPLIT) == "train")
    test = split.where(F.col(SPLIT) == "test")

    # One design table of the nine predictors per segment serves both variants: bounds
    # over its distinct rows equal those over all train rows, scaling is one-to-one
    # within a segment, and the seven-predictor design is its re-aggregation.
    all_feats = predictors(True)
    design9 = cut_lineage(L.design_table(train, seg, all_feats, LABEL))
    # One row per segment (at most 756): collected once and served from the JVM.
    bounds_df = minmax_bounds(design9, all_feats, seg)
    bounds = local_table(spark, [tuple(r) for r in bounds_df.collect()], bounds_df.schema)
    fitted = []
    for variant, with_treatment in VARIANTS:
        feats = predictors(with_treatment)
        design = design9 if with_treatment else (
            design9.groupBy(*seg, *feats, LABEL).agg(F.sum("_w").alias("_w")))
        own_bounds = bounds.select(*seg, *[f"_{m}_{c}" for c in feats for m in ("min", "max")])
        fits = L.fit_logit(apply_minmax_grouped(design, feats, own_bounds, seg), seg, feats,
                           LABEL, max_iter=cfg.max_iter, tol=cfg.tol,
                           groups=[s.as_tuple() for s in all_segments()], materialize=False)
        fitted.append((variant, feats, fits))

    # Both variants are scored in one pass over the test rows; the coefficient and
    # bounds tables have one row per segment.
    coef = local_table(
        spark, [(*key, *[[float(b) for b in fits[key].coefficients] if fits[key].ok else None
                         for _, _, fits in fitted])
                for key in fitted[0][2]],
        ", ".join(f"{c} string" for c in seg) + ", "
        + ", ".join(f"_beta{i} array<double>" for i in range(len(fitted))))
    scored = (test.join(F.broadcast(bounds), seg, "left")
              .join(F.broadcast(coef), seg, "left"))
    aggs = [F.count(F.lit(1)).alias("n_test")]
    for i, (_, feats, _) in enumerate(fitted):
        eta = F.lit(0.0)
        for j, c in enumerate(feats):
            eta = eta + F.col(f"_beta{i}")[j] * scaled(c, f"_min_{c}", f"_max_{c}")
        pred = F.when(L.probability(eta) > 0.5, F.lit(1)).otherwise(F.lit(0))
        a = F.col(LABEL)
        aggs += [F.count_if((a == 0) & (pred == 0)).alias(f"tn{i}"),
                 F.count_if((a == 0) & (pred == 1)).alias(f"fp{i}"),
                 F.count_if((a == 1) & (pred == 0)).alias(f"fn{i}"),
                 F.count_if((a == 1) & (pred == 1)).alias(f"tp{i}")]
    cells = {tuple(r[c] for c in seg): r for r in scored.groupBy(*seg).agg(*aggs).collect()}

    out = []
    for i, (variant, _, fits) in enumerate(fitted):
        for key, f in fits.items():
            # Train rows are the fit's row total (every row has weight 1); test rows
            # are counted in the scoring pass.
            c = cells.get(key)
            n_train, n_test = round(f.n_obs), (c["n_test"] if c is not None else 0)
            if not f.ok:
                tn = fp = fn = tp = None
            elif c is None:
                tn = fp = fn = tp = 0
            else:
                tn, fp, fn, tp = (int(c[f"{x}{i}"]) for x in ("tn", "fp", "fn", "tp"))
            out.append((*key, variant, int(n_train), int(n_test), list(f.names),
                        [float(v) for v in f.coefficients] if f.ok else None,
                        [float(v) for v in f.std_errors] if f.ok else None,
                        float(f.log_likelihood) if f.ok else None,
                        float(f.pseudo_r2) if f.ok else None, tn, fp, fn, tp, f.error))
    schema = (", ".join(f"{c} string" for c in seg) + ", " + COMPARISON_SCHEMA
              + ", error string")
    return E.metrics_from_cells(local_table(spark, out, schema))
