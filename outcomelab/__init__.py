"""Cohort outcome analysis on Spark.

The package turns referral, patient-index and employment tables of a talking-therapy
service into a study cohort, recodes coded fields into demographic groups and 0/1
indicators, draws repeatable stratified samples and splits, fits logistic regressions
with standard errors, evaluates them, and reconciles one table against another. Every
step is a Spark DataFrame job; only small summaries (quotas, bounds, coefficient
vectors) ever reach the Spark driver.

Layout:

* ``functions``  -- Column -> Column recodes and indicator flags.
* ``operators``  -- DataFrame -> DataFrame building blocks (joins, sampling, split,
  scaling, logistic fit, evaluation, reconciliation).
* ``sources``    -- declared schemas, source readers and the table store.
* ``plans``      -- the study's jobs, each taking ``(spark, source_dir)``.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

from outcomelab.config import StudyConfig

__all__ = ["StudyConfig"]
