"""Jobs that reconcile the current patient-index extract with the previous one, and
flatten the nested data-quality returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outcomelab.operators import reconcile as RC
from outcomelab.sources import schemas as S
from outcomelab.sources.tables import raw_table, read_source

KEY = "RecordNumber"


def _extracts(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_source(spark, source_dir, S.PATIENT_INDEX),
            read_source(spark, source_dir, S.PRIOR_INDEX))


def _stored(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both extracts with every column they have, in stored order and type."""
    return (raw_table(spark, source_dir, S.PATIENT_INDEX),
            raw_table(spark, source_dir, S.PRIOR_INDEX))


def flatten_structs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The data-quality returns with every nested count as a plain column."""
    return RC.flatten_structs(read_source(spark, source_dir, S.DQ_RETURNS))


def schema_match(spark: SparkSession, source_dir: str, ignore_nullability: bool = True) -> DataFrame:
    """Field-by-field comparison of the two extracts' flattened schemas, as stored."""
    cur, prev = _stored(spark, source_dir)
    return RC.schema_match(RC.flatten_structs(cur).schema, RC.flatten_structs(prev).schema,
                           spark, ignore_nullability)


def null_safe_outer_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current and previous extracts aligned on the record number, one-sided rows kept."""
    cur, prev = _extracts(spark, source_dir)
    return RC.null_safe_outer_join(cur, prev, [KEY])


def column_mismatch_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column, aligned records whose values differ between the two extracts."""
    cur, prev = _extracts(spark, source_dir)
    return RC.column_mismatch_counts(cur, prev, [KEY])


def compare_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """One verdict on whether the two extracts, as stored, hold the same data."""
    cur, prev = _stored(spark, source_dir)
    return RC.compare_tables(cur, prev, [KEY])


def index_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records added, removed or changed since the previous extract."""
    cur, prev = _extracts(spark, source_dir)
    return RC.change_log(cur, prev, KEY, "LocalPatientID")
