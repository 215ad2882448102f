"""Reading the source tables and storing results.

Sources are located either by a folder holding ``<table>.parquet`` datasets or by a
catalog database (``catalog:<db>``). Every read checks the table's columns against its
declared schema first and stops with an error naming the table, before any job runs:
the check only reads Parquet footers, so it costs no pass over the data.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outcomelab.session import work_root
from outcomelab.sources import schemas as S


class SchemaMismatchError(ValueError):
    """A source table lacks declared columns or holds them with another type."""


class TableExistsError(RuntimeError):
    """A table of that name exists and overwrite was not asked for."""


@dataclass(frozen=True)
class SchemaReport:
    table_name: str
    missing_columns: tuple[str, ...]
    type_mismatches: tuple[str, ...]

    @property
    def ok(self) -> bool:
        return not self.missing_columns and not self.type_mismatches


def raw_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The table as stored now, without any check.

    A Parquet folder is listed at every call, so files added since the last one count.
    """
    if location.startswith("catalog:"):
        return spark.table(f"{location[len('catalog:'):]}.{name}")
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def check_schema(df: DataFrame, name: str, declared: T.StructType) -> SchemaReport:
    actual = {f.name.lower(): f.dataType for f in df.schema.fields}
    missing, mismatched = [], []
    for field in declared.fields:
        found = actual.get(field.name.lower())
        if found is None:
            missing.append(field.name)
        elif found != field.dataType:
            mismatched.append(field.name)
    return SchemaReport(name, tuple(sorted(missing)), tuple(sorted(mismatched)))


def conform(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Select the declared columns by case-insensitive name, in declared order."""
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    return df.select(*[F.col(f"`{by_lower[f.name.lower()]}`").alias(f.name)
                       for f in declared.fields])


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table, stopping with an error if its schema does not match."""
    declared = S.DECLARED[name]
    df = raw_table(spark, location, name)
    report = check_schema(df, name, declared)
    if not report.ok:
        raise SchemaMismatchError(
            f"table {name}: missing columns {list(report.missing_columns)}, "
            f"type mismatches {list(report.type_mismatches)}")
    return conform(df, declared)


@dataclass(frozen=True)
class Sources:
    referrals: DataFrame
    index: DataFrame
    employment: DataFrame


def load_sources(spark: SparkSession, location: str) -> Sources:
    """The three study tables, each schema-checked before anything runs."""
    return Sources(
        read_source(spark, location, S.REFERRALS),
        read_source(spark, location, S.PATIENT_INDEX),
        read_source(spark, location, S.EMPLOYMENT),
    )


def source_table_report(spark: SparkSession, location: str,
                        names: tuple[str, ...] = S.STUDY_SOURCES) -> DataFrame:
    """Per table: row count and whether its columns match the declared schema."""
    parts = []
    for name in names:
        df = raw_table(spark, location, name)
        report = check_schema(df, name, S.DECLARED[name])
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.array(*[F.lit(c) for c in report.missing_columns]).cast(
                    "array<string>").alias("missing_columns"),
                F.array(*[F.lit(c) for c in report.type_mismatches]).cast(
                    "array<string>").alias("type_mismatches"),
                F.lit(report.ok).alias("schema_ok"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Table store
# ---------------------------------------------------------------------------

def split_name(db_or_table: str, table: str | None = None) -> tuple[str | None, str]:
    """Accept ``db.table``, a bare ``table``, or database and table given apart."""
    if table is not None:
        return db_or_table, table
    if "." in db_or_table:
        db, tbl = db_or_table.split(".", 1)
        return db, tbl
    return None, db_or_table


def qualified(db: str | None, table: str) -> str:
    return f"`{db}`.`{table}`" if db else f"`{table}`"


def table_exists(spark: SparkSession, db: str | None, table: str) -> bool:
    name = f"{db}.{table}" if db else table
    return spark.catalog.tableExists(name)


# Marks in a written folder: it took its table's name; its table was dropped for good.
PUBLISHED, DROPPED = "_PUBLISHED", "_DROPPED"
# Folders that this process wrote.
_made: set[str] = set()


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _database_location(spark: SparkSession, db: str | None) -> str:
    return spark.catalog.getDatabase(db or spark.catalog.currentDatabase()).locationUri.rstrip("/")


def _application(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId


def _written_folders(spark: SparkSession, db: str | None, table: str) -> dict[str, dict[str, int]]:
    """Folders written for a table name, each with its marks and when they were set."""
    root, fs = _folder(spark, _database_location(spark, db))
    out = {}
    for status in fs.listStatus(root) if fs.exists(root) else ():
        path = status.getPath()
        if path.getName().startswith(f"{table}--"):
            out[path.toString()] = {f.getPath().getName(): f.getModificationTime()
                                    for f in fs.listStatus(path) if f.getPath().getName().startswith("_")}
    return out


def _mark(spark: SparkSession, folder: str, mark: str) -> None:
    path, fs = _folder(spark, f"{folder}/{mark}")
    fs.create(path, True).close()


def recover_table(spark: SparkSession, db: str | None, table: str) -> bool:
    """Whether the table can be read by name, after mending what a stop may have left.

    An overwrite that stopped between its two renames left the old rows under a backup
    name; they get their name back. A catalog that lives as long as its application has
    forgotten the tables of earlier ones: the folder published last is registered again. Once
    an application has seen a name's folders, it doesn't take them up again, so a table that it
    drops stays dropped.
    """
    if table_exists(spark, db, table):
        return True
    backup = f"{table}__backup"
    if table_exists(spark, db, backup):
        spark.sql(f"ALTER TABLE {qualified(db, backup)} RENAME TO {qualified(db, table)}")
        return True
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        return False
    own, folders = f"_seen_{_application(spark)}", _written_folders(spark, db, table)
    published = [(marks[PUBLISHED], folder) for folder, marks in folders.items()
                 if PUBLISHED in marks and DROPPED not in marks]
    if not published or any(own in marks for marks in folders.values()):
        return False
    for folder in folders:
        _mark(spark, folder, own)
    spark.catalog.createTable(f"{db}.{table}" if db else table, path=max(published)[1], source="parquet")
    return True


def save_table(df: DataFrame, db_or_table: str, table: str | None = None,
               overwrite: bool = False) -> DataFrame:
    """Write ``df`` as a named Parquet table and return it read back by name.

    An existing name fails unless ``overwrite``. Each write has a folder of its own and is
    finished before the name changes hands: the old table is renamed to a backup name, the
    new one takes its place and is marked as published, and the backup is dropped. A stop at
    any point leaves the previous rows, which the next call finds (see ``recover_table``).
    Folders of replaced tables are left for the owner to delete.
    """
    spark = df.sparkSession
    db, tbl = split_name(db_or_table, table)
    exists = recover_table(spark, db, tbl)
    if exists and not overwrite:
        raise TableExistsError(f"table {qualified(db, tbl)} exists; pass overwrite=True")
    run = uuid.uuid4().hex[:12]
    staging, backup = f"{tbl}__staging_{run}", f"{tbl}__backup"
    folder = f"{_database_location(spark, db)}/{tbl}--{run}"
    df.write.mode("errorifexists").format("parquet").option(
        "path", folder).saveAsTable(qualified(db, staging))
    _made.add(_folder(spark, folder)[0].toString())
    _mark(spark, folder, f"_seen_{_application(spark)}")
    if exists:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(db, backup)}")
        spark.sql(f"ALTER TABLE {qualified(db, tbl)} RENAME TO {qualified(db, backup)}")
    spark.sql(f"ALTER TABLE {qualified(db, staging)} RENAME TO {qualified(db, tbl)}")
    _mark(spark, folder, PUBLISHED)
    if exists:
        spark.sql(f"DROP TABLE {qualified(db, backup)}")
    return spark.table(qualified(db, tbl))


def drop_table(spark: SparkSession, db_or_table: str, table: str | None = None) -> None:
    """Drop a table written by ``save_table`` for good.

    Its folders are marked as dropped, so no later application takes them up again; those that
    this application published are deleted.
    """
    db, tbl = split_name(db_or_table, table)
    spark.sql(f"DROP TABLE IF EXISTS {qualified(db, tbl)}")
    for folder in _written_folders(spark, db, tbl):
        _mark(spark, folder, DROPPED)
        if folder in _made:
            path, fs = _folder(spark, folder)
            fs.delete(path, True)
            _made.discard(folder)


STORE_DATABASE = "outcomelab_store"


def store_database(spark: SparkSession, name: str = STORE_DATABASE) -> str:
    """A catalog database for stored samples, always in the same place under the shared
    work folder, so that a later application finds the tables of an earlier one."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{work_root(spark)}/{name}'")
    return name
