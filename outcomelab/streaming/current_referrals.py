"""A stored table of every referral's current version, kept up to date by a stream.

Returns are appended to the source's catalog table, in any order. The rows of a batch are first
stored as they came, so a batch costs no more than its own rows, however large the table is.
At the end of a run all rows that arrived are merged into the table once. It is split into parts
by a hash of the referral id, and only the parts that have new rows are written anew:

    <location>/arrived/<batch's run>          the rows of a batch that isn't merged yet
    <location>/parts/<run>/current/part=<n>   the current version of each referral of the part
    <location>/parts/<run>/records/part=<n>   the record numbers of each referral, once each, those
                                              that the run brought under new=1
    <location>/published/batch=<id>           which folders hold the table as of that batch
    <location>/published/batch=<id>-merged    the same table, after its merge

Readers see every published batch, merged or not. A batch starts from what was published before
it and writes to a folder of its own. It takes effect when its list of folders is published,
under its batch id. So a batch that is stopped and repeated gives the same table, and rows sent
again change nothing: the record numbers show that they are known. A merge that is stopped is
made up for by the next run.

A referral's stored number of versions grows by its new record numbers. So a merge reads back only
those, and not the numbers of all returns before.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outcomelab.config import DEFAULT
from outcomelab.operators.versions import current_versions
from outcomelab.session import local_table
from outcomelab.sources import schemas as S
from outcomelab.streaming.streams import default_location, file_system, referral_stream, run

PUBLISHED = "part int, parts int, folder string"
MERGED = "-merged"
COLUMNS = [f.name for f in S.REFERRAL_SCHEMA if f.name != "ReferralID"]
RECORDS = T.StructType([f for f in S.REFERRAL_SCHEMA if f.name in ("RecordNumber", "ReferralID")])
STORED = T.StructType([S.REFERRAL_SCHEMA["ReferralID"], *[S.REFERRAL_SCHEMA[c] for c in COLUMNS],
                       T.StructField("versions", T.LongType())])


@dataclass(frozen=True)
class Published:
    """The stored table as of a batch: its number of parts (0 before the first batch), the folder
    of each part, and the folders of rows that aren't merged yet."""

    batch: str = ""
    parts: int = 0
    merged: dict[int, str] = field(default_factory=dict)
    arrived: tuple[str, ...] = ()


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("ReferralID"), F.lit(parts)).cast("int")


def published(spark: SparkSession, location: str, before: int | None = None) -> Published:
    """What the last batch published (``before`` a given one)."""
    path, system = file_system(spark, f"{location}/published")
    names = [s.getPath().getName() for s in (system.listStatus(path) if system.exists(path) else ())]
    # A batch's merged table sorts after the batch itself.
    for name in sorted((n for n in names if n.startswith("batch=")), reverse=True):
        if before is not None and int(name.removeprefix("batch=").removesuffix(MERGED)) >= before:
            continue
        if system.exists(file_system(spark, f"{location}/published/{name}/_SUCCESS")[0]):
            rows = spark.read.schema(PUBLISHED).parquet(f"{location}/published/{name}").collect()
            return Published(name, max((r["parts"] for r in rows), default=0),
                             {r["part"]: r["folder"] for r in rows if r["part"] is not None},
                             tuple(r["folder"] for r in rows if r["part"] is None))
    return Published()


def _publish(spark: SparkSession, location: str, table: Published) -> None:
    rows = [*table.merged.items(), *((None, folder) for folder in table.arrived)]
    (local_table(spark, [(part, table.parts, folder) for part, folder in rows], PUBLISHED).coalesce(1)
     .write.mode("overwrite").parquet(f"{location}/published/{table.batch}"))


def _stored(spark: SparkSession, folders: dict[int, str], name: str, schema: T.StructType) -> DataFrame:
    paths = [f"{folder}/{name}/part={part}" for part, folder in sorted(folders.items())]
    # Record numbers lie in folders below these, or right in them in tables stored before.
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*paths) if paths else local_table(spark, [], schema)


def _all_records(spark: SparkSession, folders: dict[int, str], arrived: DataFrame) -> DataFrame:
    """All record numbers, once each; ``new`` is 1 for those that have only arrived."""
    known = _stored(spark, folders, "records", RECORDS).withColumn("new", F.lit(0))
    return (known.unionByName(arrived.select("RecordNumber", "ReferralID", F.lit(1).alias("new")))
            .groupBy("RecordNumber", "ReferralID").agg(F.min("new").alias("new")))


def _all_current(spark: SparkSession, folders: dict[int, str], arrived: DataFrame,
                 records: DataFrame) -> DataFrame:
    """The current versions of stored and ``arrived`` rows; the new ones of ``records`` are counted."""
    new = records.filter("new = 1").select("ReferralID", F.lit(1).cast("bigint").alias("versions"))
    rows = (_stored(spark, folders, "current", STORED)
            .unionByName(arrived.withColumn("versions", F.lit(0).cast("bigint")))
            .withColumn("sent", F.lit(True))
            .unionByName(new.withColumn("sent", F.lit(False)), allowMissingColumns=True))
    return current_versions(rows.filter("ReferralID IS NOT NULL"), *COLUMNS, added_up="versions",
                            sent=F.col("sent"))


def current_referrals(spark: SparkSession, location: str) -> DataFrame:
    """The stored table as last published: one row per referral, with its ``versions``."""
    table = published(spark, location)
    if not table.arrived:
        return _stored(spark, table.merged, "current", STORED)
    arrived = spark.read.schema(S.REFERRAL_SCHEMA).parquet(*table.arrived)
    return _all_current(spark, table.merged, arrived, _all_records(spark, table.merged, arrived))


def merge_batch(batch: DataFrame, batch_id: int, location: str, parts: int,
                written: set[str], touched: set[int] | None = None) -> None:
    """Make one batch of referral rows part of the stored table.

    ``written`` collects the folders of this run, which ``merge_arrived`` may delete, and
    ``touched`` the parts that their rows belong to, observed while the rows are stored.
    """
    spark = batch.sparkSession
    known = published(spark, location, before=batch_id)
    folder = f"{location}/arrived/{uuid.uuid4().hex}"
    written.add(folder)
    seen = Observation()
    batch.observe(seen, F.collect_set(_part(known.parts or parts)).alias("parts")).write.parquet(folder)
    if touched is not None:
        touched.update(seen.get["parts"])
    _publish(spark, location, replace(known, batch=f"batch={batch_id:012d}", parts=known.parts or parts,
                                      arrived=(*known.arrived, folder)))


def merge_arrived(spark: SparkSession, location: str, written: set[str], touched: set[int]) -> None:
    """Merge the rows that have arrived into their parts; those of this run (``written``, all in
    the parts ``touched``) are deleted then."""
    known = published(spark, location)
    if not known.arrived:
        return
    arrived = spark.read.schema(S.REFERRAL_SCHEMA).parquet(*known.arrived)
    if left := [folder for folder in known.arrived if folder not in written]:  # by a run that stopped
        rows = spark.read.schema(S.REFERRAL_SCHEMA).parquet(*left)
        touched = touched | {r[0] for r in rows.select(_part(known.parts)).distinct().collect()}
    old = {part: folder for part, folder in known.merged.items() if part in touched}
    folder = f"{location}/parts/{uuid.uuid4().hex}"

    def store(table: DataFrame, name: str, *within: str) -> None:
        (table.withColumn("part", _part(known.parts)).hint("rebalance", "part")
         .write.partitionBy("part", *within).parquet(f"{folder}/{name}"))
    store(_all_records(spark, old, arrived), "records", "new")
    records = spark.read.schema(T.StructType([*RECORDS, T.StructField("new", T.IntegerType())]))
    store(_all_current(spark, old, arrived, records.parquet(f"{folder}/records")), "current")
    _publish(spark, location, Published(known.batch.removesuffix(MERGED) + MERGED, known.parts,
                                        known.merged | dict.fromkeys(touched, folder)))
    for merged in written.intersection(known.arrived):
        path, system = file_system(spark, merged)
        system.delete(path, True)


def follow_referrals(spark: SparkSession, source: str, location: str | None = None,
                     parts: int | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all returns that have arrived since the last run; returns the stored table.

    ``source`` is ``catalog:<database>``, whose table ``referral_data`` is read as a stream, or a
    folder. The table is split into ``parts`` (by default as many as a shuffle has) when it is
    first written.
    """
    location = location or default_location(spark, "current-referrals", source, DEFAULT)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    written: set[str] = set()
    touched: set[int] = set()
    rows = referral_stream(spark, source, max_files_per_trigger).select("ReferralID", *COLUMNS)
    run(rows.writeStream.foreachBatch(
        lambda batch, batch_id: merge_batch(batch, batch_id, location, parts, written, touched))
        .option("checkpointLocation", f"{location}/checkpoint").trigger(availableNow=True).start())
    merge_arrived(spark, location, written, touched)
    return current_referrals(spark, location)
