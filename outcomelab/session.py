"""Spark session helpers.

``build_session`` gives the settings the jobs are written for: adaptive execution, ANSI
mode, UTC and no web UI. ``work_root`` returns the shared folder the cluster
names in ``spark.checkpoint.dir``; stored tables, stream checkpoints and lineage cuts
all live under it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "outcomelab", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; master and shuffle partitions are the
    cluster's own unless given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir). A job
    never invents a machine-local folder: on a cluster that folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder all executors share")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, *cols: str, at_most: int | None = None) -> DataFrame:
    """Hash-partition ``df`` on ``cols`` into one partition per core of the cluster, or as
    many as a shuffle has if that is more (a cluster may still be starting its executors),
    or ``at_most`` partitions, when fewer keys are known to exist.

    Used before a step whose work per row is far larger than its input suggests (a row
    expanded into many segments, a model fitted per group): adaptive execution sizes
    partitions by the bytes coming in and would otherwise pack such input into very few
    tasks. An explicit partition count is kept as it is by adaptive coalescing.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(max(1, min(n, at_most or n)), *cols)


def discard_at_end(spark: SparkSession, path: str) -> None:
    """Have a folder that this application makes deleted when the application ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet files in the shared checkpoint folder; read them back.

    The files live where every executor can reach them, so losing an executor never
    means recomputing the plan behind them. Unlike a checkpointed RDD, later reads of a
    Parquet table prune columns, push filters down and carry the size statistics that
    adaptive execution plans joins with. The folder is deleted when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "cut")
    df.write.parquet(path)
    discard_at_end(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def local_table(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """A small table made on the Spark driver (model summaries, per-stratum plans).

    The rows travel to the JVM once as an Arrow table, so reading the result needs no
    Python worker -- unlike ``createDataFrame`` on a list, which is read back through
    Python tasks every time it is used.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    struct = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    arrow_schema = to_arrow_schema(struct)
    columns = list(zip(*rows)) if rows else [()] * len(struct.fields)
    table = pa.Table.from_arrays(
        [pa.array(list(col), type=field.type) for col, field in zip(columns, arrow_schema)],
        schema=arrow_schema)
    return spark.createDataFrame(table, struct)
