"""Exact duplicates by chunk recipes, so that long texts are never shuffled.

Each text is cut into chunks where a rolling hash of its last bytes says so: equal
passages are cut alike wherever they stand. Chunks are deduplicated to identifiers: the
64-bit fingerprint of a chunk, verified over the whole corpus by SHA-256 digests; a
fingerprint that stands for several contents gets the digest added. Two texts are equal
exactly when their ordered identifier lists, their recipes, are. Only digests and recipes
move between machines, about one percent of the text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.llm import rows
from outcomelab.llm.text import SpanSums, Texts, span_hashes, texts_of
from outcomelab.llm.udfs import by_block
from outcomelab.session import cut_lineage
from outcomelab.sources.tables import raw_table

CHUNK_BYTES = 2048
WINDOW_BYTES = 16

_RECIPE = "text_sha256 string, chunks array<struct<fingerprint: bigint, digest: binary>>"


def chunk_spans(texts: Texts, sums: SpanSums, average: int = CHUNK_BYTES
                ) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every chunk, text by text.

    A chunk ends where the hash of the last ``WINDOW_BYTES`` bytes falls into one of
    ``average`` equal classes. Windows do not reach into the text before, and in a run of
    such positions (a constant text) only the first one cuts.
    """
    n, offsets = len(texts.data), texts.offsets
    ends = np.arange(WINDOW_BYTES, n + 1)
    cut = np.zeros(n + 1, dtype=bool)
    if len(ends):
        hashes = span_hashes(sums, ends - WINDOW_BYTES, ends)
        cut[WINDOW_BYTES:] = hashes < np.uint64(2**64 // average)
        cut[1:] &= ~cut[:-1]
        near = (offsets[:-1, None] + np.arange(WINDOW_BYTES)).ravel()
        cut[near[near <= n]] = False
    cut[offsets] = True
    at = np.flatnonzero(cut)
    return at[:-1], at[1:]


def recipes_of(column: pa.Array, average: int = CHUNK_BYTES) -> pa.Array:
    texts = texts_of(column)
    begins, ends = chunk_spans(texts, sums := texts.prefix_sums(fold_case=False), average)
    data = memoryview(texts.data)
    first = np.searchsorted(begins, texts.offsets).astype(np.int32)
    chunks = pa.StructArray.from_arrays(
        [pa.array(span_hashes(sums, begins, ends).view(np.int64)),
         pa.array([hashlib.sha256(data[a:b]).digest() for a, b in zip(begins, ends)],
                  type=pa.binary())], names=["fingerprint", "digest"])
    digests = [hashlib.sha256(data[a:b]).hexdigest()
               for a, b in zip(texts.offsets[:-1], texts.offsets[1:])]
    return pa.StructArray.from_arrays(
        [pa.array(digests, type=pa.string()), pa.ListArray.from_arrays(first, chunks)],
        names=["text_sha256", "chunks"])


def exact_duplicates(docs: DataFrame, average: int = CHUNK_BYTES) -> DataFrame:
    """One row per document row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``n_chunks``.

    Of equal texts the row with the largest ``doc_id`` stays (a null id counts as the
    smallest; of rows that share that id, one stays). A null text equals an empty one.
    """
    described = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        by_block(lambda column: recipes_of(column, average), _RECIPE)("text").alias("of")
    ).select("row", "doc_id", "of.*"))

    chunks = described.select("row", F.posexplode("chunks").alias("place", "chunk")).select(
        "row", "place", "chunk.*")
    ambiguous = (chunks.groupBy("fingerprint")
                 .agg(F.min("digest").alias("least"), F.max("digest").alias("most"))
                 .filter("least <> most").select("fingerprint", F.lit(True).alias("shared")))
    recipes = (chunks.join(ambiguous, "fingerprint", "left")
               .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                   "place", "fingerprint", F.when(F.col("shared"), F.col("digest")).alias("digest")
               ))).alias("recipe")))
    members = cut_lineage(described.select("row", "doc_id", "text_sha256",
                                           F.size("chunks").cast("bigint").alias("n_chunks"))
                          .join(recipes, "row", "left")
                          .withColumn("recipe", F.coalesce("recipe", F.array())))

    best = F.max(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "row"))
    groups = cut_lineage(members.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("n"))
                         .filter("n > 1"))
    return members.join(groups, "recipe", "left").select(
        "doc_id", F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id"))
        .alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("row") == F.col("best.row"), F.lit(True)).alias("kept"),
        "text_sha256", "n_chunks")


def find_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact duplicate groups of the ``documents`` table."""
    return exact_duplicates(raw_table(spark, sf_dir, "documents"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts."""
    return rows.keep_decided(docs, exact_duplicates(docs))
