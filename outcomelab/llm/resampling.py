"""Drawing documents that resemble a target collection, by importance resampling.

Every run of one or two words is a feature. Features are hashed into ``BUCKETS`` buckets by
CRC-32; a bucket's gain is its log frequency in the target texts against that in all
documents. A document's weight is the mean gain of its features, and documents are drawn
without replacement by their weight plus Gumbel noise that follows from the seed and the id.

A document is scanned once, with every separator as one space, and the running CRC-32 at
each word's end is stored. The CRC-32 of any run of words then follows from two of these: the
earlier one, shifted over the run's length by multiplication in GF(2)[x], cancels out.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outcomelab.llm.text import per_text_sums
from outcomelab.llm.udfs import by_block, slices
from outcomelab.session import cut_lineage
from outcomelab.sources.tables import raw_table

BUCKETS = 10_000
GRAM_WORDS = 2
LEAST_WORDS = 20
PERCENT = 25
SEED = 7

# Digits, a-z and everything beyond ASCII belong to words.
_TO_SPACE = bytes(b if b >= 0x80 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else 0x20
                  for b in range(256))


def _apply(operator: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given by its results for each of their four bytes."""
    return (operator[0, crc & 0xFF] ^ operator[1, crc >> 8 & 0xFF]
            ^ operator[2, crc >> 16 & 0xFF] ^ operator[3, crc >> 24])


@lru_cache(maxsize=1)
def _shift_tables() -> np.ndarray:
    """For level k and digit d: the map that a CRC-32 undergoes over ``d * 256 ** k`` bytes."""
    each = np.arange(256, dtype=np.uint32)
    identity = np.stack([each << np.uint32(8 * k) for k in range(4)])
    one_byte = np.array([crc32(bytes([b])) for b in range(256)], dtype=np.uint32)
    # CRC-32 is affine: differences from the CRC of a zero byte are the linear part.
    step = np.stack([one_byte ^ one_byte[0], *(identity[1:] >> np.uint32(8))])
    tables = np.empty((4, 256, 4, 256), dtype=np.uint32)
    for level in range(4):
        tables[level, 0] = identity
        for digit in range(1, 256):
            tables[level, digit] = _apply(step, tables[level, digit - 1])
        step = _apply(step, tables[level, 255])
    return tables


def shifted(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """What the CRC-32 of a beginning contributes to that of a text ``n_bytes`` longer."""
    longest = int(n_bytes.max(initial=0))
    for level, tables in enumerate(_shift_tables().reshape(4, -1)):
        if longest >> 8 * level:
            at = (n_bytes >> 8 * level & 0xFF) << 10
            parts = crc.astype("<u4").view(np.uint8).reshape(-1, 4)
            crc = tables.take(at + parts[:, 0])
            for k in range(1, 4):
                crc ^= tables.take(at + (256 * k + parts[:, k].astype(np.int64)))
    return crc


def word_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of words, by length and first word, and which of them exist.

    Row k holds the runs of k + 1 words; a run that would leave its text doesn't exist. The
    third array tells where each text's words begin.
    """
    words, first = [], [0]
    for text in column.cast(pa.binary()).to_pylist():
        words += (text or b"").lower().translate(_TO_SPACE).split()
        first.append(len(words))
    first, n = np.array(first), len(words)
    running = np.fromiter(accumulate(words, lambda crc, word: crc32(b" " + word, crc), initial=0),
                          dtype=np.uint32, count=n + 1)
    begins = shifted(running[:-1], np.ones(n, dtype=np.int64)) ^ np.uint32(crc32(b" "))
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=n) + 1)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    runs = np.zeros((GRAM_WORDS, n), dtype=np.uint32)
    for k in range(min(GRAM_WORDS, n)):
        start = np.append(0, ends[:n - k - 1])[:n - k] + 1
        runs[k, :n - k] = running[k + 1:] ^ shifted(begins[:n - k], ends[k:] - start)
    return runs, left > np.arange(GRAM_WORDS)[:, None], first


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                runs, exists, _ = word_runs(part)
                total += np.bincount(runs[exists] % BUCKETS, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    out = np.zeros(BUCKETS, dtype=np.int64)
    for row in (texts.select("text").mapInArrow(count, "bucket bigint, n bigint")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of smoothed frequencies, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def numbered(df: DataFrame, name: str, *order) -> DataFrame:
    """Number the rows 1, 2, 3 ... in the given order without bringing them together.

    Sorted partitions count their own rows; the sizes of those before are added.
    """
    placed = cut_lineage(df.orderBy(*order).withColumn("place", F.monotonically_increasing_id())
                         .withColumn("part", F.shiftright("place", 33)))
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("n"))
    inside = F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.join(before, "part").withColumn(name, F.col("n") + inside + 1).drop("place", "part", "n")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED
             ) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Of the documents with at least ``LEAST_WORDS`` words, the ``percent`` of a hundred with the
    highest scores are drawn and ranked, ties by the smaller id; ``rank`` is null for all
    others. A null text has no features and weight 0; a null id counts as empty in the draw and
    comes last among ties. Rows of a repeated id are drawn each for itself, with equal noise.
    """
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(docs), bucket_counts(target)))

    def weigh(column: pa.Array) -> pa.Array:
        runs, exists, first = word_runs(column)
        n = per_text_sums(exists.sum(axis=0), first)
        total = per_text_sums((gains.value[runs % BUCKETS] * exists).sum(axis=0), first)
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(first)), pa.array(n), pa.array(total // np.maximum(n, 1))],
            names=["n_words", "n_features", "weight"])

    weighed = by_block(weigh, "struct<n_words: bigint, n_features: bigint, weight: bigint>")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                   .cast("binary"), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = cut_lineage(
        docs.select("doc_id", weighed("text").alias("own")).select("doc_id", "own.*")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    long_enough = F.col("n_words") >= LEAST_WORDS
    wanted = scored.filter(long_enough).count() * percent // 100
    ranked = numbered(scored.filter(long_enough), "rank", F.desc("score"), F.asc_nulls_last("doc_id"),
                      "weight", "n_features")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return (ranked.unionByName(scored.filter(~long_enough), allowMissingColumns=True)
            .select("doc_id", "n_features", "weight", "score", "rank"))


def draw_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return resample(raw_table(spark, sf_dir, "documents"), raw_table(spark, sf_dir, "benchmark"))
