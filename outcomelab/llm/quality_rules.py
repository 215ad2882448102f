"""Quality rules: simple counts of a text and a likelihood ratio against the raw corpus.

Two multinomials over hashed character n-grams are estimated, one from trusted documents
and one from the whole corpus. A text's score is the mean log ratio of the two over its
n-grams, so long and short texts compare; a text passes when the mean reaches a fixed
threshold. Nothing is drawn at random: the same text always gets the same verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.llm.members import split_rows
from outcomelab.llm.text import (Texts, WHITE, blocks, find_words, gram_buckets, later_copies,
                                 per_text_sums, repeated, sequence_hashes, span_hashes, texts_of)
from outcomelab.llm.udfs import by_block
from outcomelab.session import cut_lineage
from outcomelab.sources.tables import raw_table

GRAM, BITS = 3, 16
#: Mean log ratio (natural logarithm) that a text must reach.
THRESHOLD = -0.5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT = "struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ", log_ratio: double>"


def rule_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text.

    ``word_chars``: characters in words. ``n_symbols``: characters of ``#*$%&|<>``.
    ``n_dup_lines``: lines with a word that equal an earlier line. ``n_repeat_words``:
    words inside three-word windows that occur twice or more in the text.
    """
    words = find_words(texts)
    sums = texts.prefix_sums(fold_case=False)
    hashes = span_hashes(sums, words.starts, words.ends)
    out = {"n_words": words.per_text,
           "word_chars": per_text_sums(~WHITE[texts.data] & (texts.data & 0xC0 != 0x80),
                                       texts.offsets),
           "n_symbols": per_text_sums(_SYMBOL[texts.data], texts.offsets)}

    cut = np.zeros(len(texts.data) + 1, dtype=bool)
    cut[np.flatnonzero(texts.data == 10) + 1] = True
    cut[texts.offsets] = True
    at = np.flatnonzero(cut)
    begin, end = at[:-1], at[1:].copy()
    end -= texts.data[end - 1] == 10 if len(end) else 0
    filled = np.searchsorted(words.starts, end) > np.searchsorted(words.starts, begin)
    begin, end = begin[filled], end[filled]
    owner = np.searchsorted(texts.offsets, begin, side="right") - 1
    later = later_copies(span_hashes(sums, begin, end), owner)
    out["n_dup_lines"] = np.bincount(owner[later], minlength=len(texts))

    windows, first = sequence_hashes(words, hashes, 3)
    runs = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), runs)
    begin = np.flatnonzero(repeated(windows, owner))
    begin = begin + (words.first[:-1] - first[:-1])[owner[begin]]
    inside = np.zeros(len(hashes) + 3, dtype=bool)
    for k in range(3):
        inside[begin + k] = True
    out["n_repeat_words"] = per_text_sums(inside[:len(hashes)], words.first)
    return out


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each n-gram bucket occurs in all texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BITS) + 1, dtype=np.int64)
        for _, texts in blocks(batches):
            total += np.bincount(gram_buckets(texts, GRAM, BITS), minlength=len(total))
        seen = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counted = (docs.select("text").mapInArrow(count, "bucket bigint, n bigint")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(1 << BITS)
    out[counted["bucket"]] = counted["n"]
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio per bucket of the add-one smoothed multinomials; 0 for no n-gram.

    Without any trusted n-gram every ratio is 0, so that every text passes.
    """
    if not target.sum():
        return np.zeros(len(target) + 1)
    ratio = np.log((target + 1) / (target.sum() + len(target)))
    return np.append(ratio - np.log((raw + 1) / (raw.sum() + len(raw))), 0.0)


def judge(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with a column ``quality``: counts, ``log_ratio``, ``base_failed``, ``kept``.

    A null or empty text has no words and fails the base rules (fewer than 50 words, or
    over half of the words in repeated windows).
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def measure(column: pa.Array) -> pa.Array:
        texts = texts_of(column)
        buckets = gram_buckets(texts, GRAM, BITS)
        total = per_text_sums(shared.value[buckets], texts.offsets)
        grams = per_text_sums(buckets < 1 << BITS, texts.offsets)
        counts = rule_counts(texts)
        return pa.StructArray.from_arrays(
            [*(pa.array(counts[c].astype(np.int64)) for c in COUNTS),
             pa.array(total / np.maximum(grams, 1))], names=[*COUNTS, "log_ratio"])

    failed = "quality.n_words < 50 OR 100 * quality.n_repeat_words > 50 * quality.n_words"
    return (docs.withColumn("quality", by_block(measure, _RESULT)("text"))
            .withColumn("quality", F.col("quality").withField("base_failed", F.expr(failed)))
            .withColumn("quality", F.col("quality").withField(
                "kept", ~F.col("quality.base_failed")
                & (F.col("quality.log_ratio") >= threshold))))


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of all documents labelled as good, picked without moving any text."""
    named = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    ids = cut_lineage(named.select(F.col("doc_id").alias("key")).distinct().join(
        labels.filter("quality = 1").select(F.col("doc_id").alias("key"), F.lit(True).alias("good")).distinct(),
        "key", "left"))
    trusted, _ = split_rows(named, F.col("doc_id"), ids.filter("good").select("key"),
                            ids.filter("good IS NULL").select("key"))
    return trusted


def fit_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    return log_ratios(gram_counts(trusted_documents(docs, labels)), gram_counts(docs))


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document; trusted are those labelled good."""
    docs = raw_table(spark, sf_dir, "documents").select("doc_id", "text")
    judged = judge(docs, fit_ratios(docs, raw_table(spark, sf_dir, "labels")))
    return judged.select("doc_id", *[f"quality.{c}" for c in COUNTS], "quality.base_failed",
                         "quality.kept", "quality.log_ratio")


def passing(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes, with their columns as they were."""
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))]).withColumn(
        "text", F.col(f"c{names.index('text')}"))
    judged = judge(plain, fit_ratios(docs, labels)).filter("quality.kept")
    return judged.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)])
