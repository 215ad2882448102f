"""Language identification by words first, character n-grams for words never seen.

A word known from training text scores by its log frequency in each language. For an
unseen word, each character scores by the longest n-gram beginning there that training
text had, from four characters down to one. Words are runs of letters, in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.llm import rows
from outcomelab.llm.text import (HashIndex, SpanSums, Texts, Words, blocks, find_runs, per_text_sums,
                                 span_hashes, texts_of)
from outcomelab.llm.udfs import by_block
from outcomelab.session import cut_lineage
from outcomelab.sources.tables import raw_table

#: The model is fitted on about so many labelled documents of each language, chosen by a hash
#: of the id, or on all where a language has fewer.
SAMPLE_DOCUMENTS = 8_000
#: The model keeps every word and n-gram that the training documents have so often.
LEAST_SEEN = 3
LONGEST = 4
UNDETERMINED = "und"

# Letters a to z, and every byte of a character beyond ASCII.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("a"):ord("z") + 1] = True
_LETTER[0x80:] = True


def _characters(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where each character of the words begins, and its word."""
    change = np.zeros(len(texts.data) + 1, dtype=np.int8)
    change[words.starts] += 1
    change[words.ends] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).view(bool)
    at = np.flatnonzero(inside & (texts.data & 0xC0 != 0x80))
    return at, np.repeat(np.arange(len(words.starts)),
                         np.diff(np.append(np.searchsorted(at, words.starts), len(at))))


def _grams(sums: SpanSums, words: Words, at: np.ndarray, word: np.ndarray,
           length: int) -> np.ndarray:
    """Hash of the n-gram that begins at each character; 0 where the word is too short."""
    out = np.zeros(len(at), dtype=np.uint64)
    fits = np.flatnonzero(word[:len(at) - length + 1] == word[length - 1:])
    follows = np.append(at, words.ends[-1:])[fits + length]
    out[fits] = span_hashes(sums, at[fits], np.minimum(follows, words.ends[word[fits]]))
    return out


@dataclass
class LanguageModel:
    """Log frequencies per language; ``kinds[0]`` holds words, ``kinds[n]`` n-grams."""

    languages: list[str]
    priors: np.ndarray
    kinds: list[tuple[HashIndex, np.ndarray]]

    def predict(self, column: pa.Array) -> pa.Array:
        original = texts_of(column)
        texts = texts_of(pc.utf8_lower(column.fill_null("")))
        total = np.tile(self.priors, (len(texts), 1))
        if self.languages:
            self._add_scores(texts, total)
        lettered = per_text_sums((original.data | 0x20 >= ord("a"))
                                 & (original.data | 0x20 <= ord("z")), original.offsets) > 0
        for i in np.flatnonzero(~lettered):
            lettered[i] = any(map(str.isalpha, column[i].as_py() or ""))
        lettered &= bool(self.languages)
        if not self.languages:
            best, score = np.zeros(len(texts), dtype=int), np.zeros(len(texts))
        else:
            best = total.argmax(axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.array([*self.languages, UNDETERMINED], dtype=object)
        return pa.StructArray.from_arrays(
            [pa.array(names[np.where(lettered, best, len(names) - 1)], type=pa.string()),
             pa.array(np.where(lettered, score, 0.0))], names=["lang_pred", "score"])

    def _add_scores(self, texts: Texts, total: np.ndarray) -> None:
        words = find_runs(texts, _LETTER[texts.data])
        sums = texts.prefix_sums(fold_case=False)
        index, logs = self.kinds[0]
        known = index.find(span_hashes(sums, words.starts, words.ends))
        for k in range(len(self.languages)):
            total[:, k] += per_text_sums(np.append(logs[k], 0.0)[known], words.first)
        new = known < 0
        unseen = Words(words.starts[new], words.ends[new],
                       np.searchsorted(words.starts[new], texts.offsets))
        if not new.any():
            return
        at, word = _characters(texts, unseen)
        first = np.searchsorted(at, texts.offsets)
        place, before = np.full(len(at), -1), 0
        for length in range(LONGEST, 0, -1):
            index, _ = self.kinds[length]
            found = index.find(_grams(sums, unseen, at, word, length))
            place = np.where((place < 0) & (found >= 0), found + before, place)
            before += len(index.keys) - 1
        for k in range(len(self.languages)):
            logs = [self.kinds[length][1][k] for length in range(LONGEST, 0, -1)]
            total[:, k] += per_text_sums(np.concatenate([*logs, [0.0]])[place], first)


def _count(languages: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in blocks(batches):
            lower = pc.utf8_lower(batch.column("text").fill_null(""))
            owners = np.array(batch.column("lang").to_pylist(), dtype=object)
            for k, language in enumerate(languages):
                texts = texts_of(lower.filter(pa.array(owners == language)))
                words = find_runs(texts, _LETTER[texts.data])
                sums = texts.prefix_sums(fold_case=False)
                at, word = _characters(texts, words)
                for kind in range(LONGEST + 1):
                    hashes = (_grams(sums, words, at, word, kind) if kind
                              else span_hashes(sums, words.starts, words.ends))
                    keys, n = np.unique(hashes[hashes != 0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), k, dtype=np.int32)),
                         pa.array(np.full(len(keys), kind, dtype=np.int32)),
                         pa.array(keys.view(np.int64)), pa.array(n)],
                        ["language", "kind", "hash", "n"])
    return count


def fit_languages(labelled: DataFrame, at_most: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit on rows with ``doc_id``, ``text`` and ``lang``; rows without a language are skipped."""
    known = labelled.select("doc_id", "text", "lang").filter("lang IS NOT NULL AND doc_id IS NOT NULL")
    shares = known.groupBy("lang").count().orderBy("lang").collect()
    languages = [r["lang"] for r in shares]
    if not languages:
        return LanguageModel([], np.zeros(0), [])
    parts = F.create_map(*[F.lit(x) for r in shares for x in (r["lang"], min(1.0, at_most / r["count"]))])
    counted = cut_lineage(
        known.filter(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= parts[F.col("lang")])
        .mapInArrow(_count(languages), "language int, kind int, hash bigint, n bigint")
        .groupBy("kind", "hash")
        .agg(*[F.sum(F.when(F.col("language") == k, F.col("n")).otherwise(0)).alias(f"l{k}")
               for k in range(len(languages))]).filter(
            sum(F.col(f"l{k}") for k in range(len(languages))) >= LEAST_SEEN))
    own = [f"l{k}" for k in range(len(languages))]
    kinds = []
    for kind in range(LONGEST + 1):
        table = counted.filter(F.col("kind") == kind).orderBy("hash").toPandas()
        counts = table[own].to_numpy(dtype=float).T
        smooth = 0.5
        logs = np.log((counts + smooth) / (counts.sum(axis=1, keepdims=True)
                                           + smooth * max(1, counts.shape[1])))
        if kind:
            logs = logs / kind
        kinds.append((HashIndex(table["hash"].to_numpy(dtype=np.int64).view(np.uint64)), logs))
    total = sum(r["count"] for r in shares)
    return LanguageModel(languages, np.log([r["count"] / total for r in shares]), kinds)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with a column ``language``: ``lang_pred`` and ``score`` (its probability).

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    predict = by_block(lambda column: shared.value.predict(column),
                       "struct<lang_pred: string, score: double>")
    return docs.withColumn("language", predict("text"))


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of training."""
    docs = raw_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = rows.in_fold(F.col("doc_id"), 3, 1)
    model = fit_languages(docs.filter(~held_out))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "language.*")


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a letter, columns unchanged; none without any labels.

    A text in a language that no labelled row teaches counts as the most similar one taught.
    """
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))]).withColumn(
        "text", F.col(f"c{names.index('text')}"))
    judged = with_language(plain, fit_languages(docs))
    return (judged.filter(F.col("language.lang_pred") != UNDETERMINED)
            .select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)]))
