"""A hashed maximum-entropy language model of words, trained and applied on Spark.

A word belongs to one of ``CLASSES`` classes by its ending and to one of ``SLOTS`` slots
of its class by its beginning. The model factors a word's probability into class given
history, slot given class and history, and word within the slot. The first two are
softmax models over hashed features of the history: the word before (n-gram), the
endings of the two words before (n-gram) and the word before the last one (skip). The last
is the maximum-likelihood model over counts, with the share of words seen once set aside
for a word never seen.

The softmax models have a row of weights per bucket of hashed features. The number of buckets
grows with the square root of the number of different words, so a larger corpus teaches more
about single histories while the model still fits in a task.

Training runs in rounds. In each, every task takes gradient steps over its part of the
texts; the steps are then combined per feature by how often each task met it. Each
training text is used once. Counts cover every training text; those of rare words are
joined by a shuffle, and only those frequent enough to be few are sent to all executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.llm import rows
from outcomelab.llm.text import (HashIndex, Texts, blocks, find_words, mix, per_text_sums,
                                 span_hashes)
from outcomelab.session import cut_lineage
from outcomelab.sources.tables import raw_table

CLASSES = SLOTS = 32
#: Feature buckets of each softmax model per square root of the number of different words.
BUCKETS_PER_ROOT = 50
LEAST_BITS = 17
#: Tokens that a training task takes in for each row of weights.
TOKENS_PER_ROW = 100
#: Observations of a feature in a task that move it half of the way to where it would settle.
HALFWAY = 20.0
ROUNDS = 2
BATCH = 8192
RATE = 0.6
#: A word is frequent when it makes up at least one in so many training tokens, so there
#: are never more frequent words than this.
FREQUENT_WORDS = 1_000_000
#: Words counted together in a task before they are handed to the shuffle.
COUNTED_TOGETHER = 3_000_000

END = np.uint64(0x5851F42D4C957F2D)
_FEATURES = 4


@dataclass
class Tokens:
    """Tokens of some texts: hashes, leaf (class and slot), and history features."""

    hashes: np.ndarray
    leaf: np.ndarray
    first: np.ndarray
    features: np.ndarray | None = None


def tokenize(texts: Texts, with_features: bool = True) -> Tokens:
    """Words in lower case (A-Z) and one end token per text."""
    words = find_words(texts)
    counts = words.per_text
    n = int(counts.sum()) + len(texts)
    first = words.first + np.arange(len(texts) + 1)
    place = np.arange(n - len(texts)) + np.repeat(np.arange(len(texts)), counts)
    hashes = np.full(n, END, dtype=np.uint64)
    leaf = np.zeros(n, dtype=np.int64)
    sums = texts.prefix_sums()
    hashes[place] = span_hashes(sums, words.starts, words.ends)
    ending = span_hashes(sums, np.maximum(words.ends - 2, words.starts), words.ends)
    beginning = span_hashes(sums, words.starts, np.minimum(words.starts + 2, words.ends))
    leaf[place] = (ending % np.uint64(CLASSES)).astype(np.int64) * SLOTS + (
        beginning % np.uint64(SLOTS)).astype(np.int64)
    out = Tokens(hashes, leaf, first)
    if with_features:
        def back(values: np.ndarray, k: int) -> np.ndarray:
            """The value k tokens before, 1 to k where the text has none."""
            shifted = np.concatenate([np.zeros(min(k, n), np.uint64), values[:max(n - k, 0)]])
            for i in range(k):
                at = first[:-1] + i
                shifted[at[at < first[1:]]] = k - i
            return shifted
        ends = np.full(n, END, dtype=np.uint64)
        ends[place] = ending
        history = (back(hashes, 1), mix(back(ends, 1)) + back(ends, 2), back(hashes, 2))
        out.features = np.zeros((_FEATURES, n), dtype=np.uint64)
        for k, value in enumerate(history, 1):
            out.features[k] = mix(value + np.uint64(k << 40))
    return out


def bits_for(kinds: int) -> int:
    """Buckets of each softmax model, as a power of two, for so many different words."""
    return max(LEAST_BITS, math.ceil(math.log2(BUCKETS_PER_ROOT * math.sqrt(max(kinds, 1)))))


class SoftmaxLayers:
    """Weights of both softmax models, one row per feature bucket of each."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.bits = len(weights).bit_length() - 2

    @classmethod
    def blank(cls, bits: int) -> SoftmaxLayers:
        return cls(np.zeros((2 << bits, CLASSES), dtype=np.float32))

    def buckets(self, features: np.ndarray, classes: np.ndarray | None) -> np.ndarray:
        """Rows of the class model, or of the slot model where ``classes`` are given."""
        if classes is None:
            return (features >> np.uint64(64 - self.bits)).astype(np.int64)
        own = mix(features + classes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return (own >> np.uint64(64 - self.bits)).astype(np.int64) + (1 << self.bits)

    def probabilities(self, buckets: np.ndarray) -> np.ndarray:
        total = self.weights.take(buckets[0], axis=0)
        for row in buckets[1:]:
            total += self.weights.take(row, axis=0)
        np.exp(total - total.max(axis=1, keepdims=True), out=total)
        total /= total.sum(axis=1, keepdims=True)
        return total

    def chances(self, tokens: Tokens) -> np.ndarray:
        """Probabilities of each token's class, and of its slot in the class, given its history."""
        out = np.empty((2, len(tokens.leaf)))
        for at in range(0, len(tokens.leaf), BATCH):
            part = slice(at, at + BATCH)
            kind, slot = np.divmod(tokens.leaf[part], SLOTS)
            each = np.arange(len(kind))
            features = tokens.features[:, part]
            out[0, part] = self.probabilities(self.buckets(features, None))[each, kind]
            out[1, part] = self.probabilities(self.buckets(features, kind))[each, slot]
        return np.maximum(out, 1e-15)


def in_order(buckets: np.ndarray) -> np.ndarray:
    """Stable order of values below 2**32, by two sorts of 16 bits, which NumPy does fastest."""
    order = np.argsort(buckets.astype(np.uint16), kind="stable")
    return order[np.argsort((buckets[order] >> 16).astype(np.uint16), kind="stable")]


def _train(start: np.ndarray):
    """Gradient steps over one task's texts; gives each met feature's step and its weight."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SoftmaxLayers(start.copy())
        squares = np.full(len(start), 1.0, dtype=np.float32)
        met = np.zeros(len(start), dtype=np.int64)
        for _, texts in blocks(batches):
            tokens = tokenize(texts)
            for at in range(0, len(tokens.leaf), BATCH):
                part = slice(at, at + BATCH)
                kind, slot = np.divmod(tokens.leaf[part], SLOTS)
                for target, classes in ((kind, None), (slot, kind)):
                    buckets = model.buckets(tokens.features[:, part], classes)
                    error = model.probabilities(buckets)
                    error[np.arange(len(target)), target] -= 1
                    for row in buckets:
                        order = in_order(row)
                        own = row[order]
                        begin = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                        own = own[begin]
                        n = np.diff(np.append(begin, len(row)))
                        # Most features occur once in a batch; only the others are summed.
                        step, many = error.take(order[begin], axis=0), n > 1
                        if many.any():
                            step[many] = np.add.reduceat(error.take(order[np.repeat(many, n)], axis=0),
                                                         np.cumsum(n[many]) - n[many], axis=0)
                        squares[own] += np.einsum("ij,ij->i", step, step)
                        step *= (RATE / np.sqrt(squares[own]))[:, None]
                        model.weights[own] = model.weights.take(own, axis=0) - step
                        met[own] += n
        seen = np.flatnonzero(met)
        steps = model.weights[seen] - start[seen]
        # A step travels as whole 127ths of its largest part, which halves the shuffle.
        unit = np.maximum(np.abs(steps).max(axis=1, initial=0), 1e-9) / np.float32(127)
        whole = np.rint(steps / unit[:, None]).astype(np.int8)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(met[seen]), pa.array(unit),
             pa.array([s.tobytes() for s in whole], type=pa.binary())], ["bucket", "n", "unit", "step"])
    return run


def _add_up(size: int):
    """Combines the tasks' steps of each feature in a partition; all of them as one row.

    A task that met a feature ``n`` times has gone about n / (n + HALFWAY) of the way. So steps
    from few observations add up, and those from many are averaged.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, CLASSES), dtype=np.float32)
        met = np.zeros(size, dtype=np.float32)
        for batch in batches:
            if batch.num_rows:
                at, n, unit = (batch.column(name).to_numpy() for name in ("bucket", "n", "unit"))
                steps = np.frombuffer(b"".join(batch.column("step").to_pylist()), dtype=np.int8)
                weight = (unit * (n + HALFWAY)).astype(np.float32)
                np.add.at(total, at, steps.reshape(-1, CLASSES) * weight[:, None])
                np.add.at(met, at, n)
        seen = np.flatnonzero(met)
        mean = (total[seen] / (met[seen, None] + HALFWAY)).astype(np.float16)
        yield pa.RecordBatch.from_arrays(
            [pa.array([seen.astype(np.int32).tobytes()], pa.binary()), pa.array([mean.tobytes()], pa.binary())],
            ["buckets", "steps"])
    return run


def starting_layers(leaf_totals: np.ndarray, bits: int) -> SoftmaxLayers:
    """Models that know how frequent classes and slots are, but nothing of the history."""
    model = SoftmaxLayers.blank(bits)
    counts = leaf_totals.reshape(CLASSES, SLOTS)
    always = np.zeros(CLASSES, dtype=np.uint64)
    model.weights[model.buckets(always, np.arange(CLASSES))] = np.log(
        counts / counts.sum(axis=1, keepdims=True))
    model.weights[model.buckets(always[:1], None)] = np.log(counts.sum(axis=1) / counts.sum())
    return model


def fit_layers(docs: DataFrame, leaf_totals: np.ndarray, bits: int) -> SoftmaxLayers:
    """Fit both softmax models on all texts of ``docs``, each text in one round.

    A task hands over up to one step per row of the models, so it should take in several times
    as many tokens: there are no more tasks than that allows, but one for each core at least.
    """
    weights = starting_layers(leaf_totals, bits).weights
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism,
                int(leaf_totals.sum()) // (TOKENS_PER_ROW * len(weights)))
    for k in range(ROUNDS):
        part = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == k)
        steps = (part.select("text").coalesce(tasks)
                 .mapInArrow(_train(weights), "bucket bigint, n bigint, unit float, step binary")
                 .repartition("bucket").mapInArrow(_add_up(len(weights)), "buckets binary, steps binary"))
        for row in steps.toLocalIterator():
            weights[np.frombuffer(row["buckets"], dtype=np.int32)] += np.frombuffer(
                row["steps"], dtype=np.float16).reshape(-1, CLASSES)
    return SoftmaxLayers(weights)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``token`` (hash), ``leaf`` and count ``n`` of every token of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(parts: list[tuple]) -> pa.RecordBatch:
            hashes, leaf = (np.concatenate(p) for p in zip(*parts))
            keys, at, n = np.unique(hashes, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(leaf[at].astype(np.int32)), pa.array(n)],
                ["token", "leaf", "n"])
        held: list[tuple] = []
        for _, texts in blocks(batches):
            tokens = tokenize(texts, with_features=False)
            held.append((tokens.hashes, tokens.leaf))
            if sum(len(hashes) for hashes, _ in held) > COUNTED_TOGETHER:
                yield summed(held)
                held = []
        if held:
            yield summed(held)
    return (docs.select("text").mapInArrow(count, "token bigint, leaf int, n bigint")
            .groupBy("token").agg(F.max("leaf").alias("leaf"), F.sum("n").alias("n")))


@dataclass
class WordModel:
    """Everything that scoring a text needs, but for the counts of rare words."""

    layers: SoftmaxLayers
    total: int
    kinds: int
    unseen: float
    leaf_totals: np.ndarray
    index: HashIndex
    frequent: np.ndarray = field(repr=False)

    def log10_known(self, n: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        """Log10 probability of a known word within its slot."""
        return np.log10((1 - self.unseen) * n / self.leaf_totals[leaf])


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of a text under the model, ``base_score`` that of
    add-one smoothed word frequencies. A null text is empty: its only token is the end.
    Without training texts every token is unseen and has the base score 0.
    """
    counts = cut_lineage(count_tokens(training))
    per_leaf = counts.groupBy("leaf").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"),
                                          F.count_if(F.col("n") == 1).alias("once")).collect()
    total, kinds = sum(r["n"] for r in per_leaf), sum(r["kinds"] for r in per_leaf)
    leaf_totals = np.ones(CLASSES * SLOTS)
    for r in per_leaf:
        leaf_totals[r["leaf"]] = r["n"]
    unseen = (sum(r["once"] for r in per_leaf) + 1) / (total + 2) if total else 1.0
    frequent = counts.filter(F.col("n") * FREQUENT_WORDS >= total).toPandas()
    model = WordModel(fit_layers(training, leaf_totals, bits_for(kinds)), total, kinds, unseen, leaf_totals,
                      HashIndex(frequent["token"].to_numpy(np.int64).view(np.uint64)),
                      frequent["n"].to_numpy(np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["row", "doc_id", "token", "n_tokens", "n_known", "base", "score"]
    kinds_of = "row bigint, doc_id bigint, token bigint, n_tokens bigint, n_known bigint, base double, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text with what is known in the task, and one per rare word for the join.

        A text's row has a random token, so that these rows spread over the join's partitions.
        """
        own = shared.value
        for batch, texts in blocks(batches):
            tokens = tokenize(texts)
            at = own.index.find(tokens.hashes)
            known = at >= 0
            n = np.where(known, np.append(own.frequent, 1)[at], 1)
            within = np.where(known, own.log10_known(n, tokens.leaf), 0.0) if own.total else 0.0
            row = batch.column("row").to_numpy()
            chances = np.log10(own.layers.chances(tokens)).sum(axis=0)
            yield pa.RecordBatch.from_arrays([
                pa.array(row), batch.column("doc_id"), pa.array(mix(row.view(np.uint64)).view(np.int64)),
                pa.array(np.diff(tokens.first)), pa.array(per_text_sums(known, tokens.first)),
                pa.array(per_text_sums(np.where(known, np.log10(n + 1.0), 0.0), tokens.first)),
                pa.array(per_text_sums(chances + within, tokens.first))], names)
            rare = tokens.hashes[~known].view(np.int64)
            owner = np.repeat(row, np.diff(tokens.first))[~known]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner), pa.nulls(len(rare), pa.int64()), pa.array(rare),
                 *(pa.nulls(len(rare), kind) for kind in (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                names)

    totals = F.array(*[F.lit(float(t)) for t in leaf_totals])
    rare = counts.filter(F.col("n") * FREQUENT_WORDS < total).select(
        "token", F.col("n").alias("count"),
        F.log10(F.lit(1 - unseen) * F.col("n") / F.element_at(totals, F.col("leaf") + 1)).alias("known"))
    parts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
                        "text").mapInArrow(score, kinds_of)
    word, found = F.col("n_tokens").isNull(), F.coalesce("count", F.lit(0))
    summed = parts.join(rare, "token", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(word, F.signum(found)).otherwise(F.col("n_known"))).cast("bigint").alias("n_known"),
        F.sum(F.when(word, F.log10(found + 1)).otherwise(F.col("base"))).alias("base"),
        F.sum(F.when(word, F.coalesce("known", F.log10(F.lit(unseen)))).otherwise(F.col("score"))).alias("score"))
    return summed.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1)))).alias("base_score"),
        "score")


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model and base score of every document; a seventh is held out of training."""
    docs = raw_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = rows.in_fold(F.col("doc_id"), 7, 2)
    scored = score_texts(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
