"""Quality classifier: a linear support vector machine over naive Bayes features.

A text's features are the n-grams it has, however often, and how much of it repeats. Each
is scaled by the log ratio of its counts in good and in bad documents, and a linear model
with hinge loss is fitted to the scaled features by dual coordinate descent. Margins
become probabilities through a logistic curve fitted on documents left out of the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.llm import rows
from outcomelab.llm.quality_rules import rule_counts
from outcomelab.llm.text import Texts, blocks, gram_buckets, texts_of
from outcomelab.llm.udfs import by_block
from outcomelab.sources.tables import raw_table

GRAM, BITS = 3, 16
#: How much of a text repeats, in tenths, has features of its own.
FEATURES = (1 << BITS) + 11
#: The classifier is fitted on at most so many labelled documents, chosen by a hash of the id.
SAMPLE_DOCUMENTS = 4_000
COST, PASSES = 1.0, 12
GOOD_SCORE = 0.7


def indicators(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text in order, and where each text's begin."""
    buckets = gram_buckets(texts, GRAM, BITS).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    whole = buckets < 1 << BITS
    counts = rule_counts(texts)
    tenths = 10 * counts["n_repeat_words"] // np.maximum(counts["n_words"], 1)
    keys = np.unique(np.concatenate([owner[whole] * FEATURES + buckets[whole],
                                     np.arange(len(texts)) * FEATURES + (1 << BITS) + tenths]))
    return keys % FEATURES, np.searchsorted(keys, np.arange(len(texts) + 1) * FEATURES)


@dataclass
class QualityModel:
    """Weight per feature (ratio times coefficient), squared ratios, and the logistic curve."""

    weights: np.ndarray
    squares: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        total = np.add.reduceat(self.weights[features], first[:-1])
        return total / np.sqrt(np.maximum(np.add.reduceat(self.squares[features], first[:-1]), 1e-12))

    def scores(self, texts: Texts) -> np.ndarray:
        return self.curve(self.margins(*indicators(texts)))

    def curve(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def fit_hinge(documents: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Dual coordinate descent on unit-length ratio-scaled indicators."""
    counts = np.ones((2, FEATURES))
    for features, label in zip(documents, good.astype(int)):
        counts[label, features] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratios[f] / max(np.sqrt((ratios[f] ** 2).sum()), 1e-6) for f in documents]
    sign = np.where(good, 1.0, -1.0)
    weights, dual = np.zeros(FEATURES), np.zeros(len(documents))
    order = np.random.Generator(np.random.PCG64(5))
    for _ in range(PASSES):
        for i in order.permutation(len(documents)):
            slack = sign[i] * (values[i] @ weights[documents[i]]) - 1
            new = min(max(dual[i] - slack, 0.0), COST)
            if new != dual[i]:
                weights[documents[i]] += (new - dual[i]) * sign[i] * values[i]
                dual[i] = new
    return QualityModel(weights * ratios, ratios ** 2)


def fit_curve(model: QualityModel, margins: np.ndarray, good: np.ndarray) -> None:
    """Logistic curve through margins of known documents, by Newton steps with a weak prior."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    at = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (chance - good) + 0.01 * at
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 0.01 * np.eye(2)
        at = at - np.clip(np.linalg.solve(bend, slope), -5, 5)
    model.slope, model.shift = float(at[0]), float(at[1])


def fit_quality(docs: DataFrame, labels: DataFrame, at_most: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit on documents with a label (0 or 1); of several labels of one id the lowest counts.

    With labels of one kind only, every score is near that label; with none, it is 0.5.
    """
    chosen = (labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            features, first = indicators(texts)
            features = features.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"),
                 pa.array([features[a:b].tobytes() for a, b in zip(first[:-1], first[1:])],
                          type=pa.binary())], ["doc_id", "quality", "features"])

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int"), "text")
             .mapInArrow(describe, "doc_id bigint, quality int, features binary")
             .toPandas().sort_values(["doc_id", "features"]))
    documents = [np.frombuffer(f, dtype=np.int32) for f in found["features"]]
    good = found["quality"].to_numpy() == 1
    if not len(good) or good.all() or not good.any():
        shift = 0.0 if not len(good) else 5.0 if good.all() else -5.0
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), 1.0, shift)
    left_out = np.arange(len(good)) % 4 == 3
    model = fit_hinge([d for d, out in zip(documents, left_out) if not out], good[~left_out])
    first = np.concatenate([[0], np.cumsum([len(d) for d, out in zip(documents, left_out) if out])])
    if left_out.any():
        checked = np.concatenate([d for d, out in zip(documents, left_out) if out])
        fit_curve(model, model.margins(checked, first.astype(np.int64)), good[left_out])
    return model


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = by_block(lambda column: pa.array(shared.value.scores(texts_of(column))), "double")
    return docs.withColumn("quality_score", score("text"))


def classify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; labels of a quarter of the documents are held out."""
    docs = raw_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = rows.in_fold(F.col("doc_id"), 4, 2)
    model = fit_quality(docs, raw_table(spark, sf_dir, "labels").filter(~held_out))
    return with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"))
