"""Small document tables for the operators' tests. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, c0 string"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text[, lang]), with extra columns whose names operators also use."""
    return spark.createDataFrame(
        [(r[0], r[1], r[2] if len(r) > 2 else None, "s", len(r[1] or ""), "x", "y") for r in rows],
        SCHEMA)


def words(seed: int, n: int) -> str:
    """Words of two or three syllables, drawn with a seed."""
    draw = random.Random(seed)
    parts = ["ta", "ri", "mo", "ne", "lu", "sha", "pe", "ko", "vi", "dra"]
    return " ".join("".join(draw.choices(parts, k=draw.choice((2, 3)))) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "one"), (None, None),
       (5, "Ünïcödé    text　here \U0001f600"), (6, words(6, 30_000)), (7, "a" * 5000),
       (8, "12345 !!! ???"), (9, words(9, 80)), (10, words(9, 80)), (10, "another text")]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: int | None, folds: int) -> int:
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % folds
