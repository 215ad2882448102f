"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that the stage before kept and returns those that it keeps,
with their columns unchanged; the last one returns the packed token pieces. ``run`` writes
every stage's rows to the shared checkpoint folder, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outcomelab.llm.encoding import tokenizer_file
from outcomelab.llm.exact_dedup import without_exact_duplicates
from outcomelab.llm.language_id import with_known_language
from outcomelab.llm.near_dedup import without_near_duplicates
from outcomelab.llm.packing import pack
from outcomelab.llm.quality_rules import passing
from outcomelab.session import cut_lineage
from outcomelab.sources.tables import raw_table


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose language can be told."""
    return with_known_language(docs)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that pass the quality rules; trusted are those labelled good."""
    return passing(docs, raw_table(spark, sf_dir, "labels"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of several equal texts."""
    return without_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("language", language), ("quality", quality), ("exact duplicates", exact_duplicates),
          ("near duplicates", near_duplicates), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = raw_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
