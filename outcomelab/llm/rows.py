"""Which rows of a table a decision keeps, without losing or repeating any."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outcomelab.llm.members import split_rows
from outcomelab.session import cut_lineage


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents of one fold: CRC-32 of the id as text, modulo ``folds``.

    A null id counts as the empty text.
    """
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds == fold


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8 as lower-case hex; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def keep_decided(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows of ``docs`` that ``decisions`` (doc_id, text_sha256, kept; one per row) keep.

    Rows are matched on id and text, so a repeated id with different texts is decided
    text by text. Of rows equal in both one stays, the first by its other columns as JSON.
    All columns are returned as they came, whatever their names and types. Texts stay where
    they are, but for those of such repeated rows.
    """
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    doc_id, text = (f"c{names.index(c)}" for c in ("doc_id", "text"))
    own = F.concat_ws(":", F.col(doc_id).cast("string"), text_digest(F.col(text)))
    keys = cut_lineage(
        decisions.groupBy(F.concat_ws(":", F.col("doc_id").cast("string"), "text_sha256").alias("key"))
        .agg(F.max("kept").alias("kept"), F.count("*").alias("n")))
    staying = keys.filter("kept")
    left, _ = split_rows(plain, own, staying.select("key"), keys.filter("NOT kept").select("key"))
    if not (repeated := staying.filter("n > 1").select("key")).isEmpty():
        left, again = split_rows(left, own, staying.filter("n = 1").select("key"), repeated)
        others = [c for c in plain.columns if c not in (doc_id, text)]
        order = F.to_json(F.struct(*others)) if others else F.lit("")
        one = again.groupBy(own.alias("key")).agg(F.min_by(F.struct(*plain.columns), order).alias("one"))
        left = left.unionByName(one.select("one.*"))
    return left.toDF(*names)
