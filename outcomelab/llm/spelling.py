"""Grouping of spelling variants: words one edit apart, traced to their most common form.

Two words are near when one inserted, deleted or replaced character turns one into the
other. Their letter counts then differ by a squared distance of one or two. Words are
compared in blocks of two adjacent lengths: a product of letter-count matrices gives all
squared distances of a block at once, and pairs at most two apart are verified.

A block need not hold all words of its lengths. One edit leaves either the first half of a
word or the rest unchanged, so a word is posted once under each, and only words with a
common half meet. Halves shared by very many words are split into tiles that meet in pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.session import cut_lineage
from outcomelab.sources.tables import raw_table

LEAST_LENGTH = 6
LEAST_COUNT = 5
#: A form occurs at least so many times as often as its variant.
RATIO = 5
#: One in so many (document, word) pairs loses a character, which gives known variants.
NOISE = 199
#: Words counted in a task before their counts are handed to the shuffle.
COUNTED_TOGETHER = 400_000
#: Words of one half in a tile, and words compared by one matrix product at least.
TILE, BLOCK = 2048, 512

_RUN = re.compile(r"[a-zÀ-ÿ]{%d,}" % LEAST_LENGTH)


def document_words(doc_id: int | None, text: str | None, noise: int = NOISE) -> Counter:
    """Words of a text with their occurrences, A-Z in lower case, noise applied."""
    found = Counter(_RUN.findall((text or "").encode().lower().decode()))
    start = crc32(b"%s:" % (b"" if doc_id is None else str(doc_id).encode()))
    shortened: Counter = Counter()
    for word in list(found):
        drawn = crc32(word.encode(), start)
        if drawn % noise == 0:
            at, n = drawn % len(word), found.pop(word)
            if len(word) > LEAST_LENGTH:
                shortened[word[:at] + word[at + 1:]] += n
    return found + shortened


def count_words(docs: DataFrame, noise: int = NOISE) -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts, for words found often enough."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())],
                ["word", "n"])
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                total.update(document_words(doc_id.as_py(), text.as_py(), noise))
                if len(total) > COUNTED_TOGETHER:
                    yield counted()
                    total.clear()
        yield counted()
    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT))


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word and one column per letter; any other character is an error."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    codes = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).astype(np.int64)
    column = np.where(codes >= 0xC0, codes - 0xC0 + 26, codes - ord("a"))
    out = np.bincount(np.repeat(np.arange(len(words)), lengths) * 90 + column,
                      minlength=90 * len(words))
    return out.reshape(-1, 90).astype(np.float32)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] if len(a) == len(b) else a[same:]) == b[same + 1:]


def _halves(shorter: Column) -> tuple[Column, Column]:
    """A word's first half and what an edit there leaves unchanged, for a shorter length."""
    half = F.floor(shorter / 2).cast("int")
    return F.substring("word", F.lit(1), half), F.right("word", shorter - half)


def post(words: DataFrame, tile: int = TILE) -> DataFrame:
    """Every word under each of its blocks: ``block``, its two ``tiles``, ``own_tile``.

    A word of length m is posted in the block of lengths m and m + 1 and in that of m - 1
    and m, in each under its first and under its last half.
    """
    length = F.length("word")
    keys = []
    for shorter in (length, length - 1):
        first, last = _halves(shorter)
        for side, part in (("<", first), (">", last)):
            keys.append(F.when(shorter >= LEAST_LENGTH, F.concat(shorter.cast("string"), F.lit(side), part)))
    posted = words.select("word", "n", F.explode(F.array_compact(F.array(*keys))).alias("block"))
    full = (posted.groupBy("block").agg(F.count("*").alias("size")).filter(F.col("size") > tile)
            .select("block", F.ceil(F.col("size") / tile).cast("int").alias("n_tiles")))
    own = F.pmod(F.xxhash64("word"), F.col("n_tiles")).cast("int")
    return (posted.join(full, "block", "left").fillna(1, ["n_tiles"]).withColumn("own_tile", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
            .select("word", "n", "block", "own_tile", F.least("own_tile", "other").alias("tile_a"),
                    F.greatest("own_tile", "other").alias("tile_b")))


def compare(words: list[str], blocks: np.ndarray, tiles: np.ndarray, across: np.ndarray
            ) -> list[tuple[int, int]]:
    """Positions of all pairs of near words that share a block.

    Where ``across`` is set, only words of different tiles are compared. A pair that shares
    both halves is found under the first one only.
    """
    counts = letter_counts(words)
    squares = np.einsum("ij,ij->i", counts, counts)
    out = []
    for at in range(0, len(words), BLOCK):
        part = slice(at, at + BLOCK)
        last = int(np.searchsorted(blocks, blocks[part][-1], side="right"))
        distance = (squares[part, None] + squares[None, at:last]
                    - 2 * (counts[part] @ counts[at:last].T))
        for i, j in np.argwhere((distance > 0.5) & (distance < 2.5)):
            i, j = int(i) + at, int(j) + at
            if i < j and blocks[i] == blocks[j] and not (across[i] and tiles[i] == tiles[j]):
                out.append((i, j))
    return out


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs among rows that are sorted by block and tiles, some whole blocks at a time."""
    def found(rows: pa.Table) -> pa.RecordBatch:
        words, n = rows["word"].to_pylist(), rows["n"].to_pylist()
        names = rows["block"].to_pylist()
        a, b = rows["tile_a"].to_numpy(), rows["tile_b"].to_numpy()
        pairs = []
        for i, j in compare(words, _runs(rows), rows["own_tile"].to_numpy(), a != b):
            one, two = words[i], words[j]
            shorter, side = re.match(r"(\d+)([<>])", names[i]).groups()
            shorter = int(shorter)
            if min(len(one), len(two)) != shorter or (
                    side == ">" and one[:shorter // 2] == two[:shorter // 2]):
                continue
            if one_edit_apart(one, two):
                pairs += [(one, two, n[j]), (two, one, n[i])]
        word, near, near_n = zip(*pairs) if pairs else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(word, pa.string()), pa.array(near, pa.string()), pa.array(near_n, pa.int64())],
            ["word", "near", "near_n"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        runs = _runs(held)
        if len(runs) and (whole := int(np.searchsorted(runs, runs[-1]))) >= BLOCK:
            yield found(held.slice(0, whole))
            held = held.slice(whole)
    if held is not None and len(held):
        yield found(held)


def _runs(rows: pa.Table) -> np.ndarray:
    """Numbers consecutive rows by their block and tiles."""
    if not len(rows):
        return np.zeros(0, dtype=np.int64)
    block = rows["block"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    new = np.zeros(len(rows), dtype=bool)
    for values in (block, rows["tile_a"].to_numpy(), rows["tile_b"].to_numpy()):
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def near_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """``word``, ``near`` and ``near_n`` (its count) for every ordered pair of near words."""
    order = ["block", "tile_a", "tile_b"]
    return (post(words, tile).repartition(*order).sortWithinPartitions(*order)
            .mapInArrow(_near, "word string, near string, near_n bigint"))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of the chain of forms from each word that has one.

    Every turn doubles the steps taken. A form is ``RATIO`` times as common as its variant,
    so chains are short.
    """
    ends = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        step = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = cut_lineage(ends.join(step, "root", "left"))
        if longer.filter("further IS NOT NULL").isEmpty():
            return ends
        ends = longer.select("word", F.coalesce("further", "root").alias("root"))


def group_variants(docs: DataFrame, noise: int = NOISE, tile: int = TILE) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word.

    Words have at least ``LEAST_LENGTH`` letters and ``LEAST_COUNT`` occurrences. A word's
    form is its most common near word, the first in code-point order among equals, if that is
    ``RATIO`` times as common. Null and empty texts have no words; a null id counts as empty
    in the noise; repeated rows count each for itself.
    """
    words = cut_lineage(count_words(docs, noise))
    best = near_words(words, tile).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    with_form = -F.col("best.less") >= RATIO * F.col("n")
    formed = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(with_form, F.col("best.near")).alias("form"),
        F.when(with_form, -F.col("best.less")).alias("form_n")))
    roots = follow(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(raw_table(spark, sf_dir, "documents"))
