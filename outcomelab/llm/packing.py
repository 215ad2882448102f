"""Packing tokenized documents into fixed-length training sequences with few gaps.

A document longer than a sequence is cut, so every piece has one of ``capacity`` lengths.
Which lengths share a sequence is planned on the number of pieces of each length, a table
that does not grow with the corpus: the longest piece left is joined by one, two or three
others that fill its gap exactly, found through the sums that available lengths can make;
what cannot be filled exactly is packed best fit. Each pattern of lengths is used as often
as the counts allow. The pieces then take their places by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from outcomelab.llm.encoding import shared_encoder, tokenizer_file
from outcomelab.llm.text import texts_of
from outcomelab.llm.udfs import by_block
from outcomelab.session import cut_lineage
from outcomelab.sources.tables import raw_table

CAPACITY = 1024
END_OF_DOCUMENT = 2
#: Pieces ranked together: each length is ranked in groups of about this many pieces.
RANK_ROWS = 50_000

_PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"


def cut_pieces(n_tokens: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Start and length of each piece; only the first may be shorter than ``capacity``."""
    first = (n_tokens - 1) % capacity + 1
    return [(0, first), *((a, capacity) for a in range(first, n_tokens, capacity))]


def pieces_of(path: str, capacity: int):
    """Column function: a text's token pieces, the end-of-document id included."""
    def encode(column: pa.Array) -> pa.Array:
        ids, first = shared_encoder(path).encode(texts_of(column))
        rows, offsets = [], [0]
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            own = np.append(ids[a:b], END_OF_DOCUMENT).astype("<u4")
            rows += [(i, at, n, zlib.crc32(own[at:at + n]))
                     for i, (at, n) in enumerate(cut_pieces(len(own), capacity))]
            offsets.append(len(rows))
        columns = list(zip(*rows))
        kinds = (("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                 ("ids_crc32", pa.int64()))
        return pa.ListArray.from_arrays(
            pa.array(offsets, type=pa.int32()),
            pa.StructArray.from_arrays(
                [pa.array(values, type=kind) for values, (_, kind) in zip(columns, kinds)],
                names=[name for name, _ in kinds]))
    return by_block(encode, _PIECES, keeps=True)


class SumIndex:
    """Which sums one, two or three available lengths can make."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.refresh()

    def refresh(self) -> None:
        self.single = self.counts > 0
        have = self.single.astype(np.float32)
        size = len(have)
        self.pair = np.convolve(have, have)[:size] > 0.5
        self.triple = np.convolve(self.pair.astype(np.float32), have)[:size] > 0.5

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """One to three available lengths that sum to ``gap``, the longest possible first."""
        if self.single[gap]:
            return (gap,)
        for reachable, rest in ((self.pair, self._one), (self.triple, self._two)):
            if reachable[gap]:
                for longest in np.flatnonzero(self.single[:gap])[::-1]:
                    found = rest(gap - int(longest), int(longest))
                    if found:
                        return (int(longest), *found)
        return None

    def _one(self, gap: int, *taken: int) -> tuple[int, ...] | None:
        return (gap,) if self.counts[gap] > taken.count(gap) else None

    def _two(self, gap: int, *taken: int) -> tuple[int, ...] | None:
        if not self.pair[gap]:
            return None
        for longest in np.flatnonzero(self.single[:gap])[::-1]:
            if self.counts[longest] > taken.count(int(longest)):
                last = self._one(gap - int(longest), *taken, int(longest))
                if last:
                    return (int(longest), *last)
        return None


def plan_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences use each, for so many pieces per length."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    out = []

    def use(pattern: tuple[int, ...]) -> None:
        need = Counter(pattern)
        times = min(int(left[length]) // n for length, n in need.items())
        for length, n in need.items():
            left[length] -= n * times
        out.append((pattern, times))

    if left[capacity]:
        use((capacity,))
    unfilled = np.zeros(capacity + 1, dtype=np.int64)
    sums = SumIndex(left)
    for longest in range(capacity - 1, 0, -1):
        while left[longest]:
            left[longest] -= 1  # the piece whose gap is to be filled
            sums.refresh()
            others = sums.filling(capacity - longest)
            left[longest] += 1
            if others is None:
                unfilled[longest], left[longest] = left[longest], 0
            else:
                use((longest, *others))
    left[:] = unfilled
    while left.any():
        pattern, gap = [], capacity
        have = left.copy()
        while gap and have[:gap + 1].any():
            best = int(np.flatnonzero(have[:gap + 1])[-1])
            n = min(int(have[best]), gap // best)
            pattern += [best] * n
            have[best] -= n
            gap -= best * n
        use(tuple(pattern))
    return out


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For runs of ranks within a length: first sequence and offset, ordered by length and rank."""
    rank, sequence, rows = Counter(), 0, []
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, rank[length], sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    rows.sort()
    names = ("length", "rank", "sequence", "offset")
    return {n: np.array([r[i] for r in rows], dtype=np.int64) for i, n in enumerate(names)}


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. A null text counts as empty and gives one piece, the end-of-document id.
    Repeated rows are packed each for itself.
    """
    spark = docs.sparkSession
    order = ["doc_id", "piece", "ids_crc32"]
    pieces = cut_lineage(docs.select("doc_id", F.explode(pieces_of(tokenizer, capacity)("text")))
                         .select("doc_id", "col.*"))
    lengths = {r["length"]: r["n"]
               for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(plan_patterns(lengths, capacity)))

    groups = max(1, sum(lengths.values()) // RANK_ROWS)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = sizes.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    ranked = dealt.withColumn("own", F.row_number().over(
        Window.partitionBy("length", "part").orderBy(*order)) - 1).join(before, ["length", "part"])

    def place(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        table = places.value
        keys = table["length"] << 48 | table["rank"]
        for length, rank in columns:
            length, rank = length.to_numpy(), rank.to_numpy()
            at = np.searchsorted(keys, length << 48 | rank, side="right") - 1
            yield pa.StructArray.from_arrays(
                [pa.array(table["sequence"][at] + rank - table["rank"][at]),
                 pa.array(table["offset"][at])], names=["sequence_id", "offset"])

    place.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]],
                             "return": Iterator[pa.Array]}
    placed = arrow_udf(place, "struct<sequence_id: bigint, offset: bigint>").asNondeterministic()
    return (ranked.withColumn("at", placed("length", F.col("own") + F.col("before")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.*"))


def pack_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack(raw_table(spark, sf_dir, "documents"),
                tokenizer or tokenizer_file("byte_bpe_50k.json"))
