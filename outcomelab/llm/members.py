"""Picks rows by their keys where they lie, so that long texts need not move for a join.

Two tables of keys are told apart by a cascade of bit arrays. The first has a bit set for each
wanted key; the second for each other key that hits the first by chance; the third for each
wanted key that hits the second, and so on. Each has far fewer keys than the one before the
last, so soon none is left, and every known key is decided exactly by the first array that it
misses. Only keys take part in building the arrays. An array never has more than ``MOST_BITS``
bits, so it can be sent to every executor whatever the number of keys; with so many keys that
some stay undecided, just the rows of those are joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from outcomelab.session import cut_lineage

LEVELS = 6
BITS_PER_KEY = 32
LEAST_BITS, MOST_BITS = 1 << 18, 1 << 30
#: Bits in each row of Spark's bitmap aggregates.
_ROW_BITS = 1 << 15


def bits_for(keys: int, most: int = MOST_BITS) -> int:
    """Length of the arrays, a power of two."""
    return min(max(LEAST_BITS, 1 << (max(keys, 1) * BITS_PER_KEY - 1).bit_length()), most)


def _place(key: Column, level: int, size: int) -> Column:
    """The key's bit at a level, counted from 1."""
    return F.pmod(F.xxhash64(key, F.lit(level)), F.lit(size)) + 1


def _bits(keys: DataFrame, level: int, size: int) -> np.ndarray:
    at = _place(F.col("key"), level, size)
    parts = keys.groupBy(F.bitmap_bucket_number(at).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    out = np.zeros(max(size, _ROW_BITS) // 8, dtype=np.uint8)
    for part in parts.toLocalIterator():
        begin = (part["row"] - 1) * _ROW_BITS // 8
        out[begin:begin + _ROW_BITS // 8] = np.frombuffer(part["bits"], dtype=np.uint8)
    return out


def _first_missed(df: DataFrame, key: Column, arrays: dict[int, np.ndarray], size: int) -> Column:
    """The first of the arrays (by level) whose bit for the key is not set; null for none."""
    shared = df.sparkSession.sparkContext.broadcast(arrays)

    def first_missed(*places: pa.Array) -> pa.Array:
        missed = np.full(len(places[0]), -1, dtype=np.int32)
        for (level, bits), place in zip(shared.value.items(), places):
            at = place.to_numpy() - 1
            unset = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 0
            missed[(missed < 0) & unset] = level
        return pa.array(missed, mask=missed < 0)

    first_missed.__annotations__ = {"places": pa.Array, "return": pa.Array}
    return arrow_udf(first_missed, "int").asNondeterministic()(
        *[_place(key, level, size) for level in arrays])


def possible_rows(df: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key is in ``wanted`` (``key``), and few others, for a join to follow."""
    size = bits_for(wanted.count())
    return df.filter(_first_missed(df, key, {0: _bits(wanted, 0, size)}, size).isNull())


def split_rows(df: DataFrame, key: Column, wanted: DataFrame, others: DataFrame,
               most_bits: int = MOST_BITS) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose key is in ``wanted``, and those whose key is in ``others``.

    Both tables have one column ``key`` without nulls; together they hold every key of ``df``,
    and no key is in both. ``df`` has no column ``missed`` or ``key``.
    """
    size = bits_for(wanted.count(), most_bits)
    sides, arrays = [wanted, others], {}
    for level in range(LEVELS):
        own, other = level % 2, 1 - level % 2
        arrays[level] = _bits(sides[own], level, size)
        missed = _first_missed(df, F.col("key"), {level: arrays[level]}, size)
        sides[other] = cut_lineage(sides[other].filter(missed.isNull()))
        if decided := sides[other].isEmpty():
            break
    marked = df.withColumn("missed", _first_missed(df, key, arrays, size))
    if decided:
        marked = marked.withColumn("missed", F.coalesce("missed", F.lit(level + 1)))
    # A key that misses the array of one side belongs to the other.
    parts = [marked.filter(F.col("missed") % 2 == odd).drop("missed") for odd in (1, 0)]
    if not decided:
        unsure = marked.filter("missed IS NULL").drop("missed").withColumn("key", key)
        parts = [part.unionByName(unsure.join(sides[0], "key", how).drop("key"))
                 for part, how in zip(parts, ("left_semi", "left_anti"))]
    return parts[0], parts[1]
