"""Whole texts as byte arrays: words, their hashes and word sequences, by NumPy.

The operators of this package read texts through ``DataFrame.mapInArrow``. A batch of
texts arrives as one byte buffer with offsets, so words are found and hashed for
thousands of documents at once without making a Python string per word. A word is a
maximal run of bytes other than ASCII white space (0x20 and 0x09 to 0x0D); white space
never occurs inside a UTF-8 character, so this equals splitting the text itself.

Hashes are 64 bits wide: a random value per byte, weighted by powers of an odd number,
then mixed. Some long byte patterns cancel out under any such sum, so spans of ``LONG_SPAN``
bytes or more are hashed by BLAKE2 instead. Hashes do not depend on the process, the
platform or the batch.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
LONG_SPAN = 256

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240611)).integers(
    1, 2**63, size=256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]

_STEP_BITS = 12
_STEP = 1 << _STEP_BITS
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back() -> None:
    """Return freed memory to the system, for a Python worker that waits after its task."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


def powers_at(base: int, at: np.ndarray, n: int) -> np.ndarray:
    """``base ** at`` modulo 2**64 for exponents below n, from two short tables."""
    out = powers(base, _STEP)[at & (_STEP - 1)]
    out *= powers(pow(base, _STEP, 1 << 64), n // _STEP + 1)[at >> _STEP_BITS]
    return out


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@dataclass
class SpanSums:
    """Running sums from which the hash of any span follows, with the bytes themselves."""

    values: np.ndarray
    data: np.ndarray
    fold_case: bool


@dataclass
class Texts:
    """Some documents' texts: bytes ``data[offsets[i]:offsets[i + 1]]`` are text i."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_sums(self, fold_case: bool = True) -> SpanSums:
        """What ``span_hashes`` needs; ``fold_case`` lets A-Z count as a-z."""
        table = _FOLDED_VALUES if fold_case else _BYTE_VALUES
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        weighted = table[self.data]
        weighted *= powers(_ODD, len(self.data))
        np.cumsum(weighted, out=out[1:])
        return SpanSums(out, self.data, fold_case)


def span_hashes(sums: SpanSums, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; equal bytes give equal hashes wherever they stand."""
    values = sums.values
    lengths = ends - starts
    # In place: there may be a span for every byte.
    out = values[ends]
    out -= values[starts]
    out *= powers_at(_INVERSE, starts, len(values))
    out += lengths.astype(np.uint64)
    out = mix(out)
    for i in np.flatnonzero(lengths >= LONG_SPAN):
        span = sums.data[starts[i]:ends[i]].tobytes()
        digest = hashlib.blake2b(span.lower() if sums.fold_case else span, digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


@dataclass
class Words:
    """Words of some texts in order; text i has words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)


def find_runs(texts: Texts, inside: np.ndarray) -> Words:
    """Maximal runs of the marked bytes within each text."""
    edge = np.ones(len(inside) + 1, dtype=bool)
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[texts.offsets] = True
    at = np.flatnonzero(edge)
    marked = inside[at[:-1]]
    starts, ends = at[:-1][marked], at[1:][marked]
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def find_words(texts: Texts) -> Words:
    return find_runs(texts, ~WHITE[texts.data])


def sequence_hashes(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words inside a text, and where each text's begin.

    A text with fewer words (but at least one) has its whole word sequence as its only
    run, so every text with a word has at least one.
    """
    counts = words.per_text
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    first = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(runs, out=first[1:])
    weights = powers(_ODD, length + 1)
    n = len(hashes)
    padded = np.concatenate([hashes, np.zeros(length, dtype=np.uint64)])
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total += padded[k:k + n] * weights[k]
    begin = np.repeat(words.first[:-1] - first[:-1], runs) + np.arange(first[-1])
    out = total[begin]
    for i in np.flatnonzero((counts > 0) & (counts < length)):
        own = hashes[words.first[i]:words.first[i + 1]]
        out[first[i]] = (own * weights[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), first


def texts_of(column: pa.Array) -> Texts:
    """The bytes of an Arrow string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches into row slices of about ``block_bytes`` of text each.

    A slice has at least one row, so memory is bounded by the longest single text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = texts_of(batch.column(column)).offsets
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + block_bytes, side="right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            part = batch.slice(begin, end - begin)
            yield part, texts_of(part.column(column))
            begin = end
    give_back()


class HashIndex:
    """Position of 64-bit keys in a fixed key list, looked up for many keys at once.

    Keys sit in a table addressed by their top bits; the few that share a slot with an
    earlier key are kept in a sorted list beside it.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, dtype=np.uint64)
        bits = max(4, int(len(keys)).bit_length() + 3)
        self.shift = np.uint64(64 - bits)
        self.slots = np.full(1 << bits, -1, dtype=np.int32)
        at = (keys >> self.shift).astype(np.int64)
        self.slots[at[::-1]] = np.arange(len(keys), dtype=np.int32)[::-1]
        self.keys = np.append(keys, np.uint64(0))
        rest = np.flatnonzero(self.slots[at] != np.arange(len(keys)))
        rest = rest[np.argsort(keys[rest])]
        self.rest, self.rest_keys = rest.astype(np.int32), keys[rest]

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Position of each wanted key in the key list, or -1."""
        found = self.slots[(wanted >> self.shift).astype(np.int64)]
        differs = (self.keys[found] != wanted) & (found >= 0)
        found[differs] = -1
        if len(self.rest) and differs.any():
            again = np.flatnonzero(differs)
            at = np.minimum(np.searchsorted(self.rest_keys, wanted[again]), len(self.rest) - 1)
            hit = self.rest_keys[at] == wanted[again]
            found[again[hit]] = self.rest[at[hit]]
        return found


def per_text_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each text i (0 for none)."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]),
                    dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def gram_buckets(texts: Texts, length: int, bits: int) -> np.ndarray:
    """Bucket (below ``2 ** bits``) of the byte n-gram that begins at each byte.

    Where fewer than ``length`` bytes of the text are left, the bucket is ``2 ** bits``.
    """
    n = len(texts.data)
    value = np.zeros(n, dtype=np.uint64)
    for k in range(min(length, n)):
        value[:n - k] += texts.data[k:].astype(np.uint64) << np.uint64(8 * k)
    out = ((value * np.uint64(_ODD)) >> np.uint64(64 - bits)).astype(np.int32)
    ends = texts.offsets[1:, None] - np.arange(1, length)
    out[ends[ends >= texts.offsets[:-1, None]]] = 1 << bits
    return out


def repeated(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Marks values that occur again in the same text; the first occurrence included."""
    own = mix(hashes + owner.astype(np.uint64) * np.uint64(_ODD))
    bits = max(8, int(len(own)).bit_length() + 2)
    slot = (own >> np.uint64(64 - bits)).astype(np.int64)
    again = np.flatnonzero(np.bincount(slot, minlength=1 << bits)[slot] > 1)
    _, place, count = np.unique(own[again], return_inverse=True, return_counts=True)
    out = np.zeros(len(own), dtype=bool)
    out[again] = count[place] > 1
    return out


def later_copies(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Marks values that an earlier one of the same text equals."""
    again = np.flatnonzero(repeated(hashes, owner))
    own = mix(hashes[again] + owner[again].astype(np.uint64) * np.uint64(_ODD))
    _, earliest = np.unique(own, return_index=True)
    out = np.zeros(len(hashes), dtype=bool)
    out[again] = True
    out[again[earliest]] = False
    return out
