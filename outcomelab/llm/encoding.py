"""Byte-pair encoding of whole texts with every repeated stretch encoded once.

Both supported tokenizers always start a new token where white space follows other text.
A text is therefore cut there into segments (white space, then a word with what clings
to it), and a segment has the same ids wherever it stands. ``SegmentEncoder`` keeps the
ids of recent segments and encodes only those not met before. Its results equal those of
the ``tokenizers`` library for the same file.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from outcomelab.llm.text import WHITE, SpanSums, Texts, span_hashes
from outcomelab.llm.udfs import kept_between_tasks

# Split patterns of the two published tokenizer families.
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class IdCache:
    """Ids by 64-bit key, for recently used keys; lookups and stores take arrays.

    A key has one place in each of two tables. A new key takes the first place and moves
    the one that was there to its second. When the ids fill up, everything is forgotten.
    """

    def __init__(self, bits: int = 20, most_ids: int = 12_000_000):
        self.bits, self.most_ids = bits, most_ids
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros((2, 1 << self.bits), dtype=np.uint64)
        self.begin = np.zeros((2, 1 << self.bits), dtype=np.int32)
        self.length = np.zeros((2, 1 << self.bits), dtype=np.int32)
        self.ids = np.zeros(1 << 20, dtype=np.int32)
        self.used = 0

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ((keys >> np.uint64(64 - self.bits)).astype(np.int64),
                (keys & np.uint64((1 << self.bits) - 1)).astype(np.int64))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin and length in ``ids`` of each key's ids, and which keys are unknown."""
        one, two = self._places(keys)
        begin, length = self.begin[0][one], self.length[0][one]
        unknown = np.flatnonzero(self.keys[0][one] != keys)
        other = two[unknown]
        begin[unknown], length[unknown] = self.begin[1][other], self.length[1][other]
        return begin, length, unknown[self.keys[1][other] != keys[unknown]]

    def add(self, ids: np.ndarray) -> int:
        """Append ids and return where they begin."""
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.int32)])
        begin = self.used
        self.ids[begin:begin + len(ids)] = ids
        self.used += len(ids)
        return begin

    def store(self, keys: np.ndarray, begin: np.ndarray, length: np.ndarray) -> None:
        one, _ = self._places(keys)
        old = self.keys[0][one]
        _, two = self._places(old)
        for table in (self.keys, self.begin, self.length):
            table[1][two] = table[0][one]
        self.keys[0][one], self.begin[0][one], self.length[0][one] = keys, begin, length

    @property
    def full(self) -> bool:
        return self.used > self.most_ids


def gather(ids: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenation of ``ids[begin[i]:begin[i] + length[i]]`` over i."""
    ends = np.cumsum(length, dtype=np.int64)
    if not len(ends):
        return ids[:0]
    return ids[np.repeat(begin - (ends - length), length) + np.arange(ends[-1])]


def safe_cuts(texts: Texts) -> np.ndarray:
    """Marks positions where a token always begins: text starts, and white space after text.

    No cut is made after a character that may itself be white space beyond ASCII.
    """
    data = texts.data
    cut = np.zeros(len(data) + 1, dtype=bool)
    white = WHITE[data]
    cut[1:-1] = white[1:] & ~white[:-1]
    wide = np.flatnonzero(data >= 0xC2)
    two = wide[(data[wide] == 0xC2)] + 2
    three = wide[(data[wide] >= 0xE1) & (data[wide] <= 0xE3)] + 3
    for after in (two, three):
        cut[after[after <= len(data)]] = False
    cut[texts.offsets] = True
    return cut


class SegmentEncoder:
    """Encodes texts as ``Tokenizer.from_file(path)`` does without adding special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        description = json.loads(self.tokenizer.to_str())
        vocabulary = description["model"]["vocab"]
        self.by_word = description["model"]["end_of_word_suffix"] == WORD_END
        self.special = [t["content"] for t in description["added_tokens"]]
        to_byte = byte_characters()
        # 0xFF occurs in no text, so it can stand for the end of a word.
        ranks = {}
        for token, number in vocabulary.items():
            if token not in self.special:
                ended = self.by_word and token.endswith(WORD_END) and token != WORD_END
                body = token.removesuffix(WORD_END) if ended else token
                ranks[bytes(map(to_byte.__getitem__, body)) + b"\xff" * ended] = number
        self.pieces = regex.compile(WORD_PATTERN if self.by_word else BYTE_PATTERN)
        self.merge = tiktoken.Encoding(
            "segments", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )._core_bpe.encode_single_piece
        self.cache = IdCache()

    def _encode_new(self, segments: list[bytes]) -> list[list[int]]:
        out, hard = [], []
        end = b"\xff" if self.by_word else b""
        for i, segment in enumerate(segments):
            text = segment.decode()
            # Other characters may be composed or lower-cased in ways left to the library.
            if "<|" in text or self.by_word and not text.isascii() and (
                    max(text) > "į" or not unicodedata.is_normalized("NFC", text)):
                hard.append(i)
                out.append([])
                continue
            ids: list[int] = []
            for piece in self.pieces.findall(text.lower() if self.by_word else text):
                ids += self.merge(piece.encode() + end)
            out.append(ids)
        if hard:
            texts = [segments[i].decode() for i in hard]
            for i, found in zip(hard, self.tokenizer.encode_batch(texts, add_special_tokens=False)):
                out[i] = found.ids
        return out

    def slices(self, texts: Texts, sums: SpanSums, starts: np.ndarray, ends: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """Begin and length in ``cache.ids`` of the ids of each segment."""
        keys = span_hashes(sums, starts, ends)
        begin, length, unknown = self.cache.find(keys)
        if len(unknown):
            new, first, place = np.unique(keys[unknown], return_index=True, return_inverse=True)
            at = unknown[first]
            data = texts.data.tobytes()
            found = self._encode_new([data[a:b] for a, b in zip(starts[at], ends[at])])
            lengths = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum()))
            begins = self.cache.add(flat) + np.cumsum(lengths) - lengths
            self.cache.store(new, begins, lengths)
            begin[unknown], length[unknown] = begins[place], lengths[place]
        return begin, length

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin (and the last ends)."""
        if self.cache.full:
            self.cache.clear()
        at = np.flatnonzero(safe_cuts(texts))
        begin, length = self.slices(texts, texts.prefix_sums(fold_case=False), at[:-1], at[1:])
        first = np.searchsorted(at[:-1], texts.offsets)
        before = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
        return gather(self.cache.ids, begin, length), before[first]


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@kept_between_tasks
def shared_encoder(path: str) -> SegmentEncoder:
    """One encoder per Python worker and file, so that its memory serves later tasks too."""
    return SegmentEncoder(path)
