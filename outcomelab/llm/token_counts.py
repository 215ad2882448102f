"""Token counts that follow edits without encoding a document anew.

A document's text is cut into leaves at places where a token always begins. A tree over
the leaves holds the characters and tokens below each node. An edit is found by
descending the character sums; only the leaves it touches are encoded again, with their
neighbours as long as the joint to them is not such a place, and the sums above them are
corrected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from outcomelab.llm.encoding import SegmentEncoder, safe_cuts, shared_encoder
from outcomelab.llm.text import per_text_sums, texts_of
from outcomelab.llm.udfs import slices

LEAF_SEGMENTS = 16

_COUNTS = "struct<n_tokens: bigint, n_tokens_edited: bigint, n_chars_edited: bigint, n_reencoded: bigint>"


class TokenTree:
    """Characters and tokens of consecutive stretches of a text, with sums over subtrees."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.leaves = 1 << max(len(chars) - 1, 0).bit_length()
        self.sums = np.zeros((2, 2 * self.leaves), dtype=np.int64)
        self.sums[0, self.leaves:self.leaves + len(chars)] = chars
        self.sums[1, self.leaves:self.leaves + len(tokens)] = tokens
        at = self.leaves
        while at > 1:
            level = self.sums[:, at:2 * at]
            at //= 2
            self.sums[:, at:2 * at] = level[:, 0::2] + level[:, 1::2]

    @property
    def total(self) -> int:
        return int(self.sums[1, 1])

    def find(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character position, and where that leaf begins."""
        node, begin = 1, 0
        while node < self.leaves:
            node *= 2
            if char - begin >= self.sums[0, node] and self.sums[0, node + 1]:
                begin += int(self.sums[0, node])
                node += 1
        return node - self.leaves, begin

    def set(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.leaves
        change = np.array([chars, tokens]) - self.sums[:, node]
        while node:
            self.sums[:, node] += change
            node //= 2


def _joint_is_cut(before: str, after: str) -> bool:
    """Whether a token always begins between two pieces of text."""
    if not before or not after:
        return True
    left = before[-1].encode()
    joined = texts_of(pa.array([before[-1] + after[0]]))
    return bool(safe_cuts(joined)[len(left)])


class EditedText:
    """A text whose token count stays right while it is edited."""

    def __init__(self, text: str, tree: TokenTree, encoder: SegmentEncoder):
        self.text, self.tree, self.encoder = text, tree, encoder
        self.reencoded = 0

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``stop``.

        Positions beyond the text count as its end, and ``stop`` before ``start`` as ``start``.
        """
        start = min(max(start, 0), len(self.text))
        stop = min(max(stop, start), len(self.text))
        first, begin = self.tree.find(start)
        last, end = self.tree.find(max(stop - 1, start))
        end += int(self.tree.sums[0, last + self.tree.leaves])
        text = self.text[:start] + new + self.text[stop:]
        grown = len(text) - len(self.text)
        while begin and not _joint_is_cut(text[:begin][-1:], text[begin:begin + 1]):
            first, begin = self.tree.find(begin - 1)
        while end < len(self.text) and not _joint_is_cut(
                text[:end + grown][-1:], text[end + grown:end + grown + 1]):
            last, end = self.tree.find(end)
            end += int(self.tree.sums[0, last + self.tree.leaves])
        touched = text[begin:end + grown]
        for leaf in range(first + 1, last + 1):
            self.tree.set(leaf, 0, 0)
        ids, _ = self.encoder.encode(texts_of(pa.array([touched])))
        self.tree.set(first, len(touched), len(ids))
        self.text = text
        self.reencoded += len(touched)


def token_trees(column: pa.Array, encoder: SegmentEncoder) -> list[TokenTree]:
    """The tree of each text, from one pass of the encoder over all of them."""
    texts = texts_of(column)
    if encoder.cache.full:
        encoder.cache.clear()
    cuts = np.flatnonzero(safe_cuts(texts))
    _, tokens = encoder.slices(texts, texts.prefix_sums(fold_case=False), cuts[:-1], cuts[1:])
    chars = per_text_sums(texts.data & 0xC0 != 0x80, cuts)
    first = np.searchsorted(cuts, texts.offsets)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        at = np.arange(0, b - a, LEAF_SEGMENTS)
        out.append(TokenTree(np.add.reduceat(chars[a:b], at), np.add.reduceat(tokens[a:b], at))
                   if b > a else TokenTree(np.zeros(1, int), np.zeros(1, int)))
    return out


def count_edited(docs: DataFrame, tokenizer: str, edits: str = "edits") -> DataFrame:
    """``doc_id`` and token counts of each text before and after its edits.

    ``edits`` is an array of structs (start, stop, text), applied in order, each to the text
    that the former left. Also returned: the characters of the edited text and those that
    were encoded again. A null text counts as empty, null edits as none.
    A null ``start`` is the text's beginning, a null ``stop`` removes nothing, and a null ``text``
    inserts nothing.
    """
    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = shared_encoder(tokenizer)
        for column, changes in columns:
            out, at = [], 0
            for part in slices(column):
                for text, tree, own in zip(part.to_pylist(), token_trees(part, encoder),
                                           changes.slice(at, len(part)).to_pylist()):
                    edited, before = EditedText(text or "", tree, encoder), tree.total
                    for edit in own or ():
                        if edit is not None:
                            start = edit["start"] or 0
                            stop = start if edit["stop"] is None else edit["stop"]
                            edited.replace(start, stop, edit["text"] or "")
                    out.append((before, edited.tree.total, len(edited.text), edited.reencoded))
                at += len(part)
            names = ("n_tokens", "n_tokens_edited", "n_chars_edited", "n_reencoded")
            values: Sequence = list(zip(*out)) or [()] * len(names)
            yield pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], names=names)

    run.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    counted = arrow_udf(run, _COUNTS).asNondeterministic()
    return docs.select("doc_id", counted("text", edits).alias("of")).select("doc_id", "of.*")
