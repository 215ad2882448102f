"""Byte-pair encoding and decoding that reuses chunks shared between documents.

A rolling hash cuts texts into chunks, so a passage that several documents share is cut
into the same chunks in each. A chunk's inner part, between its first and last place
where a token surely begins, is encoded once and its ids are reused. Around each joint of
two chunks the text from the last such place before to the first one after is encoded
again; from there on both sides agree exactly with an encoding of the whole text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from outcomelab.llm.encoding import IdCache, SegmentEncoder, gather, safe_cuts, tokenizer_file
from outcomelab.llm.exact_dedup import chunk_spans
from outcomelab.llm.text import SpanSums, Texts, span_hashes, texts_of
from outcomelab.llm.udfs import by_block, kept_between_tasks
from outcomelab.sources.tables import raw_table

CHUNK_BYTES = 512


class ChunkCodec:
    """Encodes and decodes texts, with the ids of recent chunks kept by chunk hash."""

    def __init__(self, path: str, average: int = CHUNK_BYTES):
        self.segments = SegmentEncoder(path)
        self.average = average
        self.chunks = IdCache(bits=17)
        tokenizer = self.segments.tokenizer
        self.tokens = [(tokenizer.id_to_token(i) or "").encode()
                       for i in range(tokenizer.get_vocab_size())]

    def _encode_spans(self, texts: Texts, sums: SpanSums, cuts: np.ndarray,
                      begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of spans that begin and end at cuts, concatenated, and their number per span."""
        first, last = np.searchsorted(cuts, begins), np.searchsorted(cuts, ends)
        n = last - first
        at = gather(np.arange(len(cuts)), first, n)
        begin, length = self.segments.slices(texts, sums, cuts[at], cuts[at + 1])
        before = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
        edge = np.concatenate([[0], np.cumsum(n)])
        return gather(self.segments.cache.ids, begin, length), np.diff(before[edge])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin (and the last ends)."""
        for cache in (self.chunks, self.segments.cache):
            if cache.full:
                cache.clear()
        sums = texts.prefix_sums(fold_case=False)
        cuts = np.flatnonzero(safe_cuts(texts))
        begins, ends = chunk_spans(texts, sums, self.average)
        if not len(begins):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
        # Inner parts: first cut at or after the begin, last cut at or before the end.
        inner_begin = cuts[np.searchsorted(cuts, begins)]
        inner_end = cuts[np.searchsorted(cuts, ends, side="right") - 1]
        inner = inner_begin < inner_end
        inner_begin, inner_end = inner_begin[inner], inner_end[inner]

        keys = span_hashes(sums, inner_begin, inner_end)
        begin, length, unknown = self.chunks.find(keys)
        if len(unknown):
            new, one, place = np.unique(keys[unknown], return_index=True, return_inverse=True)
            at = unknown[one]
            ids, lengths = self._encode_spans(texts, sums, cuts, inner_begin[at], inner_end[at])
            starts = self.chunks.add(ids) + np.cumsum(lengths) - lengths
            self.chunks.store(new, starts, lengths)
            begin[unknown], length[unknown] = starts[place], lengths[place]

        # Joints: what lies between the inner parts.
        joint_begin = np.append(0, inner_end)
        joint_end = np.append(inner_begin, len(texts.data))
        repaired, repaired_length = self._encode_spans(texts, sums, cuts, joint_begin, joint_end)
        pool = np.concatenate([self.chunks.ids[:self.chunks.used], repaired])
        order_begin = np.empty(2 * len(keys) + 1, dtype=np.int64)
        order_length = np.empty_like(order_begin)
        order_begin[0::2] = self.chunks.used + np.cumsum(repaired_length) - repaired_length
        order_length[0::2] = repaired_length
        order_begin[1::2], order_length[1::2] = begin, length
        return gather(pool, order_begin, order_length), self._text_bounds(
            texts, sums, cuts, inner_begin, joint_begin, joint_end, order_length)

    def _text_bounds(self, texts, sums, cuts, inner_begin, joint_begin, joint_end, lengths):
        """Position of each text's first id: texts begin at an inner part or within a joint."""
        before = np.concatenate([[0], np.cumsum(lengths)])
        joint = np.searchsorted(joint_end, texts.offsets)
        joint = np.minimum(joint, len(joint_end) - 1)
        _, part = self._encode_spans(texts, sums, cuts, joint_begin[joint],
                                     np.maximum(texts.offsets, joint_begin[joint]))
        return before[2 * joint] + part

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that the library decodes the ids to, special tokens included."""
        return b" ".join(map(self.tokens.__getitem__, ids.tolist()))


@kept_between_tasks
def shared_codec(path: str) -> ChunkCodec:
    """One codec per Python worker and file, so that later tasks reuse its chunks."""
    return ChunkCodec(path)


def with_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with a column ``tokens``: the ``ids`` of each text and their ``decoded`` text."""
    def run(column: pa.Array) -> pa.Array:
        codec = shared_codec(tokenizer)
        ids, first = codec.encode(texts_of(column))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(first, type=pa.int32()), pa.array(ids)),
             pa.array([codec.decode(ids[a:b]) for a, b in zip(first[:-1], first[1:])],
                      type=pa.binary()).cast(pa.string())], names=["ids", "decoded"])
    return docs.withColumn("tokens", by_block(run, "struct<ids: array<int>, decoded: string>",
                                           keeps=True)("text"))


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of the ids and of the decoded text.

    Ids are digested as little-endian unsigned 32-bit integers. A null text counts as empty.
    """
    def run(column: pa.Array) -> pa.Array:
        codec = shared_codec(tokenizer)
        ids, first = codec.encode(texts_of(column))
        own = [ids[a:b] for a, b in zip(first[:-1], first[1:])]
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(first)),
             pa.array([hashlib.sha256(x.astype("<u4")).hexdigest() for x in own], pa.string()),
             pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in own], pa.string())],
            names=["n_tokens", "ids_sha256", "decoded_sha256"])
    digest = by_block(run, "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>",
                      keeps=True)
    return docs.select("doc_id", digest("text").alias("of")).select("doc_id", "of.*")


def encode_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token digests of every document."""
    return token_digests(raw_table(spark, sf_dir, "documents"),
                         tokenizer or tokenizer_file("word_bpe_49k.json"))
