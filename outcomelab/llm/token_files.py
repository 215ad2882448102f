"""Token ids of documents in plain files, with constant-time access by document id.

``write_token_files`` sorts documents by id and writes one pair of files per partition:

* ``<shard>.ids``: the ids of its documents one after the other, as little-endian unsigned
  integers of 2 or 4 bytes, each document closed by the end-of-document id. Nothing else is in
  there, so the shards in order are one stream of training tokens.
* ``<shard>.index``: NumPy arrays that map a document id to its place in the payload. A minimal
  perfect hash function gives each id of the shard a slot of its own; the slot holds a
  fingerprint, by which absent ids are told, and the number of the document in the shard.

The table ``manifest`` lists the shards that count. A lost or repeated task leaves files that
are not listed there and never a half-written one that is.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from outcomelab.llm.encoding import shared_encoder, tokenizer_file
from outcomelab.llm.text import blocks, mix
from outcomelab.session import discard_at_end, local_table, scratch_path
from outcomelab.sources.tables import raw_table

END_OF_DOCUMENT = 2
#: Stands for a null document id in files; this id itself is reserved.
NO_ID = -(1 << 63)
#: Bytes of payload read, or of ids returned, at once (one document at least).
READ_BYTES = 8 << 20

MANIFEST = "shard string, first_id bigint, last_id bigint, documents bigint, ids bigint, id_bytes bigint"
_STEP = 0x9E3779B97F4A7C15


class SlotFunction:
    """A minimal perfect hash function: distinct 64-bit keys to 0 ... n - 1.

    Keys fall on a bit array twice as long as there are keys. A key alone on its bit sets it;
    the others go on to the next, shorter array. A key's slot is the number of bits set before
    its own.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> SlotFunction:
        sizes, arrays, left = [], [], np.asarray(keys).astype(np.uint64)
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = cls._bits(left, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            arrays.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[at]]
        return cls(np.array(sizes, dtype=np.int64), np.concatenate([np.zeros(0, "<u8"), *arrays]))

    @staticmethod
    def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * _STEP % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; for other keys any slot, or -1."""
        keys = np.asarray(keys).astype(np.uint64)
        out, left, begin = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = self._bits(keys[left], level, size) + begin
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            alone = (word >> bit & np.uint64(1)).astype(bool)
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[alone]] = (self.before[at >> 6] + np.bitwise_count(lower))[alone]
            left, begin = left[~alone], begin + size
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(np.asarray(keys).astype(np.uint64) ^ np.uint64(_STEP)) >> np.uint64(32)).astype("<u4")


@dataclass
class ShardIndex:
    """Where the documents of one shard lie in its payload.

    Document i has the ids ``bounds[i]`` to ``bounds[i + 1]``. A slot names the first document
    of its key and the one after the last, since an id may be repeated.
    """

    function: SlotFunction
    prints: np.ndarray
    documents: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(cls, doc_ids: np.ndarray, lengths: np.ndarray) -> ShardIndex:
        """For documents in ascending order of their ids."""
        keys, first = np.unique(doc_ids, return_index=True)
        function = SlotFunction.build(keys)
        slots = function.slots(keys)
        prints, documents = np.empty(len(keys), "<u4"), np.empty((len(keys), 2), "<i8")
        prints[slots] = fingerprints(keys)
        documents[slots] = np.stack([first, np.append(first, len(doc_ids))[1:]], axis=1)
        return cls(function, prints, documents, np.concatenate([[0], np.cumsum(lengths)]).astype("<i8"))

    def write(self, out) -> None:
        for array in (self.function.sizes, self.function.words, self.prints, self.documents, self.bounds):
            np.lib.format.write_array(out, array)

    @classmethod
    def read(cls, source) -> ShardIndex:
        sizes, words, *rest = (np.lib.format.read_array(source) for _ in range(5))
        return cls(SlotFunction(sizes, words), *rest)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the documents with these ids, and which key each belongs to."""
        slots = self.function.slots(keys)
        found = np.flatnonzero(slots >= 0)
        found = found[self.prints[slots[found]] == fingerprints(keys[found])]
        begin, end = self.documents[slots[found]].T
        n = end - begin
        each = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return each, np.repeat(found, n)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Write the ids of all ``docs`` to a new ``folder`` in ascending order of ``doc_id``.

    Returns the manifest. Null ids come first; a null text counts as empty and holds only the
    end-of-document id. Documents of a repeated id lie side by side, ordered by a hash of their
    text. Without documents there are no shards.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        encoder = shared_encoder(tokenizer)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        name, payload, doc_ids, lengths = f"shard-{uuid.uuid4().hex}", None, [], []
        for batch, texts in blocks(batches):
            payload = payload or system.open_output_stream(f"{root}/{name}.ids")
            ids, first = encoder.encode(texts)
            payload.write(np.insert(ids, first[1:], END_OF_DOCUMENT).astype(f"<u{width}").tobytes())
            doc_ids.append(batch.column("key").to_numpy())
            lengths.append(np.diff(first) + 1)
        if payload is not None:
            payload.close()
            doc_ids, lengths = np.concatenate(doc_ids), np.concatenate(lengths)
            with system.open_output_stream(f"{root}/{name}.index") as out:
                ShardIndex.build(doc_ids, lengths).write(out)
            yield pa.RecordBatch.from_pylist([{
                "shard": name, "first_id": int(doc_ids[0]), "last_id": int(doc_ids[-1]),
                "documents": len(doc_ids), "ids": int(lengths.sum()), "id_bytes": width}])

    make_folder(spark, folder)
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("key"), "text")
    order = ["key", F.xxhash64("text")]
    shards = (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(write, MANIFEST).collect())
    local_table(spark, [tuple(r) for r in sorted(shards, key=lambda r: (r["first_id"], r["last_id"]))],
                MANIFEST).coalesce(1).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Make a folder that must not exist yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.exists(path):
        raise FileExistsError(folder)
    system.mkdirs(path)


def read_token_files(keys: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of the stored documents whose ids are in ``keys``.

    ``start`` is the number of ids of all documents before, ``ids`` holds little-endian unsigned
    32-bit integers. Ids that are not stored give no row, but for one in four billion.
    """
    spark = keys.sparkSession
    shards = sorted(spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").collect(),
                    key=lambda r: (r["first_id"], r["last_id"]))
    first, last, n_ids = (np.array([r[name] for r in shards], dtype=np.int64)
                          for name in ("first_id", "last_id", "ids"))
    files = spark.sparkContext.broadcast(
        ([(r["shard"], r["id_bytes"]) for r in shards], first, last, np.cumsum(n_ids) - n_ids))

    def shards_of(column: pa.Array) -> pa.Array:
        _, first, last, _ = files.value
        key = column.to_numpy()
        begin, end = np.searchsorted(last, key), np.searchsorted(first, key, side="right")
        return pa.array([range(a, b) for a, b in zip(begin, end)], pa.list_(pa.int32()))

    shards_of.__annotations__ = {"column": pa.Array, "return": pa.Array}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        names, _, _, starts = files.value
        opened, index = None, None
        for batch in batches:
            shard, key = (batch.column(name).to_numpy() for name in ("shard", "key"))
            cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                name, width = names[shard[a]]
                if opened != name:
                    with system.open_input_file(f"{root}/{name}.index") as source:
                        opened, index = name, ShardIndex.read(source)
                documents, owner = index.find(key[a:b])
                with system.open_input_file(f"{root}/{name}.ids") as payload:
                    for own_keys, begin, data in _spans(payload, width, index.bounds, documents,
                                                        key[a:b][owner]):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(own_keys), pa.array(begin + starts[shard[a]]),
                             pa.array(data, pa.binary())], ["key", "start", "ids"])

    wanted = keys.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("key")).distinct()
    placed = wanted.withColumn("shard", F.explode(arrow_udf(shards_of, "array<int>")("key")))
    return (placed.repartition("shard").sortWithinPartitions("shard", "key")
            .mapInArrow(read, "key bigint, start bigint, ids binary")
            .select(F.nullif("key", F.lit(NO_ID)).alias("doc_id"), "start", "ids"))


def _spans(payload, width: int, bounds: np.ndarray, documents: np.ndarray, keys: np.ndarray
           ) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Documents' keys, starts and ids; neighbours in the payload are read together."""
    at = 0
    while at < len(documents):
        begin = bounds[documents[at]]
        ends = bounds[documents[at:] + 1]
        near = (np.diff(documents[at:], prepend=documents[at] - 1) == 1) & (
            (ends - begin) * 4 <= READ_BYTES)
        n = max(1, len(near) if near.all() else int(np.argmin(near)))
        own = documents[at:at + n]
        data = payload.read_at(int(bounds[own[-1] + 1] - begin) * width, int(begin) * width)
        ids = np.frombuffer(data, dtype=f"<u{width}").astype("<u4")
        yield (keys[at:at + n], bounds[own],
               [ids[a:b].tobytes() for a, b in zip(bounds[own] - begin, bounds[own + 1] - begin)])
        at += n


def store_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and read each back by its id.

    Gives its place in the stream of all ids, its length and the CRC-32 of its ids.
    """
    docs = raw_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "token-files")
    write_token_files(docs, tokenizer or tokenizer_file("word_bpe_49k.json"), folder)
    discard_at_end(spark, folder)
    return read_token_files(docs, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
