"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

A document's set holds its distinct five-word shingles. Sets are linked from a given
similarity on. A signature has several coordinates, each made of ``ROWS`` minima, so that
two sets agree in a coordinate with the ``ROWS``-th power of their similarity. Documents are
posted under their coordinate-value pairs; since linked sets share at least ``MATCHES``
coordinates, the last ``MATCHES - 1`` need no posting, and values held by one document are
skipped. Within a posting list the shared coordinates of neighbours are counted, and pairs
that reach ``MATCHES`` are compared on their full sets. The lower the similarity, the more
coordinates a signature has, so that links are missed as rarely (``MISSED``).

A long posting list (copies of one text in many versions) is not compared all with all:
it is ordered by the following coordinates, so that the closest sets stand together, cut
into stretches, and each set proposes its closest partners there. This links most of a
group. A second pass then compares, over whole long lists, every two sets that are still
in different components, so no link is left to the order. Equal sets are joined into one
beforehand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.llm import rows
from outcomelab.llm.components import connected_components
from outcomelab.llm.members import possible_rows
from outcomelab.llm.text import (find_words, give_back, later_copies, mix, per_text_sums,
                                 sequence_hashes, span_hashes, texts_of)
from outcomelab.llm.udfs import by_block
from outcomelab.session import cut_lineage
from outcomelab.sources.tables import raw_table

SHINGLE_WORDS = 5
ROWS, MATCHES = 4, 3
#: Chance, at most, that a pair of just the wanted similarity shares too few coordinates, and
#: again that it shares too few minima.
MISSED = 1e-5
#: Percentage from which on the corpus keeps one document of a group only.
SAME_CONTENT = 80
#: Posting lists up to ``SHORT`` propose all their pairs; longer ones the ``PARTNERS``
#: closest of each set within stretches of ``STRETCH`` sets, which overlap by ``SHORT``.
SHORT, PARTNERS, STRETCH = 16, 8, 1024
#: In the second pass, sets outside a list's largest component with about so many shingles
#: meet others with about so many in one group.
ASKING, ASKED = 50_000, 400_000

_SIGNATURE = ("struct<n_shingles: bigint, set_sum: bigint, set_mix: bigint, signature: array<int>,"
              " minima: binary>")


def _chance_below(k: int, n: int, chance: float) -> float:
    """Chance of fewer than ``k`` hits in ``n`` draws."""
    return sum(math.comb(n, i) * chance**i * (1 - chance)**(n - i) for i in range(k))


@dataclass(frozen=True)
class Search:
    """Links sets that share at least ``percent`` of their shingles.

    Of the minima behind the ``coordinates``, one byte each is kept to estimate similarity;
    linked sets agree in at least ``least_minima``.
    """

    percent: int
    coordinates: int
    least_minima: int

    @classmethod
    def of(cls, percent: int) -> Search:
        alike = percent / 100
        coordinates = next(n for n in count(MATCHES)
                           if _chance_below(MATCHES, n, alike**ROWS) <= MISSED)
        minima = coordinates * ROWS
        return cls(percent, coordinates, next(
            k for k in range(minima, -1, -1) if _chance_below(k, minima, alike) <= MISSED))


#: Versions of one text.
CLOSE = Search.of(85)


def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and shifts; fewer are the first ones of more."""
    drawn = np.random.Generator(np.random.PCG64(20240612)).integers(0, 2**63, (n, 2), dtype=np.uint64)
    return drawn[:, 0] * np.uint64(2) + np.uint64(1), drawn[:, 1]


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and where each text's begin."""
    texts = texts_of(column)
    words = find_words(texts)
    hashes = span_hashes(texts.prefix_sums(), words.starts, words.ends)
    runs, first = sequence_hashes(words, hashes, SHINGLE_WORDS)
    own = ~later_copies(runs, np.repeat(np.arange(len(texts)), np.diff(first)))
    before = np.concatenate([[0], np.cumsum(own)])
    return runs[own], before[first]


def signatures(column: pa.Array, search: Search = CLOSE) -> pa.Array:
    """Set size, a 128-bit digest of the set and the signature of each text."""
    coordinates, n_minima = search.coordinates, search.coordinates * ROWS
    factors, shifts = _hash_functions(n_minima)
    hashes, first = shingles(column)
    sizes = np.diff(first)
    filled = np.flatnonzero(sizes)
    values = np.zeros((len(column), coordinates), dtype=np.uint64)
    minima = np.zeros((len(column), n_minima), dtype=np.uint8)
    for k in range(n_minima if len(filled) else 0):
        least = np.minimum.reduceat((hashes * factors[k] + shifts[k]) >> np.uint64(32), first[filled])
        values[filled, k // ROWS] = mix(values[filled, k // ROWS] + least)
        minima[filled, k] = mix(least) >> np.uint64(56)
    flat = (values >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel()
    return pa.StructArray.from_arrays(
        [pa.array(sizes), pa.array(per_text_sums(hashes.view(np.int64), first)),
         pa.array(per_text_sums(mix(hashes).view(np.int64), first)),
         pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * coordinates, flat),
         pa.array(map(bytes, minima), type=pa.binary())],
        names=["n_shingles", "set_sum", "set_mix", "signature", "minima"])


def likely_links(one: list[np.ndarray], two: list[np.ndarray],
                 search: Search) -> tuple[np.ndarray, np.ndarray]:
    """For each two sets of both sides, how many minima they share, 0 where they can't be
    linked, and the first coordinate that they share. A side has sizes, signatures, minima."""
    (sizes, signature, minima), (other_sizes, other_signature, other_minima) = one, two
    shape = len(sizes), len(other_sizes)
    shared, first = np.zeros(shape, dtype=np.int8), np.full(shape, search.coordinates, dtype=np.int8)
    for k in reversed(range(search.coordinates)):
        same = signature[:, k, None] == other_signature[:, k]
        shared += same
        first[same] = k
    close = np.zeros(shape, dtype=np.int16)
    for k in range(search.coordinates * ROWS):
        close += minima[:, k, None] == other_minima[:, k]
    small, large = np.minimum(sizes[:, None], other_sizes), np.maximum(sizes[:, None], other_sizes)
    close[(100 * small < search.percent * large) | (shared < MATCHES)
          | (close < search.least_minima)] = 0
    return close, first


def propose_pairs(search: Search, sets: np.ndarray,
                  *described: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one stretch that share ``MATCHES`` coordinates and whose sizes allow a link."""
    close, _ = likely_links(described, described, search)
    np.fill_diagonal(close, 0)
    if len(sets) > SHORT:
        closest = np.argpartition(-close, PARTNERS, axis=1)[:, :PARTNERS]
        one = np.repeat(np.arange(len(sets)), PARTNERS)
        two = closest.ravel()
        taken = close[one, two] > 0
        one, two = one[taken], two[taken]
    else:
        one, two = np.nonzero(np.triu(close))
    return np.minimum(sets[one], sets[two]), np.maximum(sets[one], sets[two])


def _described(batch: pa.RecordBatch | pa.Table, search: Search) -> list[np.ndarray]:
    """Sizes, signatures and minima of the sets of a batch."""
    flat = np.frombuffer(b"".join(batch.column("minima").to_pylist()), dtype=np.uint8)
    signature = batch.column("signature")
    if isinstance(signature, pa.ChunkedArray):
        signature = signature.combine_chunks()
    return [batch.column("n_shingles").to_numpy(),
            signature.flatten().to_numpy().reshape(-1, search.coordinates),
            flat.reshape(-1, search.coordinates * ROWS)]


def _candidates(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[pa.RecordBatch]:
    """Goes through posting lists in order; a list may continue in the next batch."""
    def pairs(part: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        posting = part[0]
        cuts = np.flatnonzero(posting[1:] != posting[:-1]) + 1
        for begin, end in zip(np.append(0, cuts), np.append(cuts, len(posting))):
            for at in range(begin, max(end - SHORT, begin + 1), STRETCH - SHORT):
                stop = min(at + STRETCH, end)
                if stop - at > 1:
                    a, b = propose_pairs(search, *(c[at:stop] for c in part[1:]))
                    if len(a):
                        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part = [batch.column("posting").to_numpy(), batch.column("set").to_numpy(),
                *_described(batch, search)]
        if held is not None:
            part = [np.concatenate(x) for x in zip(held, part)]
        begin = int(np.searchsorted(part[0], part[0][-1]))
        begin = max(begin, len(part[0]) - STRETCH)
        yield from pairs([c[:begin + SHORT] if begin else c[:0] for c in part])
        held = [c[begin:] for c in part]
    if held is not None:
        yield from pairs(held)
    give_back()


def posting_lists(sets: DataFrame, search: Search = CLOSE) -> DataFrame:
    """Every set under its coordinate-value pairs that ``n`` > 1 sets hold; one row per set
    in ``sets``."""
    posted = search.coordinates - MATCHES + 1
    postings = sets.select("set", F.posexplode(F.slice("signature", 1, posted)).alias("k", "value"))
    postings = postings.select("set", "k", (F.col("k").cast("bigint") * (1 << 32)
                                            + F.col("value")).alias("posting"))
    shared = postings.groupBy("posting").agg(F.count("*").alias("n")).filter("n > 1")
    return postings.join(shared, "posting")


def candidate_pairs(lists: DataFrame, sets: DataFrame, search: Search = CLOSE) -> DataFrame:
    """Distinct pairs (a, b) of ``set`` ids worth comparing: all of short posting lists, the
    closest of long ones. Only long lists may be cut between partitions."""
    following = [F.element_at("signature", (F.col("k") + i) % search.coordinates + 1)
                 for i in (1, 2, 3)]
    order = ["posting", *(F.when(F.col("n") > SHORT, c) for c in (*following, F.col("set")))]
    listed = cut_lineage(lists.join(sets.select("set", "n_shingles", "signature", "minima"), "set"))
    width = int(listed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (listed.repartitionByRange(width, *order).sortWithinPartitions(*order)
            .select("posting", "set", "n_shingles", "signature", "minima")
            .mapInArrow(lambda batches: _candidates(batches, search), "a bigint, b bigint").distinct())


def _links_between(group: pa.Table, search: Search) -> pa.Table:
    """Links of asking sets with others of a different component, one for each two
    components, and each only in the list of the first coordinate that the sets share."""
    asks = group.column("asks").to_numpy()
    one, two = group.filter(pa.array(asks)), group.filter(pa.array(~asks))
    close, first = likely_links(_described(one, search), _described(two, search), search)
    component, other = one.column("component").to_numpy(), two.column("component").to_numpy()
    likely = (close > 0) & (first == group.column("k")[0].as_py()) & (component[:, None] != other)
    full = two.column("shingles").combine_chunks()
    begin, sizes, flat = full.offsets.to_numpy(), full.value_lengths().to_numpy(), full.values.to_numpy()
    links = []
    for i in np.flatnonzero(likely.any(axis=1)):
        own = np.sort(one.column("shingles")[i].values.to_numpy())
        at = np.flatnonzero(likely[i])
        parts = np.concatenate([flat[begin[j]:begin[j] + sizes[j]] for j in at])
        found = own[np.minimum(np.searchsorted(own, parts), len(own) - 1)] == parts
        common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes[at]) - sizes[at])
        at = at[100 * common >= search.percent * (len(own) + sizes[at] - common)]
        at = at[np.unique(other[at], return_index=True)[1]]
        links += [(i, j) for j in at]
    a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
    a, b = one.column("set").to_numpy()[a], two.column("set").to_numpy()[b]
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def full_sets(docs: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set`` and all ``shingles`` of the ``wanted`` sets, read from one text of each.

    Texts that aren't wanted are left out before the join, so they don't move.
    """
    wanted = cut_lineage(wanted.select("set").distinct().join(sets.select("set", "text_sha256"), "set"))
    whole = by_block(lambda column: pa.ListArray.from_arrays(
        pa.array((found := shingles(column))[1], pa.int32()), pa.array(found[0].view(np.int64))),
        "array<bigint>")
    digested = docs.select("text", rows.text_digest(F.col("text")).alias("text_sha256"))
    return cut_lineage(
        possible_rows(digested, F.col("text_sha256"), wanted.select(F.col("text_sha256").alias("key")))
        .join(wanted, "text_sha256").dropDuplicates(["text_sha256"])
        .select("set", whole("text").alias("shingles")))


def links_between_components(docs: DataFrame, lists: DataFrame, sets: DataFrame,
                             components: DataFrame, search: Search = CLOSE) -> DataFrame:
    """Links (a, b) of long posting lists between sets of different components.

    In each list, the sets outside its largest component meet all others, in groups of
    bounded size, and are compared there on their full sets, so that only links leave the
    group. A list within one component is left out.
    """
    placed = cut_lineage(
        lists.filter(F.col("n") > SHORT).select("posting", "k", "set")
        .join(components.withColumnRenamed("node", "set"), "set", "left")
        .join(sets.select("set", "n_shingles"), "set")
        .withColumn("component", F.coalesce("component", "set")))
    size = F.col("size")
    mixed = (placed.groupBy("posting", "component").agg(F.sum("n_shingles").alias("size"))
             .groupBy("posting").agg(
                 F.max_by("component", F.struct("size", "component")).alias("largest"),
                 F.ceil(F.sum(size) / ASKED).alias("asked"),
                 F.ceil((F.sum(size) - F.max(size)) / ASKING).alias("asking"))
             .filter("asking > 0"))
    members = cut_lineage(placed.drop("n_shingles").join(mixed, "posting"))
    described = sets.select("set", "n_shingles", "signature", "minima").join(
        full_sets(docs, sets, members), "set")
    members = members.join(described, "set")
    kept = ["posting", "k", "set", "component", *described.columns[1:]]

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each set in one block of its own side, repeated for every block of the other."""
        return side.select(*kept, F.lit(own == "asking").alias("asks"),
                           F.pmod(F.xxhash64("set"), own).alias(f"{own}_block"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1))
                           .alias(f"{other}_block"))
    both = dealt(members.filter("component <> largest"), "asking", "asked").unionByName(
        dealt(members, "asked", "asking"))
    return (both.groupBy("posting", "asking_block", "asked_block")
            .applyInArrow(lambda group: _links_between(group, search), "a bigint, b bigint").distinct())


def confirmed_links(docs: DataFrame, sets: DataFrame, pairs: DataFrame,
                    search: Search = CLOSE) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    full = full_sets(docs, sets, pairs.select(F.explode(F.array("a", "b")).alias("set")))
    one, two = (full.select(F.col("set").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    both = pairs.join(one, "a").join(two, "b").select(
        "a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("common"),
        (F.size("of_a") + F.size("of_b")).alias("total"))
    return both.filter(100 * F.col("common") >= search.percent * (F.col("total") - F.col("common"))
                       ).select("a", "b")


def near_duplicates(docs: DataFrame, search: Search = CLOSE) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``text_sha256`` and ``first`` of
    every row.

    ``component_id`` is the smallest ``doc_id`` among all documents reachable over links.
    A null text or one without words has an empty set and is linked with nothing. A null
    ``doc_id`` never names a component that has another one. ``kept`` marks the rows with
    that id, ``first`` exactly one of them in each component.
    """
    described = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        rows.text_digest(F.col("text")).alias("text_sha256"),
        by_block(lambda column: signatures(column, search), _SIGNATURE)("text").alias("of"),
    ).select("row", "doc_id", "text_sha256", "of.*"))
    digest = ["n_shingles", "set_sum", "set_mix"]
    sets = cut_lineage(described.filter("n_shingles > 0").groupBy(*digest).agg(
        F.min("row").alias("set"),
        F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")).alias("least"),
        F.min("text_sha256").alias("text_sha256"), F.min("signature").alias("signature"),
        F.min("minima").alias("minima")))
    lists = cut_lineage(posting_lists(sets, search))
    pairs = cut_lineage(candidate_pairs(lists, sets, search))
    links = cut_lineage(confirmed_links(docs, sets, pairs, search))
    components = cut_lineage(connected_components(links))
    links = links.unionByName(links_between_components(docs, lists, sets, components, search))
    components = cut_lineage(connected_components(links))
    placed = sets.join(components, sets["set"] == components["node"], "left").select(
        *digest, "least", F.coalesce("component", "set").alias("component"))
    least = placed.groupBy("component").agg(F.min("least").alias("of_all"))
    named = cut_lineage(placed.join(least, "component").select(
        *digest, F.col("of_all.doc_id").alias("component_id"), F.col("of_all.row").alias("first_row")))
    joined = described.join(named, digest, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"), "text_sha256",
                         (F.col("row") == F.coalesce("first_row", "row")).alias("first"))


def find_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(raw_table(spark, sf_dir, "documents")).drop("first")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates."""
    found = near_duplicates(docs, Search.of(SAME_CONTENT))
    return rows.keep_decided(docs, found.select("doc_id", "text_sha256", F.col("first").alias("kept")))
