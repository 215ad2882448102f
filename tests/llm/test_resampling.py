"""Importance resampling against a plain version of the same rules."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from outcomelab.llm import resampling
from tests.llm.support import ODD, documents, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[int, list[int]]:
    own = WORD.findall((text or "").encode().lower().decode())
    runs = own + [" ".join(pair) for pair in zip(own, own[1:])]
    return len(own), [zlib.crc32(r.encode()) for r in runs]


def plain(docs: list[tuple], target: list[str | None]) -> Counter:
    own = [(doc_id, *features(text)) for doc_id, text in docs]
    source = Counter(c % 10_000 for _, _, found in own for c in found)
    wanted = Counter(c % 10_000 for text in target for c in features(text)[1])
    all_source, all_wanted = source.total() + 10_000, wanted.total() + 10_000
    rows = []
    for doc_id, n_words, found in own:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted)))
                 for b in (c % 10_000 for c in found)]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8]
        noise = math.floor(-1000 * math.log(-math.log((int(drawn, 16) + 0.5) / 2**32)))
        rows.append([doc_id, len(found), weight, weight + noise, None, n_words])
    able = sorted((r for r in rows if r[5] >= 20),
                  key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[2], r[1]))
    for rank, row in enumerate(able[:len(able) * 25 // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


def test_draw_equals_plain_version(spark):
    docs = ODD + [(100 + i, words(i % 90, 10 + i)) for i in range(120)] + [
        (None, words(3, 40)), (500, words(3, 40)), (500, words(3, 40))]
    target = [None, "", words(5, 60), words(6, 300), "ta ta"]
    got = resampling.resample(documents(spark, docs), documents(spark, list(enumerate(target))))
    assert Counter(map(tuple, got.collect())) == plain(docs, target)


def test_draw_from_empty_tables(spark):
    nothing = documents(spark, [(1, "a")]).limit(0)
    assert resampling.resample(nothing, nothing).collect() == []
    alone = resampling.resample(documents(spark, [(1, words(1, 30))]), nothing).collect()
    assert [(r["n_features"], r["rank"]) for r in alone] == [(59, None)]


def test_run_hashes_over_long_and_odd_words():
    texts = ["Hello, World! it's 1 a", None, "", "x" * 70_000 + " yé " + "b" * 300, "--"]
    runs, exists, first = resampling.word_runs(pa.array(texts))
    for i, text in enumerate(texts):
        own = slice(first[i], first[i + 1])
        assert Counter(runs[:, own][exists[:, own]].tolist()) == Counter(features(text)[1])
    assert np.array_equal(first, [0, 6, 6, 6, 9, 9])
