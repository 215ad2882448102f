"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from outcomelab.llm import spelling
from tests.llm.support import ODD, documents


def apart(a: str, b: str) -> int:
    """Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain(docs: list[tuple], noise: int) -> set[tuple]:
    counts: Counter = Counter()
    for doc_id, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.encode().lower().decode()
            drawn = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if drawn % noise == 0:
                at = drawn % len(word)
                word = word[:at] + word[at + 1:]
            counts[word] += 1
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if abs(len(v) - len(w)) < 2 and apart(v, w) == 1] for w in known}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        form[word] = best if best and known[best] >= 5 * known[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}


def misspelled(seed: int, n: int) -> list[str]:
    """Common words with made-up typing errors, also of errors."""
    draw = random.Random(seed)
    base = ["station", "stations", "garden", "élégant", "abcabcabc", "bbbbbbb", "neighbours", "Straße"]
    out = []
    for _ in range(n):
        word = draw.choice(base)
        for _ in range(draw.choice((0, 0, 0, 0, 1, 1, 2, 3))):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(("", "a", "é", word[at] * 2)) + word[at + 1:]
        out.append(word)
    return out


@pytest.mark.parametrize("tile", [spelling.TILE, 3])
def test_variants_equal_plain_version(spark, tile):
    """With the smaller tile, nearly every block is split and its tiles meet in pairs."""
    docs = [d for d in ODD if len(d[1] or "") < 10_000] + [(100 + i, " ".join(misspelled(i, 200))) for i in range(60)] + [
        (None, "station " * 40), (7, "wholesome " * 625 + "wholesom " * 125 + "holesom " * 25 + "holesm " * 5)]
    got = spelling.group_variants(documents(spark, docs), noise=11, tile=tile)
    assert {tuple(r) for r in got.collect()} == plain(docs, 11)


def test_no_words(spark):
    assert spelling.group_variants(documents(spark, [(1, None), (2, "one two")])).collect() == []
    assert spelling.group_variants(documents(spark, [(1, "a")]).limit(0)).collect() == []
