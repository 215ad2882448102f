"""Each operator against a brute-force version, an exact round trip or held-out accuracy."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from outcomelab.llm import (chunk_codec, encoding, exact_dedup, language_id, language_model,
                            near_dedup, packing, quality_classifier, quality_rules, rows,
                            token_counts, url_filter)
from outcomelab.llm.text import texts_of
from outcomelab.llm.udfs import by_block
from outcomelab.session import cut_lineage
from tests.llm.support import ODD, documents, fold, tokenizer, words

BYTE, WORD = "byte_bpe_50k.json", "word_bpe_49k.json"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def test_exact_duplicates_on_odd_rows(spark):
    got = exact_dedup.exact_duplicates(documents(spark, ODD)).collect()
    groups = defaultdict(list)
    for doc_id, text in ODD:
        groups[text or ""].append(doc_id)
    assert len(got) == len(ODD)
    by_text = defaultdict(list)
    for r in got:
        by_text[r["text_sha256"]].append(r)
    for text, ids in groups.items():
        own = by_text[hashlib.sha256(text.encode()).hexdigest()]
        best = max((i for i in ids if i is not None), default=None)
        assert {(r["keep_id"], r["group_size"]) for r in own} == {(best, len(ids))}
        assert [r["doc_id"] for r in own if r["kept"]] == [best]


def test_chunks_follow_content_not_position():
    text = words(1, 4000).encode()
    def digests(data: bytes) -> set[bytes]:
        return {c["digest"] for c in exact_dedup.recipes_of(pa.array([data.decode()]), 256)[0]
                .as_py()["chunks"]}
    shared = digests(text) & digests(b"a new beginning " + text)
    assert len(shared) >= len(digests(text)) - 2


def test_dropping_duplicates_keeps_columns_and_one_row_each(spark):
    docs = documents(spark, ODD)
    kept = exact_dedup.without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["text"] or "" for r in kept.collect()) == dict.fromkeys(
        {t or "" for _, t in ODD}, 1)


def brute_components(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        own = SPACE.findall((text or "").lower())
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(len(own) - 4, 1))} if own else set()
    component = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    return component


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(4), {}
    for group in range(12):
        base = words(100 + group, 120).split()
        for _ in range(12):
            own = list(base)
            for _ in range(draw.choice((0, 1, 2, 3, 4, 6))):
                own[draw.randrange(len(own))] = "changed"
            texts[len(texts)] = " ".join(own)
    texts |= {500: None, 501: "", 502: "few words", 503: "Few words", 504: "few words more"}
    got = near_dedup.near_duplicates(documents(spark, list(texts.items()))).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == brute_components(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_one_document_stays_of_copies_that_share_four_fifths(spark):
    texts = {}
    for pair in range(40):
        base = words(700 + pair, 104).split()
        texts[2 * pair] = " ".join(base)
        base[20] = base[60] = "changed"
        texts[2 * pair + 1] = " ".join(base)  # 90 of 110 shingles in common
    kept = near_dedup.without_near_duplicates(documents(spark, list(texts.items())))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 80, 2))


def test_one_document_stays_whatever_the_ids(spark):
    base = words(800, 200)
    other = words(801, 200)
    docs = [(None, base + " one"), (None, base + " two"), (7, other + " one"), (7, other + " two"),
            (8, other + " three"), (None, other), (9, None), (9, None), (None, "")]
    kept = near_dedup.without_near_duplicates(documents(spark, docs)).collect()
    assert sorted((r["doc_id"] or 0, (r["text"] or "")[:20]) for r in kept) == sorted(
        [(0, base[:20]), (7, other[:20]), (9, ""), (0, "")])


def test_search_misses_few_links_at_its_similarity():
    assert near_dedup.Search.of(85) == near_dedup.Search(85, 24, 65)
    for percent in (80, 85, 95):
        search = near_dedup.Search.of(percent)
        assert near_dedup._chance_below(near_dedup.MATCHES, search.coordinates,
                                        (percent / 100)**near_dedup.ROWS) <= 1e-5
        assert near_dedup._chance_below(search.least_minima, search.coordinates * near_dedup.ROWS,
                                        percent / 100) <= 1e-5


def test_second_pass_finds_links_that_the_closest_partners_leave_out(spark):
    draw, base = random.Random(5), words(300, 300).split()
    texts = {}
    for i in range(400):
        own = list(base)
        for _ in range(draw.randrange(5)):
            own[draw.randrange(len(own))] = "changed"
        texts[i] = " ".join([*own, f"end{i}"])
    of = near_dedup.by_block(near_dedup.signatures, near_dedup._SIGNATURE)("text")
    docs = documents(spark, list(texts.items()))
    sets = cut_lineage(docs.select(F.col("doc_id").alias("set"), of.alias("of"),
                                   rows.text_digest(F.col("text")).alias("text_sha256"))
                       .select("set", "text_sha256", "of.*"))
    lists = near_dedup.posting_lists(sets)
    alone = spark.createDataFrame([], "node long, component long")
    first = {(r["a"], r["b"]) for r in near_dedup.candidate_pairs(lists, sets).collect()}
    second = {(r["a"], r["b"]) for r in
              near_dedup.links_between_components(docs, lists, sets, alone).collect()}
    shingles = {i: {" ".join(w[k:k + 5]) for k in range(len(w) - 4)}
                for i, w in ((i, t.split()) for i, t in texts.items())}
    links = {(a, b) for a in texts for b in range(a + 1, len(texts))
             if 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])}
    assert links - first
    assert second <= links <= first | second
    together = spark.createDataFrame([(i, 0) for i in texts], "node long, component long")
    assert near_dedup.links_between_components(docs, lists, sets, together).count() == 0


def test_near_duplicates_on_odd_rows(spark):
    docs = documents(spark, ODD)
    assert near_dedup.near_duplicates(docs).count() == len(ODD)
    assert near_dedup.without_near_duplicates(docs).columns == docs.columns


LETTERS = ["a", "b", " ", "  ", "\n", " ", " ", "é", "É", "ing the", "'s", "3", "…",
           "<|endoftext|>", "漢", "Σ", "İ", "THE ", "　"]


@pytest.mark.parametrize("name", [BYTE, WORD])
def test_encoders_equal_the_library(name):
    draw = random.Random(7)
    texts = [t or "" for _, t in ODD if len(t or "") < 9000] + [
        "".join(draw.choices(LETTERS, k=draw.choice((1, 5, 60, 900)))) for _ in range(150)]
    library = Tokenizer.from_file(tokenizer(name))
    encoded = library.encode_batch(texts, add_special_tokens=False)
    codec = chunk_codec.ChunkCodec(tokenizer(name), average=64)
    for encode in (encoding.SegmentEncoder(tokenizer(name)).encode, codec.encode):
        ids, first = encode(texts_of(pa.array(texts)))
        for i, want in enumerate(encoded):
            assert ids[first[i]:first[i + 1]].tolist() == want.ids, texts[i]
    if name == WORD:
        for want in encoded:
            assert codec.decode(np.array(want.ids, int)).decode() == library.decode(
                want.ids, skip_special_tokens=False)


def test_token_digests_on_odd_rows(spark):
    got = chunk_codec.token_digests(documents(spark, ODD), tokenizer(WORD)).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert len(got) == len(ODD)
    assert all((r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (0, empty, empty)
               for r in got if r["doc_id"] in (1, 2, 3))


def test_a_step_frees_the_encoder_of_an_earlier_one(spark):
    docs = documents(spark, [(i, words(i, 50)) for i in range(64)]).repartition(16).cache()
    packing.pack(docs, tokenizer(BYTE)).collect()
    held = by_block(lambda column: pa.array(
        [encoding.shared_encoder.cache_info().currsize] * len(column), pa.int32()), "int")
    assert {r["held"] for r in docs.select(held("text").alias("held")).collect()} == {0}


def test_packing_fills_sequences_without_gaps(spark):
    docs = ODD + [(100 + i, words(i, 5 * i)) for i in range(60)]
    got = packing.pack(documents(spark, docs), tokenizer(BYTE), capacity=256).collect()
    library = Tokenizer.from_file(tokenizer(BYTE))
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    total = 0
    for doc_id, text in docs:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        total += len(ids)
        if doc_id is not None and doc_id >= 100:
            own = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got
                         if r["doc_id"] == doc_id)
            assert [c for *_, c in own] == [zlib.crc32(ids[s:s + n]) for _, s, n, _ in own]
    assert sum(r["length"] for r in got) == total
    assert len(sequences) <= math.ceil(total / 256) + 2


def test_pattern_plan_uses_every_piece_once():
    counts = {700: 5, 324: 3, 300: 4, 200: 7, 124: 6, 24: 9, 1024: 2, 1: 3}
    used = Counter()
    for pattern, times in packing.plan_patterns(counts):
        assert sum(pattern) <= 1024
        for length in pattern:
            used[length] += times
    assert used == counts


def test_token_counts_follow_edits():
    draw, path = random.Random(3), tokenizer(BYTE)
    library, encoder = Tokenizer.from_file(path), encoding.SegmentEncoder(path)
    for _ in range(60):
        text = "".join(draw.choices(LETTERS, k=draw.choice((0, 1, 40, 900))))
        tree = token_counts.token_trees(pa.array([text]), encoder)[0]
        edited = token_counts.EditedText(text, tree, encoder)
        for _ in range(5):
            a = draw.randrange(len(edited.text) + 2)
            b, new = a + draw.choice((0, 1, 30)), "".join(draw.choices(LETTERS, k=draw.choice((0, 3))))
            want = edited.text[:a] + new + edited.text[b:]
            edited.replace(a, b, new)
            assert edited.text == want
            assert tree.total == len(library.encode(want, add_special_tokens=False).ids)


def test_rule_counts_equal_brute_force():
    texts = [t or "" for _, t in ODD] + ["a b c a b c d", "x\ny\nx\n\n \nx", "# a | b\n# a | b", "é é é é"]
    got = quality_rules.rule_counts(texts_of(pa.array(texts)))
    for i, text in enumerate(texts):
        own, seen, later, inside = SPACE.findall(text), set(), 0, set()
        for line in text.split("\n"):
            if SPACE.search(line):
                later += line in seen
                seen.add(line)
        windows = Counter(zip(own, own[1:], own[2:]))
        for k in range(len(own) - 2):
            if windows[tuple(own[k:k + 3])] > 1:
                inside |= {k, k + 1, k + 2}
        assert [int(got[c][i]) for c in quality_rules.COUNTS] == [
            len(own), sum(map(len, own)), sum(text.count(c) for c in "#*$%&|<>"), later, len(inside)]


def quality_table(spark):
    good = [(i, words(i, 150)) for i in range(120)]
    junk = [(1000 + i, " ".join(w + "***" for w in words(i, 150).split())) for i in range(40)]
    labels = spark.createDataFrame([(i, int(i < 1000), 0) for i, _ in good + junk] + [(5000, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    return documents(spark, good + junk + ODD[:3]), labels


def test_quality_rules_reject_junk_only(spark):
    docs, labels = quality_table(spark)
    kept = quality_rules.passing(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(120))


def test_every_trusted_document_is_counted(spark):
    docs = spark.range(25_000).selectExpr("id AS doc_id", "'some text' AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 > 0) AS quality")
    assert quality_rules.trusted_documents(docs, labels).count() == 22_500


def test_quality_without_labels(spark):
    docs, labels = quality_table(spark)
    none = labels.limit(0)
    assert quality_rules.passing(docs, none).count() == 160
    scores = quality_classifier.with_quality(docs, quality_classifier.fit_quality(docs, none))
    assert {r["quality_score"] for r in scores.collect()} == {0.5}


def test_quality_classifier_on_held_out_documents(spark):
    docs, labels = quality_table(spark)
    model = quality_classifier.fit_quality(docs, labels.filter(~rows.in_fold(labels["doc_id"], 4, 2)))
    got = {r["doc_id"]: r["quality_score"]
           for r in quality_classifier.with_quality(docs, model).collect()}
    held_out = [i for i in range(3, 1040) if i in got and fold(i, 4) == 2]
    assert sum((got[i] >= 0.5) == (i < 1000) for i in held_out) >= 0.95 * len(held_out)
    assert all(0 <= s <= 1 for s in got.values())


def test_language_of_held_out_documents(spark):
    draw = random.Random(1)
    kinds = {"xa": "ka lo mi ren tu".split(), "xb": "sch ung ver ein ich".split()}
    docs = [(i, " ".join("".join(draw.choices(kinds[k], k=3)) for _ in range(30)), k)
            for i, k in enumerate(["xa", "xb"] * 60)]
    table = documents(spark, docs + ODD)
    held_out = rows.in_fold(table["doc_id"], 3, 1)
    model = language_id.fit_languages(table.filter(~held_out))
    got = {r["doc_id"]: r["language"] for r in language_id.with_language(
        documents(spark, docs + [(900, None), (901, "12 !?"), (902, "漢")]), model).collect()}
    assert all(got[i]["lang_pred"] == k for i, _, k in docs)
    assert [got[i]["lang_pred"] == "und" for i in (900, 901, 902)] == [True, True, False]
    nothing = language_id.fit_languages(table.limit(0))
    assert {r["language"]["lang_pred"]
            for r in language_id.with_language(table, nothing).collect()} == {"und"}


def test_rare_languages_are_learned_beside_a_common_one(spark):
    draw = random.Random(6)
    kinds = {"xa": "ka lo mi ren tu".split(), "xb": "sch ung ver ein ich".split(),
             "xc": "oux eau ille gne".split()}
    names = ["xa"] * 600 + ["xb"] * 8 + ["xc"] * 4
    docs = [(i, " ".join("".join(draw.choices(kinds[k], k=3)) for _ in range(30)), k)
            for i, k in enumerate(names)]
    table = documents(spark, docs)
    model = language_id.fit_languages(table, at_most=20)
    got = {r["doc_id"]: r["language"]["lang_pred"]
           for r in language_id.with_language(table, model).collect()}
    assert all(got[i] == k for i, k in enumerate(names))


def test_language_model_counts_and_gain(spark):
    draw, pairs = random.Random(2), {"kata": "rima", "luno": "shape", "viko": "drata"}
    docs = [(i, " ".join(f"{a} {pairs[a]}" for a in draw.choices(list(pairs), k=60)))
            for i in range(400)] + [(500, None), (501, "Kata unknown"), (502, "")]
    table = documents(spark, docs)
    training = table.filter("doc_id % 4 <> 0").coalesce(1)
    counts = Counter(w for i, t in docs if i % 4 for w in [*(t or "").lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    for r in language_model.score_texts(table, training).collect():
        own = [*(dict(docs)[r["doc_id"]] or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(base)
        if r["doc_id"] < 500:
            assert r["score"] > r["base_score"]


def test_language_model_learns_each_of_many_histories(spark):
    draw, follows = random.Random(8), sorted(set(words(900, 300).split()))
    pairs = [(f"x{i}", draw.choice(follows)) for i in range(40_000)]
    drawn = [p for _ in range(3) for p in draw.sample(pairs, len(pairs))]
    training = [(i, " ".join(f"{a} {b}" for a, b in drawn[300 * i:300 * i + 300])) for i in range(400)]
    own = draw.sample(pairs, 2000)
    others = draw.sample([b for _, b in own], len(own))
    texts = [(1, " ".join(f"{a} {b}" for a, b in own)),
             (2, " ".join(f"{a} {b}" for (a, _), b in zip(own, others)))]
    score = {r["doc_id"]: r["score"] for r in language_model.score_texts(
        documents(spark, texts), documents(spark, training)).collect()}
    # Three observations against a prior of eight on a tenth: about 0.6 in log10 for each pair.
    assert (score[1] - score[2]) / len(own) > 0.5


def test_url_rules_and_model(spark):
    urls = [(1, "http://a.ORG/x", "a.org", "/x", "org/", "allow"),
            (2, "https://w.example.org/es/3?q#f", "w.example.org", "/es/3", "example.org/es/", "block"),
            (3, "http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
            (4, "http://b.com/de/1", "b.com", "/de/1", "com/de/", "block"),
            (5, "http://b.com/fr/1", "b.com", "/fr/1", "com/fr/", "allow"),
            (5, "http://b.com/fr/1", "b.com", "/fr/1", "com/fr/", "allow"),
            (6, None, "", "", None, None), (7, "no host", "", "", None, None),
            (8, "http://notorg/x", "notorg", "/x", None, None), (9, "http://a.org", "a.org", "", None, None)]
    pages = spark.createDataFrame([u[:2] for u in urls], "page_id long, url string")
    got = url_filter.filter_urls(pages).collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter((u[0], *u[2:5]) for u in urls)
    verdicts = {r["page_id"]: r["verdict"] for r in got}
    assert all(verdicts[u[0]] == u[5] for u in urls if u[5])
    assert set(verdicts.values()) == {"allow", "block"}
    plan = url_filter.filter_urls(pages)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_operators_take_empty_tables(spark):
    none = documents(spark, ODD).limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert packing.pack(none, tokenizer(BYTE)).count() == 0
    assert chunk_codec.token_digests(none, tokenizer(WORD)).count() == 0
    assert language_model.score_texts(none, none).count() == 0
    assert url_filter.filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def _markov_ratio(texts: dict[str, list[str]], text: str) -> float:
    """The mean log ratio of the two character models, counted anew for each character."""
    order = url_filter.ORDER
    pad = {v: ["\x02" * order + t + "\x03" for t in own] for v, own in texts.items()}
    seen = {v: Counter(t[i - k:i + 1] for t in own for i in range(order, len(t)) for k in range(order + 1))
            for v, own in pad.items()}
    letters = {g for own in seen.values() for g in own if len(g) == 1}

    def chance(verdict: str, gram: str) -> float:
        if len(gram) == 1:
            total = sum(n for g, n in seen[verdict].items() if len(g) == 1)
            return (seen[verdict][gram] + 1) / (total + len(letters) + 1)
        after = sum(n for g, n in seen[verdict].items() if len(g) == len(gram) and g[:-1] == gram[:-1]
                    and sum(own[g] for own in seen.values()) >= url_filter.LEAST_SEEN)
        return ((seen[verdict][gram] + url_filter.PRIOR * chance(verdict, gram[1:]))
                / (after + url_filter.PRIOR))

    ratios, padded = [], "\x02" * order + text + "\x03"
    for i in range(order, len(padded)):
        known = [g for g in (padded[i - k:i + 1] for k in range(order, -1, -1))
                 if sum(own[g] for own in seen.values()) >= (url_filter.LEAST_SEEN if len(g) > 1 else 1)]
        ratios.append(math.log(chance("allow", known[0]) / chance("block", known[0])) if known else 0.0)
    return sum(ratios) / len(ratios)


@pytest.mark.parametrize("broadcast", [url_filter.BROADCAST_GRAMS, 5])
def test_url_model_by_brute_force(spark, monkeypatch, broadcast):
    monkeypatch.setattr(url_filter, "BROADCAST_GRAMS", broadcast)
    allowed = [f"news.org/story/{i}" for i in range(8)]
    blocked = [f"shop.com/de/casino{i}" for i in range(7)]
    free = ["a.net/story/1", "b.net/casino5", "c.net/é漢", ""]
    texts = allowed + blocked + free
    pages = spark.createDataFrame([(i, f"http://{t}" if t else None) for i, t in enumerate(texts)],
                                  "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages).collect()}
    learned = {"allow": allowed, "block": blocked}
    for i, text in enumerate(texts):
        assert got[i]["log_ratio"] == pytest.approx(_markov_ratio(learned, text))
    assert [got[15]["verdict"], got[16]["verdict"]] == ["allow", "block"]
