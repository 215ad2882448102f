"""Token files: written, then read back in order and by id."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from outcomelab.llm import token_files
from outcomelab.session import scratch_path
from tests.llm.support import ODD, documents, tokenizer

WORD = "word_bpe_49k.json"


def test_slots_are_a_permutation():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.random.default_rng(n).choice(1 << 40, n, replace=False) - (1 << 39)
        function = token_files.SlotFunction.build(keys)
        assert sorted(function.slots(keys).tolist()) == list(range(n))


def test_index_knows_its_ids_and_no_others():
    keys = np.repeat(np.arange(0, 30_000, 3), 2)
    index = token_files.ShardIndex.build(keys, np.arange(len(keys)))
    found, owner = index.find(np.arange(-5, 30_005))
    assert np.array_equal(found, np.arange(len(keys)))
    assert np.array_equal(owner - 5, keys)


def test_round_trip_equals_the_tokenizer(spark):
    library = Tokenizer.from_file(tokenizer(WORD))
    library.no_truncation()
    library.no_padding()
    docs = documents(spark, ODD).repartition(5)
    folder = scratch_path(spark, "tokens")
    manifest = token_files.write_token_files(docs, tokenizer(WORD), folder)
    rows = token_files.read_token_files(docs, folder).collect()
    expected = Counter(
        (doc_id, *library.encode(text or "", add_special_tokens=False).ids, 2) for doc_id, text in ODD)
    assert Counter((r["doc_id"], *np.frombuffer(r["ids"], "<u4").tolist()) for r in rows) == expected
    in_order = sorted(rows, key=lambda r: r["start"])
    assert [r["doc_id"] or -1 for r in in_order] == sorted(i or -1 for i, _ in ODD)
    lengths = [len(r["ids"]) // 4 for r in in_order]
    assert [r["start"] for r in in_order] == [sum(lengths[:i]) for i in range(len(lengths))]
    assert sum(r["documents"] for r in manifest.collect()) == len(ODD)

    some = token_files.read_token_files(spark.createDataFrame([(4,), (4,), (99,)], "doc_id long"), folder)
    assert [r["doc_id"] for r in some.collect()] == [4, 4]
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, tokenizer(WORD), folder)


def test_no_documents(spark):
    docs, folder = documents(spark, [(1, "a")]).limit(0), scratch_path(spark, "tokens")
    assert token_files.write_token_files(docs, tokenizer(WORD), folder).count() == 0
    assert token_files.read_token_files(documents(spark, [(1, "a")]), folder).collect() == []
