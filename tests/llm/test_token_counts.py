"""Token counts of edited texts in a table, against encoding the edited texts anew."""

from tokenizers import Tokenizer

from outcomelab.llm.token_counts import count_edited
from tests.llm.support import tokenizer, words

BYTE = "byte_bpe_50k.json"
LONG = words(1, 3000)
# Document id, text, edits, text after the edits.
CASES = [
    (1, "one two three", [(4, 7, "2")], "one 2 three"),
    (2, "one two", [None, (None, 3, "1"), (2, None, "and a half "), (0, 2, None)], "and a half two"),
    (3, None, [(0, 5, "new")], "new"),
    (4, "kept", None, "kept"),
    (5, "kept", [], "kept"),
    (6, "short", [(100, 200, " end"), (-5, 1, "S")], "Short end"),
    (7, LONG, [(5000, 5010, "é"), (0, 4000, "")], LONG[4000:5000] + "é" + LONG[5010:]),
    (None, "", [(0, 0, "")], ""),
]


def test_counts_of_a_table(spark):
    library = Tokenizer.from_file(tokenizer(BYTE))
    library.no_truncation()

    def tokens(text):
        return len(library.encode(text or "", add_special_tokens=False).ids)
    docs = spark.createDataFrame([c[:3] for c in CASES], "doc_id long, text string, "
                                 "edits array<struct<start: int, stop: int, text: string>>")
    got = {r["doc_id"]: r for r in count_edited(docs, tokenizer(BYTE)).collect()}
    for doc_id, text, _, after in CASES:
        r = got[doc_id]
        assert (r["n_tokens"], r["n_tokens_edited"], r["n_chars_edited"]) == (tokens(text), tokens(after), len(after))
    assert got[7]["n_reencoded"] < 1000
    assert count_edited(docs.limit(0), tokenizer(BYTE)).collect() == []
