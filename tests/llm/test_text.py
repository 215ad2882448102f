"""Hashes of byte spans."""

import pyarrow as pa
import pytest

from outcomelab.llm.text import span_hashes, texts_of

SWAP = str.maketrans("ab", "ba")


def alternating(length: int) -> str:
    """A word made so that any weighted sum of its bytes equals that of its swapped copy."""
    word = "a"
    while len(word) < length:
        word += word.translate(SWAP)
    return word


@pytest.mark.parametrize("fold_case", [True, False])
def test_words_made_to_collide_differ(fold_case):
    word = alternating(1024)
    texts = texts_of(pa.array([word, word.translate(SWAP), "x" + word, word.upper()]))
    begin, end = texts.offsets[:-1].copy(), texts.offsets[1:]
    begin[2] += 1
    one, swapped, moved, upper = span_hashes(texts.prefix_sums(fold_case), begin, end).tolist()
    assert one == moved != swapped
    assert (one == upper) == fold_case
