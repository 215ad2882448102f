"""Column functions that work on whole texts block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from outcomelab.llm.text import BLOCK_BYTES, give_back, texts_of


_kept: list = []


def kept_between_tasks(make: Callable) -> Callable:
    """Decorator: later tasks in the same Python worker get what ``make`` returned before.

    A worker serves one step after the other; see ``keeps`` in ``by_block``.
    """
    cached = lru_cache(maxsize=2)(make)
    _kept.append(cached)
    return cached


def drop_kept() -> None:
    """Free what this Python worker keeps between tasks."""
    for cached in _kept:
        cached.cache_clear()


def slices(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Cut a string column into slices of about ``block_bytes``, at least one text each."""
    offsets = texts_of(column).offsets
    begin = 0
    while begin < len(column):
        end = int(np.searchsorted(offsets, offsets[begin] + block_bytes, side="right")) - 1
        end = min(max(end, begin + 1), len(column))
        yield column.slice(begin, end - begin)
        begin = end


def by_block(function: Callable[[pa.Array], pa.Array], returns: str,
             prepare: Callable[[], Callable[[pa.Array], pa.Array]] | None = None,
             keeps: bool = False):
    """A column function of a text column that sees about a megabyte of text at a time.

    ``prepare`` builds the function once per task instead, for one that keeps state or
    needs a model. A function that uses something ``kept_between_tasks`` has to say so by
    ``keeps``; tasks of all others free it, as well as the memory of their own batches, so
    that a worker does not go on holding what earlier steps needed. Marked as not deterministic so that Spark runs it once per row even
    where several columns and filters use its result.
    """
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not keeps:
            drop_kept()
        step = prepare() if prepare else function
        column = parts = None
        for column in columns:
            parts = [step(part) for part in slices(column)]
            yield pa.concat_arrays(parts) if parts else step(column)
        del column, parts
        give_back()

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return arrow_udf(run, returns).asNondeterministic()
