"""Find and collapse consecutively repeated word sequences in text.

A *run* is a maximal periodic span of words: no adjacent word extends it with the same smallest
period. Runs are found with a dictionary of basic factors (Karp, Miller and Rosenberg, STOC 1972):
for each width 1, 2, 4, ..., equal n-grams of that width get the same id, derived from the ids of
their two halves.

Occurrences of an n-gram within twice its width form an arithmetic progression whose step is the
smallest period of the words they cover. Each n-gram whose next occurrence is that close therefore
gives a candidate period, and adjacent n-grams with the same candidate are merged into a run. A long
run is detected at several widths, but reported only at the first that is at least its period.

Runs never cross text boundaries, so each text is processed in the task that reads it, without a
shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, struct, when

from docketlens.llm.batches import (
    TextParts,
    lengths_to_offsets,
    factorize,
    split_words,
    make_struct_array,
    make_text_udf,
)
from docketlens.operators.frames import with_expensive_column

MIN_LENGTH = 6
MIN_EXPONENT = 4

# Three periods always fit both an n-gram at least one period wide and its next occurrence.
_MIN_SUPPORTED_EXPONENT = 3
_FINDINGS_SCHEMA = (
    "n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, "
    "collapsed string"
)
_POSITION_BITS = 32


def _iter_next_occurrences(
    words: TextParts,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (width, positions, distances to next occurrence) for n-grams that recur in their text.

    A unique n-gram cannot be half of a repeated one, so it is pruned from all wider levels. Normal
    prose therefore finishes after a few levels, and only repetitive text needs all of them.
    """
    text_ids, width = words.owners(), 1
    starts = np.arange(len(text_ids))
    codes = factorize(words.items)
    while len(starts):
        codes, starts = np.divmod(
            np.sort(codes << _POSITION_BITS | starts), 1 << _POSITION_BITS
        )
        recurs = (np.diff(codes) == 0) & (np.diff(text_ids[starts]) == 0)
        yield width, starts[:-1][recurs], np.diff(starts)[recurs]

        # Ids start at 1 and are unique to one text, so an n-gram spanning two texts never recurs.
        ids = np.zeros(len(text_ids) + width, np.int64)
        groups = np.cumsum(~recurs)[recurs] + 1
        ids[starts[:-1][recurs]] = ids[starts[1:][recurs]] = groups
        starts = np.flatnonzero((ids[:-width] > 0) & (ids[width:] > 0))
        codes = factorize(ids[starts] << _POSITION_BITS | ids[starts + width])
        width *= 2


def _extend_runs(width: int, starts: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Return (start, length, period) rows for the runs reported at this width."""
    in_range = (periods <= width) & (2 * periods > width)
    order = np.argsort(starts[in_range])
    starts = starts[in_range][order]
    periods = periods[in_range][order]
    heads = np.flatnonzero(
        (np.diff(starts, prepend=-2) != 1) | (np.diff(periods, prepend=0) != 0)
    )
    n_ngrams = np.diff(heads, append=len(starts))
    return np.column_stack(
        [starts[heads], n_ngrams - 1 + periods[heads] + width, periods[heads]]
    )


def _find_runs(words: TextParts, min_length: int, min_exponent: int) -> np.ndarray:
    """Return (start, length, period) rows, sorted by start and period.

    Starts index into the concatenated words of all texts.
    """
    runs_by_level = (_extend_runs(*level) for level in _iter_next_occurrences(words))
    runs = np.concatenate([np.zeros((0, 3), np.int64), *runs_by_level])
    runs = runs[runs[:, 1] >= np.maximum(min_length, min_exponent * runs[:, 2])]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _analyze_texts(min_length: int, min_exponent: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    starts, lengths, periods = _find_runs(words, min_length, min_exponent).T
    n_bounds = len(words.items) + 1
    n_starts, n_ends = (
        np.bincount(starts + n, minlength=n_bounds) for n in (periods, lengths)
    )
    keep_mask = np.cumsum(n_starts - n_ends)[:-1] == 0
    collapsed_words = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[words.bounds], words.items.filter(keep_mask)
    )

    run_offsets = np.searchsorted(starts, words.bounds)
    text_starts = np.repeat(words.bounds[:-1], np.diff(run_offsets))
    runs = make_struct_array(start=starts - text_starts, length=lengths, period=periods)
    return make_struct_array(
        n_words=np.diff(words.bounds),
        runs=pa.ListArray.from_arrays(run_offsets, runs),
        collapsed=pc.binary_join(collapsed_words, " "),
    )


def _with_findings(
    documents: DataFrame, passthrough: Column | str, min_length: int, min_exponent: int
) -> DataFrame:
    if min_exponent < _MIN_SUPPORTED_EXPONENT:
        raise ValueError(
            f"A run must be at least {_MIN_SUPPORTED_EXPONENT} periods long."
        )
    analyze = make_text_udf(
        _FINDINGS_SCHEMA, lambda: partial(_analyze_texts, min_length, min_exponent)
    )
    return with_expensive_column(
        documents.select(passthrough, "text"), "found", analyze("text")
    )


def find_periodic_runs(
    documents: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT
) -> DataFrame:
    """Return ``doc_id, n_words, runs, collapsed`` for each row, based on its full ``text``.

    Words are delimited by spaces and U+0009 to U+000D, and compared exactly. ``runs`` lists the
    ``start`` (0-based word index), ``length`` and ``period`` of every run of at least
    ``min_length`` words and ``min_exponent`` periods, sorted by start and then period. Runs may
    overlap or nest, and a period may have any length. ``collapsed`` drops the words after the first
    period of each such run and joins the rest with single spaces.

    A null or empty text has no words or runs, and collapses to the empty string. Each input row
    produces one output row, even if its id is null or duplicated, and empty input returns no rows.
    Other columns are ignored.
    """
    return _with_findings(documents, "doc_id", min_length, min_exponent).select(
        "doc_id", "found.*"
    )


def collapse_periodic_runs(
    documents: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT
) -> DataFrame:
    """Replace each ``text`` that contains a run with its collapsed form, keeping all other columns.

    Texts without a run are unchanged, including their whitespace, and nulls stay null.
    """
    analyzed = _with_findings(
        documents, struct("*").alias("row"), min_length, min_exponent
    )
    collapsed = when(array_size("found.runs") > 0, col("found.collapsed"))
    row = col("row").withField("text", coalesce(collapsed, "row.text"))
    return analyzed.select(row.alias("row")).select("row.*")
