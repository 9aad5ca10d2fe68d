"""Compute text statistics and apply the base quality rules that every document must pass."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from docketlens.llm.batches import (
    TextParts,
    factorize,
    segment_sums,
    split_words,
    make_struct_array,
    make_text_udf,
    utf8_bytes,
)
from docketlens.operators.frames import with_expensive_column

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
STATISTICS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_capitals", "n_doubled_words"),
)

_BYTES = np.arange(256)
_STARTS_WORD_CHARACTER = (_BYTES >> 6 != 0b10) & ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
_IS_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_IS_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))


def _count_repeat_words(word_codes: np.ndarray, words: TextParts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngrams, width = word_codes, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        ngrams = factorize(ngrams[:-step] << 32 | ngrams[step:])
        width = width + step
    text_indices = words.owners()
    in_one_text = text_indices[: len(ngrams)] == text_indices[REPEAT_WINDOW - 1 :]
    starts = np.flatnonzero(in_one_text & (np.bincount(ngrams)[ngrams] > 1))
    is_covered = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return segment_sums(is_covered, words.bounds)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    text_indices = lines.value_parent_indices().to_numpy().astype(np.int64)[has_word]
    distinct = pc.unique(
        text_indices << 32 | factorize(lines.values)[has_word]
    ).to_numpy()
    return tuple(
        np.bincount(indices, minlength=len(texts))
        for indices in (text_indices, distinct >> 32)
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words, (data, offsets) = split_words(texts), utf8_bytes(texts)
    # Identical words share a code only within the same text.
    word_codes = factorize(words.owners() << 32 | factorize(words.items))
    n_lines, n_distinct_lines = _count_lines(texts)
    return make_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=segment_sums(_STARTS_WORD_CHARACTER[data], offsets),
        n_symbols=segment_sums(_IS_SYMBOL[data], offsets),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeat_words(word_codes, words),
        n_lines=n_lines,
        n_capitals=segment_sums(_IS_CAPITAL[data], offsets),
        n_doubled_words=segment_sums(
            np.diff(word_codes, prepend=-1) == 0, words.bounds
        ),
    )


def text_statistics(
    documents: DataFrame, passthrough_col: Column | str = "doc_id"
) -> DataFrame:
    """Return ``passthrough_col``, ``lang``, ``source``, the ``STATISTICS`` and ``base_failed``.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words`` counts words in repeated
    8-grams, and ``n_doubled_words`` counts words equal to the previous word. A text fails the base
    rules if it has fewer than 20 words, or if more than 30% of them are in repeated 8-grams.
    """
    statistics_udf = make_text_udf(
        ", ".join(f"{name} bigint" for name in STATISTICS), lambda: _compute_statistics
    )
    texts = documents.select(passthrough_col, "lang", "source", "text")
    with_counts = with_expensive_column(texts, "counts", statistics_udf("text"))
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    statistics = with_counts.select(*texts.columns[:3], "counts.*")
    return statistics.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
