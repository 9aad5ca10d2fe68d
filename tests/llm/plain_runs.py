"""Brute-force reference implementation for finding and collapsing periodic runs."""

import re

import numpy as np


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def find_runs(
    words: list[str], min_length: int = 6, min_exponent: int = 4
) -> list[tuple]:
    """Return (start, length, period) for each run, sorted by start and then period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    smallest_periods = {}
    for period in range(1, len(words) // min_exponent + 1):
        edges = np.flatnonzero(
            np.diff(word_ids[period:] == word_ids[:-period], prepend=0, append=0)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long_enough = lengths >= max(min_length, min_exponent * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            smallest_periods.setdefault(span, period)
    runs = [(*span, period) for span, period in smallest_periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(words: list[str], runs: list[tuple]) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)
