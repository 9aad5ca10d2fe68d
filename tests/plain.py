"""Pure-Python reference implementations of the library's text functions, for use in tests."""

import re
import string
import unicodedata
from itertools import groupby

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fold(text: str) -> str:
    return text.translate(_TO_LOWER)


def words(text: str | None) -> list[str]:
    def is_word_char(char):
        return char.isalpha() or unicodedata.category(char) == "Nd"

    return [
        "".join(chars)
        for is_word, chars in groupby(fold(text or ""), is_word_char)
        if is_word
    ]


def matches_like_pattern(text: str, pattern: str) -> bool:
    if not pattern:
        return not text
    if pattern[0] == "%":
        return any(
            matches_like_pattern(text[offset:], pattern[1:])
            for offset in range(len(text) + 1)
        )
    return (
        text != ""
        and fold(pattern[0]) in ("_", fold(text[0]))
        and matches_like_pattern(text[1:], pattern[1:])
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def year(date: str | None) -> int | None:
    return int(date[:4]) if re.match("[0-9]{4}", date or "") else None


def month(date: str | None) -> str | None:
    return date[:7] if re.match("[0-9]{4}-(0[1-9]|1[0-2])", date or "") else None
