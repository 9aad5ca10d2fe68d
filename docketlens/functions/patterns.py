"""Wildcard pattern matching, used by all searches and lookups.

``%`` matches any sequence of characters and ``_`` any single character, including newlines. All
other characters are literal, including backslash, and matching is case-insensitive for ASCII only.
Spark's ``like`` and ``ilike`` differ on the last two points, so patterns are converted to regexes.

The segments between ``%`` wildcards become atomic groups. A segment's leftmost match is always as
good as any later one, so a failed match takes one pass over the text for any number of wildcards.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    btrim,
    concat,
    contains,
    length,
    lit,
    regexp_replace,
    rlike,
    split,
    struct,
    transform,
    translate,
    when,
)


def _escape_regex(pattern: Column) -> Column:
    """Escape regex metacharacters and translate ``_`` to ``.``, leaving ``%`` unchanged."""
    escaped = regexp_replace(pattern, r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    return translate(escaped, "_", ".")


def search_regex(pattern: Column) -> Column:
    """Build a regex that matches the wildcard pattern anywhere in a string."""
    trimmed = btrim(_escape_regex(pattern), lit("%"))
    atomic_regex = concat(lit(r"\A"), regexp_replace(trimmed, "%*([^%]+)", "(?>.*?$1)"))
    return concat(
        lit("(?is)"), when(trimmed.contains("%"), atomic_regex).otherwise(trimmed)
    )


def contains_pattern(text: Column | str, pattern: Column | str) -> Column:
    """Check whether the text contains the pattern. A ``str`` pattern is a literal value."""
    # Fast path: a verbatim occurrence of the pattern always matches, and byte search is faster.
    return contains(text, lit(pattern)) | rlike(text, search_regex(lit(pattern)))


def contains_word(text: Column | str, word: str) -> Column:
    """Check whether the word occurs anywhere in the text, treating ``%`` and ``_`` as literals."""
    escaped = "".join(f"\\x{{{ord(character):x}}}" for character in word)
    return contains(text, lit(word)) | rlike(text, lit(f"(?i){escaped}"))


def matches_pattern(text: Column | str, pattern: Column | str) -> Column:
    """Check whether the entire text matches the pattern. A ``str`` pattern is a literal value."""
    regex_body = regexp_replace(
        _escape_regex(lit(pattern)), "%++([^%]++)(?=%)", "(?>.*?$1)"
    )
    regex = concat(lit(r"(?is)\A"), regexp_replace(regex_body, "%+", ".*"), lit(r"\z"))
    return rlike(text, regex)


def has_wildcard(pattern: Column) -> Column:
    """Check whether the pattern contains ``%`` or ``_``."""
    return pattern.rlike("[%_]")


def longest_literal(pattern: Column) -> Column:
    """Return the pattern's longest wildcard-free segment, which every match must contain."""
    segments = transform(
        split(pattern, "[%_]"),
        lambda segment: struct(length(segment).alias("length"), segment.alias("piece")),
    )
    return array_max(segments)["piece"]
