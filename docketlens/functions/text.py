"""Tokenization, word splitting and case normalization.

A *token* is a whitespace-delimited string with case and punctuation preserved: ``the``, ``The``
and ``the,`` are three distinct tokens. Frequency counts use tokens. A *word* is a sequence of
letters and digits with A-Z lowercased. Indexes, rankings and models use words.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    split,
    translate,
    when,
)

# Whitespace is Unicode White_Space plus U+001C-U+001F, as in Python's str.split. Java matches the
# named property about three times as fast as the equivalent character ranges.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_WHITESPACE_PATTERN = f"[^{WHITESPACE_PATTERN}]"
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))

_NON_WORD_PATTERN = r"\P{javaLetterOrDigit}"


def tokenize(text: Column | str) -> Column:
    """Split text into non-empty tokens, preserving order. Null text returns null."""
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def token_count(text: Column | str) -> Column:
    """Count the tokens in the text, returning 0 for null."""
    return coalesce(array_size(tokenize(text)), lit(0)).cast("long")


def strip_text(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace. Spark's ``trim`` removes only U+0020."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only. Unlike ``lower``, this leaves non-ASCII letters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower_str(text: str) -> str:
    """Lowercase a Python string, such as a job parameter, the same way as ``ascii_lower``."""
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column | str) -> Column:
    """Split text into words, preserving order. Null text returns null."""
    return split_cased_words(ascii_lower(text))


def split_cased_words(text: Column | str) -> Column:
    """Split text into case-preserved words, for per-word lowercasing with ``ascii_lower_word``."""
    return array_remove(split(text, _NON_WORD_PATTERN), "")


def ascii_lower_word(word: Column | str) -> Column:
    """Apply ``ascii_lower`` to one word, using the faster ``lower`` in the common ASCII case."""
    return when(octet_length(word) == length(word), lower(word)).otherwise(
        ascii_lower(word)
    )


def adjacent_pairs(items: Column | str) -> Column:
    """Pair each array element with the next one, as ``struct<first, second>``."""
    n_pairs = greatest(array_size(items) - 1, lit(0))
    return arrays_zip(
        F.slice(items, 1, n_pairs).alias("first"),
        F.slice(items, 2, n_pairs).alias("second"),
    )


def concat_opinions(opinions: Column) -> Column:
    """Build a case body by concatenating its opinion texts in order, with no separator.

    Null texts are skipped. An empty array returns ``''``, and a null array returns null.
    """
    return array_join(opinions["text"], "")


def format_display_label(name: Column | str, abbreviation: Column | str) -> Column:
    """Format a display label as ``name (abbreviation)``."""
    return concat(name, lit(" ("), abbreviation, lit(")"))
