"""Row filters for cases and tokens."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from docketlens.functions.patterns import contains_pattern, matches_pattern


def filter_contains(cases: DataFrame, word: str) -> DataFrame:
    """Return cases whose body contains a word, phrase or pattern, including substring matches."""
    return cases.filter(contains_pattern("body", word))


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return rows where the entire value of ``column`` matches a wildcard pattern."""
    return df.filter(matches_pattern(column, pattern))


def filter_token_equals(tokens: DataFrame, word: str) -> DataFrame:
    """Return rows whose ``token`` equals ``word`` exactly, including case and punctuation."""
    return tokens.filter(col("token") == word)


def filter_resolved(cases: DataFrame) -> DataFrame:
    """Return cases that were resolved to a district court."""
    return cases.filter(isnotnull("court_id"))


def filter_corpus(cases: DataFrame, jurisdiction: str, min_date: str) -> DataFrame:
    """Return a jurisdiction's cases decided on or after ``min_date``, using string comparison."""
    in_jurisdiction = col("jurisdiction") == jurisdiction
    return cases.filter(in_jurisdiction & (col("decision_date") >= min_date))
