"""Token counts. Tokens are aggregated map-side, so only partial counts are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    inline,
    least,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from docketlens.functions.dates import decision_month
from docketlens.functions.numbers import safe_divide
from docketlens.functions.text import token_count, tokenize
from docketlens.operators.frames import create_literal_df, with_expensive_column
from docketlens.operators.joins import lookup_join, cross_join_axis, zero_fill
from docketlens.operators.sizing import broadcast_if_small, materialize_and_check_size
from docketlens.sources.workspace import materialize, materialize_with_metrics

# Word lists up to this size use one aggregate expression per word. Longer lists use a lookup table.
_MAX_INLINE_WORDS = 32


def with_month(cases: DataFrame) -> DataFrame:
    """Add ``month``, dropping cases whose decision date does not start with a month."""
    return cases.withColumn("month", decision_month("decision_date")).dropna(
        subset="month"
    )


def with_frequency(counts: DataFrame) -> DataFrame:
    """Add ``frequency`` as ``n_hits / n_tokens``, or null where there are no tokens."""
    return counts.withColumn("frequency", safe_divide("n_hits", "n_tokens"))


def word_array(words: Sequence[str]) -> Column:
    """Return the words as an array literal, typed ``array<string>`` even when empty."""
    return array(*map(lit, words)).cast("array<string>")


def tokens_by_date(cases: DataFrame) -> DataFrame:
    """Return ``first_case_id``, ``n_cases`` and ``n_tokens`` for each decision date."""
    return cases.groupBy("decision_date").agg(
        F.min("case_id").alias("first_case_id"),
        count("*").alias("n_cases"),
        F.sum(token_count("body")).alias("n_tokens"),
    )


def dates_first_seen(cases: DataFrame) -> DataFrame:
    """Return the ``first_case_id`` for each decision date, without reading case text."""
    return cases.groupBy("decision_date").agg(F.min("case_id").alias("first_case_id"))


def word_date_grid(dates: DataFrame, words: Sequence[str]) -> DataFrame:
    """Explode each date into one row per ``word``, with its zero-based ``word_pos``."""
    return dates.select(posexplode(word_array(words)).alias("word_pos", "word"), "*")


def term_counts_by_date(
    cases: DataFrame, words: Sequence[str], date_col: str = "decision_date"
) -> DataFrame:
    """Return ``word_pos, word, <date_col>, n_hits, n_tokens`` per word and date, including zeros.

    Case text is scanned once regardless of the number of words. ``cases`` may be a stream.
    """
    columns = ["word_pos", "word", date_col, "n_hits", "n_tokens"]
    if len(words) > _MAX_INLINE_WORDS and not cases.isStreaming:
        words_df = create_literal_df(
            cases.sparkSession, enumerate(words), "word_pos int, word string"
        )
        return count_word_table_hits(cases, words_df, date_col).select(columns)

    tokens = cases.select(date_col, explode_outer(tokenize("body")).alias("token"))
    hits = array(*(count_if(col("token") == word) for word in words)).cast(
        "array<bigint>"
    )
    counts = tokens.groupBy(date_col).agg(
        count("token").alias("n_tokens"), hits.alias("hits")
    )
    grid = word_date_grid(counts, words)
    return grid.withColumn("n_hits", get("hits", "word_pos")).select(columns)


def word_frequency_by_date(cases: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return ``word_pos, word, decision_date, frequency`` for each given word and date."""
    counts = term_counts_by_date(cases, words)
    return with_frequency(counts).select(
        "word_pos", "word", "decision_date", "frequency"
    )


def count_listed_tokens(
    cases: DataFrame, words: DataFrame, *group_cols: str
) -> DataFrame:
    """Count ``n_hits`` per group and ``word``, covering at least the given words.

    Other tokens may be grouped under a null word, so a group's hits sum to its total token count.
    """
    vocabulary, can_broadcast = materialize_and_check_size(
        words.select("word", col("word").alias("token")).distinct()
    )
    tokens = cases.select(*group_cols, explode_outer(tokenize("body")).alias("token"))
    if can_broadcast:
        labeled = tokens.join(broadcast(vocabulary), "token", "left")
    else:
        labeled = tokens.withColumn("word", col("token"))
    return materialize(
        labeled.groupBy(*group_cols, "word").agg(count("token").alias("n_hits"))
    )


def count_word_table_hits(
    cases: DataFrame, words: DataFrame, group_col: str
) -> DataFrame:
    """Return each row of ``words`` per group of cases, with its ``n_hits`` and ``n_tokens``."""
    counts = count_listed_tokens(cases, words, group_col)
    totals = counts.groupBy(group_col).agg(F.sum("n_hits").alias("n_tokens"))
    return zero_fill(
        cross_join_axis(words, totals), broadcast_if_small(counts), ["word", group_col]
    )


def count_token_hits(cases: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``n_hits`` per group and ``token``."""
    tokens = cases.select(*group_cols, explode(tokenize("body")).alias("token"))
    return tokens.groupBy(*group_cols, "token").agg(count("*").alias("n_hits"))


def token_counts(
    cases: DataFrame, *group_cols: str, tokens: Column | None = None
) -> DataFrame:
    """Count ``n_hits`` and ``n_cases`` per group and ``token``, tokenizing the body by default.

    Each case's tokens are concatenated with its distinct tokens. The first part gives the term
    frequency and the second the document frequency, which avoids a shuffle by case.
    """
    tokenized = cases.select(
        *group_cols, (tokenize("body") if tokens is None else tokens).alias("tokens")
    )
    exploded = posexplode(concat("tokens", array_distinct("tokens"))).alias(
        "place", "token"
    )
    is_hit = col("place") < col("n_listed")
    return (
        tokenized.withColumn("n_listed", array_size("tokens"))
        .select(*group_cols, "n_listed", exploded)
        .groupBy(*group_cols, "token")
        .agg(count_if(is_hit).alias("n_hits"), count_if(~is_hit).alias("n_cases"))
    )


def with_other_group_counts(counts: DataFrame, group_col: str) -> DataFrame:
    """Add one-vs-rest totals to counts per group and token.

    Adds the group's ``n_tokens``, plus ``other_hits`` and ``other_tokens`` for all other groups.
    Each token has at most one row per group, so common tokens do not skew the window.
    """
    counts, metrics = materialize_with_metrics(counts, n_tokens=F.sum("n_hits"))
    totals = materialize(
        counts.groupBy(group_col).agg(F.sum("n_hits").alias("n_tokens"))
    )
    total_hits = F.sum("n_hits").over(Window.partitionBy("token"))
    return lookup_join(counts, totals, group_col).withColumns(
        {
            "other_hits": total_hits - col("n_hits"),
            "other_tokens": lit(metrics["n_tokens"]).cast("long") - col("n_tokens"),
        }
    )


def extract_neighbours(
    cases: DataFrame, items: Column, centres: Sequence[str], radius: int
) -> DataFrame:
    """Extract the items within ``radius`` positions of each occurrence of a centre in a case.

    Returns ``case_id, centre, neighbour, distance``, at most ``2 * radius`` rows per occurrence.
    """

    def build_context(item, pos):
        n_before = least(pos, lit(radius))
        window = F.slice("items", pos - n_before + 1, n_before + radius + 1)
        context = struct(
            item.alias("centre"), n_before.alias("n_before"), window.alias("around")
        )
        return when(item.isin(list(centres)), context)

    return (
        with_expensive_column(cases, "items", items)
        .select("case_id", inline(array_compact(transform("items", build_context))))
        .select(
            "case_id",
            "centre",
            "n_before",
            posexplode("around").alias("place", "neighbour"),
        )
        .withColumn("distance", F.abs(col("place") - col("n_before")))
        .filter(col("distance") > 0)
        .select("case_id", "centre", "neighbour", "distance")
    )
