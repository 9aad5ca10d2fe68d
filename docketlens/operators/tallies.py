"""Incremental maintenance of report aggregates as cases are upserted.

Each delivery's *contribution* to the counts is computed once, at ingestion, and stored with it.
When a later delivery supersedes it, the old contribution is retracted and the new one added. An
update therefore reads no stored text and shuffles only the affected cases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from docketlens.functions.patterns import contains_pattern
from docketlens.functions.text import tokenize
from docketlens.operators.deliveries import recency_sort_key
from docketlens.operators.frames import with_expensive_column
from docketlens.operators.joins import lookup_join
from docketlens.sources.workspace import materialize

CONTRIBUTION_SCHEMA = "n_matching int, n_tokens int, hits array<int>"
COURT_COUNTS_SCHEMA = "court_abbr string, n_cases bigint, n_matching bigint"
DATE_COUNTS_SCHEMA = (
    "word_pos int, decision_date string, n_cases bigint, n_hits bigint, n_tokens bigint"
)


def with_contributions(
    cases: DataFrame, map_word: str, plot_words: Sequence[str]
) -> DataFrame:
    """Add a ``map_word`` match flag, a token count, and a hit count for each of ``plot_words``."""
    tokenized = with_expensive_column(
        cases, "tokens", tokenize(coalesce("body", lit("")))
    )
    n_tokens = array_size("tokens")
    hits = (n_tokens - array_size(array_remove("tokens", word)) for word in plot_words)
    return tokenized.select(
        *cases.columns,
        contains_pattern("body", map_word)
        .eqNullSafe(True)
        .cast("int")
        .alias("n_matching"),
        n_tokens.alias("n_tokens"),
        array(*hits).cast("array<int>").alias("hits"),
    )


def compute_signed_deltas(history: DataFrame, first_new_batch: int) -> DataFrame:
    """Return the contributions added and retracted by batches from ``first_new_batch`` onward.

    ``n_cases`` is 1 for an addition and -1 for a retraction. A late delivery that is older than the
    one already counted produces no delta.
    """
    is_new = col("batch") >= first_new_batch
    contribution = struct(
        "court_abbr", "decision_date", "n_matching", "n_tokens", "hits"
    )
    deliveries = history.select(
        "source_id",
        "batch",
        recency_sort_key().alias("when"),
        contribution.alias("what"),
    )
    if first_new_batch:
        affected_ids = materialize(
            deliveries.filter(is_new).select("source_id").distinct()
        )
        deliveries = lookup_join(deliveries, affected_ids, "source_id", "left_semi")
    cases = deliveries.groupBy("source_id").agg(
        max_by("what", when(~is_new, col("when"))).alias("old"),
        max_by("what", "when").alias("new"),
    )
    contributions_by_sign = create_map(lit(-1), "old", lit(1), "new")
    changed = cases.filter(~col("old").eqNullSafe(col("new")))
    deltas = changed.select(
        explode(contributions_by_sign).alias("n_cases", "what")
    ).filter(isnotnull("what"))
    return materialize(deltas.select("n_cases", "what.*"))


def _apply_deltas(counts: DataFrame, deltas: DataFrame, *keys: str) -> DataFrame:
    """Apply signed deltas to the counts, dropping keys with no remaining cases."""
    measures = counts.drop(*keys, "n_cases").columns
    signed = deltas.withColumns({name: col(name) * col("n_cases") for name in measures})
    combined = counts.unionByName(signed.select(counts.columns))
    sums = (F.sum(name).alias(name) for name in ("n_cases", *measures))
    return combined.groupBy(*keys).agg(*sums).filter(col("n_cases") > 0)


def update_court_counts(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply deltas to the case and match counts per raw court abbreviation."""
    return _apply_deltas(counts, deltas, "court_abbr")


def update_date_counts(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply deltas to the case, hit and token counts per plotted word and decision date."""
    word_deltas = deltas.select("*", posexplode("hits").alias("word_pos", "n_hits"))
    return _apply_deltas(counts, word_deltas, "word_pos", "decision_date")
