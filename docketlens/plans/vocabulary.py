"""Vocabulary-wide jobs: precomputed token counts, distinctive words and collocations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from docketlens.functions.numbers import safe_divide
from docketlens.functions.text import tokenize
from docketlens.operators.arrivals import find_new_rows
from docketlens.operators.frequency import (
    with_other_group_counts,
    count_listed_tokens,
    extract_neighbours,
    token_counts,
    count_token_hits,
    with_frequency,
    word_date_grid,
)
from docketlens.operators.geography import get_geolocated_cases
from docketlens.operators.joins import shuffle_join, zero_fill
from docketlens.operators.ordering import top_per_group
from docketlens.operators.sizing import spread
from docketlens.plans import shared_sql as sql
from docketlens.plans.inputs import open_partitioned_database, scan_partitioned_cases
from docketlens.sources import files
from docketlens.sources.case_pages import project_cases, scan_case_pages
from docketlens.sources.incremental import MergeOnReadTable
from docketlens.sources.tables import (
    read_saved,
    scan_table,
    get_table_path,
    write_table,
)
from docketlens.sources.workspace import materialize, new_scratch_path


def build_token_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Precompute token counts per decision date so trend queries can skip scanning case text.

    Overwrites the ``token_counts`` and ``date_totals`` tables. Returns one row per token with its
    hit, case and date counts, and its minimum and maximum dates, compared as strings.
    """
    out_dir = out_dir or new_scratch_path(spark, "token-counts")
    by_date = token_counts(scan_partitioned_cases(spark, data_dir), "decision_date")
    # Sort by token so lookups of a few tokens can skip most of a file using Parquet statistics.
    counts = write_table(by_date.sortWithinPartitions("token"), out_dir, "token_counts")
    dates = scan_table(spark, data_dir, "cases", ["decision_date"]).distinct()
    totals = counts.groupBy("decision_date").agg(F.sum("n_hits").alias("n_tokens"))
    write_table(zero_fill(dates, totals, ["decision_date"]), out_dir, "date_totals")
    return counts.groupBy("token").agg(
        F.sum("n_hits").alias("n_hits"),
        F.sum("n_cases").alias("n_cases"),
        count("*").alias("n_dates"),
        F.min("decision_date").alias("first_date"),
        F.max("decision_date").alias("last_date"),
    )


BUILD_TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS n_hits, count(DISTINCT case_id) AS n_cases,
       count(DISTINCT [decision_date]) AS n_dates, min(decision_date) AS first_date,
       max(decision_date) AS last_date
FROM (SELECT case_id, decision_date, unnest({sql.TOKENS}) AS token FROM cases) GROUP BY ALL
"""


def frequency_from_counts(
    spark: SparkSession, out_dir: str, words: Sequence[str]
) -> DataFrame:
    """Compute ``word_frequency_by_date`` from the tables written by ``build_token_counts``."""
    counts = read_saved(spark, out_dir, "token_counts").filter(
        col("token").isin(list(words))
    )
    hits = counts.select(col("token").alias("word"), "decision_date", "n_hits")
    grid = word_date_grid(read_saved(spark, out_dir, "date_totals"), words)
    frequencies = with_frequency(zero_fill(grid, hits, ["word", "decision_date"]))
    return frequencies.select("word_pos", "word", "decision_date", "frequency")


def merged_token_counts(spark: SparkSession, out_dir: str) -> MergeOnReadTable:
    """Open the table maintained by ``refresh_token_counts`` for reading or compaction."""

    def sum_counts(counts):
        sums = (F.sum(name).alias(name) for name in ("n_hits", "n_added"))
        return counts.groupBy("decision_date", "token").agg(*sums)

    schema = "decision_date string, token string, n_hits bigint, n_added bigint"
    return MergeOnReadTable(spark, out_dir, "merged_token_counts", schema, sum_counts)


def refresh_token_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge token counts from newly landed pages into ``merged_token_counts``.

    The first run bootstraps from ``token_counts`` in ``out_dir`` if available, otherwise from the
    stored cases. Each run then adds any unprocessed cached pages. Returns the total and distinct
    token counts per date, and how many of each were added from pages.
    """
    out_dir = out_dir or new_scratch_path(spark, "token-counts")
    table = merged_token_counts(spark, out_dir)
    pages = scan_table(spark, data_dir, "case_pages")
    if not table.next_batch():
        if files.is_write_complete(spark, get_table_path(out_dir, "token_counts")):
            base_counts = read_saved(spark, out_dir, "token_counts")
        else:
            base_counts = count_token_hits(
                scan_partitioned_cases(spark, data_dir), "decision_date"
            )
        table.add(base_counts.withColumn("n_added", lit(0)), "cases", spark.range(0))
    if unprocessed := find_new_rows(pages, "page_no", table, "case_pages"):
        pages, page_numbers = unprocessed
        new_counts = count_token_hits(
            project_cases(scan_case_pages(spread(pages, "page_no"))), "decision_date"
        )
        table.add(
            new_counts.withColumn("n_added", col("n_hits")), "case_pages", page_numbers
        )
    return (
        table.read()
        .groupBy("decision_date")
        .agg(
            F.sum("n_hits").alias("n_tokens"),
            F.sum("n_added").alias("n_added"),
            count("*").alias("n_distinct"),
            count_if(col("n_added") == col("n_hits")).alias("n_new_distinct"),
        )
    )


REFRESH_TOKEN_COUNTS_SQL = f"""
SELECT decision_date, count(*) AS n_tokens, count(*) FILTER (is_new) AS n_added,
       count(DISTINCT token) AS n_distinct,
       count(DISTINCT token) - count(DISTINCT token) FILTER (NOT is_new) AS n_new_distinct
FROM (SELECT decision_date, unnest({sql.TOKENS}) AS token, false AS is_new FROM cases
      UNION ALL SELECT decision_date, unnest({sql.TOKENS}), true FROM {sql.page_cases()})
GROUP BY ALL
"""


def distinctive_words_by_state(
    spark: SparkSession, data_dir: str, top: int = 10, min_cases: int = 3
) -> DataFrame:
    """Return the tokens most overrepresented in each state's opinions relative to other states.

    ``lift`` is a token's frequency in the state divided by its frequency elsewhere. Both
    out-of-state counts use add-one smoothing, so lift stays finite for tokens unique to a state.
    """
    geolocated_cases = get_geolocated_cases(
        open_partitioned_database(spark, data_dir), "body"
    )
    counts = with_other_group_counts(
        token_counts(geolocated_cases, "state_abbr"), "state_abbr"
    )
    hits = col("n_hits")
    other_hits = col("other_hits") + 1
    lift = (hits / col("n_tokens")) / (other_hits / (col("other_tokens") + 1))
    candidates = counts.filter(col("n_cases") >= min_cases)
    order = [desc(hits / other_hits), "token"]
    ranked = top_per_group(candidates, "state_abbr", order, top, "word_rank")
    return ranked.select(
        "state_abbr", "word_rank", "token", "n_hits", lift.alias("lift")
    )


DISTINCTIVE_WORDS_BY_STATE_SQL = f"""
WITH counts AS (
    SELECT state_abbr, token, count(*) AS n_hits, count(DISTINCT case_id) AS n_cases,
           sum(count(*)) OVER (PARTITION BY token) - count(*) AS other_hits,
           sum(count(*)) OVER (PARTITION BY state_abbr) AS n_tokens,
           sum(count(*)) OVER () AS all_tokens
    FROM (SELECT state_abbr, case_id, unnest({sql.TOKENS}) AS token FROM {sql.GEOLOCATED_CASES})
    GROUP BY state_abbr, token)
SELECT state_abbr,
       (row_number() OVER (PARTITION BY state_abbr
                           ORDER BY n_hits / (other_hits + 1) DESC, token))::INTEGER AS word_rank,
       token, n_hits, (n_hits / n_tokens) / ((other_hits + 1) / (all_tokens - n_tokens + 1)) AS lift
FROM counts WHERE n_cases >= 3 QUALIFY word_rank <= 10
"""


def word_collocates(
    spark: SparkSession,
    data_dir: str,
    words: Sequence[str] = ("woman", "women", "gender"),
    radius: int = 5,
    top: int = 25,
    min_pairs: int = 5,
) -> DataFrame:
    """Return the top collocates within ``radius`` tokens on either side of each word.

    ``lift`` is a token's frequency among the word's neighbours divided by its corpus frequency.
    """
    cases = scan_partitioned_cases(spark, data_dir)
    contains_any_word = lit(False)
    for word in words:
        contains_any_word |= col("body").contains(word)
    pairs = materialize(
        extract_neighbours(
            cases.filter(contains_any_word), tokenize("body"), words, radius
        )
        .groupBy(col("centre").alias("word"), col("neighbour").alias("token"))
        .agg(count("*").alias("n_pairs"))
    )
    totals = pairs.groupBy("word").agg(F.sum("n_pairs").alias("all_pairs"))
    candidates = pairs.filter(col("n_pairs") >= min_pairs)
    hits = count_listed_tokens(cases, candidates.select(col("token").alias("word")))

    counts = shuffle_join(candidates, hits.withColumnRenamed("word", "token"), "token")
    order = [desc(safe_divide("n_pairs", "n_hits")), "token"]
    ranked = shuffle_join(
        top_per_group(counts, "word", order, top, "word_rank"), totals, "word"
    )
    lift = safe_divide("n_pairs", "all_pairs") / safe_divide(
        "n_hits", hits.agg(F.sum("n_hits")).scalar()
    )
    return ranked.select("word", "word_rank", "token", "n_pairs", lift.alias("lift"))


WORD_COLLOCATES_SQL = f"""
WITH places AS MATERIALIZED (
    SELECT case_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT case_id, {sql.TOKENS} AS tokens FROM cases)),
around AS (
    SELECT case_id, token AS word, place + unnest([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]) AS place
    FROM places WHERE token IN ('woman', 'women', 'gender')),
pairs AS (
    SELECT word, token, count(*) AS n_pairs, sum(count(*)) OVER (PARTITION BY word) AS all_pairs
    FROM around JOIN places USING (case_id, place) GROUP BY word, token)
SELECT word,
       (row_number() OVER (PARTITION BY word ORDER BY n_pairs / n DESC, token))::INTEGER
           AS word_rank,
       token, n_pairs, (n_pairs / all_pairs) / (n / (SELECT count(*) FROM places)) AS lift
FROM pairs JOIN (SELECT token, count(*) AS n FROM places GROUP BY ALL) USING (token)
WHERE n_pairs >= 5 QUALIFY word_rank <= 25
"""
