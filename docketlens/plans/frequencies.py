"""Jobs that compute word and phrase frequencies over time, across the cases of all courts.

Frequencies are pooled: a period's hits divided by its total token count, or null if that is zero.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_size,
    coalesce,
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    when,
)

from docketlens.functions.dates import calendar_day
from docketlens.functions.text import adjacent_pairs, tokenize
from docketlens.operators import frequency
from docketlens.operators.frequency import (
    term_counts_by_date,
    with_frequency,
    with_month,
    count_word_table_hits,
)
from docketlens.operators.joins import lookup_join, cross_join_axis, zero_fill
from docketlens.operators.requests import TIME_PLOT, parse_requests, get_requested_words
from docketlens.plans import shared_sql as sql
from docketlens.plans.inputs import scan_partitioned_cases
from docketlens.sources.tables import scan_table
from docketlens.sources.workspace import materialize

_SAMPLE_WORDS = ("the", "women", "The", "qqzx", "due process", "the")


def word_frequency_by_date(
    spark: SparkSession, data_dir: str, words: Sequence[str] = _SAMPLE_WORDS
) -> DataFrame:
    """Compute the frequency of each of ``words`` for every decision date in the data.

    Matching is case-sensitive and on whole tokens, so a phrase always has 0 hits.
    """
    return frequency.word_frequency_by_date(
        scan_partitioned_cases(spark, data_dir), words
    )


WORD_FREQUENCY_BY_DATE_SQL = f"""
SELECT word_pos, word, decision_date, n_hits / nullif(n_tokens, 0) AS frequency
FROM {sql.word_counts(list(_SAMPLE_WORDS))}
"""


def word_list_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly frequency series for every word that appears in a plot request."""
    words = get_requested_words(
        parse_requests(scan_table(spark, data_dir, "command_lines")), TIME_PLOT
    )
    counts = count_word_table_hits(
        with_month(scan_partitioned_cases(spark, data_dir)), words, "month"
    )
    return with_frequency(counts).select("word", "month", "n_hits", "frequency")


WORD_LIST_FREQUENCY_SQL = f"""
WITH asked AS (
    SELECT DISTINCT unnest(parts[2:]) AS word
    FROM (SELECT {sql.tokens("line")} AS parts FROM command_lines) WHERE parts[1] = 'time_plot'),
hits AS (
    SELECT month, word, count(*) AS n
    FROM (SELECT month, unnest({sql.TOKENS}) AS word FROM {sql.CASES_WITH_MONTH}) GROUP BY ALL),
grid AS (
    SELECT month, n_tokens, unnest((SELECT list(word) FROM asked)) AS word
    FROM (SELECT month, sum(len({sql.TOKENS})) AS n_tokens FROM {sql.CASES_WITH_MONTH} GROUP BY 1))
SELECT word, month, coalesce(n, 0) AS n_hits, coalesce(n, 0) / nullif(n_tokens, 0) AS frequency
FROM grid LEFT JOIN hits USING (word, month)
"""


def phrase_frequency_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each saved multi-token search term per decision date.

    Bodies and phrases are joined on bigrams, a selective join key since few of a body's bigrams
    appear in any phrase. A phrase matches where all its bigrams imply the same start position.
    """
    phrases = (
        scan_table(spark, data_dir, "search_terms")
        .select("term_id", adjacent_pairs(tokenize("term")).alias("pairs"))
        .withColumn("n_pairs", array_size("pairs"))
        .filter(col("n_pairs") > 0)
    )
    phrase_bigrams = phrases.select(
        "term_id", "n_pairs", posexplode("pairs").alias("offset", "pair")
    )

    # Prepend a sentinel bigram that matches no phrase. Its row supplies the body's token count in
    # the same pass.
    bigrams = adjacent_pairs(array_prepend("tokens", ""))
    body_bigrams = (
        scan_partitioned_cases(spark, data_dir)
        .select("case_id", "decision_date", tokenize("body").alias("tokens"))
        .withColumn("n_tokens", coalesce(array_size("tokens"), lit(0)))
        .select("*", posexplode_outer(bigrams).alias("place", "pair"))
        .select("case_id", "decision_date", "n_tokens", "place", "pair.*")
    )
    is_hit = isnotnull("term_id")
    match_start = when(is_hit, struct("case_id", col("place") - col("offset"))).alias(
        "start"
    )
    counts = materialize(
        lookup_join(
            body_bigrams,
            phrase_bigrams.select("*", "pair.*").drop("pair"),
            ["first", "second"],
            "left",
        )
        .filter(is_hit | (coalesce("place", lit(0)) == 0))
        .groupBy("decision_date", "term_id", "n_pairs", match_start)
        .agg(count("*").alias("n_found"), F.sum("n_tokens").alias("n_tokens"))
        .filter(~is_hit | (col("n_found") == col("n_pairs")))
        .groupBy("decision_date", "term_id")
        .agg(count("*").alias("n_hits"), F.sum("n_tokens").alias("n_tokens"))
    )
    token_totals = counts.filter(~is_hit).select("decision_date", "n_tokens")
    grid = cross_join_axis(phrases.select("term_id"), token_totals)
    filled_counts = zero_fill(
        grid, counts.drop("n_tokens"), ["term_id", "decision_date"]
    )
    return with_frequency(filled_counts).select(
        "term_id", "decision_date", "n_hits", "frequency"
    )


PHRASE_FREQUENCY_BY_DATE_SQL = f"""
WITH phrases AS (
    SELECT term_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS part, len(parts) AS n
    FROM (SELECT term_id, {sql.tokens("term")} AS parts FROM search_terms) WHERE len(parts) > 1),
texts AS MATERIALIZED (SELECT case_id, decision_date, {sql.TOKENS} AS tokens FROM cases),
starts AS (
    SELECT term_id, decision_date FROM phrases
    JOIN (SELECT case_id, decision_date, unnest(tokens) AS token,
                 generate_subscripts(tokens, 1) AS place FROM texts) USING (token)
    GROUP BY term_id, n, decision_date, case_id, place - part HAVING count(*) = n),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT term_id) FROM phrases)) AS term_id
    FROM (SELECT decision_date, sum(len(tokens)) AS n_tokens FROM texts GROUP BY ALL))
SELECT g.term_id, g.decision_date, count(s.term_id) AS n_hits,
       count(s.term_id) / nullif(n_tokens, 0) AS frequency
FROM grid g LEFT JOIN starts s
ON s.term_id = g.term_id AND s.decision_date IS NOT DISTINCT FROM g.decision_date
GROUP BY g.term_id, g.decision_date, n_tokens
"""


def rolling_word_frequency(
    spark: SparkSession,
    data_dir: str,
    words: Sequence[str] = ("woman", "women", "gender"),
    days: int = 28,
) -> DataFrame:
    """Compute each word's frequency over a trailing window of ``days``, with no gaps in the dates.

    Only cases with a valid calendar date are included. Each day's counts are added to a running
    sum on that day and subtracted ``days`` later, so the sum is computed only at those change
    points and then forward-filled.
    """
    cases = scan_partitioned_cases(spark, data_dir).withColumn(
        "decided", calendar_day("decision_date")
    )
    daily_counts = term_counts_by_date(
        cases.dropna(subset="decided"), sorted(set(words)), "decided"
    )
    change_points = posexplode(array("decided", date_add("decided", days)))
    deltas = daily_counts.select("*", change_points.alias("leaves", "since"))

    word_window = Window.partitionBy("word")
    date_window = word_window.orderBy("since")
    sign = 1 - 2 * col("leaves")
    end_date = least(
        lead("since").over(date_window) - 1, F.max("decided").over(word_window)
    )
    running_sums = {
        name: F.sum(sign * col(name)).over(date_window)
        for name in ("n_hits", "n_tokens")
    }
    intervals = deltas.withColumns({"until": end_date, **running_sums}).filter(
        col("since") <= col("until")
    )
    day = explode(sequence("since", "until")).alias("day")
    return with_frequency(intervals.select("word", day, *running_sums))


ROLLING_WORD_FREQUENCY_SQL = f"""
WITH daily AS MATERIALIZED (
    SELECT word, {sql.DAY} AS decided, n_hits AS hits, n_tokens AS total
    FROM {sql.word_counts(["woman", "women", "gender"])} WHERE {sql.DAY} IS NOT NULL),
calendar AS (
    SELECT word, unnest(generate_series(min(decided), max(decided), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY word)
SELECT c.word, day, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       coalesce(sum(total), 0)::BIGINT AS n_tokens, sum(hits) / nullif(sum(total), 0) AS frequency
FROM calendar c LEFT JOIN daily d ON d.word = c.word AND decided BETWEEN day - 27 AND day
GROUP BY ALL
"""
