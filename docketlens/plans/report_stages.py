"""Report stages exposed as standalone jobs, for inspecting a chart's intermediate results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from docketlens.functions import text
from docketlens.operators import filters, frequency, geography
from docketlens.plans import shared_sql as sql
from docketlens.plans.inputs import open_for_search, scan_partitioned_cases
from docketlens.sources.tables import open_database, scan_table

_WORDS = ("woman", "women", "gender")
_HEADING_COLUMNS = ("case_id", "case_abbr", "decision_date", "court_id")
_CASE_GEO_COLUMNS = (
    "case_id",
    "case_abbr",
    "court_name",
    "citation",
    "state_abbr",
    "state_name",
)


def filter_contains(
    spark: SparkSession, data_dir: str, word: str = "wom_n%employer"
) -> DataFrame:
    """List all cases, geolocated or not, that contain a word, phrase or pattern."""
    return filters.filter_contains(scan_table(spark, data_dir, "cases"), word).select(
        *_HEADING_COLUMNS
    )


FILTER_CONTAINS_SQL = f"""
SELECT {", ".join(_HEADING_COLUMNS)} FROM cases WHERE {sql.matches_wildcard("body", "'%wom_n%employer%'")}
"""


def filter_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cases that were linked to a district court."""
    return filters.filter_resolved(
        scan_table(spark, data_dir, "cases", _HEADING_COLUMNS)
    )


FILTER_RESOLVED_SQL = (
    f"SELECT {', '.join(_HEADING_COLUMNS)} FROM cases WHERE court_id IS NOT NULL"
)


def join_cases_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the geolocated cases used in the state reports, joined to their court and state."""
    return geography.get_geolocated_cases(
        open_database(spark, data_dir), "case_abbr"
    ).select(*_CASE_GEO_COLUMNS)


JOIN_CASES_GEO_SQL = (
    f"SELECT {', '.join(_CASE_GEO_COLUMNS)} FROM {sql.GEOLOCATED_CASES}"
)


def sort_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all geolocated cases, sorted by state."""
    return geography.sort_by_state(join_cases_geo(spark, data_dir))


SORT_BY_STATE_SQL = f"{JOIN_CASES_GEO_SQL} ORDER BY state_abbr, case_id"


def count_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the geolocated cases, the denominator for all case shares."""
    return geography.count_cases(open_database(spark, data_dir))


COUNT_CASES_SQL = f"SELECT count(*) AS n_cases FROM {sql.GEOLOCATED_CASES}"


def count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per state, the denominator for state match rates."""
    return geography.count_by_state(open_database(spark, data_dir))


COUNT_BY_STATE_SQL = f"""
SELECT state_abbr, min(state_name) AS state_name, count(*) AS n_cases FROM {sql.GEOLOCATED_CASES} GROUP BY 1
"""


def count_matching_by_state(
    spark: SparkSession, data_dir: str, word: str = "gender"
) -> DataFrame:
    """Count the cases that contain a word per state, omitting states with no matches."""
    return geography.count_matching_by_state(
        open_for_search(spark, data_dir, word), word
    )


COUNT_MATCHING_BY_STATE_SQL = f"""
SELECT state_abbr, count(*) AS n_matching FROM {sql.GEOLOCATED_CASES} WHERE {sql.has("gender")} GROUP BY 1
"""


def zero_fill_matches(
    spark: SparkSession, data_dir: str, word: str = "gender"
) -> DataFrame:
    """Return total and matching case counts per state, filling missing match counts with 0."""
    matches = count_matching_by_state(spark, data_dir, word)
    return geography.zero_fill_matches(count_by_state(spark, data_dir), matches)


ZERO_FILL_MATCHES_SQL = f"""
SELECT state_abbr, state_name, n_cases, coalesce(n_matching, 0) AS n_matching
FROM ({COUNT_BY_STATE_SQL}) LEFT JOIN ({COUNT_MATCHING_BY_STATE_SQL}) USING (state_abbr)
"""


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all geolocated cases by state and court."""
    states, courts, cases = open_database(spark, data_dir)
    geolocated_counts = geography.join_cases_geo(
        geography.count_by_court(cases), courts, states
    )
    by_court = geolocated_counts.select(
        "state_abbr", "court_id", "court_name", "n_cases"
    )
    return geography.share_of_total(by_court)


SHARE_OF_TOTAL_SQL = f"""
SELECT state_abbr, court_id, court_name, count(*) AS n_cases,
       count(*) / sum(count(*)) OVER () AS share
FROM {sql.GEOLOCATED_CASES} GROUP BY state_abbr, court_id, court_name
"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each case body into the tokens used to compute word frequencies."""
    return scan_partitioned_cases(spark, data_dir).select(
        "case_id", text.tokenize("body").alias("tokens")
    )


TOKENIZE_SQL = f"""
SELECT case_id, CASE WHEN body IS NOT NULL THEN {sql.TOKENS} END AS tokens FROM cases
"""


def filter_token_equals(
    spark: SparkSession, data_dir: str, word: str = "woman"
) -> DataFrame:
    """List each token matching a word, with its case and zero-based position (``place``)."""
    tokens = posexplode(text.tokenize("body")).alias("place", "token")
    positions = scan_partitioned_cases(spark, data_dir).select(
        "case_id", "decision_date", tokens
    )
    return filters.filter_token_equals(positions, word)


FILTER_TOKEN_EQUALS_SQL = f"""
SELECT * FROM (
    SELECT case_id, decision_date, (generate_subscripts(tokens, 1) - 1)::INTEGER AS place,
           unnest(tokens) AS token
    FROM (SELECT case_id, decision_date, {sql.TOKENS} AS tokens FROM cases))
WHERE token = 'woman'
"""


def dates_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the decision dates in first-seen (chart axis) order, without reading the case text."""
    dates = frequency.dates_first_seen(scan_table(spark, data_dir, "cases"))
    return dates.orderBy("first_case_id")


DATES_FIRST_SEEN_SQL = """
SELECT decision_date, min(case_id) AS first_case_id FROM cases GROUP BY 1 ORDER BY 2
"""


def word_date_grid(
    spark: SparkSession, data_dir: str, words: Sequence[str] = _WORDS
) -> DataFrame:
    """Return every combination of word and distinct decision date, one row per chart point."""
    dates = scan_table(spark, data_dir, "cases", ["decision_date"]).distinct()
    return frequency.word_date_grid(dates, words)


WORD_DATE_GRID_SQL = (
    f"SELECT word_pos, word, decision_date FROM {sql.word_counts(list(_WORDS))}"
)


def tokens_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per decision date, the denominator for word frequencies."""
    return frequency.tokens_by_date(scan_partitioned_cases(spark, data_dir)).select(
        "decision_date", "n_tokens"
    )


TOKENS_BY_DATE_SQL = f"""
SELECT decision_date, sum(len({sql.TOKENS}))::BIGINT AS n_tokens FROM cases GROUP BY 1
"""


def term_counts_by_date(
    spark: SparkSession, data_dir: str, words: Sequence[str] = _WORDS
) -> DataFrame:
    """Return the hit count and total token count for each word and decision date."""
    return frequency.term_counts_by_date(scan_partitioned_cases(spark, data_dir), words)


TERM_COUNTS_BY_DATE_SQL = (
    f"SELECT * EXCLUDE (first_case_id) FROM {sql.word_counts(list(_WORDS))}"
)
