"""The four report jobs. Each overwrites one chart's data and returns the saved table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docketlens.operators import charts
from docketlens.operators.requests import CASES_MATCHING, MAP_MATCHING, TIME_PLOT, USAGE
from docketlens.plans import shared_sql as sql
from docketlens.plans.inputs import open_for_search
from docketlens.sources.tables import open_database, scan_table, write_table
from docketlens.sources.workspace import new_scratch_path


def _require_words(command: str, words: Sequence[str]) -> None:
    if not words or isinstance(words, str) or not all(words):
        raise ValueError(f"Usage: {USAGE[command]}")


def case_count_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the map data for case counts per state to ``case_count_map``."""
    data = charts.build_case_count_map_data(open_database(spark, data_dir))
    return write_table(
        data, out_dir or new_scratch_path(spark, "reports"), "case_count_map"
    )


CASE_COUNT_MAP_SQL = f"""
SELECT state_abbr AS location, count(*) AS value FROM {sql.GEOLOCATED_CASES} GROUP BY ALL
"""


def match_rate_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, word: str = "women"
) -> DataFrame:
    """Write the map data for a word's match rate per state to ``match_rate_map``."""
    _require_words(MAP_MATCHING, [word])
    data = charts.build_match_rate_map_data(
        open_for_search(spark, data_dir, word), word
    )
    return write_table(
        data, out_dir or new_scratch_path(spark, "reports"), "match_rate_map"
    )


MATCH_RATE_MAP_SQL = f"""
SELECT state_abbr AS location,
       printf('%.2f', count(*) FILTER ({sql.has("women")}) / count(*))::DOUBLE AS value
FROM {sql.GEOLOCATED_CASES} GROUP BY ALL
"""


def case_table_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, word: str = "gender"
) -> DataFrame:
    """Write the cases that contain a word to ``case_table``, formatted for display."""
    _require_words(CASES_MATCHING, [word])
    data = charts.build_case_table_data(
        open_for_search(spark, data_dir, word), word
    ).orderBy("row_no")
    saved = write_table(
        data, out_dir or new_scratch_path(spark, "reports"), "case_table"
    )
    return saved.orderBy("row_no")


CASE_TABLE_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY state_abbr, case_id) AS row_no, case_name, case_abbr,
       court_name || ' (' || citation || ')' AS court,
       state_name || ' (' || state_abbr || ')' AS state
FROM {sql.GEOLOCATED_CASES} WHERE {sql.has("gender")} ORDER BY row_no
"""


def frequency_series_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    words: Sequence[str] = ("woman", "women", "gender"),
) -> DataFrame:
    """Write a line-chart series for each word to ``frequency_series``."""
    _require_words(TIME_PLOT, words)
    sort_keys = ("word_pos", "point_no")
    data = charts.build_frequency_series_data(
        scan_table(spark, data_dir, "cases"), words
    ).orderBy(*sort_keys)
    saved = write_table(
        data, out_dir or new_scratch_path(spark, "reports"), "frequency_series"
    )
    return saved.orderBy(*sort_keys)


FREQUENCY_SERIES_REPORT_SQL = f"""
SELECT word_pos, word,
       (row_number() OVER (PARTITION BY word_pos ORDER BY first_case_id))::INTEGER AS point_no,
       decision_date, {sql.DAY} AS day, n_hits / nullif(n_tokens, 0) AS frequency
FROM {sql.word_counts(["woman", "women", "gender"])} ORDER BY word_pos, point_no
"""
