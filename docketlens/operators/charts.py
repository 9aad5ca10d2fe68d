"""Build plot-ready datasets for the four charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from docketlens.functions.dates import calendar_day
from docketlens.functions.numbers import round_rate
from docketlens.functions.text import format_display_label
from docketlens.operators.frequency import (
    dates_first_seen,
    term_counts_by_date,
    with_frequency,
)
from docketlens.operators.geography import (
    match_rate_by_state,
    find_matching_cases,
    get_geolocated_cases,
)
from docketlens.operators.joins import null_safe_left_join
from docketlens.operators.ordering import number_rows
from docketlens.operators.sizing import broadcast_if_small, spread
from docketlens.sources.tables import Database
from docketlens.sources.workspace import materialize


def build_case_count_map_data(db: Database) -> DataFrame:
    """Return ``location, value``: each state's abbreviation and case count."""
    location = col("state_abbr").alias("location")
    return get_geolocated_cases(db).groupBy(location).agg(count("*").alias("value"))


def build_match_rate_map_data(db: Database, word: str) -> DataFrame:
    """Return ``location, value``: each state's abbreviation and match rate to two decimals."""
    return match_rate_by_state(db, word).select(
        col("state_abbr").alias("location"), round_rate("match_rate").alias("value")
    )


def format_display_rows(
    geolocated_cases: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Format geolocated cases for display, numbered by state and case id within each group."""
    formatted = geolocated_cases.select(
        *within,
        "state_abbr",
        "case_id",
        "case_name",
        "case_abbr",
        format_display_label("court_name", "citation").alias("court"),
        format_display_label("state_name", "state_abbr").alias("state"),
    )
    numbered = number_rows(formatted, ["state_abbr", "case_id"], "row_no", within)
    return numbered.select(
        *within, "row_no", "case_name", "case_abbr", "court", "state"
    )


def build_case_table_data(db: Database, word: str) -> DataFrame:
    """Return ``row_no, case_name, case_abbr, court, state`` for matching geolocated cases."""
    return format_display_rows(materialize(find_matching_cases(db, word)))


def build_series_points(counts: DataFrame, cases: DataFrame) -> DataFrame:
    """Add ``frequency``, ``day`` and ``point_no`` to word counts per decision date.

    Points are numbered by their date's first occurrence in ``cases``, consistently across words.
    """
    date_axis = number_rows(
        dates_first_seen(cases), ["first_case_id"], "point_no"
    ).select(
        "decision_date",
        col("point_no").cast("int").alias("point_no"),
        calendar_day("decision_date").alias("day"),
    )
    return null_safe_left_join(
        with_frequency(counts), broadcast_if_small(date_axis), ["decision_date"]
    )


def build_frequency_series_data(cases: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return one series per word as ``word_pos, word, point_no, decision_date, day, frequency``."""
    points = build_series_points(
        term_counts_by_date(spread(cases, "case_id"), words), cases
    )
    return points.select(
        "word_pos", "word", "point_no", "decision_date", "day", "frequency"
    )


def to_report_metrics(
    report: str,
    df: DataFrame,
    word: Column,
    label_column: str = "location",
    value_column: str = "value",
) -> DataFrame:
    """Project chart data to a common ``report, word, label, value`` schema so it can be unioned."""
    projected = df.select(
        lit(report), word.cast("string"), label_column, col(value_column).cast("double")
    )
    return projected.toDF("report", "word", "label", "value")
