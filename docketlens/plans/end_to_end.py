"""The end-to-end pipeline from raw inputs to the four reports, as a single job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from docketlens.functions.text import format_display_label
from docketlens.operators.charts import to_report_metrics
from docketlens.operators.frames import union_all
from docketlens.operators.joins import lookup_join
from docketlens.operators.loading import build_courts, build_states, resolve_case_court
from docketlens.operators.ordering import assign_ids
from docketlens.operators.parallel import run_concurrently
from docketlens.operators.requests import (
    ALL_CASES,
    CASES_MATCHING,
    MAP_MATCHING,
    TIME_PLOT,
)
from docketlens.plans import reports
from docketlens.plans.harvesting import harvest_cases
from docketlens.sources.tables import Database, replacing, scan_table
from docketlens.sources.workspace import materialize, new_scratch_path


def harvest_to_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    map_word: str = "women",
    table_word: str = "gender",
    plot_words: Sequence[str] = ("woman", "women", "gender"),
) -> DataFrame:
    """Harvest the cases, build the three tables from them, and save the four reports.

    All output is written to ``out_dir``. The page cache persists between runs and everything else
    is overwritten, so rerunning recovers from an interrupted run. Returns each ``report``'s metrics
    as ``word, label, value``; for the case table, these are its row counts per state.
    """
    out_dir = out_dir or new_scratch_path(spark, "database")
    db = _build_from_harvests(spark, data_dir, out_dir)
    case_counts, match_rates, case_table, series = run_concurrently(
        spark,
        lambda: reports.case_count_map(spark, out_dir, out_dir),
        lambda: reports.match_rate_map(spark, out_dir, out_dir, map_word),
        lambda: reports.case_table_report(spark, out_dir, out_dir, table_word),
        lambda: reports.frequency_series_report(spark, out_dir, out_dir, plot_words),
    )
    row_counts = _count_rows_by_state(case_table, db.states)
    return union_all(
        to_report_metrics(ALL_CASES, case_counts, lit(None)),
        to_report_metrics(MAP_MATCHING, match_rates, lit(map_word)),
        to_report_metrics(CASES_MATCHING, row_counts, lit(table_word)),
        to_report_metrics(
            TIME_PLOT, series, col("word"), "decision_date", "frequency"
        ).distinct(),
    )


def _count_rows_by_state(table: DataFrame, states: DataFrame) -> DataFrame:
    """Count a display table's rows by the state in their label, returning ``location, value``."""
    states_by_label = states.groupBy(
        format_display_label("state_name", "state_abbr").alias("state")
    )
    locations = states_by_label.agg(F.min("state_abbr").alias("location"))
    counts = lookup_join(table.groupBy("state").count(), locations, "state")
    return counts.groupBy("location").agg(F.sum("count").alias("value"))


def _build_from_harvests(spark: SparkSession, data_dir: str, out_dir: str) -> Database:
    """Replace the three tables together, assigning case IDs by harvest, page and position."""
    visit_key = struct("harvest_id", "step")
    cases = harvest_cases(spark, data_dir, out_dir).withColumn("visit", visit_key)
    row_counts = materialize(cases.groupBy("visit").agg(count("*").alias("n_rows")))
    with replacing(spark, out_dir) as save:
        states = build_states(scan_table(spark, data_dir, "state_lines"), save)
        courts = build_courts(scan_table(spark, data_dir, "court_pages"), states, save)
        cases_with_ids = assign_ids(
            resolve_case_court(cases, courts), row_counts, "visit", "pos", "case_id"
        )
        return Database(states, courts, save(cases_with_ids, "cases"))
