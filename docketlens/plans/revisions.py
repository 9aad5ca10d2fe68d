"""Incremental updates of saved reports from new and corrected cases."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from docketlens.functions.numbers import safe_divide, round_rate
from docketlens.operators import deliveries, tallies
from docketlens.operators.changes import diff_by_key
from docketlens.operators.charts import to_report_metrics
from docketlens.operators.frames import union_all
from docketlens.operators.frequency import with_frequency, word_array
from docketlens.operators.geography import join_cases_geo
from docketlens.operators.loading import resolve_case_court
from docketlens.operators.parallel import run_concurrently
from docketlens.operators.requests import ALL_CASES, MAP_MATCHING, TIME_PLOT
from docketlens.plans import shared_sql as sql
from docketlens.sources import files
from docketlens.sources.incremental import MergeOnReadTable
from docketlens.sources.snapshots import find_version
from docketlens.sources.tables import (
    read_table_or_empty,
    read_saved,
    replacing,
    scan_table,
)
from docketlens.sources.workspace import new_scratch_path, release


def reported_cases(spark: SparkSession, out_dir: str) -> MergeOnReadTable:
    """Return the case table backing the reports ``revise_reports`` maintains in ``out_dir``."""
    schema = f"{deliveries.SCHEMA}, {tallies.CONTRIBUTION_SCHEMA}"
    return MergeOnReadTable(spark, out_dir, "reported_cases", schema, deliveries.latest)


def revise_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    map_word: str = "women",
    plot_words: Sequence[str] = ("woman", "women", "gender"),
) -> DataFrame:
    """Apply downloads to the saved maps and word trends, and return a diff of their metrics.

    Reports count the latest delivery of each source case. ``case_count_map``, ``match_rate_map``
    and ``word_frequency`` are built from the cached pages, then updated with the cases that the
    downloads add or replace. The ``from_cache`` subdirectory holds the baseline built from cached
    pages only. Each run ingests the rows added to either source table since the previous run.

    Returns one row per ``report, word, label`` with its baseline ``old_value``, its ``new_value``,
    and an ``outcome`` of ``added``, ``removed``, ``changed`` or ``kept``.
    """
    out_dir = (out_dir or new_scratch_path(spark, "reports")).rstrip("/")
    cases = reported_cases(spark, out_dir)
    baseline_dir = f"{out_dir}/from_cache"
    _require_same_words(spark, out_dir, [map_word, *plot_words])
    add_contributions = partial(
        tallies.with_contributions, map_word=map_word, plot_words=plot_words
    )

    def ingest_table(name: str) -> None:
        deliveries.ingest_new_deliveries(
            scan_table(spark, data_dir, name), name, cases, out_dir, add_contributions
        )

    def update_reports(report_dir: str, history: DataFrame) -> None:
        _update_saved_reports(
            history, cases.next_batch(), data_dir, report_dir, plot_words
        )

    def read_metrics(report_dir: str) -> DataFrame:
        read_report = partial(read_saved, spark, report_dir)
        trend = read_report("word_frequency").drop("word_pos").distinct()
        return union_all(
            to_report_metrics(ALL_CASES, read_report("case_count_map"), lit(None)),
            to_report_metrics(
                MAP_MATCHING, read_report("match_rate_map"), lit(map_word)
            ),
            to_report_metrics(
                TIME_PLOT, trend, col("word"), "decision_date", "frequency"
            ),
        )

    ingest_table("case_pages")
    run_concurrently(
        spark,
        lambda: update_reports(
            baseline_dir, cases.history().filter(~col("is_download"))
        ),
        lambda: update_reports(out_dir, cases.history()),
    )
    ingest_table("fetched_pages")
    update_reports(out_dir, cases.history())
    keys = ["report", "word", "label"]
    value_columns = (
        col(f"{side}.value").alias(f"{side}_value") for side in ("old", "new")
    )
    return diff_by_key(read_metrics(baseline_dir), read_metrics(out_dir), keys).select(
        *keys, *value_columns, "outcome"
    )


def _require_same_words(spark: SparkSession, out_dir: str, words: list[str]) -> None:
    """Record the report words on the first run, and raise if a later run uses different ones."""
    path = f"{out_dir}/reported_words.json"
    if not files.exists(spark, path):
        files.create_text_file(spark, path, json.dumps(words))
    elif (stored_words := json.loads(files.read_text(spark, path))) != words:
        raise ValueError(
            f"This folder reports on {stored_words}. Other words need another folder."
        )


def _update_saved_reports(
    history: DataFrame,
    n_batches: int,
    data_dir: str,
    report_dir: str,
    plot_words: Sequence[str],
) -> None:
    """Update the saved counts and reports to cover the first ``n_batches`` delivery batches.

    The tables are committed atomically with the batch count, so each batch is applied exactly once.
    """
    spark = history.sparkSession
    deltas = tallies.compute_signed_deltas(
        history, find_version(spark, report_dir).notes.get("batches", 0)
    )
    with replacing(spark, report_dir, batches=n_batches) as save:

        def update_maps() -> None:
            stored_counts = read_table_or_empty(
                spark, report_dir, "court_counts", tallies.COURT_COUNTS_SCHEMA
            )
            counts = save(
                tallies.update_court_counts(stored_counts, deltas), "court_counts"
            )
            courts, states = (
                scan_table(spark, data_dir, name) for name in ("courts", "states")
            )
            geolocated = join_cases_geo(
                resolve_case_court(counts, courts), courts, states
            )
            by_state = geolocated.groupBy(col("state_abbr").alias("location"))
            rate = round_rate(safe_divide(F.sum("n_matching"), F.sum("n_cases")))
            save(by_state.agg(F.sum("n_cases").alias("value")), "case_count_map")
            save(by_state.agg(rate.alias("value")), "match_rate_map")

        def update_trends() -> None:
            stored_counts = read_table_or_empty(
                spark, report_dir, "date_counts", tallies.DATE_COUNTS_SCHEMA
            )
            counts = save(
                tallies.update_date_counts(stored_counts, deltas), "date_counts"
            )
            word = get(word_array(plot_words), "word_pos").alias("word")
            trend = with_frequency(counts).select(
                "word_pos", word, "decision_date", "frequency"
            )
            save(trend, "word_frequency")

        run_concurrently(spark, update_maps, update_trends)
    release(deltas)


def _report_metrics_sql(cases: str) -> str:
    return f"""(
    WITH latest AS MATERIALIZED (
        SELECT decision_date, body, {sql.TOKENS} AS tokens,
               (SELECT min(court_id) FROM courts
                WHERE {sql.matches_wildcard("citation", "court_abbr")}) AS court_id
        FROM {cases}),
    counts AS (
        SELECT state_abbr, count(*) AS n_cases, count(*) FILTER ({sql.has("women")}) AS n_matching
        FROM latest JOIN courts USING (court_id) JOIN states USING (state_id) GROUP BY ALL)
    SELECT 'all_cases' AS report, NULL AS word, state_abbr AS label, n_cases::DOUBLE AS value
    FROM counts
    UNION ALL
    SELECT 'map_matching', 'women', state_abbr, printf('%.2f', n_matching / n_cases)::DOUBLE
    FROM counts
    UNION ALL
    SELECT 'time_plot', word, decision_date,
           sum(len(list_filter(tokens, lambda t: t = word))) / nullif(sum(len(tokens)), 0)
    FROM (SELECT *, unnest(['woman', 'women', 'gender']) AS word FROM latest) GROUP BY ALL)"""


REVISE_REPORTS_SQL = f"""
SELECT coalesce(a.report, b.report) AS report, coalesce(a.word, b.word) AS word,
       coalesce(a.label, b.label) AS label, a.value AS old_value, b.value AS new_value,
       CASE WHEN a.report IS NULL THEN 'added' WHEN b.report IS NULL THEN 'removed'
            WHEN a.value IS DISTINCT FROM b.value THEN 'changed' ELSE 'kept' END AS outcome
FROM {_report_metrics_sql(sql.latest_deliveries("NOT is_download"))} a
FULL JOIN {_report_metrics_sql(sql.latest_deliveries())} b ON a.report = b.report
    AND a.word IS NOT DISTINCT FROM b.word AND a.label IS NOT DISTINCT FROM b.label
"""
