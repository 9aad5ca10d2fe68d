"""Streaming jobs that incrementally update reports and alerts as cases arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from docketlens.functions.dates import year_partition
from docketlens.functions.numbers import safe_divide
from docketlens.operators.filters import filter_resolved
from docketlens.operators.frequency import term_counts_by_date, with_frequency
from docketlens.operators.geography import (
    count_matches,
    is_match,
    join_cases_geo,
    share_of_total,
)
from docketlens.operators.joins import lookup_join
from docketlens.operators.matching import match_terms
from docketlens.plans import shared_sql as sql
from docketlens.sources.incremental import AppendTable, UpsertTable, upsert_by
from docketlens.sources.tables import read_table_or_empty, scan_table, write_table
from docketlens.sources.workspace import new_scratch_path
from docketlens.streaming.runner import (
    run_available_now,
    create_small_state_session,
    read_stream,
)

_DASHBOARD_SCHEMA = "state_abbr string, n_cases bigint, share double, n_matching bigint, match_rate double"
_SERIES_SCHEMA = "word string, decision_date string, n_hits bigint, n_tokens bigint, frequency double, year int"


def stream_state_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, word: str = "women"
) -> DataFrame:
    """Maintain each state's case count, share and match rate for ``word`` in ``state_dashboard``.

    The state store holds two counts per court. These are rejoined to states in every batch, so
    correcting a court also reassigns its earlier cases. ``word`` is fixed for a given ``out_dir``.
    """
    out_dir = out_dir or new_scratch_path(spark, "stream")

    def refresh_dashboard(court_counts: DataFrame, batch_id: int) -> None:
        courts, states = (
            scan_table(spark, data_dir, name) for name in ("courts", "states")
        )
        state_counts = (
            join_cases_geo(court_counts, courts, states)
            .groupBy("state_abbr")
            .agg(
                F.sum("n_cases").alias("n_cases"),
                F.sum("n_matching").alias("n_matching"),
            )
        )
        dashboard = share_of_total(state_counts).select(
            *("state_abbr", "n_cases", "share", "n_matching"),
            safe_divide("n_matching", "n_cases").alias("match_rate"),
        )
        write_table(dashboard, out_dir, "state_dashboard")

    cases = filter_resolved(
        read_stream(create_small_state_session(spark), data_dir, "cases")
    )
    counts = count_matches(cases.select("court_id", is_match(word)), "court_id")
    run_available_now(counts, out_dir, "state_dashboard", refresh_dashboard, "complete")
    return read_table_or_empty(spark, out_dir, "state_dashboard", _DASHBOARD_SCHEMA)


STREAM_STATE_DASHBOARD_SQL = f"""
SELECT state_abbr, count(*) AS n_cases, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER ({sql.has("women")}) AS n_matching, n_matching / n_cases AS match_rate
FROM {sql.GEOLOCATED_CASES} GROUP BY state_abbr
"""


def stream_word_frequency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    words: Sequence[str] = ("woman", "women", "gender"),
) -> DataFrame:
    """Maintain each word's frequency per decision date in ``word_frequencies``.

    Each batch upserts the dates it has cases for, regardless of age. ``words`` is fixed for a given
    ``out_dir``. Returns the time series so far.
    """
    out_dir = out_dir or new_scratch_path(spark, "stream")
    table = UpsertTable(spark, out_dir, "word_frequencies", _SERIES_SCHEMA, "year")

    def upsert_frequencies(updates: DataFrame, batch_id: int) -> None:
        frequencies = with_frequency(updates).withColumn(
            "year", year_partition("decision_date")
        )
        table.upsert(frequencies, batch_id, upsert_by("word", "decision_date"))

    cases = read_stream(create_small_state_session(spark), data_dir, "cases")
    counts = term_counts_by_date(cases, sorted(set(words)))
    run_available_now(counts, out_dir, "word_frequencies", upsert_frequencies, "update")
    return table.read().drop("year")


STREAM_WORD_FREQUENCY_SQL = f"""
SELECT word, decision_date, n_hits, n_tokens, n_hits / nullif(n_tokens, 0) AS frequency
FROM {sql.word_counts(["woman", "women", "gender"])}
"""


def stream_search_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a row to ``alerts`` for each match between an incoming case and a saved search.

    Saved searches are reloaded in every batch. Returns all alerts so far, aggregated per search.
    """
    out_dir = out_dir or new_scratch_path(spark, "stream")
    alerts = AppendTable(spark, out_dir, "alerts", "term_id bigint, case_id bigint")

    def append_alerts(cases: DataFrame, batch_id: int) -> None:
        terms = scan_table(spark, data_dir, "search_terms")
        alerts.append(
            lookup_join(match_terms(cases, terms, ["case_id"]), terms, "term"), batch_id
        )

    run_available_now(
        read_stream(spark, data_dir, "cases"), out_dir, "alerts", append_alerts
    )
    return (
        alerts.read()
        .groupBy("term_id")
        .agg(
            count("*").alias("n_alerts"),
            F.min("case_id").alias("first_case_id"),
            F.max("case_id").alias("last_case_id"),
        )
    )


STREAM_SEARCH_ALERTS_SQL = f"""
WITH folded AS MATERIALIZED (SELECT case_id, {sql.fold("body")} AS text FROM cases)
SELECT term_id, count(*) AS n_alerts, min(case_id) AS first_case_id, max(case_id) AS last_case_id
FROM search_terms JOIN folded ON {sql.has_term("text", "term")} GROUP BY ALL
"""
