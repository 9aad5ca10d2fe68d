"""Batch execution of a table of user-entered report commands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from docketlens.functions.numbers import round_rate
from docketlens.operators import charts
from docketlens.operators.frames import union_all
from docketlens.operators.frequency import count_word_table_hits
from docketlens.operators.geography import (
    get_geolocated_cases,
    find_geolocated_term_matches,
    term_rates_by_state,
)
from docketlens.operators.joins import lookup_join
from docketlens.operators.parallel import run_concurrently
from docketlens.operators.requests import (
    ALL_CASES,
    CASES_MATCHING,
    MAP_MATCHING,
    TIME_PLOT,
    parse_requests,
    get_rejected_requests,
    get_requested_words,
)
from docketlens.operators.sizing import materialize_and_check_size, spread
from docketlens.plans import shared_sql as sql
from docketlens.sources.tables import (
    Database,
    open_database,
    read_saved,
    scan_table,
    write_table,
)
from docketlens.sources.workspace import materialize, new_scratch_path

# Output table for each command, holding one report per word.
REPORT_TABLES = {
    ALL_CASES: "case_count_maps",
    MAP_MATCHING: "match_rate_maps",
    CASES_MATCHING: "case_tables",
    TIME_PLOT: "word_series",
}


def run_commands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all report commands and return each one's status and report size.

    Each distinct report is built once, with one scan of the texts for all searches and one for
    all plots. Reports are written to ``REPORT_TABLES``, where ``read_report`` looks them up via the
    ``requests`` table. Malformed lines are written to ``rejected_commands`` with a usage message.
    ``n_hits`` counts cases for a map or table, and tokens for a plot.
    """
    out_dir = out_dir or new_scratch_path(spark, "reports")
    lines = scan_table(spark, data_dir, "command_lines")
    requests = write_table(parse_requests(lines), out_dir, "requests")
    db = open_database(spark, data_dir)
    count_map, (rate_maps, case_tables), series, _ = run_concurrently(
        spark,
        lambda: _save_count_map(db, out_dir),
        lambda: _save_searches(db, requests, out_dir),
        lambda: _save_plots(db.cases, requests, out_dir),
        lambda: write_table(
            get_rejected_requests(requests), out_dir, "rejected_commands"
        ),
    )

    def select_hits(command, reports, hits):
        return reports.select(lit(command).alias("command"), "word", hits.alias("hits"))

    report_hits = union_all(
        select_hits(ALL_CASES, count_map, col("value")),
        select_hits(MAP_MATCHING, rate_maps, col("n_matching")),
        select_hits(CASES_MATCHING, case_tables, lit(1)),
        select_hits(TIME_PLOT, series, col("n_hits")),
    )
    by_report = report_hits.groupBy("command", "word")
    sizes = materialize(
        by_report.agg(count("*").alias("n_rows"), F.sum("hits").alias("n_hits"))
    )

    def sum_if_ok(col_name):
        return when(col("status") == "ok", coalesce(F.sum(col_name), lit(0))).alias(
            col_name
        )

    request_sizes = lookup_join(requests, sizes, ["command", "word"], "left")
    return request_sizes.groupBy("command_id", "status").agg(
        sum_if_ok("n_rows"), sum_if_ok("n_hits")
    )


def _save_count_map(db: Database, out_dir: str) -> DataFrame:
    counts = charts.build_case_count_map_data(db).withColumn("word", lit(""))
    return write_table(counts, out_dir, REPORT_TABLES[ALL_CASES])


def _save_searches(db: Database, requests: DataFrame, out_dir: str) -> list[DataFrame]:
    """Save the map and table reports for all search terms, computing the matches only once."""

    def get_terms(*commands):
        return get_requested_words(requests, *commands).toDF("term")

    matches = materialize(
        find_geolocated_term_matches(
            db, get_terms(MAP_MATCHING, CASES_MATCHING), "case_name", "case_abbr"
        )
    )

    def save_maps():
        maps = term_rates_by_state(
            get_terms(MAP_MATCHING), matches, get_geolocated_cases(db)
        ).select(
            col("term").alias("word"),
            col("state_abbr").alias("location"),
            round_rate("match_rate").alias("value"),
            "n_matching",
        )
        return write_table(maps, out_dir, REPORT_TABLES[MAP_MATCHING])

    def save_tables():
        terms, _ = materialize_and_check_size(get_terms(CASES_MATCHING))
        table_matches = lookup_join(
            matches, terms, "term", "left_semi"
        ).withColumnRenamed("term", "word")
        tables = charts.format_display_rows(table_matches, within=["word"])
        return write_table(tables, out_dir, REPORT_TABLES[CASES_MATCHING])

    return run_concurrently(requests.sparkSession, save_maps, save_tables)


def _save_plots(cases: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    words = get_requested_words(requests, TIME_PLOT)
    counts = count_word_table_hits(spread(cases, "case_id"), words, "decision_date")
    series = charts.build_series_points(counts, cases).select(
        "word", "point_no", "decision_date", "day", "frequency", "n_hits"
    )
    return write_table(series, out_dir, REPORT_TABLES[TIME_PLOT])


def read_report(spark: SparkSession, out_dir: str, command_id: int) -> DataFrame:
    """Read the report ``run_commands`` saved for a command, or raise ``KeyError`` if none."""
    is_valid_request = (col("command_id") == command_id) & (col("status") == "ok")
    command_requests = read_saved(spark, out_dir, "requests").filter(is_valid_request)
    request = command_requests.first()
    if request is None:
        raise KeyError(f"Command {command_id} has no report.")
    reports = read_saved(spark, out_dir, REPORT_TABLES[request["command"]])
    return lookup_join(
        reports, materialize(command_requests.select("word", "word_pos")), "word"
    )


RUN_COMMANDS_SQL = f"""
WITH lines AS (
    SELECT command_id, parts[1] AS command,
           CASE WHEN command = 'time_plot' THEN parts[2:] ELSE parts[2:2] END AS arguments,
           CASE WHEN command = 'all_cases' THEN 'ok'
                WHEN command IN ('cases_matching', 'map_matching', 'time_plot')
                    THEN CASE WHEN len(parts) > 1 THEN 'ok' ELSE 'missing_word' END
                WHEN command IN ('help', 'exit') THEN 'no_report' ELSE 'invalid' END AS status
    FROM (SELECT command_id, {sql.tokens("line")} AS parts FROM command_lines)),
folded AS MATERIALIZED (SELECT state_abbr, {sql.fold("body")} AS text FROM {sql.GEOLOCATED_CASES}),
found AS (
    SELECT word, count(*) AS n_found
    FROM (SELECT DISTINCT arguments[1] AS word FROM lines WHERE command LIKE '%_matching')
    JOIN folded ON {sql.has_term("text", "word")} GROUP BY ALL),
plotted AS (
    SELECT command_id, sum(n) AS n_plotted
    FROM (SELECT command_id, unnest(arguments) AS token FROM lines)
    JOIN (SELECT token, count(*) AS n FROM (SELECT unnest({sql.TOKENS}) AS token FROM cases)
          GROUP BY ALL) USING (token)
    GROUP BY ALL)
SELECT command_id, status,
       CASE WHEN status <> 'ok' THEN NULL WHEN command = 'cases_matching' THEN coalesce(n_found, 0)
            WHEN command = 'time_plot' THEN len(arguments)
                * (SELECT count(*) FROM (SELECT DISTINCT decision_date FROM cases))
            ELSE (SELECT count(DISTINCT state_abbr) FROM folded) END::BIGINT AS n_rows,
       CASE WHEN status <> 'ok' THEN NULL WHEN command = 'time_plot' THEN coalesce(n_plotted, 0)
            WHEN command = 'all_cases' THEN (SELECT count(*) FROM folded)
            ELSE coalesce(n_found, 0) END::BIGINT AS n_hits
FROM lines LEFT JOIN found ON word = arguments[1] LEFT JOIN plotted USING (command_id)
"""
