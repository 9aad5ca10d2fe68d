"""Jobs that load the raw inputs into the states, courts and cases tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from docketlens.operators import filters
from docketlens.operators.geography import join_cases_geo
from docketlens.operators.loading import (
    CAPITAL_STATE_ID,
    build_cases,
    build_courts,
    build_states,
    build_tables,
)
from docketlens.operators.ordering import number_rows
from docketlens.plans import shared_sql as sql
from docketlens.sources.case_pages import DATE, NAMES, scan_case_pages
from docketlens.sources.court_list import CURRENT_LIST_URL
from docketlens.sources.tables import replacing, scan_table
from docketlens.sources.workspace import materialize, new_scratch_path


def load_states(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the state file into a ``states`` table, assigning IDs in line order.

    Lines with too few fields are written to ``rejected_state_lines``. Returns the saved table.
    """
    with replacing(spark, out_dir or new_scratch_path(spark, "database")) as save:
        return build_states(scan_table(spark, data_dir, "state_lines"), save)


LOAD_STATES_SQL = """
SELECT row_number() OVER (ORDER BY line_no) AS state_id, f[2] AS state_name, f[3] AS state_abbr,
       f[11] AS press_abbr, f[14] AS census_region, f[16] AS census_division, f[17] AS state_circuit
FROM (SELECT line_no, list_transform(
          regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
          lambda x: CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
      FROM state_lines WHERE line_no > (SELECT min(line_no) FROM state_lines))
WHERE len(f) >= 17
"""


def load_courts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    list_url: str = CURRENT_LIST_URL,
    capital_state_id: int = CAPITAL_STATE_ID,
) -> DataFrame:
    """Load the current court list into a ``courts`` table, linked to the stored states.

    Courts with no matching state are kept with a null ``state_id``. Returns the saved table.
    """
    pages, states = (
        scan_table(spark, data_dir, name) for name in ("court_pages", "states")
    )
    with replacing(spark, out_dir or new_scratch_path(spark, "database")) as save:
        return build_courts(pages, states, save, list_url, capital_state_id)


def _loaded_courts_sql(states_table: str) -> str:
    return f"""
SELECT * EXCLUDE (url, state_name) FROM {sql.linked_courts(states_table)} WHERE url = '{CURRENT_LIST_URL}'
"""


LOAD_COURTS_SQL = _loaded_courts_sql("states")


def load_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all cached pages into a ``cases`` table, linked to the stored courts.

    IDs are assigned by page and position, and cases are not deduplicated. Invalid pages are
    written to ``rejected_pages``. Returns the saved table.
    """
    pages, courts = (
        scan_table(spark, data_dir, name) for name in ("case_pages", "courts")
    )
    with replacing(spark, out_dir or new_scratch_path(spark, "database")) as save:
        return build_cases(pages, courts, save)


LOAD_CASES_SQL = f"""
SELECT case_id, case_name, case_abbr, decision_date, court_id, body FROM {sql.loaded_cases()}
"""


def rebuild_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    list_url: str = CURRENT_LIST_URL,
    capital_state_id: int = CAPITAL_STATE_ID,
) -> DataFrame:
    """Build all three tables from the raw inputs, replacing those in ``out_dir`` together.

    Returns the saved cases with their body length, court and state. Downstream jobs can then
    use ``out_dir`` as their ``data_dir``.
    """
    states, courts, cases = build_tables(
        scan_table(spark, data_dir, "state_lines"),
        scan_table(spark, data_dir, "court_pages"),
        scan_table(spark, data_dir, "case_pages"),
        out_dir or new_scratch_path(spark, "database"),
        list_url,
        capital_state_id,
    )
    cases_with_length = cases.withColumn(
        "body_chars", length("body").cast("long")
    ).drop("body")
    return join_cases_geo(cases_with_length, courts, states, "left").select(
        *("case_id", "case_name", "case_abbr", "decision_date", "body_chars"),
        *("court_id", "citation", "court_circuit", "num_judges"),
        *("state_id", "state_abbr", "census_region"),
    )


REBUILD_DATABASE_SQL = f"""
WITH new_states AS MATERIALIZED ({LOAD_STATES_SQL}),
     new_courts AS MATERIALIZED ({_loaded_courts_sql("new_states")})
SELECT case_id, case_name, case_abbr, decision_date, length(body) AS body_chars, court_id, citation,
       court_circuit, num_judges, state_id, state_abbr, census_region
FROM {sql.loaded_cases("new_courts")}
LEFT JOIN new_courts USING (court_id) LEFT JOIN new_states USING (state_id)
"""


def filter_corpus(
    spark: SparkSession,
    data_dir: str,
    jurisdiction: str = "us",
    min_date: str = "2016-01-01",
) -> DataFrame:
    """Filter the cached cases by jurisdiction and minimum decision date, then assign IDs."""
    pages = scan_table(
        spark, data_dir, "case_pages", ["page_no", "jurisdiction", "payload"]
    )
    cases = scan_case_pages(pages, [NAMES, DATE]).select(
        "jurisdiction",
        "page_no",
        "pos",
        col("case.name_abbreviation").alias("case_abbr"),
        "case.decision_date",
    )
    filtered = materialize(
        filters.filter_corpus(cases, jurisdiction, min_date).drop("jurisdiction")
    )
    return number_rows(filtered, ["page_no", "pos"], "case_id").select(
        "case_id", *filtered.columns
    )


FILTER_CORPUS_SQL = f"""
SELECT row_number() OVER (ORDER BY page_no, pos) AS case_id, page_no, pos, case_abbr, decision_date
FROM {sql.page_cases()} WHERE jurisdiction = 'us' AND decision_date >= '2016-01-01'
"""
