"""Load stages exposed as standalone jobs, for tracing the lineage of loaded values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, explode, lit, sequence

from docketlens.operators import loading, ordering
from docketlens.operators.frames import union_all
from docketlens.plans import shared_sql as sql
from docketlens.plans.inputs import scan_court_pages
from docketlens.sources import case_pages
from docketlens.sources.court_list import scan_court_lists
from docketlens.sources.tables import get_declared_types, scan_table
from docketlens.sources.workspace import materialize

_RAW_CASE_COLUMNS = ("case_name", "case_abbr", "decision_date", "court_abbr", "body")


def _extract_raw_cases(pages: DataFrame) -> DataFrame:
    return case_pages.project_cases(case_pages.scan_case_pages(pages))


def scan_case_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cases on each usable page, with their source system ID and opinion count."""
    fields = [case_pages.SOURCE_ID, case_pages.OPINIONS_WITHOUT_TEXT]
    return case_pages.scan_case_pages(
        scan_table(spark, data_dir, "case_pages"), fields
    ).select(
        *("page_no", "url", "pos"),
        col("case.id").alias("source_id"),
        array_size(case_pages.get_opinions(col("case"))).alias("n_opinions"),
    )


SCAN_CASE_PAGES_SQL = f"""
SELECT page_no, url, pos, source_id, CASE WHEN body IS NOT NULL
       THEN json_array_length(item, '$.casebody.data.opinions')::INTEGER END AS n_opinions
FROM {sql.page_cases()}
"""


def project_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each cached case to its names, date, raw court abbreviation and body."""
    cases = _extract_raw_cases(scan_table(spark, data_dir, "case_pages"))
    return cases.select("page_no", "pos", *_RAW_CASE_COLUMNS)


PROJECT_CASES_SQL = (
    f"SELECT page_no, pos, {', '.join(_RAW_CASE_COLUMNS)} FROM {sql.page_cases()}"
)


def union_case_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cases from the cached pages and all downloads, keeping duplicate cases.

    Rows are keyed by source table (``batch``), the page's ``row_id`` in that table, and ``pos``.
    """
    cached_pages = scan_table(spark, data_dir, "case_pages").withColumnRenamed(
        "page_no", "row_id"
    )
    downloads = scan_table(spark, data_dir, "fetched_pages").withColumnRenamed(
        "fetch_id", "row_id"
    )
    batches = [
        _extract_raw_cases(pages).select(
            lit(name).alias("batch"), "row_id", "pos", *_RAW_CASE_COLUMNS
        )
        for name, pages in (
            ("case_pages", cached_pages),
            ("fetched_pages", downloads.distinct()),
        )
    ]
    return union_all(*batches)


UNION_CASE_BATCHES_SQL = f"""
SELECT 'case_pages' AS batch, page_no AS row_id, pos, {", ".join(_RAW_CASE_COLUMNS)} FROM {sql.page_cases()}
UNION ALL SELECT 'fetched_pages', fetch_id, pos, {", ".join(_RAW_CASE_COLUMNS)}
FROM {sql.page_cases("(SELECT DISTINCT * FROM fetched_pages)")}
"""


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ``case_id`` assigned by a load to its source page and position."""
    pages = case_pages.parse_pages(scan_table(spark, data_dir, "case_pages"))
    page_sizes = pages.select("page_no", "url", array_size("results").alias("n_rows"))
    nonempty_page_sizes = materialize(page_sizes.filter(col("n_rows") > 0))
    positions = explode(sequence(lit(0), col("n_rows") - 1)).alias("pos")
    case_positions = nonempty_page_sizes.select("page_no", "url", positions)
    return ordering.assign_ids(
        case_positions, nonempty_page_sizes, "page_no", "pos", "case_id"
    )


ASSIGN_IDS_SQL = f"SELECT case_id, page_no, url, pos FROM {sql.loaded_cases()}"


def resolve_case_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cached case's raw court abbreviation and the stored court it resolves to."""
    pages = scan_table(spark, data_dir, "case_pages")
    court_abbr = col("case.court.name_abbreviation").alias("court_abbr")
    cases = case_pages.scan_case_pages(pages, [case_pages.COURT])
    case_court_abbrs = materialize(cases.select("page_no", "pos", court_abbr))
    resolved_cases = loading.resolve_case_court(
        case_court_abbrs, scan_table(spark, data_dir, "courts")
    )
    return resolved_cases.select("page_no", "pos", "court_abbr", "court_id")


RESOLVE_CASE_COURT_SQL = (
    f"SELECT page_no, pos, court_abbr, court_id FROM {sql.loaded_cases()}"
)


def resolve_court_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the courts table that each list revision would produce, with the derived states."""
    records = materialize(scan_court_lists(scan_court_pages(spark, data_dir)))
    courts = loading.link_courts_to_states(
        records, scan_table(spark, data_dir, "states")
    )
    return courts.select("url", "state_name", *get_declared_types("courts"))


RESOLVE_COURT_STATE_SQL = f"SELECT * FROM {sql.linked_courts('states')}"
