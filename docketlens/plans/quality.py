"""Data quality jobs for the raw pages and the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from docketlens.functions.dates import calendar_day, decision_year
from docketlens.functions.numbers import safe_divide
from docketlens.operators.frames import union_all
from docketlens.operators.frequency import tokens_by_date
from docketlens.operators.geography import join_cases_geo
from docketlens.operators.joins import lookup_join, shuffle_join
from docketlens.operators.matching import join_on_pattern, fuzzy_join_names
from docketlens.plans import shared_sql as sql
from docketlens.plans.inputs import scan_partitioned_cases
from docketlens.sources.case_pages import (
    COURT,
    DATE,
    OPINIONS_WITHOUT_TEXT,
    is_usable,
    get_opinions,
    parse_pages,
    scan_case_pages,
)
from docketlens.sources.tables import (
    Database,
    check_schema,
    open_database,
    scan_table,
    write_table,
)
from docketlens.sources.workspace import materialize, new_scratch_path

# Inclusive (min, max) bounds for each count in a valid database; None means no upper bound.
EXPECTED_COUNTS = {
    "states": (50, None),
    "courts": (94, 94),
    "courts_with_state": (91, None),
    "cases": (1000, None),
    "cases_with_court": (100, None),
    "dangling_state_ids": (0, 0),
    "dangling_court_ids": (0, 0),
}


def validate_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the row counts and referential integrity of the three tables.

    Returns one row per check, including failed checks. Raises ``SchemaMismatch`` only if a table
    has the wrong columns or types, since its counts would be meaningless.
    """
    for name in Database._fields:
        check_schema(spark, data_dir, name)
    return _validate_row_counts(open_database(spark, data_dir))


def require_valid(db: Database) -> None:
    """Raise ``ValueError`` unless the tables pass all checks of ``validate_database``."""
    if failed := sorted(_validate_row_counts(db).filter("NOT passed").collect()):
        details = ", ".join(
            f"{check.check_name} = {check.observed}" for check in failed
        )
        raise ValueError(
            f"The new tables fail their checks and were not published: {details}"
        )


def _validate_row_counts(db: Database) -> DataFrame:
    states, courts, cases = db

    def join_parent(child, parent, key):
        return lookup_join(
            child, parent.select(key, lit(True).alias("found")), key, "left"
        )

    def count_dangling_keys(key):
        return count_if(isnotnull(key) & isnull("found"))

    counts = [
        states.agg(count("*").alias("states")),
        join_parent(courts, states, "state_id").agg(
            count("*").alias("courts"),
            count("found").alias("courts_with_state"),
            count_dangling_keys("state_id").alias("dangling_state_ids"),
        ),
        join_parent(cases.select("case_id", "court_id"), courts, "court_id").agg(
            count("*").alias("cases"),
            count("court_id").alias("cases_with_court"),
            count_dangling_keys("court_id").alias("dangling_court_ids"),
        ),
    ]
    checks = union_all(
        *(df.unpivot([], df.columns, "check_name", "observed") for df in counts)
    )
    observed, passed = col("observed"), lit(False)
    for name, (min_count, max_count) in EXPECTED_COUNTS.items():
        in_range = (
            observed >= min_count
            if max_count is None
            else observed.between(min_count, max_count)
        )
        passed |= (col("check_name") == name) & in_range
    return checks.withColumn("passed", passed)


VALIDATE_DATABASE_SQL = """
SELECT 'states' AS check_name, count(*) AS observed, count(*) >= 50 AS passed FROM states
UNION ALL SELECT 'courts', count(*), count(*) = 94 FROM courts
UNION ALL SELECT 'courts_with_state', count(*), count(*) >= 91
          FROM courts JOIN states USING (state_id)
UNION ALL SELECT 'cases', count(*), count(*) >= 1000 FROM cases
UNION ALL SELECT 'cases_with_court', count(court_id), count(court_id) >= 100 FROM cases
UNION ALL SELECT 'dangling_state_ids', count(state_id), count(state_id) = 0
          FROM courts ANTI JOIN states USING (state_id)
UNION ALL SELECT 'dangling_court_ids', count(court_id), count(court_id) = 0
          FROM cases ANTI JOIN courts USING (court_id)
"""


def audit_case_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each cached page and count its cases that lack a body, court or valid date.

    Pages whose ``verdict`` is not ``ok`` are written to ``quarantine`` and have null counts.
    """

    def count_cases_where(condition):
        return array_size(F.filter("results", condition)).cast("long")

    pages = scan_table(spark, data_dir, "case_pages")
    counts = {
        "n_cases": array_size("results").cast("long"),
        "n_without_body": count_cases_where(lambda case: get_opinions(case).isNull()),
        "n_without_court": count_cases_where(
            lambda case: case["court"]["name_abbreviation"].isNull()
        ),
        "n_odd_dates": count_cases_where(
            lambda case: calendar_day(case["decision_date"]).isNull()
        ),
    }
    audit = materialize(
        parse_pages(pages, [DATE, COURT, OPINIONS_WITHOUT_TEXT])
        .withColumns({**counts, "payload": when(~is_usable(), col("payload"))})
        .select("page_no", "url", "payload", "verdict", *counts)
    )
    invalid_pages = audit.filter(~is_usable()).select(
        "page_no", "url", "payload", "verdict"
    )
    write_table(
        invalid_pages, out_dir or new_scratch_path(spark, "audit"), "quarantine"
    )
    return audit.select("page_no", "verdict", *counts)


AUDIT_CASE_PAGES_SQL = f"""
WITH counts AS (
    SELECT page_no, count(*) AS n, count(body) AS bodies, count(court_abbr) AS named_courts,
           count({sql.DAY}) AS real_dates
    FROM {sql.page_cases()} GROUP BY ALL)
SELECT page_no,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN doc IS NULL THEN 'not_json'
            WHEN usable THEN 'ok' ELSE 'no_results' END AS verdict,
       CASE WHEN usable THEN coalesce(n, 0) END AS n_cases,
       CASE WHEN usable THEN coalesce(n - bodies, 0) END AS n_without_body,
       CASE WHEN usable THEN coalesce(n - named_courts, 0) END AS n_without_court,
       CASE WHEN usable THEN coalesce(n - real_dates, 0) END AS n_odd_dates
FROM {sql.parsed_pages("case_pages")} LEFT JOIN counts USING (page_no)
"""


def _count_court_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case count (``n_cases``) for each ``court_abbr`` in the cached pages."""
    cases = scan_case_pages(
        scan_table(spark, data_dir, "case_pages", ["payload"]), [COURT]
    )
    abbreviation = col("case.court.name_abbreviation").alias("court_abbr")
    return materialize(cases.groupBy(abbreviation).agg(count("*").alias("n_cases")))


_ABBREVIATIONS_SQL = (
    f"(SELECT court_abbr, count(*) AS n_cases FROM {sql.page_cases()} GROUP BY 1)"
)


def resolve_court_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many courts match each raw abbreviation and which one the loader would choose."""
    abbreviations = _count_court_abbreviations(spark, data_dir)
    courts = scan_table(spark, data_dir, "courts", ["court_id", "citation"])
    matches = (
        join_on_pattern(abbreviations, "court_abbr", courts, "citation")
        .groupBy("court_abbr")
        .agg(count("*").alias("n_courts"), F.min("court_id").alias("court_id"))
    )
    return shuffle_join(abbreviations, matches, "court_abbr", "left").fillna(
        0, "n_courts"
    )


RESOLVE_COURT_ABBREVIATIONS_SQL = f"""
SELECT court_abbr, n_cases, count(court_id) AS n_courts, min(court_id) AS court_id
FROM {_ABBREVIATIONS_SQL} LEFT JOIN courts ON {sql.matches_wildcard("citation", "court_abbr")} GROUP BY ALL
"""


def suggest_court_matches(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest court by edit distance for each unmatched abbreviation.

    Ties are broken by lowest ID. The suggestion is null if no court is within ``max_distance``.
    """
    abbreviations = _count_court_abbreviations(spark, data_dir).dropna(
        subset="court_abbr"
    )
    courts = scan_table(spark, data_dir, "courts", ["court_id", "citation"])
    resolved = join_on_pattern(abbreviations, "court_abbr", courts, "citation").select(
        "court_abbr"
    )
    unresolved = materialize(
        shuffle_join(abbreviations, resolved, "court_abbr", "left_anti")
    )
    nearest = (
        fuzzy_join_names(unresolved, "court_abbr", courts, "citation", max_distance)
        .groupBy("court_abbr")
        .agg(F.min(struct("distance", "court_id")).alias("nearest"))
    )
    return shuffle_join(unresolved, nearest, "court_abbr", "left").select(
        "court_abbr", "n_cases", "nearest.court_id", "nearest.distance"
    )


# DuckDB computes edit distance on bytes, so first map each pair's characters to single bytes.
SUGGEST_COURT_MATCHES_SQL = f"""
WITH unresolved AS MATERIALIZED (
    SELECT * FROM {_ABBREVIATIONS_SQL} WHERE court_abbr IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM courts WHERE {sql.matches_wildcard("citation", "court_abbr")})),
pairs AS (
    SELECT court_abbr, court_id, {sql.fold("court_abbr")} AS a, {sql.fold("citation")} AS b,
           array_to_string(list_distinct(string_split(a || b, '')), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda i: chr(i::INTEGER)), '') AS bytes
    FROM unresolved JOIN courts ON abs(length(court_abbr) - length(citation)) <= 2),
near AS (
    SELECT court_abbr, court_id,
           levenshtein(translate(a, letters, bytes), translate(b, letters, bytes)) AS distance
    FROM pairs WHERE distance <= 2)
SELECT court_abbr, n_cases, court_id, distance::INTEGER AS distance
FROM unresolved LEFT JOIN near USING (court_abbr)
QUALIFY row_number() OVER (PARTITION BY court_abbr ORDER BY distance, court_id) = 1
"""


def resolution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per year: total, linked to a court, and geolocated (used in state reports)."""
    states, courts, cases = open_database(spark, data_dir)
    case_years = cases.select(
        "case_id", "court_id", decision_year("decision_date").alias("year")
    )
    return (
        join_cases_geo(case_years, courts, states, "left")
        .groupBy("year")
        .agg(
            count("*").alias("n_cases"),
            count("court_id").alias("n_with_court"),
            count("state_abbr").alias("n_placed"),
        )
        .withColumn("placed_share", safe_divide("n_placed", "n_cases"))
    )


RESOLUTION_COVERAGE_SQL = f"""
SELECT {sql.YEAR} AS year, count(*) AS n_cases, count(court_id) AS n_with_court,
       count(state_abbr) AS n_placed, count(state_abbr) / count(*) AS placed_share
FROM cases LEFT JOIN courts USING (court_id) LEFT JOIN states USING (state_id) GROUP BY ALL
"""


def date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the decision dates in order of first appearance, with case and token counts."""
    dates = tokens_by_date(scan_partitioned_cases(spark, data_dir))
    is_full_date = calendar_day("decision_date").isNotNull()
    return dates.withColumn("is_full_date", is_full_date).orderBy("first_case_id")


DATE_PROFILE_SQL = f"""
SELECT decision_date, min(case_id) AS first_case_id, count(*) AS n_cases,
       sum(len({sql.TOKENS}))::BIGINT AS n_tokens, {sql.DAY} IS NOT NULL AS is_full_date
FROM cases GROUP BY decision_date ORDER BY first_case_id
"""
