"""Load raw inputs into the states, courts and cases tables.

Ids are assigned in load order. Lookups treat the incoming value as a wildcard pattern and return
the lowest matching id, or null if nothing matches. They never drop or duplicate rows.

Each payload is decoded once. Case and court ids are then computed from the narrow columns of the
decoded cases and joined back in place, so case bodies are never shuffled at any data size.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from docketlens.functions.courts import DISTRICT_OF_COLUMBIA, circuit_code
from docketlens.functions.numbers import coerce_int
from docketlens.functions.patterns import matches_pattern
from docketlens.operators.frames import update_where
from docketlens.operators.in_place import lookup_in_place
from docketlens.operators.joins import lookup_join
from docketlens.operators.matching import find_min_matching_ids
from docketlens.operators.ordering import assign_ids, number_rows
from docketlens.operators.parallel import run_concurrently
from docketlens.operators.sizing import is_small
from docketlens.sources.case_pages import (
    ALL_CASE_FIELDS,
    is_usable,
    parse_pages,
    project_cases,
)
from docketlens.sources.court_list import CURRENT_LIST_URL, scan_court_lists
from docketlens.sources.state_file import N_FIELDS, project_states, scan_states_csv
from docketlens.sources.tables import Database, Save, replacing
from docketlens.sources.workspace import materialize, park, release

# The state file lists the capital after the fifty states, under a name that its court does not use.
CAPITAL_STATE_ID = 51

REJECTED_PAGES_SCHEMA = "page_no bigint, url string, reason string, payload string"

# The table of per-page starting ids is up to this many times the size of the page numbers alone.
_ID_TABLE_EXPANSION_FACTOR = 2


def resolve_court_state(courts: DataFrame, states: DataFrame) -> DataFrame:
    """Add the ``state_id`` that each court record's ``state_name`` resolves to."""
    state_ids = find_min_matching_ids(
        courts, "state_name", states, "state_name", "state_id"
    )
    return lookup_join(courts, state_ids, "state_name", "left")


def resolve_case_court(cases: DataFrame, courts: DataFrame) -> DataFrame:
    """Add the ``court_id`` that each ``court_abbr`` resolves to. ``cases`` must be materialized."""
    court_ids = find_min_matching_ids(
        cases, "court_abbr", courts, "citation", "court_id"
    )
    return lookup_in_place(cases, court_ids, "court_abbr", "left")


def _with_court_id(records: DataFrame) -> DataFrame:
    return records.withColumn("court_id", col("row_pos").cast("long"))


def link_courts_to_states(
    records: DataFrame, states: DataFrame, capital_state_id: int = CAPITAL_STATE_ID
) -> DataFrame:
    """Add the courts table columns to raw records, mapping the DC court to ``capital_state_id``."""
    courts = resolve_court_state(_with_court_id(records), states).withColumns(
        {
            "court_circuit": circuit_code("circuit"),
            "established": coerce_int("established"),
            "num_judges": coerce_int("judges"),
        }
    )
    is_capital = matches_pattern("court_name", DISTRICT_OF_COLUMBIA)
    return update_where(courts, is_capital, "state_id", capital_state_id)


class DecodedPages(NamedTuple):
    """Two views of one materialized table, each of which benefits from column pruning.

    ``outline`` has each page's ``page_no, url, verdict, n_rows``, plus the ``payload`` of unusable
    pages. ``cases`` has the flattened cases from usable pages, keyed by ``page_no`` and ``pos``.
    """

    outline: DataFrame
    cases: DataFrame


def decode_pages(pages: DataFrame) -> DecodedPages:
    """Parse each page once and materialize everything needed for the load."""
    page_cols = ["page_no", "url", "verdict", "n_rows", "payload"]
    parsed = parse_pages(pages, ALL_CASE_FIELDS).withColumns(
        {"n_rows": array_size("results"), "payload": when(~is_usable(), col("payload"))}
    )
    # The outer explode keeps one row, with a null position, for each page without cases.
    exploded = parsed.select(
        *page_cols, posexplode_outer("results").alias("pos", "case")
    )
    checkpoint = (
        materialize
        if is_small(pages.select("page_no"), _ID_TABLE_EXPANSION_FACTOR)
        else park
    )
    decoded = checkpoint(project_cases(exploded).drop("source_id"))
    return DecodedPages(
        decoded.filter(isnull("pos") | (col("pos") == 0)).select(page_cols),
        decoded.filter(isnotnull("pos")).drop(*page_cols[1:]),
    )


def rejected_pages(page_metadata: DataFrame) -> DataFrame:
    """Return the unusable pages in ``DecodedPages.outline``, with their rejection ``reason``."""
    reason = col("verdict").alias("reason")
    return page_metadata.filter(~is_usable()).select(
        "page_no", "url", reason, "payload"
    )


def loaded_cases(decoded: DecodedPages, courts: DataFrame, after: int = 0) -> DataFrame:
    """Return cases with their ``court_id`` and a sequential ``case_id`` following ``after``."""
    page_metadata, cases = decoded
    cases_with_ids, court_ids = run_concurrently(
        cases.sparkSession,
        lambda: assign_ids(
            cases, page_metadata.filter(is_usable()), "page_no", "pos", "case_id", after
        ),
        lambda: find_min_matching_ids(
            cases, "court_abbr", courts, "citation", "court_id"
        ),
    )
    return lookup_in_place(cases_with_ids, court_ids, "court_abbr", "left")


def build_states(state_lines: DataFrame, save: Save) -> DataFrame:
    """Write the ``states`` and ``rejected_state_lines`` tables and return the saved states."""
    records = materialize(scan_states_csv(state_lines))
    reason = lit(f"fewer than {N_FIELDS} fields").alias("reason")
    rejected = records.filter(isnull("fields")).select("line_no", "line", reason)
    _, states = run_concurrently(
        state_lines.sparkSession,
        lambda: save(rejected, "rejected_state_lines"),
        lambda: save(
            number_rows(project_states(records), ["line_no"], "state_id"), "states"
        ),
    )
    return states


def _load_court_records(court_pages: DataFrame, list_url: str) -> DataFrame:
    return materialize(scan_court_lists(court_pages.filter(col("url") == list_url)))


def build_courts(
    court_pages: DataFrame,
    states: DataFrame,
    save: Save,
    list_url: str = CURRENT_LIST_URL,
    capital_state_id: int = CAPITAL_STATE_ID,
) -> DataFrame:
    """Write the court list from ``list_url`` to ``courts`` and return the saved table."""
    records = _load_court_records(court_pages, list_url)
    return save(link_courts_to_states(records, states, capital_state_id), "courts")


def _save_cases(decoded: DecodedPages, courts: DataFrame, save: Save) -> DataFrame:
    _, cases = run_concurrently(
        courts.sparkSession,
        lambda: save(rejected_pages(decoded.outline), "rejected_pages"),
        lambda: save(loaded_cases(decoded, courts), "cases"),
    )
    release(decoded.cases)
    return cases


def build_cases(case_pages: DataFrame, courts: DataFrame, save: Save) -> DataFrame:
    """Write the ``cases`` and ``rejected_pages`` tables and return the saved cases."""
    return _save_cases(decode_pages(case_pages), courts, save)


def build_tables(
    state_lines: DataFrame,
    court_pages: DataFrame,
    case_pages: DataFrame,
    out_dir: str,
    list_url: str = CURRENT_LIST_URL,
    capital_state_id: int = CAPITAL_STATE_ID,
    audit: Callable[[Database], None] | None = None,
) -> Database:
    """Build the whole database in ``out_dir``, with courts linked to states and cases to courts.

    All tables are published atomically as a new version. A failed or interrupted build leaves the
    previous version intact and can be rerun. ``audit`` receives the new tables before they are
    visible to readers and can raise an exception to block publication.
    """
    spark = case_pages.sparkSession
    with replacing(spark, out_dir) as save:
        states, court_records, decoded = run_concurrently(
            spark,
            lambda: build_states(state_lines, save),
            lambda: _load_court_records(court_pages, list_url),
            lambda: decode_pages(case_pages),
        )
        # Cases depend only on court ids and citations, so they need not wait for the state lookup.
        court_citations = _with_court_id(court_records).select("court_id", "citation")
        courts, cases = run_concurrently(
            spark,
            lambda: save(
                link_courts_to_states(court_records, states, capital_state_id), "courts"
            ),
            lambda: _save_cases(decoded, court_citations, save),
        )
        db = Database(states, courts, cases)
        if audit:
            audit(db)
    return db
