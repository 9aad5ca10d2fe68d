"""Idempotent table maintenance jobs that are safe to rerun after an interruption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from docketlens.functions.text import ascii_lower
from docketlens.operators import deliveries
from docketlens.operators.frames import update_where
from docketlens.operators.geography import count_by_court, join_courts_states
from docketlens.operators.joins import lookup_join, shuffle_join, zero_fill
from docketlens.operators.loading import (
    build_courts,
    build_states,
    decode_pages,
    loaded_cases,
)
from docketlens.plans import shared_sql as sql
from docketlens.schemas import TABLES
from docketlens.sources import files
from docketlens.sources.incremental import AppendTable, MergeOnReadTable
from docketlens.sources.tables import (
    locate_table,
    open_database,
    replacing,
    scan_table,
    write_table,
)
from docketlens.sources.workspace import materialize, new_scratch_path, release

_LEDGER_SCHEMA = "page_no bigint, url string, verdict string, n_rows int"


def append_case_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Append cases from cached pages to a copy of the stored cases, continuing the id sequence.

    Batch 0 is the copy, and each later batch is a page range. A batch is committed once its pages
    and their verdicts are recorded in the ``appended_pages`` ledger. A rerun processes all pages
    missing from the ledger. Ids follow page order, so a late-arriving page causes the batches with
    higher page numbers to be rolled back and appended again after it. Returns the resulting table
    with the length of each body.
    """
    out_dir = out_dir or new_scratch_path(spark, "database")
    db = open_database(spark, data_dir)
    table = AppendTable(spark, out_dir, "cases", TABLES["cases"])
    ledger = AppendTable(spark, out_dir, "appended_pages", _LEDGER_SCHEMA)
    has_conflicting_table = locate_table(spark, out_dir, "cases") != table.path
    if has_conflicting_table or files.is_same_path(spark, out_dir, data_dir):
        raise ValueError(
            "The copy of the cases needs a folder that holds no other cases."
        )
    if "0" not in table.batches():
        table.append(db.cases, 0)

    batch_no = col("batch").cast("int")
    if pending := _find_pending_pages(
        scan_table(spark, data_dir, "case_pages"), ledger.read()
    ):
        last_valid_batch, pages = pending
        # Roll back the ledger last, so a failure between these steps resumes from the same batch.
        table.withdraw_after(last_valid_batch)
        ledger.withdraw_after(last_valid_batch)
        last_id = table.read().agg(F.max("case_id")).first()[0] or 0
        decoded = decode_pages(pages)
        cases = loaded_cases(decoded, db.courts, after=last_id)
        for batch, (first_page, last_page) in enumerate(
            _split_page_ranges(decoded.outline, n_batches), last_valid_batch + 1
        ):
            in_batch = col("page_no").between(first_page, last_page)
            table.append(cases.filter(in_batch), batch)
            ledger.append(decoded.outline.filter(in_batch), batch)
        release(decoded.cases)

    return table.read().select(
        "case_id",
        (batch_no > 0).alias("appended"),
        "case_abbr",
        "decision_date",
        "court_id",
        length("body").cast("long").alias("body_chars"),
    )


def _find_pending_pages(
    pages: DataFrame, committed_pages: DataFrame
) -> tuple[int, DataFrame] | None:
    """Return the last batch ending before all new pages, and every page after that batch.

    Returns None if there are no new pages.
    """
    page_no = col("page_no")
    first_new_page = (
        shuffle_join(pages, committed_pages, "page_no", "left_anti")
        .agg(F.min(page_no))
        .first()[0]
    )
    if first_new_page is None:
        return None
    batch_ends = committed_pages.groupBy(col("batch").cast("int")).agg(
        F.max(page_no).alias("page_no")
    )
    last_valid_batch, last_valid_page = max(
        batch_ends.filter(page_no < first_new_page).collect(), default=(0, None)
    )
    is_pending = page_no > last_valid_page if last_valid_batch else lit(True)
    if not shuffle_join(
        committed_pages.filter(is_pending), pages, "page_no", "left_anti"
    ).isEmpty():
        raise ValueError(
            f"Page {first_new_page} is late, and pages that must follow it are gone."
        )
    return last_valid_batch, pages.filter(is_pending)


def _split_page_ranges(pages: DataFrame, n_ranges: int) -> list[tuple[int, int]]:
    """Split page numbers into contiguous ranges of near-equal width, with inclusive bounds."""
    first_page, last_page = pages.agg(F.min("page_no"), F.max("page_no")).first()
    if first_page is None:
        return []
    boundaries = sorted(
        {
            first_page + (last_page + 1 - first_page) * i // n_ranges
            for i in range(n_ranges + 1)
        }
    )
    return [(start, end - 1) for start, end in zip(boundaries, boundaries[1:])]


APPEND_CASE_BATCHES_SQL = f"""
SELECT case_id, false AS appended, case_abbr, decision_date, court_id, length(body) AS body_chars
FROM cases
UNION ALL
SELECT case_id + (SELECT coalesce(max(case_id), 0) FROM cases), true, case_abbr, decision_date,
       court_id, length(body)
FROM {sql.loaded_cases()}
"""


def case_versions(spark: SparkSession, out_dir: str) -> MergeOnReadTable:
    """Return the table that ``upsert_case_versions`` maintains, for reading or compaction."""
    return MergeOnReadTable(
        spark, out_dir, "case_versions", deliveries.SCHEMA, deliveries.latest
    )


def upsert_case_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivery of each source case into the ``case_versions`` table.

    Each run ingests unprocessed cached pages and then unprocessed downloads, so it is safe to
    rerun whenever rows arrive, including late or duplicate rows. Cases without an id are written
    to ``cases_without_id``. Returns the resulting table.
    """
    out_dir = out_dir or new_scratch_path(spark, "versions")
    versions = case_versions(spark, out_dir)
    for name in deliveries.ROW_ID_COLUMNS:
        deliveries.ingest_new_deliveries(
            scan_table(spark, data_dir, name), name, versions, out_dir
        )
    value_columns = ("case_name", "case_abbr", "decision_date", "body")
    return versions.read().select(
        "source_id", "fetched_at", *value_columns, "n_deliveries"
    )


UPSERT_CASE_VERSIONS_SQL = f"""
SELECT source_id, fetched_at, case_name, case_abbr, decision_date, body, n_deliveries
FROM {sql.latest_deliveries()}
"""


def patch_court_states(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill a missing ``state_id`` where the court name ends with a space and a state name.

    The longest matching name is used, with ties broken by lowest id. Writes the patched ``courts``
    table and returns each court with a ``patched`` flag and its case count.
    """
    states, courts, cases = open_database(spark, data_dir)
    suffixes = regexp_extract_all(ascii_lower("court_name"), lit("(?s) (?=(.+))"), 1)
    state_lookup = states.select(ascii_lower("state_name").alias("ending"), "state_id")
    courts_without_state = courts.filter(isnull("state_id")).drop("state_id")
    state_matches = (
        lookup_join(
            courts_without_state.withColumn("ending", explode(suffixes)),
            state_lookup,
            "ending",
        )
        .groupBy("court_id")
        .agg(
            min_by("state_id", struct(-length("ending"), "state_id")).alias("found_id")
        )
    )
    flagged_courts = shuffle_join(courts, state_matches, "court_id", "left")
    flagged_courts = flagged_courts.withColumn("patched", isnotnull("found_id"))
    # Materialize so that the result can safely overwrite its source table.
    patched_courts = materialize(
        update_where(flagged_courts, col("patched"), "state_id", col("found_id"))
    )
    write_table(
        patched_courts, out_dir or new_scratch_path(spark, "database"), "courts"
    )
    report = patched_courts.select("court_id", "court_name", "state_id", "patched")
    return zero_fill(report, count_by_court(cases), ["court_id"])


PATCH_COURT_STATES_SQL = f"""
SELECT court_id, court_name, coalesce(old_id, found_id) AS state_id,
       old_id IS NULL AND found_id IS NOT NULL AS patched,
       (SELECT count(*) FROM cases WHERE cases.court_id = c.court_id) AS n_cases
FROM (SELECT court_id, court_name, state_id AS old_id,
             (SELECT s.state_id FROM states s WHERE state_name <> ''
              AND ends_with({sql.fold("court_name")}, ' ' || {sql.fold("state_name")})
              ORDER BY length(state_name) DESC, s.state_id LIMIT 1) AS found_id
      FROM courts) c
"""


def relink_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remap the stored cases to a new version of the state file and court list.

    Each case maps to the lowest new court id with the same citation as its old court, ignoring
    ASCII case. All three tables are rewritten in ``out_dir`` and the source tables are left
    unchanged, so a rerun never mixes old and new ids. Each case's ``outcome`` is ``no_court`` (it
    had no court), ``unlisted`` (its court is not in the new list), ``state_changed`` or ``kept``.
    """
    out_dir = out_dir or new_scratch_path(spark, "database")
    if files.is_same_path(spark, out_dir, data_dir):
        raise ValueError(
            "The relinked tables need a folder other than that of the stored ones."
        )
    old_db = open_database(spark, data_dir)
    with replacing(spark, out_dir) as save:
        states = build_states(scan_table(spark, data_dir, "state_lines"), save)
        courts = build_courts(scan_table(spark, data_dir, "court_pages"), states, save)

        citation_key = ascii_lower("citation").alias("citation")
        by_citation = join_courts_states(courts, states, "left").groupBy(citation_key)
        new_court_lookup = by_citation.agg(
            F.min(struct("court_id", "state_abbr")).alias("new")
        )
        old_courts = join_courts_states(old_db.courts, old_db.states, "left").select(
            "court_id", col("state_abbr").alias("old_state_abbr"), citation_key
        )
        court_mapping = materialize(
            lookup_join(old_courts, new_court_lookup, "citation", "left")
        )
        relinked_cases = lookup_join(
            old_db.cases, court_mapping, "court_id", "left"
        ).withColumns(
            {"old_court_id": col("court_id"), "court_id": col("new.court_id")}
        )
        save(relinked_cases, "cases")
    outcome = (
        when(isnull("citation"), "no_court")
        .when(isnull("court_id"), "unlisted")
        .when(col("new.state_abbr").eqNullSafe(col("old_state_abbr")), "kept")
        .otherwise("state_changed")
    )
    return relinked_cases.select(
        *("case_id", "old_court_id", "old_state_abbr", "court_id", "new.state_abbr"),
        outcome.alias("outcome"),
    )
