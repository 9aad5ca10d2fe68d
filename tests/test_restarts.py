"""Jobs that write tables are idempotent across crashes and reruns."""

import shutil
from pathlib import Path

import pytest

from docketlens.operators.frames import create_literal_df
from docketlens.plans import harvesting, loading, quality, upkeep, vocabulary
from docketlens.sources.incremental import AppendTable, UpsertTable, upsert_by
from docketlens.sources.tables import read_saved, scan_table, get_table_path
from tests import awkward
from tests.building import (
    case,
    timestamp_at_hour,
    append_table_file,
    payload,
    result,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows, listed
from tests.stopping import SimulatedCrash, stopped_in


def test_rebuild_overwrites_existing_tables(spark, awkward_tables, out_dir):
    write_tables(
        out_dir, cases=[case(1, "left by an earlier build"), case(10_000, "so is this")]
    )
    job = loading.rebuild_database
    assert_matches_sql(job(spark, awkward_tables, out_dir), job, awkward_tables)
    assert quality.validate_database(spark, out_dir).count() == 7
    assert read_saved(spark, out_dir, "rejected_state_lines").count() == 3
    reason_counts_df = (
        read_saved(spark, out_dir, "rejected_pages").groupBy("reason").count()
    )
    assert_rows(reason_counts_df, [("empty", 2), ("no_results", 6), ("not_json", 7)])


def test_append_resumes_after_partially_written_batch(
    spark, tmp_path, out_dir, monkeypatch
):
    data_dir = write_tables(tmp_path, **awkward.tables())
    original_append = AppendTable.append

    def crash_in_second_batch(table, rows, batch):
        original_append(table, rows, batch)
        if table.path == get_table_path(out_dir, "cases") and len(table.batches()) == 3:
            Path(table.path, f"batch={batch}", "_SUCCESS").unlink()
            raise SimulatedCrash

    job = upkeep.append_case_batches
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(AppendTable, "append", crash_in_second_batch)
        job(spark, data_dir, out_dir)
    append_table_file(
        data_dir,
        "case_pages",
        [(900, "new", "us", timestamp_at_hour(9), payload(result(1), result(2)))],
    )
    appended_df = job(spark, data_dir, out_dir)
    assert_matches_sql(appended_df, job, data_dir)
    assert scan_table(spark, out_dir, "cases").count() == appended_df.count()
    assert (
        read_saved(spark, out_dir, "appended_pages").filter("verdict <> 'ok'").count()
        == 15
    )
    assert_matches_sql(job(spark, data_dir, out_dir), job, data_dir)


def test_late_arriving_page_is_inserted_in_page_order(spark, tmp_path, out_dir):
    def make_page(page_no):
        return (
            page_no,
            f"page-{page_no}",
            "us",
            timestamp_at_hour(0),
            payload(result(page_no)),
        )

    job = upkeep.append_case_batches
    existing_cases = [case(7, "stored")]
    data_dir = write_tables(
        tmp_path / "all",
        cases=existing_cases,
        case_pages=list(map(make_page, (10, 20, 30))),
    )
    job(spark, data_dir, out_dir, n_batches=3)
    unaffected_files = set(Path(get_table_path(out_dir, "cases"), "batch=1").iterdir())
    with pytest.raises(ValueError, match="Page 15 is late"):
        job(
            spark,
            write_tables(tmp_path / "rotated", case_pages=[make_page(15)]),
            out_dir,
        )

    append_table_file(data_dir, "case_pages", [make_page(15)])
    with stopped_in("appended_pages"):
        job(spark, data_dir, out_dir)
    appended_df = job(spark, data_dir, out_dir, n_batches=1).select(
        "case_id", "case_abbr"
    )
    assert_rows(
        appended_df, [(7, "C7"), (8, "C10"), (9, "C15"), (10, "C20"), (11, "C30")]
    )
    assert scan_table(spark, out_dir, "cases").count() == 5
    assert all(path.exists() for path in unaffected_files)


def test_upsert_recovers_from_crash_that_deletes_partition(spark, out_dir, monkeypatch):
    schema = "key int, value string, part int"
    table = UpsertTable(spark, out_dir, "values", schema, "part")
    updates_df = create_literal_df(spark, [(2, "new", 0)], schema)
    table.upsert(
        create_literal_df(spark, [(1, "a", 0), (2, "b", 0), (3, "c", 1)], schema),
        0,
        None,
    )

    def crash_during_publish(table, rows, batch, overwrite):
        shutil.rmtree(Path(table.path, "part=0"))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(UpsertTable, "_publish", crash_during_publish)
        table.upsert(updates_df, 1, upsert_by("key"))
    for _ in range(2):
        table.upsert(updates_df, 1, upsert_by("key"))
        assert_rows(table.read(), [(1, "a", 0), (2, "new", 0), (3, "c", 1)])


@pytest.mark.parametrize(
    ("job", "table_of", "columns", "expected"),
    [
        (
            upkeep.upsert_case_versions,
            upkeep.case_versions,
            ["source_id", "body", "n_deliveries"],
            [(1, "a b", 1), (2, "corrected", 4), (3, "b c d", 1)],
        ),
        (
            vocabulary.refresh_token_counts,
            vocabulary.merged_token_counts,
            ["n_tokens", "n_added", "n_distinct", "n_new_distinct"],
            [(8, 6, 5, 3)],
        ),
    ],
)
def test_merge_ingests_rows_exactly_once_without_rewriting_files(
    spark, tmp_path, out_dir, monkeypatch, job, table_of, columns, expected
):
    download = (7, "u", "x", timestamp_at_hour(2), payload(result(2, ["second"])))
    data_dir = write_tables(
        tmp_path,
        cases=[case(1, "a z")],
        case_pages=[
            (
                5,
                "u",
                "us",
                timestamp_at_hour(0),
                payload(result(1, ["a b"]), result(2, ["a"])),
            )
        ],
        fetched_pages=[download],
    )
    job(spark, data_dir, out_dir)
    mtimes = {path: path.stat().st_mtime_ns for path in Path(out_dir).rglob("part-*")}

    late_download = (3, "u", "x", timestamp_at_hour(1), payload(result(2, ["late"])))
    correction = (8, "u", "x", timestamp_at_hour(3), payload(result(2, ["corrected"])))
    append_table_file(
        data_dir, "fetched_pages", [download, late_download, correction, correction]
    )
    append_table_file(
        data_dir,
        "case_pages",
        [(4, "v", "us", timestamp_at_hour(0), payload(result(3, ["b c d"])))],
    )
    original_append = AppendTable.append

    def crash_before_ledger_write(table, rows, batch):
        if "ledger" in Path(table.path).name:
            raise SimulatedCrash
        original_append(table, rows, batch)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(AppendTable, "append", crash_before_ledger_write)
        job(spark, data_dir, out_dir)
    assert_rows(job(spark, data_dir, out_dir).select(columns), expected)
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
    table_of(spark, out_dir).compact()
    assert_matches_sql(job(spark, data_dir, out_dir), job, data_dir)


def test_later_stored_pages_with_duplicate_url_are_quarantined(
    spark, tmp_path, out_dir
):
    pages = [
        (2, "u", "us", timestamp_at_hour(0), payload()),
        (1, "u", "us", timestamp_at_hour(1), "broken"),
    ]
    cache_df = harvesting.merge_responses(
        spark, write_tables(tmp_path, case_pages=pages), out_dir
    )
    assert listed(cache_df.select("url", "payload")) == [("u", "broken")]
    assert listed(read_saved(spark, out_dir, "repeated_pages").select("page_no")) == [
        (2,)
    ]


def test_merge_responses_is_idempotent(spark, awkward_tables, out_dir):
    job = harvesting.merge_responses
    for _ in range(2):
        assert_matches_sql(job(spark, awkward_tables, out_dir), job, awkward_tables)
    rejected_df = read_saved(spark, out_dir, "rejected_downloads")
    assert listed(rejected_df.filter("fetch_id = 200").select("reason")) == [("empty",)]


def test_harvest_caches_and_reuses_fetched_pages(spark, tmp_path, out_dir):
    base_tables = {
        "harvests": [(1, "a"), (2, "b")],
        "case_pages": [
            (1, "a", "us", timestamp_at_hour(0), payload(result(1), next_url="b"))
        ],
    }
    downloads = [
        (n, url, "x", timestamp_at_hour(1), payload(result(n)))
        for n, url in enumerate("abbc", 2)
    ]
    online_dir = write_tables(
        tmp_path / "online", **base_tables, fetched_pages=downloads
    )
    offline_dir = write_tables(tmp_path / "offline", **base_tables)
    for data_dir in (online_dir, offline_dir):
        cases_df = harvesting.harvest_cases(spark, data_dir, out_dir)
        assert_rows(
            cases_df.select("harvest_id", "step", "from_cache", "case_abbr"),
            [(1, 1, True, "C1"), (1, 2, False, "C3"), (2, 1, False, "C3")],
        )
        cache_df = read_saved(spark, out_dir, "responses").select("url", "origin")
        assert_rows(cache_df, [("a", "stored"), ("b", "fetched")])


def test_in_place_court_patch_is_idempotent_and_fills_only_missing_states(
    spark, tmp_path
):
    tables = awkward.tables()
    data_dir = write_tables(tmp_path, **tables)
    patched_state_ids = {6: 5, 7: 2}
    expected = [
        (n, patched_state_ids.get(n, state_id), *rest)
        for n, state_id, *rest in tables["courts"]
    ]
    for n_patched in (2, 0):
        report_df = upkeep.patch_court_states(spark, data_dir, data_dir)
        assert report_df.filter("patched").count() == n_patched
        assert_rows(scan_table(spark, data_dir, "courts"), expected)


def test_unprocessable_rows_are_written_to_side_tables(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path,
        harvests=[(1, "never fetched")],
        case_pages=[
            (
                1,
                "a",
                "us",
                timestamp_at_hour(0),
                payload(result(None), result(5), next_url="beyond"),
            ),
            (2, "b", "us", timestamp_at_hour(0), "{}"),
        ],
    )
    quality.audit_case_pages(spark, data_dir, out_dir)
    harvesting.lookup_responses(spark, data_dir, out_dir)
    upkeep.upsert_case_versions(spark, data_dir, out_dir)
    assert listed(read_saved(spark, out_dir, "quarantine")) == [
        (2, "b", "{}", "no_results")
    ]
    assert_rows(
        read_saved(spark, out_dir, "urls_to_fetch"), [("beyond",), ("never fetched",)]
    )
    assert_rows(
        read_saved(spark, out_dir, "cases_without_id").select("row_id", "pos"), [(1, 0)]
    )


def test_trends_and_refreshes_use_saved_token_counts_without_source_text(
    spark, tmp_path, out_dir
):
    cases = [
        case(1, "a b a", date="d1"),
        case(2, "a", date="d1"),
        case(3, None, date=None),
    ]
    vocabulary.build_token_counts(
        spark, write_tables(tmp_path / "texts", cases=cases), out_dir
    )
    assert_rows(
        read_saved(spark, out_dir, "token_counts"),
        [("d1", "a", 3, 2), ("d1", "b", 1, 1)],
    )
    assert_rows(read_saved(spark, out_dir, "date_totals"), [("d1", 4), (None, 0)])
    trend_df = vocabulary.frequency_from_counts(spark, out_dir, ["a"])
    assert_rows(trend_df, [(0, "a", "d1", 0.75), (0, "a", None, None)])

    pages = [
        (1, "url", "us", timestamp_at_hour(0), payload(result(4, ["b c"], date="d1")))
    ]
    pages_only_dir = write_tables(tmp_path / "pages", case_pages=pages)
    assert_rows(
        vocabulary.refresh_token_counts(spark, pages_only_dir, out_dir),
        [("d1", 6, 2, 3, 1)],
    )
