"""Cache lookups are consistent regardless of page and download arrival order or job failures."""

import random
import shutil
from pathlib import Path

import pytest

from docketlens import cli
from docketlens.operators.arrivals import find_unprocessed_rows
from docketlens.operators.frames import create_literal_df
from docketlens.operators.responses import (
    ENTRY_ID_COLUMNS,
    FETCHED,
    STORED,
    ResponseCache,
    to_cache_entries,
    lookup_responses,
)
from docketlens.operators.sizing import SMALL_TABLE_SETTING
from docketlens.plans import harvesting
from docketlens.schemas import TABLES
from docketlens.sources.tables import read_saved, scan_table, get_table_path
from docketlens.sources.workspace import clone_session_with
from tests.building import (
    timestamp_at_hour,
    append_table_file,
    payload,
    result,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.measuring import measure_workload
from tests.stopping import stopped_in

BEFORE_THE_CUTOFF = timestamp_at_hour(-17 * 24 - 0.001)
AT_THE_CUTOFF = timestamp_at_hour(-17 * 24)


def _row(row_id, url, *cases, next_url=None, at=BEFORE_THE_CUTOFF):
    """Build a case_pages or fetched_pages row, defaulting to one case with ID `row_id`."""
    return (
        row_id,
        url,
        "us",
        at,
        payload(*(cases or [result(row_id)]), next_url=next_url),
    )


def _read_cache_entries(spark, out_dir):
    return ResponseCache(spark, out_dir).entries().select("url", "origin", "row_id")


def test_late_stored_page_takes_precedence_over_download(spark, tmp_path, out_dir):
    job = harvesting.merge_responses
    downloads = [
        _row(21, "a"),
        _row(22, "b"),
        _row(22, "b"),
        _row(23, "c"),
        _row(24, "d"),
    ]
    data_dir = write_tables(
        tmp_path, case_pages=[_row(5, "a")], fetched_pages=downloads
    )
    initial_df = job(spark, data_dir, out_dir).select("url", "fetch_id")
    assert_rows(initial_df, [("a", None), ("b", 22), ("c", 23), ("d", 24)])
    cache_path = Path(get_table_path(out_dir, "responses"))
    mtimes = {path: path.stat().st_mtime_ns for path in cache_path.rglob("part-*")}

    append_table_file(
        data_dir,
        "case_pages",
        [_row(3, "a"), _row(6, "b"), (7, "c", "us", timestamp_at_hour(0), None)],
    )
    append_table_file(
        data_dir,
        "fetched_pages",
        [_row(20, "d"), _row(25, "d"), _row(26, "e"), downloads[3]],
    )
    with stopped_in("responses"):
        job(spark, data_dir, out_dir)
    assert ResponseCache(spark, out_dir).read().count() == 4
    with stopped_in("responses", after=1):
        job(spark, data_dir, out_dir)
    merged_df = job(spark, data_dir, out_dir)
    assert_matches_sql(merged_df, job, data_dir)
    assert_rows(
        merged_df.select("url", "origin", "fetch_id", "payload"),
        [
            *[
                ("a", "stored", None, payload(result(3))),
                ("b", "stored", None, payload(result(6))),
            ],
            *[("c", "stored", None, None), ("d", "fetched", 20, payload(result(20)))],
            ("e", "fetched", 26, payload(result(26))),
        ],
    )
    assert_rows(
        _read_cache_entries(spark, out_dir).select("row_id"),
        zip([3, 5, 6, 7, 20, 22, 23, 24, 26]),
    )
    assert_rows(
        read_saved(spark, out_dir, "repeated_pages").select("url", "page_no"),
        [("a", 5)],
    )
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())


def test_second_harvest_follows_newly_stored_pages(spark, tmp_path, out_dir):
    job = harvesting.harvest_cases
    data_dir = write_tables(
        tmp_path,
        harvests=[(1, "a")],
        case_pages=[_row(1, "a", next_url="b")],
        fetched_pages=[_row(21, "b", next_url="c"), _row(22, "c"), _row(23, "d")],
    )
    assert_rows(
        job(spark, data_dir, out_dir).select("case_abbr"), zip(["C1", "C21", "C22"])
    )
    append_table_file(data_dir, "case_pages", [_row(2, "b", next_url="d")])
    with stopped_in("page_links"):
        job(spark, data_dir, out_dir)
    cases_df = job(spark, data_dir, out_dir)
    assert_matches_sql(cases_df, job, data_dir)
    expected = [(1, True, "C1"), (2, True, "C2"), (3, False, "C23")]
    assert_rows(cases_df.select("step", "from_cache", "case_abbr"), expected)


def test_reharvest_reports_all_changes_after_crash_in_second_harvest(
    spark, tmp_path, out_dir
):
    unchanged_case = result(7, ["🙂 same"])
    emptied_case = result(8, [], date=None)
    data_dir = write_tables(
        tmp_path,
        harvests=[(1, "a"), (2, "lost"), (3, "never")],
        case_pages=[
            _row(1, "a", next_url="b"),
            _row(
                2, "b", unchanged_case, emptied_case, result(9, None), at=AT_THE_CUTOFF
            ),
            (3, "lost", "us", timestamp_at_hour(0), "{"),
        ],
        fetched_pages=[
            _row(21, "b", unchanged_case, result(8, None, date=None)),
            _row(22, "lost"),
        ],
    )
    with stopped_in("second_harvest"):
        harvesting.reharvest_changes(spark, data_dir, out_dir)
    assert_rows(
        harvesting.reharvest_changes(spark, data_dir, out_dir),
        [
            *[
                (1, 1, 0, "kept", "C1", "2016-01-05", 4),
                (1, 2, 0, "kept", "C7", "2016-01-05", 6),
            ],
            *[
                (1, 2, 1, "changed", "C8", None, 0),
                (1, 2, 2, "added", "C9", "2016-01-05", None),
            ],
            (2, 1, 0, "removed", "C22", "2016-01-05", 4),
        ],
    )
    assert_rows(
        _read_cache_entries(spark, out_dir).select("row_id"), zip([1, 2, 3, 21, 22])
    )


def test_link_traversal_rerun_parses_only_new_pages(spark, tmp_path, out_dir):
    pages = [_row(n, f"page-{n}", next_url=f"page-{n + 1}") for n in range(6)]
    full_dir = write_tables(
        tmp_path / "all", harvests=[(1, "page-0")], case_pages=pages[:5]
    )

    def assert_page_chain(data_dir, n_pages):
        visits_df = harvesting.limit_page_chain(spark, data_dir, out_dir)
        assert_rows(visits_df, [(1, n + 1, f"page-{n}") for n in range(n_pages)])

    assert_page_chain(full_dir, 5)
    append_table_file(full_dir, "case_pages", pages[5:])
    assert_page_chain(full_dir, 6)
    assert_rows(
        read_saved(spark, out_dir, "page_links").groupBy("batch").count(),
        [(0, 5), (1, 1)],
    )
    subset_dir = write_tables(
        tmp_path / "fewer", harvests=[(1, "page-0")], case_pages=pages[:2]
    )
    assert (
        measure_workload(
            spark, tmp_path, lambda: assert_page_chain(subset_dir, 2)
        ).parsing_queries
        == 0
    )


def test_sparse_page_lookup_skips_unrelated_files(spark, tmp_path):
    for start in range(0, 2_000, 100):
        append_table_file(
            tmp_path,
            "case_pages",
            [_row(n, f"page-{n}") for n in range(start, start + 100)],
        )
    entries_df = to_cache_entries(
        scan_table(spark, str(tmp_path), "case_pages"), STORED
    )
    row_ids = [*range(100, 160, 3), 1_950]
    urls_df = create_literal_df(
        spark, [(f"page-{n}",) for n in [*row_ids, -1]], "url string"
    )
    hits_df = lookup_responses(urls_df, entries_df).filter("is_hit")
    unprocessed = find_unprocessed_rows(
        entries_df,
        entries_df.filter(~entries_df.row_id.isin(row_ids)).select(ENTRY_ID_COLUMNS),
    )

    def assert_payloads():
        for df in (hits_df, unprocessed.rows):
            assert_rows(df.select("payload"), [(payload(result(n)),) for n in row_ids])

    assert measure_workload(spark, tmp_path, assert_payloads).read_rows < 500


def _add_to_cache(spark, cache, origin, rows, under_stored_pages=False):
    if origin == STORED:
        cache.store(create_literal_df(spark, rows, TABLES["case_pages"]))
    else:
        downloads_df = create_literal_df(spark, rows, TABLES["fetched_pages"])
        cache.add_downloads(
            downloads_df, to_cache_entries(downloads_df, FETCHED), under_stored_pages
        )


@pytest.mark.parametrize("limit", [1_000_000, 100], ids=["broadcast", "filtered"])
def test_out_of_order_batches_match_reference_dict(spark, out_dir, limit):
    session = clone_session_with(spark, SMALL_TABLE_SETTING, limit)
    rng = random.Random(limit)
    cache = ResponseCache(session, out_dir)
    row_ids = rng.sample(range(200), 50)
    best_rank_by_url = {}
    for batch, origin in enumerate([FETCHED, STORED, FETCHED, STORED, FETCHED]):
        rows = [_row(n, rng.choice("aaaaabcdefghijklmnop")) for n in row_ids[batch::5]]
        _add_to_cache(session, cache, origin, rows, under_stored_pages=batch == 2)
        for row_id, url, *_ in rows:
            rank = origin != STORED, row_id, origin
            best_rank_by_url[url] = min(best_rank_by_url.get(url, rank), rank)
        if batch == 3:
            for obsolete_dir in cache.compact():
                shutil.rmtree(obsolete_dir)
    expected = [
        (url, origin, n, payload(result(n)))
        for url, (_, n, origin) in best_rank_by_url.items()
    ]
    assert_rows(cache.read().drop("fetched_at"), expected)
    assert (
        cache.hidden_entries().count()
        == cache.entries().count() - len(best_rank_by_url)
        > 0
    )


def test_uncommitted_batch_does_not_supersede_entries(spark, out_dir):
    cache = ResponseCache(spark, out_dir)
    _add_to_cache(spark, cache, FETCHED, [_row(21, "a")])
    with stopped_in("responses"):
        _add_to_cache(spark, cache, STORED, [_row(1, "a")])
    assert_rows(cache.read().select("url", "row_id"), [("a", 21)])
    _add_to_cache(spark, cache, FETCHED, [_row(22, "b")])
    assert_rows(cache.read().select("url", "row_id"), [("a", 21), ("b", 22)])


def test_reads_and_large_merges_do_not_shuffle_cached_urls(spark, tmp_path, out_dir):
    def make_rows(seeds, id_offset=0):
        urls = (random.Random(n).randbytes(50).hex() for n in seeds)
        return [
            (n + id_offset, url, "us", timestamp_at_hour(0), payload())
            for n, url in zip(seeds, urls)
        ]

    session = clone_session_with(spark, SMALL_TABLE_SETTING, 30_000)
    cache = ResponseCache(session, out_dir)
    data_dir = write_tables(tmp_path, case_pages=make_rows(range(30_000)))
    cache.store(scan_table(session, data_dir, "case_pages"))
    append_table_file(
        data_dir, "case_pages", make_rows(range(29_800, 30_200), id_offset=1_000)
    )
    append_table_file(data_dir, "fetched_pages", make_rows(range(30_000, 30_400)))

    def merge_and_count():
        assert harvesting.merge_responses(session, data_dir, out_dir).count() == 30_400

    assert (
        measure_workload(session, tmp_path, merge_and_count).shuffled_bytes
        < 0.1 * 30_000 * 100
    )
    assert measure_workload(session, tmp_path, cache.read().collect).shuffled_bytes == 0


def test_lookup_includes_links_from_all_pages_with_duplicate_url(spark, tmp_path):
    pages = [_row(2, "a", next_url="c"), _row(1, "a", next_url="b")]
    data_dir = write_tables(tmp_path, harvests=[(1, "a")], case_pages=pages)
    responses_df = harvesting.lookup_responses(spark, data_dir).drop("payload")
    assert_rows(responses_df, [("a", True, 1), ("b", False, None), ("c", False, None)])


def test_compact_command_compacts_cache_and_lists_obsolete_dirs(spark, out_dir, capsys):
    cache = ResponseCache(spark, out_dir)
    for row_id, url in enumerate("ab"):
        _add_to_cache(spark, cache, FETCHED, [_row(row_id, url)])
    cli.main(["compact", "--data", out_dir, "--out", out_dir])
    assert capsys.readouterr().out.count("responses.parquet/batch=") == 2
    assert len(cache.read().inputFiles()) == 1
    assert_rows(cache.read().select("url"), zip("ab"))
