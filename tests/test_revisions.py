"""Saved reports reflect case corrections exactly, regardless of how they are batched."""

import pytest

from docketlens.plans.revisions import reported_cases, revise_reports
from docketlens.sources.tables import read_saved
from tests.building import (
    court,
    timestamp_at_hour,
    append_table_file,
    payload,
    result,
    state,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.stopping import stopped_in

DIMENSION_TABLES = {
    "states": [state(n, name, name) for n, name in enumerate(["AA", "BB", "CC"])],
    "courts": [court(n, n, citation=name) for n, name in enumerate(["A.", "B.", "C."])],
}


def _row(row_id, hours, *cases):
    return row_id, f"page-{row_id}", "us", timestamp_at_hour(hours), payload(*cases)


def test_correction_retracts_counts_of_previous_case_version(spark, tmp_path, out_dir):
    cached_cases = [result(1, ["women too"], "A.", "d1"), result(2, ["x"], "A.", None)]
    cached_cases += [
        result(3, ["women"], "B.", "d2"),
        result(None, ["women"], "B.", "d9"),
    ]
    data_dir = write_tables(
        tmp_path,
        **DIMENSION_TABLES,
        case_pages=[_row(1, 5, *cached_cases)],
        fetched_pages=[
            *[
                _row(
                    1,
                    6,
                    result(3, None, "c_", "d3"),
                    result(2, ["WOMEN women"], "A.", None),
                )
            ]
            * 2,
            _row(2, 4, result(1, ["older than the page"], "B.", "d2")),
        ],
    )
    assert_rows(
        revise_reports(spark, data_dir, out_dir, plot_words=["women", "women"]),
        [
            ("all_cases", None, "AA", 2.0, 2.0, "kept"),
            ("all_cases", None, "BB", 1.0, None, "removed"),
            ("all_cases", None, "CC", None, 1.0, "added"),
            ("map_matching", "women", "AA", 0.5, 1.0, "changed"),
            ("map_matching", "women", "BB", 1.0, None, "removed"),
            ("map_matching", "women", "CC", None, 0.0, "added"),
            ("time_plot", "women", "d1", 0.5, 0.5, "kept"),
            ("time_plot", "women", None, 0.0, 0.5, "changed"),
            ("time_plot", "women", "d2", 1.0, None, "removed"),
            ("time_plot", "women", "d3", None, None, "added"),
        ],
    )
    assert_rows(read_saved(spark, out_dir, "case_count_map"), [("AA", 2), ("CC", 1)])
    cases_df = (
        reported_cases(spark, out_dir)
        .read()
        .select("source_id", "body", "n_deliveries")
    )
    assert_rows(cases_df, [(1, "women too", 2), (2, "WOMEN women", 2), (3, None, 2)])
    with pytest.raises(ValueError, match="another folder"):
        revise_reports(spark, data_dir, out_dir, map_word="men")


def test_batches_replayed_after_crash_are_counted_once(spark, tmp_path, out_dir):
    download = _row(
        7, 3, result(1, ["gender"], "B.", "d2"), result(2, ["women"], "B.", "d2")
    )
    data_dir = write_tables(
        tmp_path,
        **DIMENSION_TABLES,
        case_pages=[_row(5, 0, result(1, ["women woman"], "A.", "d1"))],
        fetched_pages=[download],
    )
    with stopped_in("match_rate_map", after=2):
        revise_reports(spark, data_dir, out_dir)
    assert_rows(read_saved(spark, out_dir, "case_count_map"), [("AA", 1)])

    append_table_file(
        data_dir, "case_pages", [_row(4, 9, result(2, ["woman"], "C.", "d1"))]
    )
    append_table_file(
        data_dir,
        "fetched_pages",
        [download, _row(6, 2, result(1, ["late"], "C.", "d3"))],
    )
    with stopped_in("reported_cases_ledger", after=1):
        revise_reports(spark, data_dir, out_dir)
    assert_matches_sql(
        revise_reports(spark, data_dir, out_dir), revise_reports, data_dir
    )
    assert_rows(read_saved(spark, out_dir, "case_count_map"), [("BB", 1), ("CC", 1)])
