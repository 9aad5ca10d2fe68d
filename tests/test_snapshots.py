"""Multi-table replacements are atomic for readers, no matter when the writer fails."""

from pathlib import Path

import pytest

from docketlens import cli
from docketlens.operators.frames import create_literal_df
from docketlens.plans import caseload, end_to_end, loading, reports, upkeep
from docketlens.sources.court_list import CURRENT_LIST_URL
from docketlens.sources.snapshots import (
    PendingVersion,
    find_version,
    list_retained_versions,
)
from docketlens.sources.tables import open_database, read_saved, replacing, write_table
from docketlens.streaming.cases import stream_state_dashboard
from tests import building
from tests.building import (
    case,
    court,
    timestamp_at_hour,
    append_table_file,
    payload,
    result,
    state,
    write_tables,
)
from tests.comparing import assert_rows, listed
from tests.stopping import stopped_in

# The stored database and the raw inputs assign the same IDs to different states and courts.
STORED_TABLES = {
    "states": [state(1, "Bb", "BB")],
    "courts": [court(1, 1, citation="D. B.")],
    "cases": [case(1, "old", 1)],
}
_COURT_LIST_HTML = building.make_court_list_html(
    ("District of Aa", "D. A."), ("District of Bb", "D. B.")
)
RAW_TABLES = {
    "state_lines": list(
        enumerate(
            building.make_state_line(name, name.upper())
            for name in ("name", "Aa", "Bb")
        )
    ),
    "court_pages": [(CURRENT_LIST_URL, timestamp_at_hour(0), _COURT_LIST_HTML)],
    "case_pages": [
        (
            1,
            "a",
            "us",
            timestamp_at_hour(0),
            payload(*[result(1, ["gender"], "D. A.")] * 2, next_url="b"),
        )
    ],
    "harvests": [(1, "a")],
}


def _value(spark, value):
    return create_literal_df(spark, [(value,)], "value int")


def _values(spark, data_dir):
    return [read_saved(spark, data_dir, name).first().value for name in "ab"]


def test_failed_rebuild_leaves_previous_tables_readable_and_consistent(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(tmp_path, **RAW_TABLES)
    database_dir = write_tables(out_dir, **STORED_TABLES)
    with stopped_in("cases"):
        loading.rebuild_database(spark, data_dir, out_dir)
    assert list(map(listed, open_database(spark, database_dir))) == list(
        STORED_TABLES.values()
    )

    loading.rebuild_database(spark, data_dir, out_dir)
    assert listed(caseload.cases_by_state(spark, out_dir)) == [("AA", "Aa", 2, 1.0)]
    assert stream_state_dashboard(spark, out_dir).first().state_abbr == "AA"
    assert list(map(listed, open_database(spark, out_dir, version=0))) == list(
        STORED_TABLES.values()
    )
    cli.main(["restore", "0", "--data", out_dir])
    assert listed(caseload.cases_by_state(spark, out_dir)) == [("BB", "Bb", 1, 1.0)]


def test_strict_load_of_truncated_inputs_is_not_published(
    spark, tmp_path, out_dir, capsys
):
    inputs = {
        "states": "header\n",
        "courts": _COURT_LIST_HTML,
        "cases": payload(result(1)),
    }
    for name, text in inputs.items():
        Path(tmp_path, name).write_text(text)
    options = [f"--{name}={tmp_path / name}" for name in inputs]
    with pytest.raises(SystemExit):
        cli.main(
            [
                "load",
                "--strict",
                "--data",
                write_tables(out_dir, **STORED_TABLES),
                *options,
            ]
        )
    assert "cases = 1, cases_with_court = 0, courts = 2" in capsys.readouterr().err
    assert list(map(listed, open_database(spark, out_dir))) == list(
        STORED_TABLES.values()
    )


def test_new_version_inherits_unchanged_tables_and_metadata(spark, out_dir):
    with replacing(spark, out_dir, source="first", size=2) as save:
        first_version_df = save(_value(spark, 1), "a")
        save(_value(spark, 2), "b")
    with replacing(spark, out_dir, size=1) as save:
        save(first_version_df.selectExpr("value + 10 AS value"), "a")
        assert _values(spark, out_dir) == [1, 2]
    assert _values(spark, out_dir) == [11, 2] and listed(first_version_df) == [(1,)]
    write_table(_value(spark, 3), out_dir, "b")
    assert _values(spark, out_dir) == [11, 3]
    assert find_version(spark, out_dir) == (
        3,
        {"a": 1, "b": 1},
        {"source": "first", "size": 1},
    )


def test_storage_of_expired_versions_is_reused(spark, out_dir, capsys):
    for value in range(1, 6):
        with replacing(spark, out_dir) as save:
            save(_value(spark, value), "a")
    assert [version.number for version in list_retained_versions(spark, out_dir)] == [
        5,
        4,
    ]
    assert len(list(Path(out_dir).rglob("a.parquet"))) == 3
    with pytest.raises(ValueError, match=r"not among those kept: \[5, 4\]"):
        open_database(spark, out_dir, version=3)
    cli.main(["versions", "--data", out_dir])
    assert "slot-1/a.parquet" in capsys.readouterr().out


def test_partial_manifest_is_ignored_and_concurrent_writer_is_rejected(spark, out_dir):
    Path(out_dir, "manifests").mkdir(parents=True)
    Path(out_dir, "manifests", ".1.json.cut").write_text('[{"num')
    first_writer = PendingVersion(spark, out_dir)
    second_writer = PendingVersion(spark, out_dir)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert find_version(spark, out_dir).number == 1


def test_failed_relink_does_not_mix_old_and_new_ids(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, **STORED_TABLES, **RAW_TABLES)
    with stopped_in("cases"):
        upkeep.relink_cases(spark, data_dir, write_tables(out_dir, **STORED_TABLES))
    assert list(map(listed, open_database(spark, out_dir))) == list(
        STORED_TABLES.values()
    )
    assert listed(upkeep.relink_cases(spark, data_dir, out_dir)) == [
        (1, 1, "BB", 2, "BB", "kept")
    ]
    assert listed(open_database(spark, out_dir).cases) == [case(1, "old", 2)]


def test_end_to_end_pipeline_ingests_new_pages_and_counts_saved_rows(
    spark, tmp_path, out_dir, monkeypatch
):
    download = (
        9,
        "b",
        "x",
        timestamp_at_hour(1),
        payload(result(9, ["downloaded"], "D. A.")),
    )
    data_dir = write_tables(tmp_path, **RAW_TABLES, fetched_pages=[download])
    with stopped_in("courts"):
        end_to_end.harvest_to_reports(spark, data_dir, out_dir)
    append_table_file(
        data_dir,
        "case_pages",
        [(2, "b", "us", timestamp_at_hour(2), payload(result(2, ["women"], "D. B.")))],
    )

    original_report = reports.case_table_report
    monkeypatch.setattr(
        reports, "case_table_report", lambda *args: original_report(*args).limit(1)
    )
    assert_rows(
        end_to_end.harvest_to_reports(spark, data_dir, out_dir, plot_words=["women"]),
        [
            *[("all_cases", None, "AA", 2.0), ("all_cases", None, "BB", 1.0)],
            *[
                ("map_matching", "women", "AA", 0.0),
                ("map_matching", "women", "BB", 1.0),
            ],
            *[
                ("cases_matching", "gender", "AA", 1.0),
                ("time_plot", "women", "2016-01-05", 1 / 3),
            ],
        ],
    )
    assert read_saved(spark, out_dir, "case_table").count() == 2
