"""End-to-end tests from raw files to the four reports, on synthetic data with hand-computed results."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docketlens import cli
from docketlens.plans import reports
from docketlens.plans.caseload import cases_by_state
from docketlens.plans.commands import read_report, run_commands
from docketlens.plans.frequencies import rolling_word_frequency, word_frequency_by_date
from docketlens.plans.match_rates import match_rate_by_state
from docketlens.plans.quality import date_profile
from docketlens.plans.report_stages import filter_contains
from docketlens.plans.search import cases_matching
from docketlens.sources.tables import read_saved, scan_table, get_table_path
from tests.building import (
    make_court_list_html,
    append_table_file,
    payload,
    result,
    make_state_line,
)
from tests.comparing import assert_rows, listed

_STATES = {
    "AL": "Alabama",
    "NY": "New York",
    "WY": "Wyoming",
    "DC": "Washington DC",
    "GU": "Guam",
}
_COURTS = [
    ("Northern District of Alabama", "N.D. Ala.", "11th", 1824, 8),
    ("Middle District of Alabama", "M.D. Ala.", "11th", 1839, 3),
    ("Southern District of New York", "S.D.N.Y.", "2nd", 1814, 28),
    ("District of Columbia", "D.D.C.", "D.C.", 1863, 15),
    ("District of the Virgin Islands", "D.V.I.", "3rd", 1936, 2),
    ("District of Guam", "D. Guam", "9th", 1950, "1[a]"),
    ("District of Wyoming", "D. Wyo.", "10th", 1890, 3),
]
_CASES = [
    result(1, ["The woman has the deed"], "N.D. Ala.", "2016-01-05"),
    result(2, ["the end.", "Women dissent"], "m.d. ala.", "2016-01-05"),
    result(3, ["Another WOMAN, purchased"], "S.D.N.Y.", "2016-01-04"),
    result(4, ["  woman\u00a0woman\nthe "], "D.D.C.", "2016-01-04"),
    result(5, ["the woman appeals"], "9th Cir.", "2016-01-04"),
    result(6, ["woman"], "D.V.I.", "2016-01"),
    result(7, [], "D. Guam", "2016-01-06"),
    result(8, ["École 100% a\\b"], "_.D. Ala.", "2016-01-05"),
]


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    folder = str(tmp_path_factory.mktemp("database"))
    lines = ["header", *(make_state_line(name, abbr) for abbr, name in _STATES.items())]
    (raw_dir / "states.csv").write_text("\r\n".join(lines) + "\r\n")
    (raw_dir / "courts.html").write_text(make_court_list_html(*_COURTS))
    (raw_dir / "pages").mkdir()
    for page_number, page in {
        9: payload(*_CASES[:3]),
        10: "{",
        11: payload(*_CASES[3:]),
    }.items():
        (raw_dir / "pages" / f"page-{page_number}.json").write_text(page)
    input_args = [
        f"--states={raw_dir}/states.csv",
        f"--courts={raw_dir}/courts.html",
        f"--cases={raw_dir}/pages",
    ]
    cli.main(["load", "--data", folder, "--capital-state-id=4", *input_args])
    return folder


def _read_column_in_file_order(folder, table_name, column):
    files = sorted(Path(get_table_path(folder, table_name)).glob("*.parquet"))
    return [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]


def test_load_links_courts_to_states_and_cases_to_courts(spark, database):
    courts_df = scan_table(spark, database, "courts").orderBy("court_id")
    assert listed(courts_df.select("state_id", "court_circuit", "num_judges")) == [
        *[(1, "11", 8), (1, "11", 3), (2, "2", 28), (4, "D.C.", 15)],
        *[(None, "3", 2), (5, "9", None), (3, "10", 3)],
    ]
    cases_df = scan_table(spark, database, "cases", ["case_id", "court_id"])
    assert_rows(cases_df, enumerate([1, 2, 3, 4, None, 5, 6, 1], 1))
    rejected_df = read_saved(spark, database, "rejected_pages")
    assert listed(rejected_df.select("page_no", "reason", "payload")) == [
        (2, "not_json", "{")
    ]


def test_state_reports_count_only_geolocated_cases(spark, database):
    counts = {"AL": 3, "DC": 1, "GU": 1, "NY": 1}
    expected = [(abbr, _STATES[abbr], n, n / 6) for abbr, n in counts.items()]
    assert_rows(cases_by_state(spark, database), expected)
    rates = {"AL": 1 / 3, "DC": 1.0, "GU": 0.0, "NY": 1.0}
    assert_rows(match_rate_by_state(spark, database, "woman"), rates.items())


@pytest.mark.parametrize(
    ("word", "case_ids"),
    [
        ("has", [1, 3]),
        ("wom_n", [1, 2, 3, 4, 5, 6]),
        ("woman%the", [1, 4]),
        ("the deed", [1]),
        ("École", [8]),
        ("école", []),
        ("a\\b", [8]),
        ('" OR ""="', []),
        ("", range(1, 9)),
    ],
)
def test_search_matches_substrings_and_prevents_sql_injection(
    spark, database, word, case_ids
):
    assert_rows(filter_contains(spark, database, word).select("case_id"), zip(case_ids))


def test_frequencies_count_exact_tokens_across_all_courts(spark, database):
    dates = ["2016-01", "2016-01-04", "2016-01-05", "2016-01-06"]
    series = {
        "the": [0.0, 2 / 9, 2 / 11, None],
        "woman": [1.0, 3 / 9, 1 / 11, None],
        "Women": [0.0, 0.0, 0.0, None],
    }
    expected = [
        (word_pos, word, *point)
        for word_pos, word in enumerate(series)
        for point in zip(dates, series[word])
    ]
    assert_rows(word_frequency_by_date(spark, database, list(series)), expected)


def test_results_follow_documented_sort_order(spark, database):
    matches_df = cases_matching(spark, database, "woman").select(
        "state_abbr", "case_id"
    )
    assert listed(matches_df) == [("AL", 1), ("DC", 4), ("NY", 3)]
    assert listed(date_profile(spark, database).select("first_case_id")) == [
        (1,),
        (3,),
        (6,),
        (7,),
    ]


def test_saved_table_is_sorted_and_overwrites_previous_output(
    cramped_spark, database, out_dir
):
    reports.case_table_report(cramped_spark, database, out_dir, "%")
    assert _read_column_in_file_order(out_dir, "case_table", "row_no") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert listed(
        reports.case_table_report(cramped_spark, database, out_dir, "purchased")
    ) == [
        (1, "Case 3", "C3", "Southern District of New York (S.D.N.Y.)", "New York (NY)")
    ]
    assert _read_column_in_file_order(out_dir, "case_table", "row_no") == [1]


def test_report_commands_print_and_save_their_data(spark, database, out_dir, capsys):
    for command in (
        ["all_cases"],
        ["map_matching", "woman"],
        ["time_plot", "woman", "the"],
    ):
        cli.main([*command, "--data", database, "--out", out_dir])
    assert "0.33" in capsys.readouterr().out
    counts = {"AL": 3, "DC": 1, "GU": 1, "NY": 1}
    assert_rows(read_saved(spark, out_dir, "case_count_map"), counts.items())
    rates = {"AL": 0.33, "DC": 1.0, "GU": 0.0, "NY": 1.0}
    assert_rows(read_saved(spark, out_dir, "match_rate_map"), rates.items())
    days = [date(2016, 1, 5), date(2016, 1, 4), None, date(2016, 1, 6)]
    assert _read_column_in_file_order(out_dir, "frequency_series", "day") == days * 2


def test_cli_runs_job_by_name_with_parameters(spark, database, out_dir):
    cli.main(
        [
            "run",
            "count_matching_by_state",
            "word=deed",
            "--data",
            database,
            "--out",
            out_dir,
        ]
    )
    assert listed(read_saved(spark, out_dir, "count_matching_by_state_result")) == [
        ("AL", 1)
    ]


def test_parameter_types_are_inferred_from_defaults():
    parameters = cli.parse_job_parameters(
        rolling_word_frequency, ["words=a=b", "days=7", "words=c"]
    )
    assert parameters == {"words": ["a=b", "c"], "days": 7}
    with pytest.raises(ValueError, match="words, days"):
        cli.parse_job_parameters(rolling_word_frequency, ["weeks=1"])


def test_cli_lists_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    assert "Count each state's district court cases" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["cases_matching", "map_matching", "time_plot"])
def test_command_requires_search_word(command):
    with pytest.raises(SystemExit):
        cli.main([command, "--data", "unread"])


@pytest.mark.parametrize("missing", [None, ""])
@pytest.mark.parametrize(
    "job",
    [
        reports.match_rate_map,
        reports.case_table_report,
        reports.frequency_series_report,
    ],
)
def test_report_requires_search_word(spark, job, missing, out_dir):
    with pytest.raises(ValueError, match="Usage"):
        job(spark, "unread", out_dir, missing)


def test_saved_reports_are_readable_by_command_id(spark, database, out_dir):
    lines = [
        "all_cases",
        "map_matching deed",
        "cases_matching has",
        "time_plot the x the",
    ]
    append_table_file(
        database,
        "command_lines",
        list(enumerate([*lines, lines[2], "map_matching", "help"])),
    )
    run_commands(spark, database, out_dir)

    def read_report_columns(command_id, *columns):
        return read_report(spark, out_dir, command_id).select(*columns)

    assert_rows(read_report_columns(0, "value"), zip([3, 1, 1, 1]))
    assert_rows(read_report_columns(1, "value"), zip([0.33, 0.0, 0.0, 0.0]))
    assert_rows(read_report_columns(4, "row_no", "case_abbr"), [(1, "C1"), (2, "C3")])
    first_points_df = read_report_columns(
        3, "word_pos", "point_no", "frequency"
    ).filter("point_no = 1")
    assert_rows(first_points_df, [(0, 1, 2 / 11), (1, 1, 0.0), (2, 1, 2 / 11)])
    assert read_saved(spark, out_dir, "case_tables").count() == 2
    rejected_df = read_saved(spark, out_dir, "rejected_commands").select(
        "command_id", "message"
    )
    assert listed(rejected_df) == [(5, "Usage: map_matching WORD")]
    with pytest.raises(KeyError):
        read_report_columns(6)
