"""Tests for reading raw inputs, using synthetic and often deliberately malformed pages and lines."""

import csv
import json
from html.parser import HTMLParser
from pathlib import Path
from types import SimpleNamespace

import pytest

from docketlens.operators.frames import create_literal_df
from docketlens.plans.quality import validate_database
from docketlens.sources import workspace
from docketlens.sources.case_pages import parse_pages, project_cases, scan_case_pages
from docketlens.sources.court_list import LIST_CSS_CLASS
from docketlens.sources.html_tables import extract_html_table
from docketlens.sources.state_file import scan_states_csv
from docketlens.sources.tables import (
    SchemaMismatch,
    scan_table,
    get_table_path,
    write_table,
)
from tests.building import payload, result, make_state_line, write_tables
from tests.comparing import assert_rows, listed

_ROWS_TEMPLATE = "<tr><td>head</td></tr><tr><td>{}</td></tr></table>"
_TARGET_TABLE_HTML = '<table class="a b">' + _ROWS_TEMPLATE.format("right")
_NON_TARGET_ROWS_HTML = _ROWS_TEMPLATE.format("wrong")


def _cells(spark, pages, css_class="a b"):
    pages_df = create_literal_df(spark, enumerate(pages), "n int, html string")
    return sorted(listed(extract_html_table(pages_df, css_class)))


def test_extracts_first_table_with_exact_class_match(spark):
    non_matching_html = [
        '<table class="b a">' + _NON_TARGET_ROWS_HTML,
        '<table class="a b c">' + _NON_TARGET_ROWS_HTML,
        '<table class="A B">' + _NON_TARGET_ROWS_HTML,
        '<table data-class="a b">' + _NON_TARGET_ROWS_HTML,
        "<table title=' class=\"a b\"'>" + _NON_TARGET_ROWS_HTML,
        '<tablet class="a b">' + _NON_TARGET_ROWS_HTML,
        f'<!-- > <table class="a b">{_NON_TARGET_ROWS_HTML} -->',
        f"<script>write('<table class=\"a b\">{_NON_TARGET_ROWS_HTML}')</script>",
        f"<p title='<table class=\"a b\">{_NON_TARGET_ROWS_HTML}'> 1 < 2, it's <b title='<!--'>",
    ]
    pages = [
        prefix + _TARGET_TABLE_HTML + '<table class="a b">' + _NON_TARGET_ROWS_HTML
        for prefix in non_matching_html
    ]
    pages.append(
        "<TABLE border=1\nCLASS = ' a  b ' hidden>" + _ROWS_TEMPLATE.format("right")
    )
    expected = [(page_no, 1, ["right"]) for page_no in range(len(pages))]
    assert _cells(spark, [*pages, None, "", *non_matching_html]) == expected


def test_matches_unquoted_single_class(spark):
    page = (
        "<table class=ab>"
        + _NON_TARGET_ROWS_HTML
        + "<table class=a>"
        + _ROWS_TEMPLATE.format("right")
    )
    assert _cells(spark, [page], "a") == [(0, 1, ["right"])]


def test_strips_markup_and_preserves_cell_text(spark):
    cells_by_html = {
        '<td> <a title="x > y">A</a><br>b\n</td><td></td>': [" Ab\n", ""],
        "<th>skipped</th><TD align=left>&Eacute;&#91;&#x5d;&nbsp;</TD>": ["É[]\u00a0"],
        "<td>&amp;lt; &lt;b&gt; &am<b></b>p; a < b</td>": ["&lt; <b> &amp; a < b"],
        "<td>a<!-- </td></tr></table> -->b</td>": ["ab"],
        "<th>no cells</th>": [],
    }
    page = f"<table class='a b'><tr></tr>{''.join(f'<tr>{row}</tr>' for row in cells_by_html)}</table>"
    assert _cells(spark, [page]) == [
        (0, n, cells) for n, cells in enumerate(cells_by_html.values(), 1)
    ]


def test_large_page_is_fully_parsed(spark):
    page = (
        "<p>x</p>" * 20_000
        + '<table class="a b">'
        + "<tr><td><i>x</i></td></tr>" * 10_001
    )
    assert _cells(spark, [page + "</table>"])[-1] == (0, 10_000, ["x"])


class _CourtListParser(HTMLParser):
    """Reference parser that extracts a page's court list rows using the standard library."""

    def __init__(self, page):
        super().__init__()
        self.rows = []
        self.place = "before"
        self.in_cell = False
        self.feed(page or "")

    def handle_starttag(self, tag, attrs):
        if (self.place, tag, dict(attrs).get("class")) == (
            "before",
            "table",
            LIST_CSS_CLASS,
        ):
            self.place = "inside"
        elif (self.place, tag) == ("inside", "tr"):
            self.rows.append([])
        elif (self.place, tag) == ("inside", "td"):
            self.rows[-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.in_cell &= tag != "td"
        if (self.place, tag) == ("inside", "table"):
            self.place = "after"

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1] += data


def test_court_list_extraction_matches_stdlib_html_parser(spark, sample_tables):
    pages_df = scan_table(spark, sample_tables, "court_pages", ["url", "html"])
    rows_by_url = {
        url: _CourtListParser(page).rows[1:] for url, page in listed(pages_df)
    }
    expected = [
        (url, *row) for url, rows in rows_by_url.items() for row in enumerate(rows, 1)
    ]
    assert_rows(extract_html_table(pages_df, LIST_CSS_CLASS), expected)


def test_only_well_formed_json_object_with_results_is_valid(spark):
    payloads_by_verdict = {
        "ok": [
            '{"results": []}',
            ' {"results":[null],"next":7}\n',
            '{"results": [{"id": "x"}]}',
        ],
        "empty": [None, ""],
        "no_results": [
            "{}",
            "null",
            "7",
            '"a"',
            '[{"results": []}]',
            '{"results": "none"}',
        ],
        "not_json": [
            *(
                " ",
                "<html>",
                '{"results": []',
                '{"results": []}}',
                '{"results": []} {}',
            ),
            *('{"results": [],}', "{'results': []}", '{"results": [], "a": NaN}'),
            *('{"results": [{"name": "a\nb"}]}', '{"results": [{"name": "\\x"}]}'),
        ],
    }
    expected = [
        (text, verdict)
        for verdict, texts in payloads_by_verdict.items()
        for text in texts
    ]
    pages_df = create_literal_df(
        spark, [(text,) for text, _ in expected], "payload string"
    )
    assert_rows(parse_pages(pages_df).select("payload", "verdict"), expected)


def test_validation_of_truncated_and_suffixed_pages_matches_strict_parser(spark):
    def get_expected_verdict(text):
        try:
            page = json.loads(text)
        except ValueError:
            return "not_json"
        has_results = isinstance(page, dict) and isinstance(page.get("results"), list)
        return "ok" if has_results else "no_results"

    full_payload = payload(result(1), next_url="u")
    prefixes = [full_payload[:end] for end in range(1, len(full_payload) + 1)] + [
        "7",
        '{"results":[],"next":{}}',
    ]
    suffixes = [
        "",
        " ",
        "}",
        "]",
        "]}",
        ',"error":"timeout"',
        ',"sealed":true} <html>',
        ',"a":1',
    ]
    suffixes += [
        ",{}",
        ',{"seal":1}]}',
        f'],"page":[{full_payload}',
        f'],"page":[{{}},{full_payload}',
    ]
    expected = [
        (prefix + suffix, get_expected_verdict(prefix + suffix))
        for prefix in prefixes
        for suffix in suffixes
    ]
    pages_df = create_literal_df(
        spark, [(text,) for text, _ in expected], "payload string"
    )
    assert_rows(parse_pages(pages_df).select("payload", "verdict"), expected)


def test_opinions_are_concatenated_without_separator(spark):
    page = payload(
        result(1, ["the end.", None, "Women"]), result(2, []), result(3, None), None
    )
    cases_df = project_cases(
        scan_case_pages(create_literal_df(spark, [(page,)], "payload string"))
    )
    assert listed(cases_df.select("pos", "source_id", "body")) == [
        (0, 1, "the end.Women"),
        (1, 2, ""),
        (2, 3, None),
        (3, None, None),
    ]


def test_type_mismatch_does_not_affect_other_values(spark):
    opinions = [{"text": "kept "}, 5, {"text": "too"}]
    mistyped_payload = payload(
        *(1, result(2), ["x"], result(4) | {"court": "D.", "id": "four"}),
        result(5)
        | {"casebody": {"data": {"opinions": opinions}}, "decision_date": 2016},
        result(6) | {"casebody": {"data": {"opinions": "withheld"}}},
        next_url="on",
    )
    pages_df = create_literal_df(spark, [(mistyped_payload,)], "payload string")
    assert listed(parse_pages(pages_df).select("verdict", "next_url")) == [("ok", "on")]
    cases_df = project_cases(scan_case_pages(pages_df)).drop("case_name")
    assert listed(cases_df) == [
        (0, None, None, None, None, None),
        (1, 2, "C2", "2016-01-05", "D.", "text"),
        (2, None, None, None, None, None),
        (3, None, "C4", "2016-01-05", None, "text"),
        (4, 5, "C5", "2016", "D.", "kept too"),
        (5, 6, "C6", "2016-01-05", "D.", None),
    ]


def test_state_line_parsing_matches_csv_module(spark):
    names = ['a "b"', '"', '""', "a,b", "a\\", '\\"', " a ", "", "null", "x" * 10_000]
    lines = [make_state_line(name, "AB") for name in names]
    lines += ["," * 16, "," * 15, "," * 20, "", '"a,b"' + "," * 15, 'a"b' + ", c" * 16]
    lines_df = create_literal_df(
        spark, enumerate(["head", *lines]), "line_no bigint, line string"
    )
    records_df = scan_states_csv(lines_df)
    expected = [
        fields[:17] if len(fields) >= 17 else None for fields in csv.reader(lines)
    ]
    assert [fields for _, _, fields in sorted(listed(records_df))] == expected


def test_write_table_overwrites_and_conforms_to_declared_schema(spark, out_dir):
    schema = "surplus string, start_url string, harvest_id int"
    write_table(
        create_literal_df(spark, [("x", "old", 1)] * 2, schema), out_dir, "harvests"
    )
    write_table(
        create_literal_df(spark, [("x", "new", 3)], schema), out_dir, "harvests"
    )
    stored_df = spark.read.parquet(get_table_path(out_dir, "harvests"))
    assert stored_df.dtypes == [("harvest_id", "bigint"), ("start_url", "string")]
    assert listed(scan_table(spark, out_dir, "harvests", ["start_url"])) == [("new",)]


def test_validation_raises_on_schema_mismatch(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    invalid_df = create_literal_df(spark, [("1",)], "case_id string")
    invalid_df.write.mode("overwrite").parquet(get_table_path(data_dir, "cases"))
    with pytest.raises(
        SchemaMismatch, match="case_id should be bigint but is string.*missing"
    ):
        validate_database(spark, data_dir)


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    shared_uri = Path(spark.conf.get(workspace.SHARED_FOLDER_SETTING)).as_uri()
    written_files = workspace.materialize(spark.range(3)).inputFiles()
    assert written_files and all(file.startswith(shared_uri) for file in written_files)


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
