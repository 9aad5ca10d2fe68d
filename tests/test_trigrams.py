"""An indexed search returns the same rows as a full scan while reading fewer files."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from docketlens import cli
from docketlens.operators.filters import filter_contains
from docketlens.operators.trigrams import TrigramIndex
from docketlens.plans.match_rates import match_rate_by_state
from docketlens.plans.search import cases_matching
from tests import plain
from tests.building import case, court, append_table_file, state
from tests.comparing import assert_rows, listed

# Every file contains both trigrams of "gnus", but only the last has both in the same case.
_RARE_TEXTS = [
    ["a GNU", "onus"],
    ["bonus", "gnu", "🙂é🙂"],
    ["gnu", "minus", None, ""],
    ["Gnus!"],
]


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    """Return an index over four files of synthetic cases, and the case bodies keyed by ID."""
    rng = random.Random(30)
    data_dir = tmp_path_factory.mktemp("cases") / "a b"
    bodies_by_id = {}
    for rare_texts in _RARE_TEXTS:
        texts = [
            "".join(rng.choices("abABéÉ \n\\.", k=12)) for _ in range(150)
        ] + rare_texts
        file_bodies = dict(enumerate(texts, len(bodies_by_id)))
        append_table_file(
            data_dir, "cases", [case(*row) for row in file_bodies.items()]
        )
        bodies_by_id |= file_bodies
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    index = TrigramIndex(
        session, str(data_dir / "cases.parquet"), str(data_dir / "index")
    )
    assert (index.update(), index.update()) == (4, 0)
    return index, bodies_by_id


def _search(index, pattern):
    return filter_contains(index.cases_for(pattern), pattern).select("case_id")


def _list_case_file_names(df):
    return sorted(
        Path(path).stem for path in df.inputFiles() if "/cases.parquet/" in path
    )


def test_indexed_search_matches_full_scan(indexed):
    index, bodies_by_id = indexed
    patterns = [
        "",
        "%",
        "ab",
        "ABab",
        "éÉé",
        "a\n\\.",
        "bab_a%b b",
        "gnus",
        "_nus",
        "🙂é🙂",
        "zzz",
    ]
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(lambda p: listed(_search(index, p)), patterns)
    for pattern, rows in zip(patterns, results):
        texts = ((n, body) for n, body in bodies_by_id.items() if body is not None)
        assert sorted(rows) == [
            (n,)
            for n, body in texts
            if plain.matches_like_pattern(body, f"%{pattern}%")
        ]


@pytest.mark.parametrize(
    ("pattern", "names"),
    [("GNUS", ["part-3"]), ("nus%gnu", ["part-3"]), ("gnu_zzz", [])],
)
def test_selective_pattern_prunes_files_without_candidates(indexed, pattern, names):
    assert _list_case_file_names(_search(indexed[0], pattern)) == names


def test_reports_use_index_and_scan_unindexed_files(spark, tmp_path):
    data_dir = str(tmp_path)
    append_table_file(data_dir, "states", [state(1, "Aa", "AA")])
    append_table_file(data_dir, "courts", [court(1, 1)])
    for case_id, body in enumerate(["first", "second"]):
        append_table_file(data_dir, "cases", [case(case_id, body, 1)])
    cli.main(["index", "--data", data_dir])
    Path(data_dir, "cases.parquet", "part-1.parquet").unlink()
    for case_id, body in [(1, "rewritten"), (2, "also written"), (3, "other")]:
        append_table_file(data_dir, "cases", [case(case_id, body, 1)])

    matches_df = cases_matching(spark, data_dir, "written")
    assert _list_case_file_names(matches_df) == ["part-1", "part-2", "part-3"]
    assert_rows(matches_df.select("case_id"), [(1,), (2,)])
    cli.main(["index", "--data", data_dir])
    assert _list_case_file_names(cases_matching(spark, data_dir, "written")) == [
        "part-1",
        "part-2",
    ]
    assert listed(match_rate_by_state(spark, data_dir, "written")) == [("AA", 0.5)]
    assert listed(match_rate_by_state(spark, data_dir, "second")) == [("AA", 0.0)]


def test_restored_file_is_searched_after_compaction_drops_its_index_entries(
    spark, tmp_path
):
    def open_index(version):
        return TrigramIndex(
            spark, str(tmp_path / version / "cases.parquet"), str(tmp_path)
        )

    for version, bodies in {
        "old": ["gnus", "other"],
        "new": ["other", None, "gnus"],
    }.items():
        for case_id, body in enumerate(bodies):
            append_table_file(tmp_path / version, "cases", [case(case_id, body)])
    old_index = open_index("old")
    new_index = open_index("new")
    assert (old_index.update(), new_index.update()) == (2, 3)
    assert [Path(obsolete_dir).name for obsolete_dir in new_index.compact()] == [
        "batch=0",
        "batch=1",
    ]

    assert (new_index.update(), _list_case_file_names(_search(new_index, "gnus"))) == (
        0,
        ["part-2"],
    )
    assert_rows(_search(old_index, "gnus"), [(0,)])
    assert (old_index.update(), _list_case_file_names(_search(old_index, "gnus"))) == (
        2,
        ["part-0"],
    )
