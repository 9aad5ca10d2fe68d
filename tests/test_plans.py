"""Check the physical plan properties that keep jobs fast on large tables."""

import re

import pytest

from docketlens.plans import caseload, frequencies, load_stages, match_rates, search


@pytest.fixture
def plan_of(spark, awkward_tables, capsys):
    def get_physical_plan(job, session=spark):
        job(session, awkward_tables).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        caseload.cases_by_state,
        match_rates.match_rate_by_state,
        search.cases_matching,
        frequencies.word_frequency_by_date,
    ],
)
def test_query_scans_cases_once_in_jvm_without_shuffling_bodies(plan_of, job):
    plan = plan_of(job)
    assert len(re.findall(r"Location: .*cases\.parquet", plan)) == 1
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)
    assert not re.search(r"Exchange\nInput .*body#", plan)


def test_case_count_prunes_columns_to_court_id(plan_of):
    assert "ReadSchema: struct<court_id:bigint>" in plan_of(caseload.cases_by_state)


def test_dimensions_are_broadcast_only_when_small(plan_of, cramped_spark):
    assert "SortMergeJoin" not in plan_of(match_rates.match_rate_by_state)
    assert "SortMergeJoin" in plan_of(match_rates.match_rate_by_state, cramped_spark)


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(caseload.frequent_litigants)
    )


def test_valid_page_json_is_parsed_once(plan_of):
    assert plan_of(load_stages.project_cases).count("from_json(StructField(page") == 1
