"""Each job with reference SQL returns the same columns, types and rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from docketlens.catalog import jobs, get_reference_sql
from tests.comparing import assert_same_table, run_sql

JOBS = jobs()
WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

# Jobs with data-dependent control flow that could break on empty tables.
COUNT_DEPENDENT_JOBS = """
    append_case_batches case_influence court_list_history court_mention_matrix harvest_cases
    harvest_resume_points indexed_phrase_search monthly_caseload_by_circuit precedent_reach
    ranked_search rebuild_database reference_families refresh_token_counts run_commands
    similar_cases stream_response_cache stream_search_alerts stream_state_dashboard
    validate_database word_bursts indexed_cases_matching merge_responses revise_reports
""".split()

# Jobs that together cover every code path for tables too large to broadcast.
SIZE_DEPENDENT_JOBS = """
    boolean_search case_references cases_by_state frequency_series_report indexed_phrase_search
    limit_page_chain load_cases match_rate_all_terms phrase_frequency_by_date ranked_search
    stream_search_alerts suggest_court_matches word_collocates word_series_correlation
    check_citations lookup_responses merge_responses preview_search_terms revise_reports
""".split()

RUNS = [
    *((name, "spark", "sample_tables") for name in WITH_SQL),
    *((name, "spark", "awkward_tables") for name in WITH_SQL),
    *((name, "spark", "empty_tables") for name in COUNT_DEPENDENT_JOBS),
    *((name, "cramped_spark", "awkward_tables") for name in SIZE_DEPENDENT_JOBS),
]


def both_results(job, session, folder):
    return job(session, folder).toArrow(), run_sql(folder, get_reference_sql(job))


@pytest.fixture(scope="module")
def results(request):
    """Submit the selected runs concurrently, since one job on tiny tables leaves most cores idle."""
    items = [item for item in request.session.items if item.path == request.path]
    selected_runs = [item.callspec.params["run"] for item in items]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(6)
    yield {
        (name, session, tables): pool.submit(
            both_results, JOBS[name], get_fixture(session), get_fixture(tables)
        )
        for name, session, tables in selected_runs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("run", RUNS, ids="-".join)
def test_job_matches_reference_sql(results, run):
    assert_same_table(*results[run].result())
