"""Per-task memory for building and searching the word index stays bounded as case count grows."""

from docketlens.plans import retrieval
from tests.building import case, write_tables
from tests.comparing import assert_rows
from tests.measuring import measure_workload


def test_peak_task_memory_does_not_grow_with_case_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(retrieval, "_PLACES_PER_TASK", 20_000, raising=False)

    def measure_peak_bytes(n_cases):
        cases = [case(case_id, "due process " * 500) for case_id in range(n_cases)]
        terms = [(1, "process due")]
        data_dir = write_tables(
            tmp_path / str(n_cases), cases=cases, search_terms=terms
        )

        def search():
            matches_df = retrieval.indexed_phrase_search(spark, data_dir)
            assert_rows(matches_df, [(1, n_cases, 499 * n_cases, 0)])

        return measure_workload(spark, tmp_path, search).peak_task_bytes

    assert measure_peak_bytes(1_000) < 1.5 * measure_peak_bytes(200)
