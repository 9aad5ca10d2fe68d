import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from docketlens.llm import jobs
from docketlens.llm.top_k_search import TileSearch, quantize, top_inner_products
from docketlens.operators.frames import create_literal_df
from tests.comparing import assert_rows, assert_same_table, listed
from tests.llm import corpus


def _vectors(spark, rows):
    return corpus.with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def _brute_force(queries, vectors, k):
    for query_id, query in queries:
        candidates = ((n, vector) for n, vector in vectors if n != query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in candidates
        )
        for rank, (neg_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize(("largest", "n_rows"), [(2, 400), (10**9, 60), (100, 3)])
def test_top_k_matches_brute_force(spark, largest, n_rows):
    rng = random.Random(15)
    values = [-largest, 1 - largest, -1, 0, 1, largest - 1, largest]
    valid_rows = [
        (n, rng.choices(values, k=rng.choice([6, 6, 6, 4, 0]))) for n in range(n_rows)
    ]
    valid_rows += [(-n, valid_rows[0][1]) for n in range(1, n_rows // 2)]
    edge_cases = [(900, None), (901, [1, None]), (None, [5] * 6), valid_rows[1]]
    queries = valid_rows[::7]
    result_df = top_inner_products(
        _vectors(spark, queries + edge_cases[:3]),
        _vectors(spark, valid_rows + edge_cases),
        5,
        tile_rows=50,
    )
    assert_rows(result_df, _brute_force(queries, valid_rows, 5))


def _verify_search_and_get_scan_ratio(queries, vectors, k=5):
    """Verify the top-k results and return the fraction of entries scanned versus brute force."""
    search = TileSearch(queries, vectors, np.full(len(queries), -1), k)
    search.run()
    scores = queries @ vectors.T
    assert search.rows.tolist() == np.argsort(-scores, kind="stable")[:, :k].tolist()
    assert (
        search.scores.tolist()
        == np.take_along_axis(scores, search.rows, axis=1).tolist()
    )
    return search.n_touched / (len(queries) * vectors.size)


@pytest.mark.parametrize("largest", [1, 3, 1_000])
def test_tied_scores_are_preserved_across_blocks(largest):
    vectors = np.random.default_rng(17).integers(-largest, largest + 1, (3_001, 5))
    _verify_search_and_get_scan_ratio(vectors[::3], vectors)


def test_search_prunes_most_entries_for_clustered_vectors():
    rng = np.random.default_rng(16)
    centroids = rng.integers(-100, 100, (16, 32))
    vectors = centroids[rng.integers(0, 16, 8_192)] + rng.integers(-5, 5, (8_192, 32))
    assert _verify_search_and_get_scan_ratio(vectors[::20], vectors) < 0.4


def test_search_terminates_early_when_few_vectors_dominate_all_dimensions():
    vectors = np.random.default_rng(16).integers(0, 10, (8_192, 8))
    vectors[[5, 50, 500]] += 100
    assert (
        _verify_search_and_get_scan_ratio(np.ones((1, 8), int), vectors, k=3) < 1 / 16
    )


def test_search_includes_finite_vectors_of_any_magnitude(spark):
    rows = [(0, [1, 1]), (1, [2e7, 0]), (2, [0.5, 0.5]), (50, [0, 2e7])]
    rows.append((3, [2.0**99, -(2.0**99)]))
    embeddings_df = create_literal_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    vectors_df = embeddings_df.select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    top_score = 256 * 256 * 20_000_000
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    assert_rows(
        top_inner_products(queries_df, vectors_df, 3),
        [(0, 1, 1, top_score), (0, 2, 50, top_score), (0, 3, 2, 65_536)]
        + [(50, 1, 0, top_score), (50, 2, 2, top_score // 2), (50, 3, 1, 0)],
    )
    assert (0, 4, 3, 0) in listed(
        top_inner_products(queries_df.filter("vec_id = 0"), vectors_df, 4)
    )
    with pytest.raises(PySparkException, match="64 bits"):
        listed(top_inner_products(queries_df, vectors_df, 4))


def test_quantize_floors_finite_values_and_nulls_non_finite_values(spark):
    rows = [([0.5, -0.001, None, math.nan, math.inf, -math.inf, 2.0**100],), (None,)]
    quantized_df = create_literal_df(spark, rows, "given array<float>").select(
        quantize("given", 256)
    )
    assert listed(quantized_df) == [([128, -1, *[None] * 4, 2**108],), (None,)]


def test_empty_input_returns_no_rows(spark):
    single_row_df = _vectors(spark, [(1, [2])])
    empty_df = _vectors(spark, [])
    assert listed(top_inner_products(single_row_df, empty_df, 5)) == []
    assert listed(top_inner_products(empty_df, single_row_df, 5)) == []
    assert listed(top_inner_products(single_row_df, single_row_df, 5)) == []
    assert listed(
        top_inner_products(single_row_df, single_row_df, 5, skip_own=False)
    ) == [(1, 1, 1, 4)]


def test_job_matches_reference_sql(spark, larger_tables):
    expected = corpus.run_sql(larger_tables, "embeddings", jobs.NEAREST_EMBEDDINGS_SQL)
    assert_same_table(jobs.nearest_embeddings(spark, larger_tables).toArrow(), expected)
