import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.errors import PySparkException

from docketlens.llm import jobs
from docketlens.llm.exact_spectrum import characteristic_polynomial, largest_roots
from docketlens.llm.whitening import fit_whitening, to_fixed_point, whiten
from docketlens.operators.frames import create_literal_df
from docketlens.sources.tables import read_saved, write_table
from tests.comparing import assert_rows, listed
from tests.llm import corpus


def _vectors(spark, rows):
    return corpus.with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def _reference_characteristic_polynomial(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm."""
    polynomial, product = [1], 0 * matrix
    for power in range(1, len(matrix) + 1):
        product = matrix @ (
            product + polynomial[-1] * np.eye(len(matrix), dtype=object)
        )
        polynomial.append(-product.trace() // power)
    return polynomial


def _scaled_squared_deviations(matrix):
    distinct = np.array(list(set(map(tuple, matrix))), object)
    return ((len(distinct) * np.array(matrix, object) - distinct.sum(axis=0)) ** 2).sum(
        axis=1
    )


@pytest.mark.parametrize(
    ("size", "n_rows", "largest"), [(1, 3, 9), (12, 5, 2), (20, 40, 10**15)]
)
def test_characteristic_polynomial_is_exact(spark, size, n_rows, largest):
    rng = np.random.default_rng(23)
    sparse = rng.integers(1, largest, (n_rows, size)) * (
        rng.random((n_rows, size)) < 0.4
    )
    scatter = sparse.astype(object).T @ sparse.astype(object)
    assert characteristic_polynomial(
        spark, scatter
    ) == _reference_characteristic_polynomial(scatter)


def test_largest_roots_resolves_close_and_repeated_roots():
    polynomial = _reference_characteristic_polynomial(
        np.diag([0, 0, 1, 8, 8, 8, 16, 10**24, 10**24 + 1])
    )
    expected = [(10**24 + 1, 1), (10**24, 1), (16, 1), (8, 3), (1, 1)]
    for count, n_roots in [(1, 1), (4, 4), (9, 5)]:
        roots = largest_roots(polynomial, count)
        assert [
            (round(root), multiplicity) for root, multiplicity in roots
        ] == expected[:n_roots]
        assert all(
            0 < abs(root - round(root)) < Fraction(1, 10**25) for root, _ in roots
        )


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    arrays(
        int,
        array_shapes(min_dims=2, max_dims=2, max_side=6),
        elements=st.integers(-3, 3),
    )
)
def test_roots_match_eigenvalues_of_small_scatter_matrices(matrix):
    scatter = matrix.T @ matrix
    roots = largest_roots(
        _reference_characteristic_polynomial(scatter.astype(object)), len(scatter)
    )
    actual = [float(root) for root, multiplicity in roots for _ in range(multiplicity)]
    assert actual == pytest.approx(
        [e for e in np.linalg.eigvalsh(scatter)[::-1] if e > 1e-10]
    )


def test_job_matches_dense_eigensolver(spark, sample_tables):
    input_rows = sorted(
        listed(read_saved(spark, sample_tables, "embeddings").drop("label"))
    )
    matrix = (
        np.floor(64 * np.array([embedding for _, embedding in input_rows])).astype(int)
        + 10**6
    )
    distinct = np.unique(matrix, axis=0)
    eigenvalues, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    projected = (matrix - distinct.mean(axis=0)) @ components / np.sqrt(eigenvalues)

    rows = sorted(listed(jobs.whitened_embeddings(spark, sample_tables)))
    deviations = zip(
        (vec_id for vec_id, _ in input_rows),
        _scaled_squared_deviations(matrix.tolist()),
    )
    expected = [
        (vec_id, rank, len(distinct), deviation)
        for vec_id, deviation in deviations
        for rank in range(1, 17)
    ]
    assert [row[:4] for row in rows] == expected
    whitened, explained, errors = np.array([row[4:] for row in rows]).T.reshape(
        3, -1, 16
    )
    leading = projected[:, :-17:-1]
    assert whitened * np.sign((whitened * leading).sum(axis=0)) == pytest.approx(
        leading, abs=1e-8
    )
    assert explained[0] == pytest.approx(
        eigenvalues[:-17:-1] / eigenvalues.sum(), rel=1e-10
    )
    assert len(np.unique(errors)) == 1 and 0 < errors[0, 0] < 1e-12


def test_model_is_invariant_to_duplicates_and_partitioning(spark):
    vectors = np.random.default_rng(24).integers(-9, 9, (60, 5)).tolist() + [
        [3, 4, 7, 7, 7]
    ]
    edge_cases = [
        (None, vectors[0]),
        (1, vectors[1]),
        (70, [3, 4]),
        (71, None),
        (72, [1, None, *[1] * 9]),
    ]
    df = _vectors(
        spark, [*enumerate(vectors), *edge_cases, *[(5, vectors[5])] * 100]
    ).repartition(7)
    baseline = fit_whitening(_vectors(spark, enumerate(vectors)), 3)
    model = fit_whitening(df, 3, 7)
    assert (model.n, model.variances) == (61, baseline.variances)
    assert model.components.tolist() == baseline.components.tolist()
    deviations = _scaled_squared_deviations(vectors)
    expected = [
        *enumerate(deviations),
        (None, deviations[0]),
        (1, deviations[1]),
        (70, deviations[60]),
        *[(5, deviations[5])] * 100,
    ]
    assert_rows(whiten(df, model).selectExpr("vec_id", "bigint(deviation)"), expected)


def test_tied_components_are_orthogonal_and_zero_variance_directions_are_dropped(spark):
    axes = np.hstack([np.diag([2, 2, 2, 1]), np.zeros((4, 2), int)])
    model = fit_whitening(_vectors(spark, enumerate(np.vstack([axes, -axes]).tolist())))
    assert model.variances == [1, 1, 1, 0.25]
    assert model.components @ model.components.T == pytest.approx(np.eye(4), abs=1e-15)
    assert model.components[3] == pytest.approx([0, 0, 0, 1, 0, 0], abs=1e-15)
    assert model.identity_error < 1e-14


def test_recovers_variances_lost_in_double_precision(spark):
    axes = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1]])
    scaled_axes = axes * np.array([[10**17], [3], [1]])
    matrix = (np.vstack([scaled_axes, -scaled_axes]) + 2**62).tolist()
    df = _vectors(spark, enumerate(matrix))
    model = fit_whitening(df)
    assert model.variances == pytest.approx([4e34 / 3, 12, 4 / 3], rel=1e-15)
    assert abs(model.components @ axes.T) == pytest.approx(2 * np.eye(3), abs=1e-15)
    assert [row.deviation for row in sorted(whiten(df, model).collect())] == list(
        _scaled_squared_deviations(matrix)
    )


def test_to_fixed_point_floors_finite_values_and_nulls_non_finite_values(spark):
    rows = [([0.5, -0.001, None, math.nan, math.inf, -math.inf],), (None,)]
    fixed_point_df = create_literal_df(spark, rows, "given array<float>").select(
        to_fixed_point("given", 64, 10)
    )
    assert listed(fixed_point_df) == [([42, 9, *[None] * 4],), (None,)]
    with pytest.raises(PySparkException, match="64 bits"):
        listed(
            create_literal_df(spark, [([-1e30],)], "x array<float>").select(
                to_fixed_point("x", 64)
            )
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]]
)
def test_zero_variance_input_has_no_components(spark, out_dir, rows):
    df = create_literal_df(spark, rows, "vec_id bigint, embedding array<float>")
    write_table(corpus.with_conflicting_columns(df), out_dir, "embeddings")
    assert listed(jobs.whitened_embeddings(spark, out_dir)) == []
