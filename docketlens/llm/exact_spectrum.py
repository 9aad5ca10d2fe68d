"""Eigendecomposition of an integer scatter matrix via its exact characteristic polynomial.

The matrix has one row per dimension, regardless of the number of input vectors. The two steps that
are cubic in the dimension run in Spark tasks: Hessenberg reduction, partitioned by prime, and
inverse iteration, partitioned by eigenvalue. Polynomials are lists of integer coefficients, highest
degree first.
"""

import math
import random
from collections.abc import Iterator
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# All primes lie between this power of two and the next, so a product of residues fits in 63 bits.
_PRIME_BITS = 30
_RESIDUE_BATCH_SIZE = 1 << 16
# Roots that agree to _SEPARATION_BITS are treated as one repeated root. Simple roots are refined to
# _ROOT_BITS, so that their error is negligible relative to the gap to the nearest root.
_SEPARATION_BITS, _ROOT_BITS = 96, 192
_PRECISION_DIGITS = 80
_N_ITERATIONS = 3


def _generate_primes(count: int) -> np.ndarray:
    """Sieve the first ``count`` primes above ``2 ** _PRIME_BITS``, where about 1 in 21 is prime."""
    start = 1 << _PRIME_BITS
    is_prime = np.ones(32 * count + 1_000, bool)
    for divisor in range(2, math.isqrt(start + len(is_prime)) + 1):
        is_prime[-start % divisor :: divisor] = False
    return start + np.flatnonzero(is_prime)[:count]


def _hessenberg_forms(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Reduce the matrix to upper Hessenberg form modulo each prime, by similarity transforms."""
    forms = np.stack([(matrix % prime).astype(np.int64) for prime in primes.tolist()])
    prime_idx = np.arange(len(primes))
    moduli = primes[:, None, None]
    for row in range(1, len(matrix) - 1):
        column = slice(row - 1, row)
        below = slice(row + 1, None)
        pivots = row + (forms[:, row:, row - 1] != 0).argmax(axis=1)
        for view in (forms, forms.mT):
            view[prime_idx, row], view[prime_idx, pivots] = (
                view[prime_idx, pivots],
                view[prime_idx, row],
            )
        pivot_prime_pairs = zip(forms[:, row, row - 1].tolist(), primes.tolist())
        inverses = np.array(
            [pow(value, prime - 2, prime) for value, prime in pivot_prime_pairs]
        )
        factors = forms[:, below, column] * inverses[:, None, None] % moduli
        forms[:, below] = (forms[:, below] - factors * forms[:, row, None]) % moduli
        column_update = (forms[:, :, below] * factors.mT % moduli).sum(axis=2)
        forms[:, :, row] = (forms[:, :, row] + column_update) % primes[:, None]
    return forms


def _modular_polynomials(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Compute the characteristic polynomial modulo each prime by the leading-minor recurrence."""
    forms = _hessenberg_forms(matrix, primes)
    size = len(matrix)
    moduli = primes[:, None]
    minors = np.zeros((len(primes), size + 1, size + 1), np.int64)
    minors[:, 0, -1] = 1
    subdiagonal_products = np.ones((len(primes), size), np.int64)
    for k in range(size):
        products = subdiagonal_products[:, : k + 1]
        products[:, :-1] = products[:, :-1] * forms[:, k, k - 1, None] % moduli
        weights = forms[:, : k + 1, k] * products % moduli
        weighted_sum = (weights[:, :, None] * minors[:, : k + 1] % moduli[:, None]).sum(
            axis=1
        )
        minors[:, k + 1] = (np.roll(minors[:, k], -1, axis=1) - weighted_sum) % moduli
    return minors[:, size]


def _run_in_tasks(
    spark: SparkSession, n_parts: int, compute_part, element_type: str
) -> list[np.ndarray]:
    """Run ``compute_part`` over ``range(n_parts)`` in Spark; return flattened results in order."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch["id"].to_pylist():
                yield pa.record_batch(
                    {"part": [part], "values": [compute_part(part).ravel()]}
                )

    parts = spark.range(
        0, n_parts, 1, max(1, min(n_parts, spark.sparkContext.defaultParallelism))
    )
    results = parts.mapInArrow(
        process_partition, f"part bigint, values array<{element_type}>"
    )
    return [np.array(values) for _, values in sorted(results.collect())]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Compute the exact characteristic polynomial of a positive semidefinite integer matrix.

    Coefficients are reconstructed with the Chinese remainder theorem. The eigenvalues are
    non-negative, so the coefficients are bounded by ``(1 + mean eigenvalue) ** size``.
    """
    size = len(scatter)
    bound = 2 * (2 + scatter.trace() // size) ** size
    primes = _generate_primes(bound.bit_length() // _PRIME_BITS + 1)
    n_batches = min(
        len(primes), math.ceil(len(primes) * scatter.size / _RESIDUE_BATCH_SIZE)
    )
    batches = np.array_split(primes, n_batches)
    results = _run_in_tasks(
        spark, n_batches, lambda i: _modular_polynomials(scatter, batches[i]), "bigint"
    )

    coefficients, modulus = np.zeros(size + 1, object), 1
    for prime, residues in zip(
        primes.tolist(), np.concatenate(results).reshape(-1, size + 1)
    ):
        delta = (residues.astype(object) - coefficients) % prime
        coefficients += delta * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def _taylor_terms(polynomial: list[int], point: Fraction) -> Iterator[int]:
    """Yield integers with the signs of the polynomial and its derivatives at a dyadic rational."""
    numerator = point.numerator
    bits = point.denominator.bit_length() - 1
    coefficients = [
        coefficient << bits * power for power, coefficient in enumerate(polynomial)
    ]
    while coefficients:
        *coefficients, term = accumulate(
            coefficients, lambda acc, x: acc * numerator + x
        )
        yield term


def _count_roots_above(polynomial: list[int], point: Fraction) -> int:
    """Count roots above ``point`` by Descartes' rule of signs, exact when all roots are real."""
    signs = (term > 0 for term in _taylor_terms(polynomial, point) if term)
    return sum(sign != next_sign for sign, next_sign in pairwise(signs))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[Fraction, int]]:
    """Return ``(root, multiplicity)`` pairs covering the ``count`` largest positive roots.

    All roots must be real and non-negative. They are isolated by bisecting ``(low, high]``
    intervals and returned in descending order. Each estimate lies a third of the way into its final
    interval, so it is not an integer and never an exact root. This keeps the matrix invertible
    when shifted by the estimate.
    """
    upper_bound = 2 ** abs(polynomial[1]).bit_length()
    degree = len(np.trim_zeros(polynomial)) - 1
    roots = []
    intervals = [(Fraction(0), Fraction(upper_bound), degree, 0)]
    while intervals:
        low, high, n_above_low, n_above_high = intervals.pop()
        n_inside = n_above_low - n_above_high
        mid = (low + high) / 2
        if not n_inside or n_above_high >= count:
            continue
        if (high - low) * 2 ** (
            _SEPARATION_BITS if n_inside > 1 else _ROOT_BITS
        ) <= high:
            roots.append((low + (high - low) / 3, n_inside))
            continue
        if n_inside > 1:
            n_above_mid = _count_roots_above(polynomial, mid)
        else:
            n_above_mid = n_above_high + (
                next(_taylor_terms(polynomial, mid)) * (-1) ** n_above_high < 0
            )
        intervals += [
            (low, mid, n_above_low, n_above_mid),
            (mid, high, n_above_mid, n_above_high),
        ]
    return roots


def _null_space(scatter: np.ndarray, root: Fraction, n_vectors: int) -> np.ndarray:
    """Compute orthonormal rows in the null space of ``scatter - root * I`` by inverse iteration.

    The working precision grows with the ratio of the trace to the root, so eigenvectors of small
    eigenvalues stay accurate even when other eigenvalues are much larger.
    """
    size, rng = len(scatter), random.Random(0)
    with localcontext(
        prec=_PRECISION_DIGITS + int(scatter.trace() / root).bit_length() // 3
    ):
        lu = scatter * Decimal(1)
        permutation = np.arange(size)
        lu[permutation, permutation] -= Decimal(root.numerator) / root.denominator
        for row in range(size):
            pivot, trailing = row + abs(lu[row:, row]).argmax(), slice(row + 1, None)
            for array in (lu, permutation):
                array[[row, pivot]] = array[[pivot, row]]
            lu[trailing, row] /= lu[row, row]
            lu[trailing, trailing] -= np.outer(lu[trailing, row], lu[row, trailing])

        basis = []
        for _ in range(n_vectors):
            vector = np.array([Decimal(rng.uniform(-1, 1)) for _ in range(size)])
            for _ in range(_N_ITERATIONS):
                vector = _lu_solve(lu, vector[permutation])
                for basis_vector in basis:
                    vector -= basis_vector * (basis_vector @ vector)
                vector /= (vector @ vector).sqrt()
            basis.append(vector if vector[abs(vector).argmax()] > 0 else -vector)
    return np.array(basis, float)


def _lu_solve(lu: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Solve an LU-factorised system in place by forward and back substitution."""
    for row in range(len(vector)):
        vector[row + 1 :] -= lu[row + 1 :, row] * vector[row]
    for row in reversed(range(len(vector))):
        vector[row] /= lu[row, row]
        vector[:row] -= lu[:row, row] * vector[row]
    return vector


def leading_eigenpairs(
    spark: SparkSession, scatter: np.ndarray, count: int
) -> tuple[list[Fraction], np.ndarray]:
    """Return up to ``count`` positive eigenvalues, descending, and their unit eigenvectors as rows.

    Eigenvalues are repeated according to their multiplicity, with orthogonal eigenvectors. The
    largest-magnitude entry of each eigenvector is positive.
    """
    if not scatter.any():
        return [], np.zeros((0, len(scatter)))
    roots = largest_roots(characteristic_polynomial(spark, scatter), count)
    eigenvalues = [root for root, multiplicity in roots for _ in range(multiplicity)][
        :count
    ]
    root_counts = [(root, eigenvalues.count(root)) for root, _ in roots]
    bases = _run_in_tasks(
        spark,
        len(root_counts),
        lambda i: _null_space(scatter, *root_counts[i]),
        "double",
    )
    return eigenvalues, np.concatenate(bases).reshape(len(eigenvalues), -1)
