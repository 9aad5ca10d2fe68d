"""Cluster cases into topics based on their text.

When initialized from individual cases, as in Spark's k-means, sparse text vectors collapse into one
large cluster and several singletons. This k-means is initialized from the corpus's leading singular
vectors instead (Zha et al., "Spectral relaxation for k-means clustering", NIPS 2001).
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from docketlens.models.features import common_words
from docketlens.models.matrix import BlockFunction, CaseMatrix
from docketlens.operators.frames import create_literal_df
from docketlens.plans.inputs import scan_partitioned_cases

_SCHEMA = "cluster int, distance double"
_SUBSPACE_ITERATIONS = 3
_REASSIGNMENT_TOLERANCE = 0.02
# Round to this many decimals so that floating-point noise does not affect the result.
_DECIMALS = 9


def cluster_cases(
    spark: SparkSession,
    data_dir: str,
    n_clusters: int = 12,
    n_words: int = 2_000,
    max_iterations: int = 300,
    seed: int = 0,
) -> DataFrame:
    """Cluster the cases by k-means on TF-IDF vectors over the most frequent words.

    ``distance`` is the Euclidean distance to the mean of the case's cluster. The algorithm converges
    once at most 2% of the cases are closer to another cluster's mean, and the job fails rather than
    return unconverged clusters. Cases with no discriminative words are excluded.
    """
    cases = scan_partitioned_cases(spark, data_dir)
    matrix = CaseMatrix(cases, common_words(cases, n_words))
    if not matrix.words:
        return create_literal_df(spark, [], f"case_id bigint, {_SCHEMA}")

    centroids = _init_centroids(matrix, n_clusters, seed)
    means, sizes, _ = _kmeans_step(matrix, centroids, centroids)
    for _ in range(max_iterations):
        nonempty_means = means[sizes > 0]
        reseeded = _find_farthest_vectors(
            matrix, centroids, means, n_clusters - len(nonempty_means)
        )
        next_centroids = np.vstack([nonempty_means, reseeded])
        next_means, next_sizes, n_reassigned = _kmeans_step(
            matrix, next_centroids, centroids[sizes > 0]
        )
        if not len(reseeded) and n_reassigned <= _REASSIGNMENT_TOLERANCE * sizes.sum():
            return _assign_clusters(matrix, centroids, means).select(
                "case_id", "cluster", "distance"
            )
        centroids = next_centroids
        means = next_means
        sizes = next_sizes
    raise ArithmeticError(
        f"The clusters did not settle in {max_iterations} iterations."
    )


def _init_centroids(matrix: CaseMatrix, n_clusters: int, seed: int) -> np.ndarray:
    """Initialize unit-length centroids in the leading subspace from maximally dissimilar words."""
    directions, values = matrix.leading_directions(
        2 * n_clusters, _SUBSPACE_ITERATIONS, seed
    )
    directions = directions[:, values > values[0] * 1e-5][:, :n_clusters]
    residuals, centroids = directions.copy(), []
    for _ in range(directions.shape[1]):
        norms = np.linalg.norm(residuals, axis=1)
        pivot = norms.round(_DECIMALS).argmax()
        centroids.append(
            directions @ directions[pivot] / np.linalg.norm(directions[pivot])
        )
        unit_vector = residuals[pivot] / norms[pivot]
        residuals -= np.outer(residuals @ unit_vector, unit_vector)
    return np.array(centroids)


def _make_cluster_assigner(centroids: np.ndarray) -> BlockFunction:
    """Build a function that maps each case in a block to the index of its nearest centroid."""
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    return (
        lambda block: (block @ centroids.T - half_squared_norms)
        .round(_DECIMALS)
        .argmax(axis=1)
    )


def _kmeans_step(
    matrix: CaseMatrix, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each cluster's mean and size, and the number of reassigned cases."""
    find_nearest = _make_cluster_assigner(centroids)
    find_prev_nearest = _make_cluster_assigner(prev_centroids)

    def sum_by_cluster(block):
        clusters = find_nearest(block)
        is_reassigned = clusters != find_prev_nearest(block)
        membership = np.eye(len(centroids))[clusters]
        return membership.T @ np.column_stack(
            [block, np.ones(len(block)), is_reassigned]
        )

    sums = matrix.sum(sum_by_cluster)
    sizes = sums[:, -2]
    return sums[:, :-2] / np.maximum(sizes, 1)[:, None], sizes, sums[:, -1].sum()


def _assign_clusters(
    matrix: CaseMatrix, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add each case's nearest-centroid ``cluster`` and its ``distance`` to that cluster's mean."""
    find_nearest = _make_cluster_assigner(centroids)

    def assign(block):
        clusters = find_nearest(block).astype(np.int32)
        distances = np.linalg.norm(block - means[clusters], axis=1)
        return {"cluster": clusters, "distance": distances.round(_DECIMALS)}

    return matrix.with_columns(assign, _SCHEMA)


def _find_farthest_vectors(
    matrix: CaseMatrix, centroids: np.ndarray, means: np.ndarray, count: int
) -> np.ndarray:
    """Return up to ``count`` distinct vectors farthest from their cluster means, as new seeds."""
    if not count:
        return means[:0]
    candidates = _assign_clusters(matrix, centroids, means).filter(col("distance") > 0)
    deduplicated = candidates.select("distance", "indices", "counts").distinct()
    return matrix.take_vectors(
        deduplicated.orderBy(desc("distance"), "indices", "counts"), count
    )
