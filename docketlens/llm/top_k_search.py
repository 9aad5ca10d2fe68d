"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Vectors are hash-partitioned into tiles, and each task splits its tile into blocks of similar
vectors. A block keeps one sorted list per dimension, which queries scan from both ends. Scanned
entries are known and the rest lie between the last two scanned, giving lower and upper bounds on
each score. The scan stops once no other vector can reach the k best lower bounds (Fagin, Lotem and
Naor, "Optimal aggregation algorithms for middleware", 2003). Exact scores are then computed only
for the selected vectors.

Each query starts with its most promising block and uses its k-th best score as a threshold for the
others, so many are pruned early or skipped. Spark merges the candidates from all tiles.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
)

from docketlens.operators.frames import with_expensive_column
from docketlens.operators.ordering import top_per_group
from docketlens.operators.sizing import shuffle_partitions
from docketlens.sources.workspace import materialize_with_metrics

# Fractions of the sorted lists after which a query checks the stopping condition.
_CHECKPOINTS = (3 / 4, 15 / 16, 1)
_BLOCK_VECTORS = 512
_QUERY_BATCH_SIZE = 1_024
# Vectors are replicated to every query partition, so query partitions are larger.
_QUERY_TILE_MULTIPLIER = 4
_MAX_EXACT_DOUBLE_INT = 2**53
_LEAST_LONG, _MOST_LONG = -(2**63), 2**63 - 1


def quantize(embedding: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down; null or non-finite values become null.

    Results are doubles, which represent the rounded values exactly at any magnitude.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        rounded = when(F.abs(scaled) < _MAX_EXACT_DOUBLE_INT, floor(scaled))
        return rounded.when(F.abs(scaled) < math.inf, scaled)

    return transform(embedding, quantize_component)


def _cast_exact(values: np.ndarray, dtype: np.dtype | type) -> np.ndarray:
    """Cast integer values to doubles, or to arbitrary-precision ints if ``dtype`` is ``object``."""
    return values.astype(float) if dtype == float else np.frompyfunc(int, 1, 1)(values)


class SortedLists:
    """A block's per-dimension sorted lists, split into scan steps from both ends to the middle.

    Entries are stored relative to their list's median. Each step holds the entries it scans, with
    all others set to 0, and the lower and upper bounds on entries not yet scanned.
    """

    def __init__(self, vectors: np.ndarray):
        n = len(vectors)
        sorted_rows = np.argsort(vectors, axis=0)
        entries = np.take_along_axis(vectors, sorted_rows, axis=0)
        self.middle, self.steps = entries[n // 2], []
        entries, low, high = entries - self.middle, 0, n
        self.ends = entries[[0, -1]]
        for fraction in _CHECKPOINTS:
            depth = math.ceil(fraction * n / 2)
            positions = np.r_[low:depth, n - depth : high]
            step_entries = np.zeros_like(vectors)
            np.put_along_axis(
                step_entries, sorted_rows[positions], entries[positions], axis=0
            )
            low, high = depth, n - depth
            self.steps.append((step_entries, entries[[low - 1, high]] * (low < high)))


def _score_upper_bound(
    queries: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Return each query's maximum inner product with any vector within the given bounds."""
    return np.maximum(queries, 0) @ upper + np.minimum(queries, 0) @ lower


def top_k_in_block(
    queries: np.ndarray,
    lists: SortedLists,
    thresholds: np.ndarray,
    is_excluded: np.ndarray,
    k: int,
) -> tuple[np.ndarray, int]:
    """Return a mask of each query's top-k vectors and the number of list entries used in bounds.

    Selects the ``k`` best non-excluded vectors, omitting those proven to score below the query's
    threshold. Ties are broken by the lowest vector index.
    """
    is_top_k = np.zeros_like(is_excluded)
    n_touched = len(queries) * lists.ends.size
    thresholds = thresholds - queries @ lists.middle
    candidates = np.arange(is_top_k.shape[1])
    active = np.flatnonzero(_score_upper_bound(queries, *lists.ends) >= thresholds)
    partial_scores = np.where(
        is_excluded[active], -math.inf, np.zeros(1, queries.dtype)
    )
    thresholds = thresholds[active]
    for step_entries, bounds in lists.steps:
        weights = queries[active]
        entries = step_entries[candidates]
        partial_scores += weights @ entries.T
        n_touched += len(active) * np.count_nonzero(entries)
        max_gain = _score_upper_bound(weights, *bounds)
        max_loss = _score_upper_bound(-weights, *bounds)
        if len(
            improved := np.flatnonzero(
                (partial_scores > (thresholds + max_loss)[:, None]).sum(axis=1) >= k
            )
        ):
            thresholds[improved] = (
                np.partition(partial_scores[improved], -k)[:, -k] - max_loss[improved]
            )
        may_qualify = (partial_scores >= (thresholds - max_gain)[:, None]) & (
            partial_scores > -math.inf
        )
        is_unresolved = may_qualify.sum(axis=1) > k
        rows, columns = np.nonzero(may_qualify[~is_unresolved])
        is_top_k[active[~is_unresolved][rows], candidates[columns]] = True
        is_candidate = may_qualify[is_unresolved].any(axis=0)
        active = active[is_unresolved]
        thresholds = thresholds[is_unresolved]
        candidates = candidates[is_candidate]
        partial_scores = partial_scores[is_unresolved][:, is_candidate]
    # Only ties remain unresolved after a full scan.
    is_top_k[
        active[:, None], candidates[np.argsort(-partial_scores, kind="stable")[:, :k]]
    ] = True
    return is_top_k, n_touched


def _partition_by_similarity(
    vectors: np.ndarray, rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield sorted blocks of row indices by bisecting along the axis between two distant vectors."""
    if len(rows) > _BLOCK_VECTORS:
        points = np.arcsinh(vectors[rows])
        pivot_a = points[abs(points - points[0]).sum(axis=1).argmax()]
        pivot_b = points[abs(points - pivot_a).sum(axis=1).argmax()]
        for half in np.array_split(rows[np.argsort(points @ (pivot_a - pivot_b))], 2):
            yield from _partition_by_similarity(vectors, half)
    elif len(rows):
        yield np.sort(rows)


class TileSearch:
    """Track the running top-k vectors for each query in a tile, in descending score order.

    ``rows`` holds their row indices, or -1, and ``scores`` their exact scores. ``excluded_rows``
    gives the row each query must skip, or -1. Doubles are used wherever they are exact, so a
    large-magnitude vector only slows down the sums that involve it.
    """

    def __init__(
        self,
        queries: np.ndarray,
        vectors: np.ndarray,
        excluded_rows: np.ndarray,
        k: int,
    ):
        self._queries = queries
        self._vectors = vectors
        self._own = excluded_rows
        self._k = k
        self.rows = np.full((len(queries), k), -1)
        self.scores = np.full((len(queries), k), -math.inf, object)
        self.n_touched = 0

    def run(self) -> None:
        """Search all blocks for each query, starting with the one with the highest upper bound."""
        limit = math.isqrt(_MAX_EXACT_DOUBLE_INT // (8 * self._vectors.shape[1]))
        is_large_query, is_large_vector = (
            (abs(matrix.astype(float)) > limit).any(axis=1)
            for matrix in (self._queries, self._vectors)
        )
        groups = map(np.flatnonzero, (~is_large_vector, is_large_vector))
        blocks = [
            block
            for rows in groups
            for block in _partition_by_similarity(self._vectors, rows)
        ]
        float_blocks = [self._vectors[block].astype(float) for block in blocks]
        bounds = [
            _score_upper_bound(self._queries, vecs.min(axis=0), vecs.max(axis=0))
            for vecs in float_blocks
        ]
        best_blocks = np.argmax(bounds, axis=0)
        lists = list(map(SortedLists, float_blocks))
        for is_first_visit in (True, False):
            for block_index, block in enumerate(blocks):
                should_visit = (best_blocks == block_index) == is_first_visit
                needs_ints = is_large_query | is_large_vector[block[0]]
                self._visit(
                    np.flatnonzero(should_visit & ~needs_ints),
                    block,
                    lists[block_index],
                )
                if len(query_rows := np.flatnonzero(should_visit & needs_ints)):
                    self._visit(
                        query_rows,
                        block,
                        SortedLists(_cast_exact(self._vectors[block], object)),
                    )

    def _visit(
        self, query_rows: np.ndarray, block: np.ndarray, lists: SortedLists
    ) -> None:
        dtype = lists.middle.dtype
        for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
            batch = query_rows[start : start + _QUERY_BATCH_SIZE]
            queries = _cast_exact(self._queries[batch], dtype)
            is_excluded = self._own[batch, None] == block
            thresholds = self.scores[batch, -1].astype(dtype)
            is_top_k, n_touched = top_k_in_block(
                queries, lists, thresholds, is_excluded, self._k
            )
            self.n_touched += n_touched
            query_indices, vec_indices = np.nonzero(is_top_k)
            scores = (
                queries[query_indices]
                * _cast_exact(self._vectors[block[vec_indices]], dtype)
            ).sum(axis=1)
            self._merge(
                batch[query_indices], block[vec_indices], _cast_exact(scores, object)
            )

    def _merge(
        self, query_rows: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        changed = np.unique(query_rows)
        query_rows = np.append(query_rows, changed.repeat(self._k))
        rows = np.append(rows, self.rows[changed])
        scores = np.append(scores, self.scores[changed])
        order = np.lexsort([rows, -scores, query_rows])
        top_k = order[
            query_rows[order].searchsorted(changed)[:, None] + np.arange(self._k)
        ]
        self.rows[changed], self.scores[changed] = rows[top_k], scores[top_k]


def _search_tile(tile: pa.Table, k: int, skip_own: bool) -> pa.Table:
    """Return each query's top k. A ``score`` beyond int64 is clipped, with ``excess`` 1 or -1."""
    tile = tile.sort_by("vec_id")
    vectors = tile["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    entries = vectors.flatten().to_numpy()
    matrix = np.zeros((len(tile), max(1, lengths.max())), entries.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = entries
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    query_ids, vec_ids = ids[is_query], ids[~is_query]

    excluded_rows = np.where(
        skip_own & np.isin(query_ids, vec_ids), vec_ids.searchsorted(query_ids), -1
    )
    search = TileSearch(
        matrix[is_query], matrix[~is_query], excluded_rows, min(k, len(vec_ids))
    )
    if search.rows.size:
        search.run()
    matches = np.nonzero(search.rows >= 0)
    clipped = np.clip(search.scores[matches], _LEAST_LONG, _MOST_LONG)
    return pa.table(
        {
            "query_id": query_ids[matches[0]],
            "vec_id": vec_ids[search.rows[matches]],
            "score": clipped.astype(np.int64),
            "excess": np.sign(search.scores[matches] - clipped).astype(np.int8),
        }
    )


def _partition_vectors(df: DataFrame, rows_per_part: int) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a hash ``part``, and the partition count."""
    selected = df.select(col("vec_id").cast("long"), "vector")
    vectors = with_expensive_column(selected, "vector", col("vector"))
    by_id = vectors.filter(isnotnull("vec_id") & forall("vector", isnotnull)).groupBy(
        "vec_id"
    )
    deduplicated, metrics = materialize_with_metrics(
        by_id.agg(F.min("vector").alias("vector")), n=count("*")
    )
    n_parts = max(1, math.ceil(metrics["n"] / rows_per_part))
    return deduplicated.withColumn("part", pmod(xxhash64("vec_id"), n_parts)), n_parts


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own: bool = True,
    tile_rows: int = 8_192,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer-valued ``vector``, stored as integers or doubles of
    any magnitude; other columns are ignored. ``skip_own`` excludes the vector with the query's id.
    Ties are broken by the lowest ``vec_id``. Each task holds about ``tile_rows`` vectors at a time
    and four times as many queries. Scores are exact; 64-bit overflow raises an error only if the
    score is part of the result.

    Shorter vectors are zero-padded. Rows with a null id, vector or component are dropped. Rows are
    deduplicated by id, keeping the minimum vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_df, n_query_parts = _partition_vectors(
        queries, _QUERY_TILE_MULTIPLIER * tile_rows
    )
    vector_df, n_vector_parts = _partition_vectors(vectors, tile_rows)
    n_tiles = n_query_parts * n_vector_parts
    first_tile = col("part") * n_vector_parts
    query_tiles = sequence(first_tile, first_tile + n_vector_parts - 1)
    vector_tiles = sequence("part", lit(n_tiles - 1), lit(n_vector_parts))
    query_df = query_df.withColumn("is_query", lit(True)).withColumn(
        "tile", explode(query_tiles)
    )
    vector_df = vector_df.withColumn("is_query", lit(False))
    tiles = query_df.unionByName(
        vector_df.withColumn("tile", explode(vector_tiles))
    ).drop("part")

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, skip_own)

    candidates = (
        tiles.repartition(
            min(4 * n_tiles, shuffle_partitions(queries.sparkSession)), "tile"
        )
        .groupBy("tile")
        .applyInArrow(
            search, "query_id bigint, vec_id bigint, score bigint, excess tinyint"
        )
    )
    order = [desc("excess"), desc("score"), "vec_id"]
    overflow_error = raise_error(
        lit("One of the highest scores does not fit in 64 bits.")
    )
    score = (
        when(col("excess") == 0, col("score")).otherwise(overflow_error).alias("score")
    )
    top_k = top_per_group(candidates, "query_id", order, k, "rank")
    return top_k.select("query_id", "rank", "vec_id", score)
