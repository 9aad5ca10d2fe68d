"""Multiplication by the full document-term matrix without shuffling it entry by entry.

The matrix is a DataFrame with one row per case. Nearly all entries belong to *common* words, the
most frequent words that fit in a broadcast. Their vectors are broadcast and each task aggregates
its own partition. Vectors for the remaining *rare* words are joined to the cases that contain them.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    array_size,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    lit,
    log1p,
    struct,
)

from docketlens.functions.text import split_words
from docketlens.operators.joins import null_safe_left_join, lookup_join
from docketlens.operators.sizing import build_hot_row_filter
from docketlens.sources.workspace import materialize, materialize_with_metrics, release

_VECTORS_PER_BATCH = 10_000


def weighted_vector_sum(weight: str, n_dimensions: int) -> Column:
    """Sum ``vector`` element-wise over a group, weighted by the SQL expression ``weight``."""
    sums = ", ".join(f"sum({weight} * vector[{i}])" for i in range(n_dimensions))
    return expr(f"array({sums})").alias("vector")


class WordMatrix:
    """A document-term matrix of IDF weights, L2-normalized per case."""

    def __init__(self, cases: DataFrame, n_dimensions: int):
        self._n_dimensions = n_dimensions
        self._context = cases.sparkSession.sparkContext
        tokenized, metrics = materialize_with_metrics(
            cases.select("case_id", array_distinct(split_words("body")).alias("words")),
            n=count_if(array_size("words") > 0),
        )
        entries = tokenized.select("case_id", explode("words").alias("word"))
        idf = log1p(metrics["n"] / col("count"))
        word_idf = materialize(
            entries.groupBy("word").count().withColumn("rarity", idf)
        )
        is_common = build_hot_row_filter(
            word_idf, "count", extra_bytes=8 * n_dimensions
        )
        self._common = materialize(word_idf.filter(is_common).select("word", "rarity"))
        words, common_idf = self._common.toArrow().sort_by("word").columns
        vocab_broadcast = self._context.broadcast(
            (words.combine_chunks(), common_idf.to_numpy())
        )
        self._known = vocab_broadcast

        @arrow_udf("array<int>")
        def encode_words(word_lists: pa.Array) -> pa.Array:
            indices = pc.index_in(word_lists.flatten(), vocab_broadcast.value[0])
            cumulative_matches = np.append(0, np.cumsum(indices.is_valid()))
            offsets = np.append(0, np.cumsum(word_lists.value_lengths()))
            return pa.ListArray.from_arrays(
                cumulative_matches[offsets], indices.drop_null()
            )

        rare_entries = materialize(self._of_common_words(entries, "left_anti"))
        rare = lookup_join(rare_entries, word_idf.filter(~is_common), "word")
        rare = rare.select("case_id", struct("word", "rarity").alias("rare"))
        common = tokenized.filter(array_size("words") > 0)
        common = common.select("case_id", encode_words("words").alias("common"))
        by_case = common.unionByName(rare, allowMissingColumns=True).groupBy("case_id")
        indices = flatten(collect_list("common")).alias("common")
        self._rows = materialize(
            by_case.agg(indices, collect_list("rare").alias("rare"))
        )
        release(tokenized, word_idf, rare_entries)

    def release(self) -> None:
        """Release the matrix's storage and broadcast. Previously computed products remain valid."""
        release(self._rows, self._common)
        self._known.destroy()

    def sum_by_word(self, case_vector: Column) -> DataFrame:
        """Return the weighted sum per ``word`` of ``case_vector``, an expression on ``case_id``."""
        rows = self._rows.withColumn("vector", case_vector.cast("array<double>"))
        return self._add_up(rows, None)[0]

    def through_cases(self, word_vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
        """Multiply the word vectors by the matrix and then by its transpose, in one pass.

        Also returns the Gram matrix of the intermediate product's columns, without storing them.
        """
        n = self._n_dimensions
        common = (
            self._of_common_words(word_vectors, "left_semi").toArrow().sort_by("word")
        )
        columns = pc.list_flatten(common["vector"]).to_numpy().reshape(-1, n).T
        common_columns = self._context.broadcast(np.ascontiguousarray(columns))

        rare_vectors = materialize(self._of_common_words(word_vectors, "left_anti"))
        rare_entries = lookup_join(
            self._rows.select("case_id", inline("rare")), rare_vectors, "word"
        )
        rare_sums = rare_entries.groupBy("case_id").agg(
            weighted_vector_sum("rarity", n)
        )
        has_rare = array_size("rare") > 0
        with_rare = null_safe_left_join(
            self._rows.filter(has_rare), rare_sums, ["case_id"]
        )
        common_only = self._rows.filter(~has_rare).withColumn(
            "vector", array_repeat(lit(0.0), n)
        )
        result = self._add_up(with_rare.unionByName(common_only), common_columns)
        common_columns.destroy()
        release(rare_vectors)
        return result

    def _of_common_words(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast(self._common.select("word")), "word", how)

    def _add_up(
        self, rows: DataFrame, common_columns: Broadcast | None
    ) -> tuple[DataFrame, np.ndarray]:
        """Return the case vectors' weighted sums per word and the Gram matrix of their columns.

        If ``common_columns`` is given, each input ``vector`` holds only the rare-word contribution.
        """
        n = self._n_dimensions
        vocab_broadcast = self._known

        def to_record_batch(vectors, words=None, axes=None):
            lists = pa.ListArray.from_arrays(
                n * np.arange(len(vectors) + 1), vectors.ravel()
            )
            words = pa.nulls(len(vectors), pa.string()) if words is None else words
            axes = pa.nulls(len(vectors), pa.int64()) if axes is None else axes
            return pa.record_batch([words, axes, lists], ["word", "axis", "vector"])

        def split_into_batches(indices):
            return np.split(
                indices, range(_VECTORS_PER_BATCH, len(indices), _VECTORS_PER_BATCH)
            )

        def get_row_indices(lists):
            return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())

        def sum_partition(batches):
            words, idf = vocab_broadcast.value
            totals = np.zeros((n, len(words)))
            gram = np.zeros((n, n))
            is_seen = np.zeros(len(words), bool)
            for batch in batches:
                word_idx = batch["common"].flatten().to_numpy().astype(np.intp)
                rare_words, rare_idf = batch["rare"].flatten().flatten()
                row_idx = get_row_indices(batch["common"])
                rare_row_idx = get_row_indices(batch["rare"])
                rare_idf = rare_idf.to_numpy()
                norms = np.sqrt(
                    np.bincount(row_idx, idf[word_idx] ** 2, len(batch))
                    + np.bincount(rare_row_idx, rare_idf**2, len(batch))
                )
                columns = batch["vector"].flatten().to_numpy().reshape(-1, n).T.copy()
                if common_columns is not None:
                    for column, word_column in zip(columns, common_columns.value):
                        column += np.bincount(
                            row_idx, (idf * word_column)[word_idx], len(batch)
                        )
                    columns /= norms
                gram += columns @ columns.T
                columns /= norms
                is_seen[word_idx] = True
                for total, column in zip(totals, columns):
                    total += idf * np.bincount(word_idx, column[row_idx], len(words))
                for entry_idx in split_into_batches(np.arange(len(rare_words))):
                    contributions = (
                        columns[:, rare_row_idx[entry_idx]] * rare_idf[entry_idx]
                    )
                    yield to_record_batch(contributions.T, rare_words.take(entry_idx))
            for seen_idx in split_into_batches(np.flatnonzero(is_seen)):
                yield to_record_batch(totals[:, seen_idx].T, words.take(seen_idx))
            yield to_record_batch(gram, axes=np.arange(n))

        partial_sums = rows.mapInArrow(
            sum_partition, "word string, axis bigint, vector array<double>"
        )
        sums = materialize(
            partial_sums.groupBy("word", "axis").agg(weighted_vector_sum("1", n))
        )
        gram = np.zeros((n, n))
        for _, axis, vector in sums.filter(col("axis").isNotNull()).collect():
            gram[axis] = vector
        return sums.filter(col("word").isNotNull()).drop("axis"), gram
