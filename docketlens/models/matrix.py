"""Distributed linear algebra on the document-term matrix (cases by words).

Each task processes its partition in small dense blocks. The size of the arrays sent to or returned
from a task depends only on the vocabulary, never on the number of cases.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size

from docketlens.models.features import Vocabulary, count_vectors, sparse_parts
from docketlens.sources.workspace import materialize

BlockFunction = Callable[[np.ndarray], np.ndarray]

_CASES_PER_BLOCK = 128


class CaseMatrix:
    """L2-normalized TF-IDF vectors, one per case. Cases with a zero vector are excluded."""

    def __init__(self, cases: DataFrame, vocabulary: Vocabulary):
        # Words that occur in every case have an IDF of zero.
        vocabulary = vocabulary.within(1, vocabulary.n_cases - 1)
        self.words = vocabulary.words
        doc_freqs = np.array(list(vocabulary.n_cases_by_word.values()))
        self.rarities = np.log(vocabulary.n_cases / doc_freqs)
        indices, counts = sparse_parts("features")
        vectors = count_vectors(cases.select("case_id", "body"), self.words)
        rows = vectors.select(
            "case_id", indices.alias("indices"), counts.alias("counts")
        )
        self.rows = materialize(rows).filter(array_size("indices") > 0)

    def _block_reader(self) -> Callable[[pa.RecordBatch], Iterator[np.ndarray]]:
        idf = self.rarities

        def iter_blocks(batch):
            for start in range(0, batch.num_rows, _CASES_PER_BLOCK):
                chunk = batch.slice(start, _CASES_PER_BLOCK)
                rows = np.repeat(
                    np.arange(len(chunk)), chunk["indices"].value_lengths().to_numpy()
                )
                cols = chunk["indices"].flatten().to_numpy()
                weights = chunk["counts"].flatten().to_numpy() * idf[cols]
                block = np.zeros((len(chunk), len(idf)))
                block[rows, cols] = (
                    weights / np.sqrt(np.bincount(rows, weights**2))[rows]
                )
                yield block

        return iter_blocks

    def sum(self, block_fn: BlockFunction) -> np.ndarray:
        """Sum ``block_fn`` over all blocks. It must return the same shape for every block."""
        iter_blocks = self._block_reader()
        zero = block_fn(np.zeros((0, len(self.words))))

        def sum_partition(batches):
            total = sum(
                (block_fn(block) for batch in batches for block in iter_blocks(batch)),
                zero,
            )
            yield pa.record_batch(
                [np.arange(total.size), total.ravel()], ["cell", "value"]
            )

        partial_sums = self.rows.mapInArrow(sum_partition, "cell bigint, value double")
        indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
        total = np.zeros(zero.size)
        total[indices.to_numpy()] = values.to_numpy()
        return total.reshape(zero.shape)

    def with_columns(
        self, block_fn: Callable[[np.ndarray], dict], schema: str
    ) -> DataFrame:
        """Return the matrix rows plus the columns that ``block_fn`` computes for each block."""
        iter_blocks = self._block_reader()

        def append_columns(batches):
            for batch in batches:
                for block_index, block in enumerate(iter_blocks(batch)):
                    chunk = batch.slice(
                        block_index * _CASES_PER_BLOCK, _CASES_PER_BLOCK
                    )
                    for name, column in block_fn(block).items():
                        chunk = chunk.append_column(name, pa.array(column))
                    yield chunk

        return self.rows.mapInArrow(
            append_columns, f"{self.rows.schema.toDDL()}, {schema}"
        )

    def take_vectors(self, rows: DataFrame, n_rows: int) -> np.ndarray:
        """Collect the first ``n_rows`` of the given matrix rows as dense vectors."""
        batches = rows.limit(n_rows).toArrow().to_batches()
        iter_blocks = self._block_reader()
        vectors = [
            vector
            for batch in batches
            for block in iter_blocks(batch)
            for vector in block
        ]
        return np.reshape(vectors, (-1, len(self.words)))

    def leading_directions(
        self, rank: int, n_passes: int, seed: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top right singular vectors (as columns, one row per word) and singular values.

        Uses subspace iteration (Halko et al., "Finding structure with randomness", 2011).
        """
        sketch = np.random.default_rng(seed).standard_normal((len(self.words), rank))
        for _ in range(n_passes):
            basis = np.linalg.qr(sketch).Q
            sketch = self.sum(lambda block, basis=basis: block.T @ (block @ basis))
        singular_vectors, eigenvalues, _ = np.linalg.svd(sketch, full_matrices=False)
        return singular_vectors, np.sqrt(eigenvalues)
