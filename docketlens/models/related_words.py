"""Word embeddings from latent semantic analysis: words are similar if they occur in similar cases.

Embeddings are stored in a DataFrame with one row per word, so the vocabulary is not truncated.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrow_udf,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    rint,
    sqrt,
)

from docketlens.functions.text import split_words
from docketlens.models.word_matrix import WordMatrix, weighted_vector_sum
from docketlens.operators.frames import with_expensive_column
from docketlens.operators.joins import lookup_join, cross_join_axis
from docketlens.operators.ordering import top_per_group
from docketlens.plans.inputs import scan_partitioned_cases
from docketlens.sources.tables import scan_table
from docketlens.sources.workspace import materialize, release


def related_search_words(
    spark: SparkSession,
    data_dir: str,
    top: int = 10,
    n_dimensions: int = 32,
    n_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Suggest the words most similar to each saved search, for query expansion.

    Returns ``term_id, term, word_rank, word, similarity``, using cosine similarity. A query vector
    is the sum of its word vectors. A search yields no rows only if no case has any of its words.
    """
    word_vectors = _compute_word_vectors(
        scan_partitioned_cases(spark, data_dir), n_dimensions, n_passes, seed
    )
    terms = scan_table(spark, data_dir, "search_terms")
    query_words = terms.select("term_id", explode(split_words("term")).alias("word"))
    queries = (
        lookup_join(query_words, word_vectors, "word")
        .groupBy("term_id")
        .agg(weighted_vector_sum("1", n_dimensions), collect_set("word").alias("own"))
    )
    queries = materialize(_normalize_vectors(queries)).withColumnRenamed(
        "vector", "sought"
    )
    cosine = expr(" + ".join(f"vector[{i}] * sought[{i}]" for i in range(n_dimensions)))
    scored = (
        cross_join_axis(word_vectors, queries)
        .filter(~array_contains("own", col("word")))
        .select("term_id", "word", (rint(cosine * 10_000) / 10_000).alias("similarity"))
    )
    top_words = top_per_group(
        scored, "term_id", [desc("similarity"), "word"], top, "word_rank"
    )
    suggestions = lookup_join(top_words, terms, "term_id")
    return suggestions.select("term_id", "term", "word_rank", "word", "similarity")


def _normalize_vectors(df: DataFrame) -> DataFrame:
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    nonzero = with_expensive_column(df, "length", norm).filter(col("length") > 0)
    unit_vector = F.transform("vector", lambda x: x / col("length"))
    return nonzero.withColumn("vector", unit_vector).drop("length")


def _compute_word_vectors(
    cases: DataFrame, n_dimensions: int, n_passes: int, seed: int
) -> DataFrame:
    """Compute a unit ``vector`` for each ``word`` in the matrix's leading singular subspace.

    Uses subspace iteration (Halko et al., "Finding structure with randomness", 2011).
    """
    matrix = WordMatrix(cases, n_dimensions)
    random_vector = array(
        *(F.hash("case_id", lit(seed), lit(i)) for i in range(n_dimensions))
    )
    word_vectors = matrix.sum_by_word(random_vector)
    for _ in range(n_passes):
        sums, gram = matrix.through_cases(word_vectors)
        release(word_vectors)
        word_vectors = _orthonormalize(sums, gram)
    normalized = materialize(_normalize_vectors(word_vectors))
    release(word_vectors)
    matrix.release()
    return normalized


def _orthonormalize(df: DataFrame, gram: np.ndarray) -> DataFrame:
    """Apply the change of basis that orthonormalizes columns with the given Gram matrix.

    Components with a negligible eigenvalue are set to zero.
    """
    n = len(gram)
    eigvals, eigvecs = np.linalg.eigh(gram)
    transform = eigvecs / np.sqrt(
        np.where(eigvals > eigvals.max() * 1e-12, eigvals, np.inf)
    )

    @arrow_udf("array<double>")
    def change_basis(vectors: pa.Array) -> pa.Array:
        transformed = (vectors.flatten().to_numpy().reshape(-1, n) @ transform).ravel()
        return pa.ListArray.from_arrays(n * np.arange(len(vectors) + 1), transformed)

    return df.withColumn("vector", change_basis("vector"))
