"""TF-IDF cosine similarity between all cases and a small set of query cases."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    log,
    sqrt,
)

from docketlens.operators.frames import create_literal_df, union_all
from docketlens.operators.joins import lookup_join, shuffle_join
from docketlens.operators.ordering import SCORE_PRECISION, top_cases_by_score
from docketlens.operators.postings import build_posting_lists, explode_word_positions
from docketlens.sources.workspace import materialize, materialize_with_metrics

# Each query case is one aggregate column, and whole-stage codegen supports up to 100 columns.
_QUERIES_PER_PASS = 64
_CANDIDATES_SCHEMA = "query_id bigint, case_id bigint, similarity double"


def find_most_similar(
    cases: DataFrame, query_ids: Sequence[int], top: int
) -> DataFrame:
    """Return the ``top`` other cases for each query case, by positive TF-IDF cosine similarity.

    The output columns are ``query_id, case_id, similarity, hit_rank``.
    """
    if query_ids:
        candidates = _candidates(cases, query_ids, top)
    else:
        candidates = create_literal_df(cases.sparkSession, [], _CANDIDATES_SCHEMA)
    return top_cases_by_score(candidates, "query_id", "similarity", top)


def _candidates(cases: DataFrame, query_ids: Sequence[int], top: int) -> DataFrame:
    n_first_words = array_size(
        F.filter("postings.places", lambda positions: get(positions, 0) == 0)
    )
    posting_lists, metrics = materialize_with_metrics(
        build_posting_lists(cases).select(
            "word",
            "postings.case_id",
            "postings.n_hits",
            n_first_words.alias("n_opened"),
        ),
        n_cases=coalesce(F.sum("n_opened"), lit(0)),
    )
    idf = log(metrics["n_cases"] / F.sum(array_size("case_id"))).alias("rarity")
    idf_by_word = materialize(
        posting_lists.groupBy("word").agg(idf).filter(col("rarity") > 0)
    )
    tf_idf = col("n_hits") * col("rarity")
    norm = sqrt(F.sum(tf_idf * tf_idf)).alias("length")
    case_norms = _group_postings_by_case(
        lookup_join(posting_lists, idf_by_word, "word")
    ).agg(norm)

    query_words = explode_word_positions(
        cases.filter(col("case_id").isin(list(query_ids)))
    )
    term_frequencies = query_words.groupBy("case_id", "word").agg(
        count("*").alias("n_hits")
    )
    query_terms = materialize(lookup_join(term_frequencies, idf_by_word, "word"))
    # Contribution of one occurrence of the word in another case to its dot product with the query.
    query_weights = shuffle_join(
        query_terms, query_terms.groupBy("case_id").agg(norm), "case_id"
    ).select("case_id", "word", (tf_idf / col("length") * col("rarity")).alias("gain"))
    pass_results = []
    for start in range(0, len(query_ids), _QUERIES_PER_PASS):
        pass_query_ids = list(query_ids[start : start + _QUERIES_PER_PASS])
        dot_products = shuffle_join(
            _compute_dot_products(posting_lists, query_weights, pass_query_ids),
            case_norms,
            "case_id",
        )
        pass_results.append(_top_pairs_per_batch(dot_products, pass_query_ids, top))
    return union_all(*pass_results)


def _group_postings_by_case(posting_lists: DataFrame) -> GroupedData:
    """Explode the posting lists, keeping their other columns, and group by case."""
    other_cols = posting_lists.drop("case_id", "n_hits").columns
    return posting_lists.select(
        *other_cols, inline(arrays_zip("case_id", "n_hits"))
    ).groupBy("case_id")


def _compute_dot_products(
    posting_lists: DataFrame, query_weights: DataFrame, query_ids: list[int]
) -> DataFrame:
    """Return each case's dot products with the query unit vectors as a ``products`` array."""
    query_cols = [f"query_{index}" for index in range(len(query_ids))]
    weights_by_word = (
        query_weights.groupBy("word").pivot("case_id", query_ids).sum("gain")
    )
    weights_by_word = materialize(weights_by_word.toDF("word", *query_cols)).fillna(0.0)
    dot_products = expr(
        f"array({', '.join(f'sum(n_hits * {name})' for name in query_cols)})"
    )
    return _group_postings_by_case(
        lookup_join(posting_lists, weights_by_word, "word")
    ).agg(dot_products.alias("products"))


def _top_pairs_per_batch(
    dot_products: DataFrame, query_ids: list[int], top: int
) -> DataFrame:
    """Return each query's ``top`` pairs within each Arrow batch, including ties.

    No other pair can reach the global top, so this prunes most pairs before the final sort.
    """
    query_id_array = np.array(query_ids)

    def select_top_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            case_ids = batch["case_id"].to_numpy()
            product_matrix = (
                batch["products"].flatten().to_numpy().reshape(-1, len(query_id_array))
            )
            cosines = (
                product_matrix
                / batch["length"].to_numpy()[:, None]
                * (case_ids[:, None] != query_id_array)
            )
            thresholds = np.sort(cosines, axis=0)[-min(top, len(cosines))]
            rows, columns = np.nonzero(
                (cosines > 0) & (cosines >= thresholds - 2 * SCORE_PRECISION)
            )
            pairs = [query_id_array[columns], case_ids[rows], cosines[rows, columns]]
            yield pa.record_batch(pairs, ["query_id", "case_id", "similarity"])

    return dot_products.mapInArrow(select_top_pairs, _CANDIDATES_SCHEMA)
