"""Whole-word search jobs: inverted index lookup, BM25 ranking and case similarity."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    log1p,
    posexplode,
    when,
)

from docketlens.functions.text import split_words
from docketlens.operators.geography import is_match, get_geolocated_cases
from docketlens.operators.joins import lookup_join, shuffle_join
from docketlens.operators.ordering import top_cases_by_score
from docketlens.operators.postings import build_posting_lists, explode_word_positions
from docketlens.operators.similarity import find_most_similar
from docketlens.plans import shared_sql as sql
from docketlens.plans.inputs import scan_partitioned_cases
from docketlens.sources.tables import open_database, scan_table, write_table
from docketlens.sources.workspace import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)

# For up to this many query words, push down an IN filter so Parquet can skip index row groups.
_MOST_WORDS_PUSHED_DOWN = 1_000
_PLACES_PER_TASK = 500_000


def build_word_index(cases: DataFrame, out_dir: str) -> DataFrame:
    """Write the output of ``build_posting_lists`` to ``word_index`` and return the saved table.

    Each batch of cases is indexed independently and sorted by word. This avoids skew by spreading
    frequent words across all files, and limits each task to one batch in memory at a time.
    """
    return write_table(build_posting_lists(cases), out_dir, "word_index")


def search_word_index(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``term_id, case_id, n_hits`` for each case containing a ``term`` as a phrase."""
    query_words = (
        terms.select("term_id", split_words("term").alias("words"))
        .withColumn("n_words", array_size("words"))
        .select("term_id", "n_words", posexplode("words").alias("offset", "word"))
    )
    pushdown_rows = (
        query_words.select("word").distinct().take(_MOST_WORDS_PUSHED_DOWN + 1)
    )
    if len(pushdown_rows) <= _MOST_WORDS_PUSHED_DOWN:
        index = index.filter(col("word").isin([row["word"] for row in pushdown_rows]))

    def get_postings(term_filter, field):
        postings = index.select("word", "postings.case_id", f"postings.{field}")
        return lookup_join(postings, query_words.filter(term_filter), "word")

    def explode_postings(term_filter, field):
        by_case = inline(arrays_zip("case_id", field))
        return get_postings(term_filter, field).select(*query_words.columns, by_case)

    # A task holds all positions it compares in memory, so scale partitions with the position count.
    is_phrase = col("n_words") > 1
    hits_per_list = aggregate("n_hits", lit(0).cast("long"), lambda total, n: total + n)
    n_positions = (
        get_postings(is_phrase, "n_hits").agg(F.sum(hits_per_list)).first()[0] or 0
    )
    n_cores = index.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, math.ceil(n_positions / _PLACES_PER_TASK))

    # A phrase matches when all its words have the same start position (``place - offset``).
    phrase_hits = (
        explode_postings(is_phrase, "places")
        .repartition(n_partitions, "term_id", "case_id")
        .withColumn("place", explode("places"))
        .groupBy("term_id", "case_id", "n_words", col("place") - col("offset"))
        .count()
        .filter(col("count") == col("n_words"))
        .groupBy("term_id", "case_id")
        .agg(count("*").alias("n_hits"))
    )
    columns = ["term_id", "case_id", "n_hits"]
    return (
        explode_postings(col("n_words") == 1, "n_hits")
        .select(columns)
        .union(phrase_hits.select(columns))
    )


def indexed_phrase_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a positional index and use it to count phrase matches for each saved search term."""
    index = build_word_index(
        scan_partitioned_cases(spark, data_dir),
        out_dir or new_scratch_path(spark, "index"),
    )
    terms = scan_table(spark, data_dir, "search_terms")
    match_counts = (
        search_word_index(index, terms)
        .groupBy("term_id")
        .agg(
            count("*").alias("n_cases"),
            F.sum("n_hits").alias("n_hits"),
            F.min("case_id").alias("first_case_id"),
        )
    )
    all_terms = shuffle_join(terms.select("term_id"), match_counts, "term_id", "left")
    return all_terms.fillna(0, ["n_cases", "n_hits"])


INDEXED_PHRASE_SEARCH_SQL = f"""
WITH wanted AS (
    SELECT term_id, unnest(words) AS word, generate_subscripts(words, 1) AS part, len(words) AS n
    FROM (SELECT term_id, {sql.words("term")} AS words FROM search_terms)),
places AS (
    SELECT case_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT case_id, {sql.WORDS} AS words FROM cases)),
hits AS (
    SELECT term_id, case_id FROM wanted JOIN places USING (word)
    GROUP BY term_id, n, case_id, place - part HAVING count(*) = n)
SELECT term_id, count(DISTINCT case_id) AS n_cases, count(case_id) AS n_hits,
       min(case_id) AS first_case_id
FROM search_terms LEFT JOIN hits USING (term_id) GROUP BY ALL
"""


def ranked_search(
    spark: SparkSession, data_dir: str, top: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the top cases by BM25 score for each saved search term.

    Scans the case text once, keeping only the query words and the first word of each case. The
    first-word rows are used to compute the document count and mean document length.
    """
    term_words = scan_table(spark, data_dir, "search_terms").select(
        "term_id", explode(array_distinct(split_words("term"))).alias("word")
    )
    query_words = term_words.select("word", lit(True).alias("searched")).distinct()
    is_first_word = col("place") == 0
    counts, corpus_stats = materialize_with_metrics(
        lookup_join(
            explode_word_positions(scan_partitioned_cases(spark, data_dir)),
            query_words,
            "word",
            "left",
        )
        .filter(col("searched") | is_first_word)
        .groupBy("case_id", "n_words", "word", "searched")
        .agg(count("*").alias("n_hits"), F.min("place").alias("place")),
        n_cases=count_if(is_first_word),
        mean_words=coalesce(avg(when(is_first_word, col("n_words"))), lit(1.0)),
    )
    counts = counts.filter("searched")

    doc_freq = count("*")
    idf = log1p((corpus_stats["n_cases"] - doc_freq + 0.5) / (doc_freq + 0.5))
    idf_by_word = materialize(counts.groupBy("word").agg(idf.alias("rarity")))
    tf = col("n_hits")
    length_ratio = col("n_words") / corpus_stats["mean_words"]
    word_score = col("rarity") * (k1 + 1) * tf / (tf + k1 * (1 - b + b * length_ratio))
    scored = (
        lookup_join(lookup_join(counts, idf_by_word, "word"), term_words, "word")
        .groupBy("term_id", "case_id")
        .agg(F.sum(word_score).alias("score"))
    )
    ranked = top_cases_by_score(scored, "term_id", "score", top)
    return ranked.select("term_id", "hit_rank", "case_id", "score")


_WORD_COUNTS_SQL = f"""
counts AS MATERIALIZED (
    SELECT case_id, word, count(*) AS f, sum(count(*)) OVER (PARTITION BY case_id) AS n_words,
           count(*) OVER (PARTITION BY word) AS d
    FROM (SELECT case_id, unnest({sql.WORDS}) AS word FROM cases) GROUP BY case_id, word),
corpus AS (SELECT count(DISTINCT case_id) AS n, sum(f) AS all_words FROM counts)"""

RANKED_SEARCH_SQL = f"""
WITH {_WORD_COUNTS_SQL},
scores AS (
    SELECT term_id, case_id, sum(
        ln(1 + ((SELECT n FROM corpus) - d + 0.5) / (d + 0.5)) * 2.2 * f
        / (f + 1.2 * (0.25 + 0.75 * (n_words / (SELECT all_words / n FROM corpus))))) AS score
    FROM (SELECT term_id, unnest(list_distinct({sql.words("term")})) AS word FROM search_terms)
    JOIN counts USING (word) GROUP BY term_id, case_id)
SELECT term_id,
       (row_number() OVER (PARTITION BY term_id ORDER BY round(score, 6) DESC, case_id))::INTEGER
           AS hit_rank,
       case_id, score
FROM scores QUALIFY hit_rank <= 10
"""


def similar_cases(
    spark: SparkSession, data_dir: str, word: str = "gender", top: int = 10
) -> DataFrame:
    """For each state's first case that contains a word, find the most similar cases.

    ``similarity`` is the exact cosine similarity of the TF-IDF vectors. There is at most one query
    case per state, so the cost is linear rather than quadratic in the corpus size.
    """
    geolocated_cases = get_geolocated_cases(
        open_database(spark, data_dir), is_match(word)
    )
    by_state = geolocated_cases.filter("is_match").groupBy("state_abbr")
    query_ids = sorted(
        case_id for _, case_id in by_state.agg(F.min("case_id")).collect()
    )
    ranked = find_most_similar(scan_partitioned_cases(spark, data_dir), query_ids, top)
    return ranked.select("query_id", "hit_rank", "case_id", "similarity")


SIMILAR_CASES_SQL = f"""
WITH {_WORD_COUNTS_SQL},
weights AS MATERIALIZED (
    SELECT case_id, word, w / sqrt(sum(w * w) OVER (PARTITION BY case_id)) AS unit
    FROM (SELECT case_id, word, f * ln((SELECT n FROM corpus) / d) AS w FROM counts) WHERE w > 0),
queries AS MATERIALIZED (
    SELECT * FROM weights WHERE case_id IN (
        SELECT min(case_id) FROM {sql.GEOLOCATED_CASES} WHERE {sql.has("gender")} GROUP BY state_abbr)),
scores AS (
    SELECT q.case_id AS query_id, c.case_id, sum(q.unit * c.unit) AS similarity
    FROM queries q JOIN weights c USING (word) WHERE q.case_id <> c.case_id GROUP BY ALL)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id
                           ORDER BY round(similarity, 6) DESC, case_id))::INTEGER AS hit_rank,
       case_id, similarity
FROM scores QUALIFY hit_rank <= 10
"""
