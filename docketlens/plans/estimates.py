"""Approximate aggregation jobs that trade a small, bounded error for much less computation."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    ceil,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    posexplode_outer,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from docketlens.functions.dates import decision_year
from docketlens.functions.numbers import safe_divide
from docketlens.functions.patterns import contains_word
from docketlens.functions.text import token_count, tokenize
from docketlens.operators.frequency import with_month
from docketlens.operators.geography import get_geolocated_cases
from docketlens.operators.joins import lookup_join, cross_join_axis
from docketlens.operators.sketches import (
    build_count_min_sketches,
    estimate_hits,
    count_frequent_pairs,
    sketch_totals,
)
from docketlens.plans.inputs import scan_partitioned_cases
from docketlens.sources.tables import open_database, scan_table, write_table
from docketlens.sources.workspace import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)

# 2**14 registers give a standard error of about 0.8%.
_HLL_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2_000
_SAMPLE_BUCKET_BITS = 12


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct tokens.

    Each month is summarized in a HyperLogLog sketch; the cumulative count comes from their union.
    """
    tokens = (
        with_month(scan_partitioned_cases(spark, data_dir))
        .select("month", tokenize("body").alias("tokens"))
        .withColumn("length", array_size("tokens"))
        .select("month", "length", posexplode_outer(array_distinct("tokens")))
    )
    monthly_sketches = tokens.groupBy("month").agg(
        F.sum(when(col("pos") == 0, col("length")).otherwise(0)).alias("n_tokens"),
        hll_sketch_agg("col", _HLL_BITS).alias("sketch"),
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month"))
    return monthly_sketches.select(
        "month",
        "n_tokens",
        hll_sketch_estimate("sketch").alias("vocabulary"),
        hll_sketch_estimate(cumulative_sketch).alias("vocabulary_so_far"),
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of each court's opinion lengths, in tokens.

    Each estimate is an observed length with a relative rank error of at most 0.05%. Cases without
    a body are excluded, and those without a court form one group.
    """
    cases = scan_partitioned_cases(spark, data_dir).filter(isnotnull("body"))
    quantiles = percentile_approx(
        "length", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        cases.select("court_id", token_count("body").alias("length"))
        .groupBy("court_id")
        .agg(
            count("*").alias("n_cases"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_frequent_phrases(
    spark: SparkSession, data_dir: str, support: float = 0.0002, error: float = 0.0001
) -> DataFrame:
    """Find the bigrams with a relative frequency of at least ``support``.

    Counts are underestimated by at most ``error`` times the total bigram count, and no bigram with
    a true relative frequency below ``support - error`` is reported.
    """
    tokenized = scan_partitioned_cases(spark, data_dir).select(
        tokenize("body").alias("tokens")
    )
    counts, metrics = materialize_with_metrics(
        count_frequent_pairs(tokenized, capacity=math.ceil(2 / error)),
        n_phrases=F.max(when(isnull("pair"), col("n"))),
    )
    threshold = (support - error / 2) * (metrics["n_phrases"] or 0)
    return counts.dropna().filter(col("n") >= threshold).toDF("phrase", "n_hits")


def approx_word_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a count-min sketch of each year's tokens and estimate counts for saved search terms.

    The ``year_sketches`` table is independent of the terms, so it can be queried for any word later.
    """
    out_dir = out_dir or new_scratch_path(spark, "sketches")
    cases = scan_partitioned_cases(spark, data_dir).withColumn(
        "year", decision_year("decision_date")
    )
    tokens = cases.select("year", explode_outer(tokenize("body")).alias("token"))
    sketches = write_table(
        build_count_min_sketches(tokens, "year"), out_dir, "year_sketches"
    )
    words = (
        scan_table(spark, data_dir, "search_terms", ["term"])
        .toDF("word")
        .dropna()
        .distinct()
    )
    return estimate_hits(
        cross_join_axis(words, sketch_totals(sketches, "year")), sketches, "year"
    )


def sampled_match_rate(
    spark: SparkSession,
    data_dir: str,
    word: str = "woman",
    downsample_factor: int = 10,
    min_samples: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Estimate a word's match rate per state from a deterministic stratified sample.

    Each state's sample is its cases with the lowest ID hashes: one in ``downsample_factor``, but at
    least ``min_samples`` where available. The hash threshold is located with a histogram, so only
    one of a state's 4,096 buckets is sorted. Only sampled bodies are searched.
    """
    db = open_database(spark, data_dir)
    case_hash = xxhash64(lit(seed), "case_id").alias("draw")
    bucket = shiftright("draw", 64 - _SAMPLE_BUCKET_BITS).alias("bucket")
    hashed_cases = get_geolocated_cases(db, case_hash).select(
        "state_abbr", "draw", bucket
    )

    state_window = Window.partitionBy("state_abbr")
    sample_size = least(
        "n_cases", greatest(ceil(col("n_cases") / downsample_factor), lit(min_samples))
    )
    bucket_offset = F.sum("count").over(state_window.orderBy("bucket")) - col("count")
    boundary_buckets = materialize(
        hashed_cases.groupBy("state_abbr", "bucket")
        .count()
        .withColumn("n_cases", F.sum("count").over(state_window))
        .withColumn("n_to_take", sample_size - bucket_offset)
        .filter(col("n_to_take").between(1, col("count")))
    )
    hash_thresholds = materialize(
        lookup_join(hashed_cases, boundary_buckets, ["state_abbr", "bucket"])
        .withColumn("rank", row_number().over(state_window.orderBy("draw")))
        .filter(col("rank") == col("n_to_take"))
        .select("state_abbr", "n_cases", col("draw").alias("last_draw"))
    )
    n_matching = count_if(contains_word("body", word))
    return (
        lookup_join(
            get_geolocated_cases(db, case_hash, "body"), hash_thresholds, "state_abbr"
        )
        .filter(col("draw") <= col("last_draw"))
        .groupBy("state_abbr", "n_cases")
        .agg(
            count("*").alias("n_sampled"),
            safe_divide(n_matching, count("*")).alias("match_rate"),
        )
    )
