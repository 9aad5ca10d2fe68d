"""Jobs that detect trends in monthly token frequencies.

Cases are grouped by the year-month prefix of their decision date; cases without one are excluded.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    when,
)

from docketlens.functions.dates import month_to_index
from docketlens.functions.numbers import dot_product, exact_product, safe_divide
from docketlens.operators.frequency import (
    with_other_group_counts,
    token_counts,
    count_token_hits,
    with_frequency,
    with_month,
    count_word_table_hits,
)
from docketlens.operators.joins import lookup_join, cross_join_axis
from docketlens.plans import shared_sql as sql
from docketlens.plans.inputs import scan_partitioned_cases
from docketlens.sources.tables import scan_table
from docketlens.sources.workspace import materialize

_MONTHLY_COUNTS_SQL = f"""
counts AS MATERIALIZED (
    SELECT month, token, count(*) AS hits, count(DISTINCT case_id) AS n_cases
    FROM (SELECT month, case_id, unnest({sql.TOKENS}) AS token FROM {sql.CASES_WITH_MONTH})
    GROUP BY ALL),
months AS (SELECT month, sum(hits) AS total FROM counts GROUP BY ALL)"""


def word_trend_slopes(
    spark: SparkSession, data_dir: str, min_hits: int = 20
) -> DataFrame:
    """Fit a linear trend to each common token's rate per million, over all months with tokens.

    ``slope`` is the change per month. Months without the token contribute zero to both regression
    sums, so the series does not need to be zero-filled.
    """
    counts = materialize(
        count_token_hits(with_month(scan_partitioned_cases(spark, data_dir)), "month")
    )
    global_window = Window.partitionBy()
    x = month_to_index("month")
    month_stats = materialize(
        counts.groupBy("month")
        .agg(F.sum("n_hits").alias("n_tokens"))
        .withColumn("dx", x - avg(x).over(global_window))
        .withColumn("n_months", count("*").over(global_window))
        .withColumn("spread", F.sum(col("dx") * col("dx")).over(global_window))
    )
    y = col("n_hits") * 1e6 / col("n_tokens")
    return (
        lookup_join(counts, month_stats, "month")
        .groupBy("token")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            safe_divide(F.sum(y), F.max("n_months")).alias("mean_per_million"),
            safe_divide(F.sum(y * col("dx")), F.max("spread")).alias("slope"),
        )
        .filter(col("n_hits") >= min_hits)
    )


WORD_TREND_SLOPES_SQL = f"""
WITH {_MONTHLY_COUNTS_SQL},
common AS (SELECT token FROM counts GROUP BY token HAVING sum(hits) >= 20),
points AS (
    SELECT token, hits, 12 * month[:4]::INTEGER + month[6:]::INTEGER AS x,
           coalesce(hits, 0) * 1e6 / total AS y
    FROM (SELECT *, unnest((SELECT list(token) FROM common)) AS token FROM months)
    LEFT JOIN counts USING (month, token))
SELECT token, sum(hits)::BIGINT AS n_hits, avg(y) AS mean_per_million,
       CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope
FROM points GROUP BY ALL
"""


def word_bursts(
    spark: SparkSession, data_dir: str, factor: int = 5, min_cases: int = 5
) -> DataFrame:
    """Find months in which a token is at least ``factor`` times as frequent as in all other months.

    The token must occur in at least ``min_cases`` cases that month, so that a single long opinion
    does not count as a burst.
    """
    monthly_counts = token_counts(
        with_month(scan_partitioned_cases(spark, data_dir)), "month"
    )
    scaled_frequency = exact_product(col("n_hits"), col("other_tokens"))
    scaled_threshold = exact_product(col("other_hits") * factor, col("n_tokens"))
    return (
        with_other_group_counts(monthly_counts, "month")
        .filter((col("n_cases") >= min_cases) & (col("other_tokens") > 0))
        .filter(scaled_frequency >= scaled_threshold)
        .select(
            "token",
            "month",
            "n_cases",
            safe_divide("n_hits", "n_tokens").alias("frequency"),
            safe_divide("other_hits", "other_tokens").alias("usual_frequency"),
        )
    )


WORD_BURSTS_SQL = f"""
WITH {_MONTHLY_COUNTS_SQL},
compared AS (
    SELECT *, sum(hits) OVER (PARTITION BY token) - hits AS other_hits,
           sum(hits) OVER () - total AS other_total
    FROM counts JOIN months USING (month))
SELECT token, month, n_cases, hits / total AS frequency, other_hits / other_total AS usual_frequency
FROM compared
WHERE n_cases >= 5 AND other_total > 0 AND hits * other_total >= 5 * other_hits * total
"""


def word_series_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of monthly frequencies for each pair of saved search terms.

    Only terms that occur as a token are included, and a constant series has a null correlation.
    Each series is first collected into a standardized array, so a pair costs a single dot product.
    """
    terms = (
        scan_table(spark, data_dir, "search_terms", ["term"])
        .toDF("word")
        .dropna()
        .distinct()
    )
    counts = count_word_table_hits(
        with_month(scan_partitioned_cases(spark, data_dir)), terms, "month"
    )
    has_variance = F.max("frequency") > F.min("frequency")
    word_stats = (
        with_frequency(counts.filter(col("n_tokens") > 0))
        .groupBy("word")
        .agg(
            sort_array(collect_list(struct("month", "frequency"))).alias("points"),
            avg("frequency").alias("mean"),
            when(has_variance, stddev_pop("frequency") * sqrt(count("*"))).alias(
                "norm"
            ),
        )
        .filter(col("mean") > 0)
    )
    standardized = transform(
        "points.frequency", lambda y: safe_divide(y - col("mean"), "norm")
    )
    series = materialize(word_stats.select("word", standardized.alias("series")))

    pairs = cross_join_axis(series.toDF("word_a", "a"), series.toDF("word_b", "b"))
    return (
        pairs.filter(col("word_a") < col("word_b"))
        .withColumn("dot", dot_product("a", "b"))
        .withColumn("correlation", col("dot") / greatest(F.abs("dot"), lit(1.0)))
        .select("word_a", "word_b", "correlation")
    )


WORD_SERIES_CORRELATION_SQL = f"""
WITH {_MONTHLY_COUNTS_SQL},
saved AS (SELECT DISTINCT token FROM counts JOIN search_terms ON token = term),
points AS MATERIALIZED (
    SELECT token, month, coalesce(hits, 0) / total AS y
    FROM (SELECT *, unnest((SELECT list(token) FROM saved)) AS token FROM months)
    LEFT JOIN counts USING (month, token))
SELECT a.token AS word_a, b.token AS word_b,
       CASE WHEN min(a.y) < max(a.y) AND min(b.y) < max(b.y) THEN corr(a.y, b.y) END AS correlation
FROM points a JOIN points b USING (month) WHERE a.token < b.token GROUP BY ALL
"""
