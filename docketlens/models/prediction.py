"""Predict a case's region or decision date from its text.

Both jobs train on the labelled cases, hold out one in five as a test set, and score all cases with
a body. The model is naive Bayes over the full vocabulary, with each word weighted by the
probability that it is informative. Counts per label and word stay in a DataFrame that is joined to
the cases, and scores are integers so that results are deterministic.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    arrays_zip,
    broadcast,
    col,
    date_from_unix_date,
    exp,
    explode,
    floor,
    isnull,
    lit,
    ln,
    log1p,
    map_from_arrays,
    nullif,
    rint,
    sort_array,
    transform,
    unix_date,
    when,
)
from pyspark.sql.types import ArrayType

from docketlens.functions.dates import calendar_day
from docketlens.functions.numbers import dot_product
from docketlens.functions.text import split_words
from docketlens.models.features import NO_WORD
from docketlens.operators.geography import join_cases_geo
from docketlens.operators.joins import lookup_join, shuffle_join
from docketlens.operators.sizing import build_hot_row_filter
from docketlens.plans.inputs import open_partitioned_database, scan_partitioned_cases
from docketlens.sources.workspace import materialize, materialize_with_metrics, release

_HOLDOUT_MODULUS = 5
# Pseudocount added to each word, spread across the labels, to limit the influence of rare words.
_SMOOTHING_PSEUDOCOUNT = 10
# Prior odds that a word's frequency depends on the label.
_INFORMATIVE_PRIOR_ODDS = 0.01
_POINTS_PER_NAT = 1e6


def _assign_split(label_column: str, unlabelled_role: str) -> Column:
    is_holdout = col("case_id") % _HOLDOUT_MODULUS == 0
    return (
        when(isnull(label_column), unlabelled_role)
        .when(is_holdout, "test")
        .otherwise("train")
    )


def _explode_words(tokenized: DataFrame, *columns: str) -> DataFrame:
    return tokenized.select(*columns, explode("words").alias("word"))


def _informative_probability(
    count: Column, label_share: Column, n_labels: int
) -> Column:
    """Return the posterior probability that a word's frequency depends on the label.

    Expects one row per word and label. ``label_share`` is the label's share of all word counts.
    The log Bayes factor is approximated by the log-likelihood gain of per-label frequencies over a
    pooled one, minus a penalty for the extra parameters. Without this weight, noise from the many
    uninformative words would outweigh the few informative ones.
    """
    window = Window.partitionBy("word").orderBy("label")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = F.sum(count).over(window)
    gain = F.sum(count * ln(count / label_share)).over(window) - n * ln(n)
    penalty = (n_labels - 1) / 2 * log1p(n / _SMOOTHING_PSEUDOCOUNT)
    return 1 / (
        1
        + exp(penalty - gain * n / (n + _SMOOTHING_PSEUDOCOUNT))
        / _INFORMATIVE_PRIOR_ODDS
    )


def _fit_word_weights(train: DataFrame) -> tuple[list, DataFrame]:
    """Return the sorted labels, and each ``word`` with its ``n_cases`` and per-label ``points``.

    The ``NO_WORD`` sentinel holds the class prior.
    """
    counts = materialize(
        _explode_words(train, "label").groupBy("label", "word").count()
    )
    label_totals, metrics = materialize_with_metrics(
        counts.groupBy("label").agg(F.sum("count").alias("total")),
        n_labels=F.count("*"),
        n_words=F.sum("total"),
    )
    count = col("count")
    label_share = col("total") / metrics["n_words"]
    p_informative = _informative_probability(count, label_share, metrics["n_labels"])
    word_weight = p_informative * log1p(count / (_SMOOTHING_PSEUDOCOUNT * label_share))
    nats = when(col("word") == NO_WORD, ln(count)).otherwise(word_weight)
    points = rint(nats * _POINTS_PER_NAT).cast("long").alias("points")
    labels = sorted(row["label"] for row in label_totals.collect())
    label_points = (
        F.sum(when(col("label") == x, col("points")).otherwise(0)) for x in labels
    )
    points_array = array(*label_points).cast("array<long>").alias("points")
    weights = materialize(
        lookup_join(counts, label_totals, "label")
        .select("word", "label", "count", points)
        .groupBy("word")
        .agg(F.sum("count").alias("n_cases"), points_array)
    )
    release(counts, label_totals)
    return labels, weights


def _costs(tokenized: DataFrame, weights: DataFrame, n_labels: int) -> DataFrame:
    """Return each ``case_id`` with its ``costs``: the negated sum of its words' points per label.

    Weights for the most frequent words, up to the broadcast limit, are joined and summed map-side.
    Only the few remaining words of each case need a shuffle.
    """
    is_common = build_hot_row_filter(weights, "n_cases")
    words = _explode_words(tokenized, "case_id")
    common_weights = weights.filter(is_common)
    rare_words = materialize(
        words.join(broadcast(common_weights.select("word")), "word", "left_anti")
    )
    weighted_rare = lookup_join(rare_words, weights.filter(~is_common), "word")
    weighted_words = words.join(broadcast(common_weights), "word").unionByName(
        weighted_rare
    )
    sums = array(*(-F.sum(col("points")[i]) for i in range(n_labels))).cast(
        "array<long>"
    )
    costs = materialize(weighted_words.groupBy("case_id").agg(sums.alias("costs")))
    release(rare_words)
    return costs


def _classify(cases: DataFrame, label: Column) -> DataFrame:
    """Replace ``body`` with the training ``labels``, most likely first, and their ``odds``.

    A label's odds are its probability relative to the top label. Both columns are null if there
    are no training rows.
    """
    words = array_append(array_distinct(split_words("body")), NO_WORD).alias("words")
    tokenized = materialize(
        cases.select("case_id", "role", label.alias("label"), words)
    )
    labels, weights = _fit_word_weights(tokenized.filter(col("role") == "train"))
    label_array = lit(labels).cast(ArrayType(tokenized.schema["label"].dataType))
    pairs = arrays_zip(col("costs").alias("cost"), label_array.alias("label"))
    scores = _costs(tokenized, weights, len(labels)).withColumn(
        "ranked", sort_array(pairs)
    )
    release(tokenized, weights)
    costs = col("ranked.cost")
    odds = transform(costs, lambda cost: exp((costs[0] - cost) / _POINTS_PER_NAT))
    ranked = scores.select(
        "case_id", col("ranked.label").alias("labels"), odds.alias("odds")
    )
    return shuffle_join(cases.drop("body"), ranked, "case_id", "left")


def _sum_of_odds() -> Column:
    return aggregate("odds", lit(0.0), lambda acc, x: acc + x)


def predict_census_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text classifier and predict the census region of every case with a body.

    ``role`` is ``train``, ``test``, or ``unlabelled`` for a case whose region is unknown.
    """
    states, courts, cases = open_partitioned_database(spark, data_dir)
    region = nullif("census_region", lit("")).alias("census_region")
    labelled = (
        join_cases_geo(cases.filter(col("body") != ""), courts, states, "left")
        .select("case_id", region, "body")
        .withColumn("role", _assign_split("census_region", "unlabelled"))
    )
    return _classify(labelled, col("census_region")).select(
        *("case_id", "role", "census_region"),
        col("labels")[0].alias("predicted_region"),
        (1 / _sum_of_odds()).alias("confidence"),
    )


def predict_decision_date(
    spark: SparkSession, data_dir: str, n_periods: int = 16
) -> DataFrame:
    """Train a text classifier and predict the decision date of every case with a body.

    Training dates are bucketed into periods with roughly equal case counts. The prediction is the
    probability-weighted average of the periods' mean dates. ``role`` is ``train``, ``test``, or
    ``undated`` for a case without a valid calendar date.
    """
    cases = (
        scan_partitioned_cases(spark, data_dir)
        .filter(col("body") != "")
        .select("case_id", calendar_day("decision_date").alias("day"), "body")
        .withColumn("role", _assign_split("day", "undated"))
    )
    mean_days = _compute_periods(cases.filter(col("role") == "train"), n_periods)
    start_days = lit(list(mean_days)).cast("array<int>")
    period = array_max(F.filter(start_days, lambda start: start <= unix_date("day")))
    centres = map_from_arrays(
        start_days, lit(list(mean_days.values())).cast("array<double>")
    )
    scored = _classify(cases, period)
    weighted_sum = dot_product(
        "odds", transform("labels", lambda start: centres[start])
    )
    predicted_day = date_from_unix_date(
        F.round(weighted_sum / _sum_of_odds()).cast("int")
    )
    return scored.select("case_id", "role", "day", predicted_day.alias("predicted_day"))


def _compute_periods(cases: DataFrame, n_periods: int) -> dict[int, float]:
    """Map each period's start date to its mean date, both in days since the Unix epoch."""
    daily_counts = cases.groupBy(unix_date("day").alias("day_no")).count()
    n_preceding = F.sum("count").over(Window.orderBy("day_no")) - col("count")
    period = floor(n_preceding * n_periods / F.sum("count").over(Window.partitionBy()))
    periods = daily_counts.withColumn("period", period).groupBy("period")
    stats = periods.agg(
        F.min("day_no"), F.sum(col("day_no") * col("count")) / F.sum("count")
    )
    return dict(stats.drop("period").take(n_periods))
