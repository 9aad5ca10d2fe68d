"""Filter out documents whose statistics are outliers for their language and source.

Fixed base rules reject documents that are too short or too repetitive to score. The rest become
feature vectors of transformed statistics. For each group, the minimum covariance determinant (MCD)
estimator gives a centre and covariance that are robust to low-quality documents (Rousseeuw and Van
Driessen, Technometrics 1999). Documents far from that centre by Mahalanobis distance are rejected.

Every (language, source) group has its own estimate, regardless of size. It is shrunk towards the
language estimate, which is shrunk towards the corpus estimate. Smaller groups get more shrinkage.

The fit uses every document without collecting any group: each concentration step (C-step) is one
aggregation of moments by distance bucket (``shell``), and only those sums go to a single task.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    from_json,
    lit,
    log2,
    percentile,
    posexplode,
    rint,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from docketlens.llm.text_statistics import REPEAT_WINDOW, STATISTICS, text_statistics
from docketlens.operators.frames import union_all
from docketlens.operators.joins import lookup_join
from docketlens.operators.sizing import is_small
from docketlens.sources.workspace import materialize, materialize_with_metrics, release

SUPPORT = 0.75
PRIOR_DOCUMENTS = 60

# Maps each feature expression to its number of trials. The arcsine square root transform stabilises
# the variance of a proportion over n trials at 1 / 4n. The log of the mean word length has the same
# variance, as lengths vary by about half their mean. Repeated words occur two windows at a time.
_FEATURES = {
    "ln(word_chars / n_words)": "n_words",
    "asin(sqrt(n_symbols / word_chars))": "word_chars",
    "asin(sqrt(n_capitals / word_chars))": "word_chars",
    "asin(sqrt(n_dup_lines / n_lines))": "n_lines",
    "asin(sqrt(n_repeat_words / n_words))": f"n_words / {2 * REPEAT_WINDOW}",
    "asin(sqrt(n_doubled_words / n_words))": "n_words",
}
_N_FEATURES = len(_FEATURES)
_UPPER_TRIANGLE = list(combinations_with_replacement(range(_N_FEATURES), 2))

_MODEL_SCHEMA = "peers string, centre array<double>, precision array<double>"
_SHELLS_PER_DOUBLING = 8
_LOG_DET_TOLERANCE = 0.01
_REWEIGHTING_QUANTILE = 0.975
_NORMAL_IQR = 1.349


def _features() -> Column:
    return when(~col("base_failed"), expr(f"array({', '.join(_FEATURES)})"))


def _peer_groups(path: Column | None = None) -> list[Column]:
    """Return the corpus, language and source group keys. JSON keeps null distinct from strings."""
    if path is None:
        path = array(col("lang").cast("string"), col("source").cast("string"))
    return [to_json(F.slice(path, 1, depth)) for depth in range(3)]


def _to_symmetric_matrix(upper_triangle: np.ndarray, size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _model(
    group_key: str, centre: np.ndarray, covariance: np.ndarray, **metrics: float
) -> pa.Table:
    precision = np.linalg.inv(covariance)[np.triu_indices(_N_FEATURES)]
    return pa.Table.from_pylist(
        [{"peers": group_key, "centre": centre, "precision": precision} | metrics]
    )


def _squared_distance() -> Column:
    deltas = [f"(features[{i}] - centre[{i}])" for i in range(_N_FEATURES)]
    terms = (
        f"{1 + (i != j)} * precision[{index}] * {deltas[i]} * {deltas[j]}"
        for index, (i, j) in enumerate(_UPPER_TRIANGLE)
    )
    return expr(f"abs({' + '.join(terms)})")


def _chi_square_cdf(value: float, dof: int) -> float:
    half = value / 2
    orders = np.arange(dof % 2, dof - 1, 2) / 2
    terms = (half**order / math.gamma(order + 1) for order in orders)
    return (math.erf(math.sqrt(half)) if dof % 2 else 1) - math.exp(-half) * sum(terms)


def _chi_square_quantile(probability: float) -> float:
    """Return the quantile of the squared Mahalanobis distance for normally distributed vectors."""
    low, high = 0.0, 200.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = _chi_square_cdf(middle, _N_FEATURES) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _sampling_variance(statistics: DataFrame) -> list[float]:
    """Return each feature's sampling variance, averaged over the documents.

    Most clean texts have no symbols or repeats, so the covariance would be singular without it.
    """
    means = (expr(f"nvl(avg(0.25D / ({trials})), 1D)") for trials in _FEATURES.values())
    return list(statistics.agg(*means).first())


def _fit_initial_models(vectors: DataFrame, sampling_var: list[float]) -> DataFrame:
    """Initialise models from medians and IQRs. Rounding bounds the exact percentile state size."""
    rounded = (rint(col("features")[i] * 100) / 100 for i in range(_N_FEATURES))
    quartiles = [percentile(value, [0.25, 0.5, 0.75]) for value in rounded]
    scales = [(q[2] - q[0]) / _NORMAL_IQR for q in quartiles]
    precision = [
        1 / (scales[i] ** 2 + sampling_var[i]) if i == j else lit(0.0)
        for i, j in _UPPER_TRIANGLE
    ]
    return vectors.groupBy("peers").agg(
        array(*(q[1] for q in quartiles)).alias("centre"),
        array(*precision).alias("precision"),
        lit(math.inf).alias("log_det"),
    )


def _refit_models(
    vectors: DataFrame,
    models: DataFrame,
    sampling_var: list[float],
    fraction: float,
    by_rank: bool,
) -> DataFrame:
    """Refit each group on its inliers, adding its size ``n`` and log-determinant drop ``gain``.

    If ``by_rank``, the inliers are the nearest ``fraction`` of the group. Otherwise they are the
    vectors within the distance that covers this fraction of a normal distribution.
    """
    cutoff = _chi_square_quantile(fraction)
    distance = _squared_distance()
    consistency = fraction / _chi_square_cdf(cutoff, _N_FEATURES + 2)
    bucket = (
        floor(_SHELLS_PER_DOUBLING * log2(1 + distance))
        if by_rank
        else distance > cutoff
    )
    factors = ["1D", *(f"features[{i}]" for i in range(_N_FEATURES))]
    sums = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(factors, 2)
    )

    def fit_group(buckets: pa.Table) -> pa.Table:
        buckets = buckets.sort_by("shell")
        totals = np.array(buckets["moments"].to_pylist())
        counts = totals[:, 0]
        n_inliers = fraction * counts.sum() if by_rank else counts[0]
        weights = np.clip((n_inliers - counts.cumsum()) / counts + 1, 0, 1)
        moments = _to_symmetric_matrix(weights @ totals / n_inliers, _N_FEATURES + 1)
        centre = moments[0, 1:]
        cov = consistency * (moments[1:, 1:] - np.outer(centre, centre)) + np.diag(
            sampling_var
        )
        group_key = buckets["peers"][0].as_py()
        log_det = np.linalg.slogdet(cov).logabsdet
        gain = buckets["log_det"][0].as_py() - log_det
        return _model(
            group_key, centre, cov, n=counts.sum(), log_det=log_det, gain=gain
        )

    return (
        lookup_join(vectors, models, "peers")
        .groupBy("peers", "log_det", bucket.alias("shell"))
        .agg(expr(f"array({sums})").alias("moments"))
        .groupBy("peers")
        .applyInArrow(
            fit_group, f"{_MODEL_SCHEMA}, n double, log_det double, gain double"
        )
    )


def _shrink_estimates(estimates: DataFrame, prior_documents: float) -> DataFrame:
    """Shrink each group's estimate towards the model of its parent group.

    A small group may be mostly low-quality documents, which would then look like inliers. The
    weight of a group's own estimate relative to its parent's therefore grows with its size squared.
    """

    def shrink_group(lineage: pa.Table) -> pa.Table:
        centre = cov = 0
        for level in lineage.sort_by("depth").to_pylist():
            weight = (
                1 / (1 + (prior_documents / level["n"]) ** 2) if level["depth"] else 1
            )
            level_cov = np.linalg.inv(
                _to_symmetric_matrix(level["precision"], _N_FEATURES)
            )
            shift = np.array(level["centre"]) - centre
            between_cov = weight * (1 - weight) * np.outer(shift, shift)
            centre = centre + weight * shift
            cov = weight * level_cov + (1 - weight) * cov + between_cov
        return _model(lineage["group"][0].as_py(), centre, cov)

    path = from_json("group", "array<string>")
    lineage = F.slice(array(*_peer_groups(path)), 1, array_size(path) + 1)
    groups = estimates.select(col("peers").alias("group"))
    ancestors = groups.select("group", posexplode(lineage).alias("depth", "peers"))
    lineages = lookup_join(ancestors, estimates, "peers").groupBy("group")
    return lineages.applyInArrow(shrink_group, _MODEL_SCHEMA)


def fit_models(
    statistics: DataFrame,
    support: float = SUPPORT,
    prior_documents: float = PRIOR_DOCUMENTS,
) -> DataFrame:
    """Fit a robust ``centre`` and ``precision`` for the corpus, each language and its sources.

    ``support`` is the fraction of a group assumed to be clean. C-steps run until the group's
    covariance determinant decreases by less than 1%, then a reweighting step refits on all inliers.
    A group with ``prior_documents`` documents passing the base rules is weighted equally with its
    parent group.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least 0.5 and below 1.")
    passed = statistics.filter(~col("base_failed"))
    sampling_var = _sampling_variance(passed)
    group_key = explode(array(*_peer_groups())).alias("peers")
    vectors = passed.withColumn("features", _features()).select("features", group_key)
    initial_models = materialize(_fit_initial_models(vectors, sampling_var))
    is_improving = col("gain") > _LOG_DET_TOLERANCE
    unconverged = initial_models
    n_unconverged = 1
    converged = []
    while n_unconverged:
        refitted, metrics = materialize_with_metrics(
            _refit_models(vectors, unconverged, sampling_var, support, by_rank=True),
            n_falling=count_if(is_improving),
        )
        converged.append(refitted.filter(~is_improving))
        unconverged = refitted.filter(is_improving)
        n_unconverged = metrics["n_falling"]
    reweighted = _refit_models(
        vectors,
        union_all(*converged),
        sampling_var,
        _REWEIGHTING_QUANTILE,
        by_rank=False,
    )
    estimates = materialize(reweighted)
    models = materialize(_shrink_estimates(estimates, prior_documents))
    release(initial_models, estimates, *converged)
    return models


def apply_models(
    statistics: DataFrame, models: DataFrame, false_positive_rate: float = 1e-5
) -> DataFrame:
    """Add the Mahalanobis ``distance`` and ``kept`` flag to the documents the models were fit on.

    ``false_positive_rate`` is the fraction of clean documents rejected, assuming normality.
    """
    vectors = statistics.withColumns(
        {"features": _features(), "peers": _peer_groups()[-1]}
    )
    with_models = lookup_join(vectors, models, "peers", "left")
    scored = with_models.select(
        *statistics.columns, sqrt(_squared_distance()).alias("distance")
    )
    is_outlier = col("distance") > math.sqrt(
        _chi_square_quantile(1 - false_positive_rate)
    )
    return scored.withColumn("kept", ~coalesce(is_outlier, "base_failed"))


def evaluate_quality(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, full-text ``STATISTICS``, ``base_failed``, ``kept`` and ``distance``.

    Null or empty text has no words and fails the base rules. Every document that passes them gets a
    distance, and a null language or source forms its own group. Each input row yields one output
    row and counts in the fit, even if its id is null or duplicated. Empty input yields no rows.
    Other columns are ignored.
    """
    statistics = materialize(text_statistics(documents))
    scored = apply_models(statistics, fit_models(statistics))
    return scored.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def drop_outliers(documents: DataFrame) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all their columns.

    Text is never shuffled. If the rejected rows are too large to broadcast, the statistics are
    recomputed and the rows are filtered map-side instead.
    """
    # Rows with the same text and peer group get the same result, so their hash is the join key.
    join_key = array(xxhash64("text"), xxhash64(_peer_groups()[-1], "text")).alias(
        "version"
    )
    statistics = materialize(text_statistics(documents, join_key))
    models = fit_models(statistics)
    rejected = materialize(
        apply_models(statistics, models).filter("NOT kept").select("version")
    )
    release(statistics)
    row = struct("*").alias("row")
    if not is_small(rejected):
        return (
            apply_models(text_statistics(documents, row), models)
            .filter("kept")
            .select("row.*")
        )
    rows = documents.select(row, join_key)
    return rows.join(broadcast(rejected), "version", "left_anti").select("row.*")
