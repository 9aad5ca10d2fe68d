"""Logistic regression for the odds that a case contains a word."""

from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    greatest,
    length,
    lit,
    log1p,
    map_from_arrays,
)

from docketlens.functions.dates import decision_year
from docketlens.operators.frames import create_literal_df
from docketlens.operators.geography import count_matches, is_match, get_geolocated_cases
from docketlens.sources.tables import open_database
from docketlens.sources.workspace import materialize

_NUMERIC_FEATURES = ("intercept", "log_length", "year")
# Centre the features near typical values so that the intercept describes a typical case.
_TYPICAL_LOG_LENGTH = 7
_BASE_YEAR = 2016

_MAX_ITERATIONS = 100
_STEP_TOLERANCE = 1e-6


class _LossEvaluation(NamedTuple):
    """The regularized loss, gradient and Hessian for a given set of coefficients."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def match_odds_model(
    spark: SparkSession, data_dir: str, word: str = "woman"
) -> DataFrame:
    """Estimate how region, year and text length affect the odds that a case contains a word.

    Returns the ``odds_ratio`` of each feature in a logistic regression with an L2 penalty of half
    the sum of all squared coefficients. Cases with identical features are pre-aggregated, so the
    text is scanned once and each Newton iteration is a small aggregation.
    """
    year = decision_year("decision_date")
    n_chars = length("body")
    cases = get_geolocated_cases(
        open_database(spark, data_dir),
        lit(1.0).alias("intercept"),
        (log1p(n_chars) - _TYPICAL_LOG_LENGTH).alias("log_length"),
        (year - _BASE_YEAR).cast("double").alias("year"),
        is_match(word),
    )
    counts = materialize(
        count_matches(cases, "census_region", *_NUMERIC_FEATURES)
    ).dropna()
    # Safe to collect: the number of regions is bounded by the number of states.
    regions = sorted(
        region for (region,) in counts.select("census_region").distinct().collect()
    )

    features = [*_NUMERIC_FEATURES, *(f"region={region}" for region in regions)]
    odds_ratios = np.exp(_minimize_loss(counts, regions)).tolist() if regions else []
    return create_literal_df(
        spark, zip(features, odds_ratios), "feature string, odds_ratio double"
    )


def _minimize_loss(counts: DataFrame, regions: list[str]) -> np.ndarray:
    """Fit the coefficients with Newton's method, halving any step that increases the loss."""
    coefficients = np.zeros(len(_NUMERIC_FEATURES) + len(regions))
    current = _evaluate_loss(counts, regions, coefficients)
    step = np.linalg.solve(current.hessian, current.gradient)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() < _STEP_TOLERANCE:
            return coefficients - step
        candidate = _evaluate_loss(counts, regions, coefficients - step)
        if candidate.loss <= current.loss * (1 + 1e-12):
            coefficients = coefficients - step
            current = candidate
            step = np.linalg.solve(current.hessian, current.gradient)
        else:
            step = step / 2
    raise ArithmeticError(f"The model did not settle in {_MAX_ITERATIONS} passes.")


def _evaluate_loss(
    counts: DataFrame, regions: list[str], coefficients: np.ndarray
) -> _LossEvaluation:
    """Aggregate the loss and its derivatives by region, then combine them on the driver."""
    n = len(_NUMERIC_FEATURES)
    region_weights = map_from_arrays(lit(regions), lit(coefficients[n:].tolist()))
    terms = [
        col(name) * float(weight)
        for name, weight in zip(_NUMERIC_FEATURES, coefficients)
    ]
    margin = col("margin")
    n_cases = col("n_cases")
    n_matching = col("n_matching")
    probability = 1 / (1 + exp(-margin))
    softplus = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
    scored = counts.withColumn(
        "margin", sum(terms, region_weights[col("census_region")])
    ).withColumns(
        {
            "loss": n_cases * softplus - n_matching * margin,
            "error": n_cases * probability - n_matching,
            "curve": n_cases * probability * (1 - probability),
        }
    )
    region_sums = scored.groupBy("census_region").agg(
        F.sum("loss"),
        array(*(expr(f"sum(error * {a})") for a in _NUMERIC_FEATURES)),
        array(
            *(
                expr(f"sum(curve * {a} * {b})")
                for a, b in product(_NUMERIC_FEATURES, repeat=2)
            )
        ),
    )

    loss = coefficients @ coefficients / 2
    gradient = coefficients.copy()
    hessian = np.eye(len(coefficients))
    for region, region_loss, region_gradient, region_hessian in region_sums.collect():
        # Within a region, its one-hot indicator equals the intercept, so reuse those derivatives.
        dst_idx = [*range(n), n + regions.index(region)]
        src_idx = [*range(n), 0]
        loss += region_loss
        gradient[dst_idx] += np.array(region_gradient)[src_idx]
        hessian[np.ix_(dst_idx, dst_idx)] += np.reshape(region_hessian, (n, n))[
            np.ix_(src_idx, src_idx)
        ]
    return _LossEvaluation(loss, gradient, hessian)
