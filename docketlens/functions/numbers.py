"""Ratios, rounding and confidence bounds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    format_number,
    lit,
    regexp_extract,
    sqrt,
    try_divide,
    when,
    zip_with,
)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Perform true division, returning null where the denominator is 0."""
    return try_divide(numerator, denominator)


def round_rate(rate: Column | str) -> Column:
    """Round a rate in [0, 1] to two decimals using its exact binary value, with ties to even.

    Matches Python's ``round``: 1/8 gives 0.12, 1/40 gives 0.03 and 3/40 gives 0.07. Spark's
    ``round`` and ``bround`` use the shortest decimal representation and differ on such values.
    """
    return format_number(rate, 2).cast("double")


def coerce_int(text: Column | str) -> Column:
    """Parse a 32-bit integer literal, returning null for any other text, such as ``1[a]``."""
    return regexp_extract(text, r"\A[+-]?[0-9]+\z", 0).try_cast("int")


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays, or null if any element is null."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval.

    The lower bound is exactly 0 if no trials succeed, and the upper bound is exactly 1 if all do.
    """
    centre = successes + z * z / 2
    margin = z * sqrt(successes / trials * (trials - successes) + z * z / 4)
    denominator = trials + z * z
    lower = when(successes == 0, 0.0).otherwise((centre - margin) / denominator)
    upper = when(successes == trials, 1.0).otherwise((centre + margin) / denominator)
    return lower, upper
