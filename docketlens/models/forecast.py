"""Forecast monthly case counts per circuit."""

from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, get, lit

from docketlens.functions.dates import index_to_month
from docketlens.operators.geography import monthly_circuit_counts
from docketlens.operators.joins import shuffle_join
from docketlens.sources.tables import scan_table

_MONTHS_PER_YEAR = 12
_MIN_MONTHS_FOR_LEVEL = 6


def forecast_caseload(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Forecast each circuit's case counts for the last ``horizon`` months from the earlier months.

    A circuit's *level* is its mean over the twelve months before the forecast starts. It is scaled
    by the ratio of the same calendar month to the level in prior years, which captures both
    seasonality and trend. A single circuit has too few cases to estimate this factor, so national
    totals are used. ``n_cases`` is the actual count, for evaluating the forecast.
    """
    if not 1 <= horizon <= _MONTHS_PER_YEAR:
        raise ValueError("The horizon must be from 1 to 12 months.")
    counts, months = monthly_circuit_counts(
        scan_table(spark, data_dir, "cases"),
        scan_table(spark, data_dir, "courts"),
        horizon,
    )
    start = months.stop - horizon
    month_no = col("month_no")
    history = counts.filter(month_no < start)
    national_counts = dict(history.groupBy("month_no").agg(F.sum("n_cases")).collect())
    seasonal_factors = lit(
        [_seasonal_factor(national_counts, start, offset) for offset in range(horizon)]
    )

    last_year = history.filter(month_no >= start - _MONTHS_PER_YEAR)
    levels = last_year.groupBy("court_circuit").agg(avg("n_cases").alias("level"))
    forecast = coalesce("level", lit(0.0)) * get(seasonal_factors, month_no - start)
    return shuffle_join(
        counts.filter(month_no >= start), levels, "court_circuit", "left"
    ).select(
        "court_circuit",
        index_to_month(month_no).alias("month"),
        "n_cases",
        forecast.alias("forecast"),
    )


def _seasonal_factor(counts: dict[int, int], start: int, offset: int) -> float:
    """Return the target month's ratio to the level over all prior years, or 1 if there are none."""
    actual_sum = level_sum = 0.0
    for origin in range(
        start - _MONTHS_PER_YEAR, min(counts, default=start), -_MONTHS_PER_YEAR
    ):
        window = [
            counts[month]
            for month in range(origin - _MONTHS_PER_YEAR, origin)
            if counts.get(month)
        ]
        if len(window) >= _MIN_MONTHS_FOR_LEVEL:
            actual_sum += counts[origin + offset]
            level_sum += fmean(window)
    return actual_sum / level_sum if level_sum else 1.0
