"""Whiten embeddings into uncorrelated, unit-variance components ordered by explained variance.

The vectors are integer-valued, so their scatter matrix can be summed exactly, in any order and at
any distance from the origin. Each task reduces its vectors to one moment matrix, Spark sums these,
and ``exact_spectrum`` computes the components from the total. The model therefore depends only on
the set of vectors, not on their partitioning.

Fitting shuffles the vectors once to deduplicate them. Applying the model requires no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    floor,
    forall,
    isnotnull,
    lit,
    raise_error,
    try_add,
    when,
)

from docketlens.llm.batches import make_struct_array
from docketlens.llm.exact_spectrum import leading_eigenpairs
from docketlens.operators.frames import with_expensive_column
from docketlens.sources.workspace import materialize, release

N_COMPONENTS = 16

# Arbitrary-precision moments are split into digits of this many bits, which Spark sums as decimals.
_DIGIT_BITS = 62
_MAX_EXACT_DOUBLE_INT = 2**53
_DECIMAL_DIGITS = 38


class WhiteningModel(NamedTuple):
    """A whitening transform fitted on ``n`` distinct vectors with per-dimension totals ``sums``.

    ``components`` has one unit-length row per entry of ``variances``, and ``explained`` holds the
    explained variance ratios. ``identity_error`` is the maximum absolute difference between the
    identity matrix and the covariance of all whitened training vectors.
    """

    n: int
    sums: np.ndarray
    padding: int
    components: np.ndarray
    variances: list[float]
    explained: list[float]
    identity_error: float = 0.0


def to_fixed_point(embedding: Column | str, scale: int, zero_point: int = 0) -> Column:
    """Quantize each entry to ``floor(scale * entry) + zero_point``.

    Null and non-finite entries become null. A finite entry whose result overflows 64 bits raises
    an error.
    """

    def quantize_entry(entry: Column) -> Column:
        value = entry.cast("double")
        quantized = when(F.abs(value * scale) < 2.0**63, floor(value * scale))
        overflow_error = raise_error(
            lit(f"An entry does not fit in 64 bits at scale {scale}.")
        )
        shifted = coalesce(try_add(quantized, lit(zero_point)), overflow_error)
        return when(F.abs(value) < float("inf"), shifted)

    return F.transform(embedding, quantize_entry)


def _filter_valid_vectors(vectors: DataFrame, *extra_cols: str) -> DataFrame:
    df = with_expensive_column(
        vectors.select(*extra_cols, "vector"), "vector", col("vector")
    )
    return df.filter(forall("vector", isnotnull))


def _pad_vector(size: int, padding: int) -> Column:
    pad_values = array_repeat(lit(padding), size - array_size("vector"))
    return concat("vector", pad_values).cast("array<bigint>")


def _subtract_origin(vectors: pa.Array, origin: np.ndarray, n_terms: int) -> np.ndarray:
    """Subtract ``origin``, returning doubles if sums of ``n_terms`` squares stay exact, else ints."""
    if (vectors.value_lengths().to_numpy() != len(origin)).any():
        raise ValueError(
            "A vector is longer than those that the whitening was fitted on."
        )
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), len(origin))
    extrema = np.stack([matrix.min(axis=0), matrix.max(axis=0)]).astype(object)
    if n_terms * np.max(abs(extrema - origin), initial=0) ** 2 < _MAX_EXACT_DOUBLE_INT:
        return (matrix - origin.astype(np.int64)).astype(float)
    return matrix.astype(object) - origin


def _as_ints(values: np.ndarray) -> np.ndarray:
    return values if values.dtype == object else values.astype(np.int64).astype(object)


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum ``outer(v, v)`` over a partition, with 1 prepended to each vector, and yield the digits."""
    moments = 0
    for batch in filter(len, batches):
        origin = np.array(batch["vector"][0].as_py(), object)
        offsets = _subtract_origin(batch["vector"], origin, len(batch))
        sums = _as_ints(offsets.sum(axis=0))
        products = _as_ints(offsets.T @ offsets)
        origin = np.insert(origin, 0, 1)
        sums = np.insert(sums, 0, 0)
        batch_moments = np.outer(origin, len(batch) * origin + sums) + np.outer(
            sums, origin
        )
        batch_moments[1:, 1:] += products
        moments = moments + batch_moments
    remaining, power = np.ravel(moments), 0
    while len(cells := np.flatnonzero(remaining)):
        quotients = np.sign(remaining) * (abs(remaining) >> _DIGIT_BITS)
        digits = (remaining - (quotients << _DIGIT_BITS))[cells].astype(np.int64)
        yield pa.record_batch(
            {"cell": cells, "power": np.full(len(cells), power), "digit": digits}
        )
        remaining, power = quotients, power + 1


def _compute_moments(vectors: DataFrame, size: int) -> np.ndarray:
    """Compute the vectors' exact count, sums and sums of products as one augmented matrix."""
    digits = vectors.mapInArrow(_sum_moments, "cell bigint, power bigint, digit bigint")
    totals = digits.groupBy("cell", "power").agg(
        F.sum(col("digit").cast("decimal(28,0)"))
    )
    moments = np.zeros((size + 1, size + 1), object)
    for cell, power, total in totals.collect():
        moments.flat[cell] += int(total) << _DIGIT_BITS * power
    return moments


def _transform(
    model: WhiteningModel, vectors: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened vectors and the exact squared norm of ``n * vector - sums`` for each."""
    n = max(model.n, 1)
    origin = model.sums // n
    remainders = model.sums % n
    offsets = _subtract_origin(vectors, origin, len(origin))
    centered = offsets.astype(float) - (remainders / n).astype(float)
    whitened = centered @ model.components.T / np.sqrt(model.variances)

    squared_norms = _as_ints((offsets * offsets).sum(axis=1))
    # By Cauchy-Schwarz, the squared norms bound every partial sum of the cross terms.
    if (
        offsets.dtype == object
        or squared_norms.max() * (remainders @ remainders) >= 2**126
    ):
        cross_terms = _as_ints(offsets) @ remainders
    else:
        cross_terms = _as_ints(offsets.astype(np.int64) @ remainders.astype(np.int64))
    return (
        whitened,
        n * n * squared_norms - 2 * n * cross_terms + remainders @ remainders,
    )


def _identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            augmented = np.insert(_transform(model, batch["vector"])[0], 0, 1, axis=1)
            sums = (augmented.T @ augmented).ravel()
            yield pa.record_batch({"cell": np.arange(len(sums)), "total": sums})

    totals = vectors.mapInArrow(sum_products, "cell bigint, total double").groupBy(
        "cell"
    )
    size = len(model.variances)
    means = (
        np.array(sorted(totals.sum("total").collect()))[:, 1].reshape(size + 1, -1)
        / model.n
    )
    return float(
        abs(means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(size)).max()
    )


def fit_whitening(
    vectors: DataFrame, n_components: int = N_COMPONENTS, padding: int = 0
) -> WhiteningModel:
    """Fit a whitening model on the distinct integer ``vector`` values, using population covariance.

    Vectors that are null or contain nulls are dropped, and shorter ones are padded to the maximum
    length with ``padding``. Other columns are ignored. Zero-variance directions cannot be whitened,
    so the number of components is capped by the rank, and is zero for a single vector or empty
    input. Equal variances get deterministic, orthogonal components.
    """
    if n_components < 1:
        raise ValueError("A whitening needs at least one component.")
    valid_vectors = _filter_valid_vectors(vectors)
    size = valid_vectors.agg(F.max(array_size("vector"))).first()[0] or 0
    deduplicated = materialize(
        valid_vectors.select(_pad_vector(size, padding).alias("vector")).distinct()
    )
    moments = _compute_moments(deduplicated, size)
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    eigenvalues, components = leading_eigenpairs(
        vectors.sparkSession, scatter, n_components
    )
    variances = [float(value / n**2) for value in eigenvalues]
    explained = [float(value / scatter.trace()) for value in eigenvalues]
    model = WhiteningModel(n, sums, padding, components, variances, explained)
    if eigenvalues:
        model = model._replace(identity_error=_identity_error(deduplicated, model))
    release(deduplicated)
    return model


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Apply the model to each ``vector`` and return ``vec_id, whitened, deviation``.

    ``whitened`` is the vector's distance from the mean along each component, in standard
    deviations. ``deviation`` is exactly ``n * n`` times its squared distance from the mean, or null
    if that exceeds 38 digits. Vectors that are null or contain nulls are dropped. Every other row
    yields one output row, even with a null or duplicate id. Other columns are ignored.
    """
    size = len(model.variances)
    decimal_type = pa.decimal128(_DECIMAL_DIGITS, 0)

    @arrow_udf(f"whitened array<double>, deviation decimal({_DECIMAL_DIGITS},0)")
    def transform(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            whitened, deviations = _transform(model, batch)
            offsets = size * np.arange(len(batch) + 1)
            valid_deviations = np.where(
                deviations < 10**_DECIMAL_DIGITS, deviations, None
            )
            yield make_struct_array(
                whitened=pa.ListArray.from_arrays(offsets, whitened.ravel()),
                deviation=pa.array(valid_deviations, decimal_type),
            )

    transformed = transform(_pad_vector(len(model.sums), model.padding))
    df = with_expensive_column(
        _filter_valid_vectors(vectors, "vec_id"), "found", transformed
    )
    return df.select("vec_id", "found.*")
