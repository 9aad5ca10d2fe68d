"""Skew-aware joins that broadcast only on the basis of measured size.

By default Spark broadcasts any side that it estimates to be small, but its estimates account for
neither exploded rows nor file compression. Each join here therefore sets its strategy explicitly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from docketlens.operators.frames import content_hash, create_literal_df
from docketlens.operators.screening import prefilter_by_keys
from docketlens.operators.sizing import (
    is_small,
    estimate_row_bytes,
    shuffle_partitions,
    materialize_and_check_size,
)
from docketlens.sources.workspace import materialize

HOT_KEY_SETTING = "spark.docketlens.hotKeyBytes"
DEFAULT_HOT_KEY_BYTES = 8 << 20

# A hot key must exceed this fraction of the total size, so fewer than 100,000 keys can be hot.
_MIN_HOT_KEY_FRACTION = 1e-5

_AXIS_CHUNK_ROWS = 1_000
# Every task has its own copy of an axis, whereas a broadcast table is shared within an executor.
_AXIS_REPLICATION_FACTOR = 16


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two potentially large tables whose join keys are not skewed."""
    return left.hint("merge").join(right, on, how)


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows whose keys may be skewed to a lookup table that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``table`` is broadcast if it
    passes ``is_small``. Otherwise the size of ``rows`` is estimated per key and hot keys are
    salted: their rows are split across tasks, and the matching lookup rows are replicated to each.
    Identical rows get the same salt, so ``rows`` should include an id.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_small(table):
        return rows.join(broadcast(table), keys, how)
    key_sizes = rows.groupBy(_key_hash(rows, keys)).agg(
        F.sum(estimate_row_bytes(rows)).alias("_bytes")
    )
    salted, replicated, salted_keys = _salt_hot_keys(rows, table, keys, key_sizes)
    return shuffle_join(salted, replicated, salted_keys, how).drop("_salt")


def fan_out_join(
    rows: DataFrame, table: DataFrame, key: str, expansion_factor: int = 1
) -> DataFrame:
    """Run an inner ``lookup_join`` for narrow rows that each match wide or many lookup rows.

    Spark would size partitions by the narrow input. To distribute the output evenly, each key is
    sized by the lookup data it produces and the partition count is fixed. ``expansion_factor`` is
    passed to ``is_small``.
    """
    n_partitions = shuffle_partitions(rows.sparkSession)
    if is_small(table, expansion_factor):
        return rows.repartition(n_partitions, content_hash(rows)).join(
            broadcast(table), key
        )
    key_hash = _key_hash(rows, [key])
    row_counts = rows.groupBy(key_hash).count()
    lookup_sizes = table.groupBy(key_hash).agg(
        F.sum(estimate_row_bytes(table)).alias("_each")
    )
    key_sizes = shuffle_join(row_counts, lookup_sizes, "_key").withColumn(
        "_bytes", expr("count * _each")
    )
    *sides, salted_keys = _salt_hot_keys(rows, table, [key], key_sizes)
    salted, replicated = (
        side.repartition(n_partitions, *salted_keys) for side in sides
    )
    return shuffle_join(salted, replicated, salted_keys).drop("_salt")


def find_missing_keys(
    candidates: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return the ``candidates`` whose key is missing from the much larger ``existing`` table.

    ``candidates`` must be materialized and have one row per key. Existing keys are prefiltered by
    the candidate keys, so few unrelated keys are shuffled.
    """
    existing_keys = prefilter_by_keys(existing.select(key), candidates, key).distinct()
    return shuffle_join(candidates, existing_keys, key, "left_anti")


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    # Equal numbers of different widths hash differently, so cast both sides to the same key types.
    return xxhash64(*(col(k).try_cast(rows.schema[k].dataType) for k in keys)).alias(
        "_key"
    )


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, keys: list[str], key_sizes: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides and the join keys, adding ``_salt`` if any key exceeds the size limit."""
    spark = rows.sparkSession
    bytes_per_salt = greatest(
        lit(int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_BYTES)))),
        key_sizes.agg(F.sum("_bytes")).scalar() * _MIN_HOT_KEY_FRACTION,
    )
    salt_counts = key_sizes.select(
        "_key", ceil(col("_bytes") / bytes_per_salt).alias("_n_salts")
    )
    hot_key_rows = salt_counts.filter(col("_n_salts") > 1).collect()
    if not hot_key_rows:
        return rows, table, keys
    hot_keys = broadcast(
        create_literal_df(spark, hot_key_rows, "_key bigint, _n_salts bigint")
    )
    n_salts = coalesce("_n_salts", lit(1))

    def with_salt(side, salt):
        joined = side.select("*", _key_hash(rows, keys)).join(hot_keys, "_key", "left")
        return joined.select(*side.columns, salt.alias("_salt"))

    # Derive the salt from row content so a retried task sends each row to the same partition.
    salted = with_salt(rows, pmod(content_hash(rows), n_salts))
    replicated = with_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted, replicated, [*keys, "_salt"]


def cross_join_axis(rows: DataFrame, axis: DataFrame) -> DataFrame:
    """Cross join rows with an axis (a report dimension), for reports that include zero counts.

    A small axis is sent to tasks as a single array. A large one is split into chunks of bounded
    size, which are joined by chunk id. Either way the cost is proportional to the output size.
    """
    # Spark sizes partitions by their input, which does not reflect the fan-out of the cross join.
    rows = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    axis, is_small_axis = materialize_and_check_size(axis, _AXIS_REPLICATION_FACTOR)
    axis_values = collect_list(struct(*axis.columns)).alias("_points")
    if is_small_axis:
        with_axis = rows.withColumn("_points", axis.agg(axis_values).scalar())
    else:
        n_chunks = max(1, math.ceil(axis.count() / _AXIS_CHUNK_ROWS))
        chunk_id = pmod(xxhash64(*axis.columns), lit(n_chunks)).alias("_chunk")
        replicated = rows.withColumn(
            "_chunk", explode(sequence(lit(0), lit(n_chunks - 1)))
        )
        with_axis = lookup_join(
            replicated, materialize(axis.groupBy(chunk_id).agg(axis_values)), "_chunk"
        )
    return with_axis.select(*rows.columns, inline("_points"))


def null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with null-safe key equality. Shuffles unless ``right`` has a broadcast hint."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.hint("merge").join(
        right.withColumnsRenamed(right_keys), conditions, "left"
    )
    return joined.drop(*right_keys.values())


def zero_fill(grid: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``grid`` to ``counts``, filling missing counts with 0."""
    measures = [column for column in counts.columns if column not in keys]
    return null_safe_left_join(grid, counts, keys).fillna(0, measures)
