"""Table size estimation for broadcast and partitioning decisions."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from docketlens.sources import files
from docketlens.sources.workspace import materialize

SMALL_TABLE_SETTING = "spark.docketlens.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 64 << 20

# Tables with more files than this are treated as large, avoiding a file system call per file.
_MAX_FILES_EXAMINED = 256
_FIELD_BYTES = 8

_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 32 << 10

# Cache of measured sizes, keyed by the query's hash and a hash of its input file names and sizes.
_measured_bytes: dict[tuple[int, int], int] = {}


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        content_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        content_bytes = array_size(value).cast("long") * _FIELD_BYTES
    elif isinstance(data_type, (ArrayType, StructType)):
        content_bytes = octet_length(to_json(value))
    else:
        content_bytes = lit(0)
    return coalesce(content_bytes, lit(0)).cast("long") + _FIELD_BYTES


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    field_sizes = (
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return sum(field_sizes, lit(_FIELD_BYTES))


def small_table_bytes(spark: SparkSession) -> int:
    """Return the broadcast size threshold in bytes."""
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES)))


def is_small(df: DataFrame, growth: int = 1) -> bool:
    """Return whether ``df``, expanded by a factor of ``growth``, fits the broadcast threshold.

    Anything read from large files counts as large, so materialize a summary of a large table before
    checking it. Small files do not guarantee a small result, as they may be highly compressed or
    their rows may fan out. A job therefore sums the row sizes, cached per query and input files.
    """
    max_bytes = small_table_bytes(df.sparkSession) // growth
    file_sizes = files.input_file_sizes(df, _MAX_FILES_EXAMINED)
    if file_sizes is None or sum(file_sizes.values()) > max_bytes:
        return False
    cache_key = df.semanticHash(), hash(frozenset(file_sizes.items()))
    if not file_sizes or cache_key not in _measured_bytes:
        _measured_bytes[cache_key] = (
            df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
        )
    return _measured_bytes[cache_key] <= max_bytes


def materialize_and_check_size(
    summary: DataFrame, growth: int = 1
) -> tuple[DataFrame, bool]:
    """Return ``summary`` and whether it is small, materializing and rechecking if it looks large."""
    if is_small(summary, growth):
        return summary, True
    summary = materialize(summary)
    return summary, is_small(summary, growth)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` passes ``is_small``, and a sort-merge join otherwise."""
    return broadcast(df) if is_small(df) else df.hint("merge")


def build_hot_row_filter(
    df: DataFrame, frequency_col: str, extra_bytes: int = 0
) -> Column:
    """Build a predicate selecting the most frequently used rows that fit the broadcast threshold.

    ``frequency_col`` holds each row's usage count, which is at least 1. Rows with equal counts are
    included or excluded together, and ``extra_bytes`` is added to each row's estimated size.
    """
    bytes_by_frequency = df.groupBy(frequency_col).agg(
        F.sum(estimate_row_bytes(df) + extra_bytes).alias("_bytes")
    )
    cumulative_sizes = bytes_by_frequency.withColumn(
        "_held", F.sum("_bytes").over(Window.orderBy(desc(frequency_col)))
    )
    over_threshold = cumulative_sizes.filter(
        col("_held") > small_table_bytes(df.sparkSession)
    )
    return col(frequency_col) > (
        over_threshold.agg(F.max(frequency_col)).first()[0] or 0
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it to ``repartition`` prevents AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition a table with few input splits across the cores before expensive per-row work.

    Parquet cannot be split below a row group, so a table with few row groups would leave most cores
    idle. A table with enough splits, as any large table has, is returned unchanged.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    file_sizes = files.input_file_sizes(df, min(n_cores // 2, _MAX_FILES_EXAMINED))
    if not file_sizes or not all(path.endswith(".parquet") for path in file_sizes):
        return df
    n_splits = sum(
        min(files.row_group_count(spark, path), math.ceil(size / _MIN_SPLIT_BYTES))
        for path, size in file_sizes.items()
    )
    n_tasks = min(n_cores, sum(file_sizes.values()) // _MIN_BYTES_PER_TASK)
    return df.repartition(n_tasks, key_col) if n_tasks >= 2 * max(n_splits, 1) else df
