"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed page, evaluating it only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, and
    even into higher-order functions that run once per array element. Generator output is not
    inlined, so wrapping the expression in ``explode`` prevents repeated evaluation.
    """
    return df.withColumn(name, explode(array(expr)))


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def content_hash(df: DataFrame) -> Column:
    """Return a row hash, skipping columns containing maps or variants, which Spark cannot hash."""
    hashable_cols = (
        df[i] for i, field in enumerate(df.schema) if _is_hashable(field.dataType)
    )
    return xxhash64(*hashable_cols)


def update_where(
    df: DataFrame, condition: Column, column: str, value: object
) -> DataFrame:
    """Set a column to a value or expression where the condition is true, preserving its type."""
    replacement = lit(value).cast(df.schema[column].dataType)
    return df.withColumn(column, when(condition, replacement).otherwise(col(column)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it requires no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
