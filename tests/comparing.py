"""Helpers for comparing a job's result against its reference SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from docketlens.catalog import get_reference_sql
from docketlens.schemas import TABLES


def run_sql(folder, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                source = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
                )
        return pa.table(connection.sql(query))


def to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows in a sort order that ignores small floating-point differences."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"array<{_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order."""
    schemas = [
        [(f.name, _type_name(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]} are not {schemas[1]}"
    for left, right in zip(to_sorted_rows(actual), to_sorted_rows(expected)):
        assert all(map(_is_close, left, right)), f"row {left} is not {right}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def assert_matches_sql(result: DataFrame, job, folder) -> None:
    """Assert that a job's result matches its reference SQL run against the tables in a folder."""
    assert_same_table(result.toArrow(), run_sql(folder, get_reference_sql(job)))


def listed(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in result.collect()]


def assert_rows(result: DataFrame, expected) -> None:
    """Assert that the result has exactly the expected rows, including duplicates, in any order."""
    assert sorted(listed(result), key=repr) == sorted(expected, key=repr)
