"""Parquet table I/O. Table ``name`` is stored in a folder as the file or folder ``name.parquet``.

Tables written through ``replacing`` are stored in subfolders instead (see ``snapshots``).
All readers in this module support both layouts.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docketlens.schemas import TABLES
from docketlens.sources import files
from docketlens.sources.snapshots import PendingVersion, find_version

# Takes a DataFrame and a table name, overwrites that table, and returns it re-read from storage.
Save = Callable[[DataFrame, str], DataFrame]


class SchemaMismatch(ValueError):
    """Raised when a stored table does not match its declared schema."""


class Database(NamedTuple):
    """The three related tables that queries run against."""

    states: DataFrame
    courts: DataFrame
    cases: DataFrame


def get_table_path(folder: str, name: str) -> str:
    """Return the path of a table stored directly under a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def locate_table(
    spark: SparkSession, folder: str, name: str, version: int | None = None
) -> str:
    """Return the path of a table version (default: current), usable by any Parquet reader."""
    return get_table_path(
        find_version(spark, folder, version).folder_of(folder, name), name
    )


def get_declared_types(name: str) -> dict[str, str]:
    """Map a table's declared column names to their types, in schema order."""
    return dict(field.split() for field in TABLES[name].split(","))


def scan_files(
    spark: SparkSession,
    paths: Sequence[str],
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read files or folders with the table's declared schema, avoiding a schema inference job."""
    df = spark.read.schema(TABLES[name]).parquet(*paths)
    columns = list(columns or get_declared_types(name))
    return df if df.columns == columns else df.select(columns)


def scan_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a declared table, optionally selecting a subset of its columns."""
    return scan_files(spark, [locate_table(spark, folder, name)], name, columns)


def open_database(
    spark: SparkSession, folder: str, version: int | None = None
) -> Database:
    """Read the states, courts and cases tables from one snapshot version (default: current)."""
    snapshot = find_version(spark, folder, version)
    paths = {
        name: get_table_path(snapshot.folder_of(folder, name), name)
        for name in Database._fields
    }
    return Database(*(scan_files(spark, [path], name) for name, path in paths.items()))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match a DDL schema exactly."""
    target_schema = StructType.fromDDL(schema)
    return df.select(target_schema.names).to(target_schema)


def _overwrite(df: DataFrame, folder: str, name: str) -> DataFrame:
    if name in TABLES:
        df = conform_to_schema(df, TABLES[name])
    path = get_table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def replacing(spark: SparkSession, folder: str, **notes: object) -> Iterator[Save]:
    """Yield a function that writes tables, and commit all its writes atomically on exit.

    If the block fails or is interrupted, the current tables are unchanged. Declared tables are
    conformed to their schemas. ``notes`` are stored as version metadata.
    """
    pending_version = PendingVersion(spark, folder)
    pending_version.version.notes.update(notes)
    yield lambda df, name: _overwrite(df, pending_version.new_folder_of(name), name)
    pending_version.publish()


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table with ``df`` and return it re-read from storage.

    Declared tables are conformed to their schemas. A versioned table gets a new version; an
    unversioned table is overwritten in place.
    """
    if name not in find_version(df.sparkSession, folder).slots:
        return _overwrite(df, folder, name)
    with replacing(df.sparkSession, folder) as save:
        return save(df, name)


def read_saved(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a job's output table, inferring the schema from its files."""
    return spark.read.parquet(locate_table(spark, folder, name))


def read_table_or_empty(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    path = locate_table(spark, folder, name)
    return spark.read.schema(schema).parquet(
        *([path] if files.exists(spark, path) else [])
    )


def check_schema(spark: SparkSession, folder: str, name: str) -> None:
    """Raise ``SchemaMismatch`` if a declared column is missing or has a different type."""
    actual_types = dict(read_saved(spark, folder, name).dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in get_declared_types(name).items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"Table {name}: {'; '.join(mismatches)}")
