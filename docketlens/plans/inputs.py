"""Input table readers for the text-processing jobs."""

from pyspark.sql import DataFrame, SparkSession

from docketlens.operators.sizing import spread
from docketlens.operators.trigrams import INDEX_TABLE, TrigramIndex
from docketlens.sources import files
from docketlens.sources.snapshots import find_version
from docketlens.sources.tables import (
    Database,
    locate_table,
    open_database,
    scan_table,
    get_table_path,
)


def scan_partitioned_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored cases with enough partitions to use all cores."""
    return spread(scan_table(spark, data_dir, "cases"), "case_id")


def open_partitioned_database(spark: SparkSession, data_dir: str) -> Database:
    """Open the stored database, with its cases in enough partitions to use all cores."""
    db = open_database(spark, data_dir)
    return db._replace(cases=spread(db.cases, "case_id"))


def open_indexed(
    spark: SparkSession, data_dir: str, index_dir: str
) -> tuple[Database, TrigramIndex]:
    """Open the database and the index in ``index_dir``, pinned to the same version of the cases."""
    version = find_version(spark, data_dir).number
    index = TrigramIndex(
        spark, locate_table(spark, data_dir, "cases", version), index_dir
    )
    return open_database(spark, data_dir, version), index


def has_index(spark: SparkSession, index_dir: str) -> bool:
    """Return whether ``index_dir`` contains a trigram index, even a partially built one."""
    return files.exists(spark, get_table_path(index_dir, INDEX_TABLE))


def open_for_search(spark: SparkSession, data_dir: str, word: str) -> Database:
    """Open the database, using any index in ``data_dir`` to prune bodies that cannot match ``word``."""
    if not has_index(spark, data_dir):
        return open_database(spark, data_dir)
    db, index = open_indexed(spark, data_dir, data_dir)
    return db._replace(cases=index.cases_for(word))


def scan_court_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved court list pages with enough partitions to use all cores."""
    return spread(scan_table(spark, data_dir, "court_pages"), "url")
