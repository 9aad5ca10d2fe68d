"""Read plain CSV, HTML and JSON files into the raw input table schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, monotonically_increasing_id

from docketlens.operators.ordering import number_rows
from docketlens.operators.sizing import broadcast_if_small
from docketlens.sources.workspace import materialize


def read_state_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file as ``state_lines``, with one row per ``line`` and its ``line_no``."""
    lines = spark.read.text(path).select(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place_in_block"),
        col("value").alias("line"),
    )
    numbered = number_rows(materialize(lines), ["block", "place_in_block"], "line_no")
    return numbered.select("line_no", "line")


def read_court_page(spark: SparkSession, path: str, url: str) -> DataFrame:
    """Read an HTML file as a ``court_pages`` row with the given source ``url``."""
    return spark.read.text(path, wholetext=True).select(
        lit(url).alias("url"),
        col("_metadata.file_modification_time").alias("revised_at"),
        col("value").alias("html"),
    )


def read_case_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory with one JSON page per file as ``case_pages``, using file paths as URLs.

    Pages are numbered in order of path length and then path, so that ``page-9.json``
    sorts before ``page-10.json``.
    """
    page_files = (
        spark.read.format("binaryFile").load(path).withColumnRenamed("path", "url")
    )
    urls = page_files.select("url", length("url").alias("url_length"))
    page_numbers = number_rows(urls, ["url_length", "url"], "page_no")
    return page_files.join(broadcast_if_small(page_numbers), "url").select(
        "page_no",
        "url",
        lit(None).cast("string").alias("jurisdiction"),
        col("modificationTime").alias("fetched_at"),
        col("content").cast("string").alias("payload"),
    )
