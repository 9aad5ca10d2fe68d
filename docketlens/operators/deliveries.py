"""Ingest and deduplicate deliveries: case versions from overlapping pages and corrected downloads."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct

from docketlens.operators.arrivals import find_new_rows
from docketlens.operators.joins import lookup_join
from docketlens.sources.case_pages import project_cases, scan_case_pages
from docketlens.sources.incremental import AppendTable, MergeOnReadTable
from docketlens.sources.workspace import materialize, release

# Row id column for each source table of cases.
ROW_ID_COLUMNS = {"case_pages": "page_no", "fetched_pages": "fetch_id"}
SCHEMA = (
    "source_id bigint, fetched_at timestamp, is_download boolean, row_id bigint, pos int, "
    "case_name string, case_abbr string, decision_date string, court_abbr string, body string, "
    "n_deliveries bigint"
)


def recency_sort_key() -> Column:
    """Return a sort key that orders a case's deliveries from oldest to newest."""
    return struct("fetched_at", "is_download", "row_id", "pos")


def ingest_new_deliveries(
    pages: DataFrame,
    input_name: str,
    table: MergeOnReadTable,
    out_dir: str,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append the deliveries from unprocessed input rows to the table as a single batch.

    ``enrich`` adds any extra columns the table needs. Cases without an id go to ``cases_without_id``.
    """
    id_column = ROW_ID_COLUMNS[input_name]
    is_download = input_name == "fetched_pages"
    if not (batch := find_new_rows(pages, id_column, table, input_name)):
        return
    deduplicated = batch.rows.dropDuplicates([id_column]) if is_download else batch.rows
    tagged = deduplicated.select(
        "fetched_at", col(id_column).alias("row_id"), "payload"
    ).withColumns({"is_download": lit(is_download), "n_deliveries": lit(1)})
    deliveries = materialize(project_cases(scan_case_pages(tagged)))
    quarantine_table = AppendTable(
        pages.sparkSession, out_dir, "cases_without_id", SCHEMA
    )
    quarantine_table.append(deliveries.filter(isnull("source_id")), table.next_batch())
    table.add(enrich(deliveries.dropna(subset="source_id")), input_name, batch.ids)
    release(deliveries)


def latest(versions: DataFrame) -> DataFrame:
    """Return the latest row per source case, with ``n_deliveries`` summed over all its versions.

    The latest-version lookup excludes the text columns and covers only cases with multiple rows.
    """
    summary = versions.groupBy("source_id").agg(
        F.max(recency_sort_key()).alias("latest"),
        F.sum("n_deliveries").alias("total"),
        count("*").alias("n"),
    )
    duplicates = materialize(summary.filter(col("n") > 1).drop("n"))
    return (
        lookup_join(versions, duplicates, "source_id", "left")
        .filter(isnull("latest") | (recency_sort_key() == col("latest")))
        .withColumn("n_deliveries", coalesce("total", "n_deliveries"))
        .select(versions.columns)
    )
