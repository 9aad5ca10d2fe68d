"""Detect input rows that have not yet been ingested into a stored table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from docketlens.operators.id_sets import subtract_ids
from docketlens.operators.in_place import filter_by_ids
from docketlens.sources.incremental import MergeOnReadTable
from docketlens.sources.workspace import materialize_with_metrics


class IncrementalBatch(NamedTuple):
    """New input rows and their distinct ids."""

    rows: DataFrame
    ids: DataFrame


def select_incremental_batch(
    df: DataFrame, new_ids: DataFrame
) -> IncrementalBatch | None:
    """Return the batch of rows matching ``new_ids``, or None if there are no new ids.

    ``new_ids`` must be distinct, with a numeric last column. Rows arrive roughly in that column's
    order, so pushing its range down to the scan lets Parquet skip most of the older data.
    """
    id_col = col(new_ids.columns[-1])
    ids, bounds = materialize_with_metrics(
        new_ids, first=F.min(id_col), last=F.max(id_col)
    )
    if bounds["first"] is None:
        return None
    return IncrementalBatch(
        filter_by_ids(df.filter(id_col.between(bounds["first"], bounds["last"])), ids),
        ids,
    )


def find_unprocessed_rows(
    df: DataFrame, processed_ids: DataFrame
) -> IncrementalBatch | None:
    """Return the rows whose ids are not in ``processed_ids``, or None if there are none.

    All columns of ``processed_ids`` form the key. Rows can arrive out of order, so a high-water
    mark is not enough. The two id sets are compared as bitmaps instead.
    """
    return select_incremental_batch(
        df, subtract_ids(df.select(processed_ids.columns), processed_ids)
    )


def find_new_rows(
    df: DataFrame, id_column: str, table: MergeOnReadTable, input_name: str
) -> IncrementalBatch | None:
    """Return the input rows that ``table`` has not yet ingested, or None if there are none."""
    return find_unprocessed_rows(df, table.taken_ids(input_name).toDF(id_column))
