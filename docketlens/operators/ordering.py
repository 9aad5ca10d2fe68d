"""Number and rank rows without sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    rint,
    spark_partition_id,
    when,
)

from docketlens.operators.in_place import lookup_in_place
from docketlens.operators.joins import lookup_join, shuffle_join
from docketlens.sources.workspace import materialize, materialize_with_metrics

# Scores are ranked at this precision so that floating-point summation order cannot break ties.
SCORE_PRECISION = 1e-6

_RANGE_COLUMN = "_range"


def _assign_range_ids(partitioned: DataFrame) -> tuple[DataFrame, int]:
    """Add the partition id to range-partitioned rows and return them with the number of ranges.

    Spark samples the data to pick range boundaries, so the ids are materialized before use.
    Sampling scans the input an extra time: materialize it first if it is expensive to compute.
    """
    partitioned = partitioned.withColumn(_RANGE_COLUMN, spark_partition_id())
    partitioned, metrics = materialize_with_metrics(
        partitioned, last=coalesce(F.max(_RANGE_COLUMN), lit(0))
    )
    return partitioned, metrics["last"] + 1


def _cumulative_window(partition_by: Sequence[str], order_by: Sequence[str]) -> Window:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_total(
    df: DataFrame,
    weight: Column,
    order_by: Sequence[str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``weight`` for each non-null ``within`` group.

    Each range partition is summed independently, then offset by the total of the preceding ranges.
    Only those totals, one per range, are combined in a single task.
    """
    partitioned, n_ranges = _assign_range_ids(df.repartitionByRange(*within, *order_by))
    partition_cols = [*within, _RANGE_COLUMN]
    total = F.sum(weight).over(_cumulative_window(partition_cols, order_by))
    if n_ranges > 1:
        offset = F.sum("_total").over(
            _cumulative_window(within, [_RANGE_COLUMN])
        ) - col("_total")
        range_totals = partitioned.groupBy(*partition_cols).agg(
            F.sum(weight).alias("_total")
        )
        partitioned = shuffle_join(
            partitioned,
            range_totals.select(*partition_cols, offset.alias("_before")),
            partition_cols,
        )
        total += col("_before")
    return partitioned.select(*df.columns, total.alias(output_col))


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers in the given order for each non-null ``within`` group.

    After the sort, rows in each range partition get consecutive ids. These only need an offset from
    a lookup table with one row per group and range, so the data is shuffled once.
    """
    sorted_df = df.orderBy(*within, *order_by).withColumn(
        "_place", monotonically_increasing_id()
    )
    partitioned, n_ranges = _assign_range_ids(sorted_df)
    row_number = col("_place") + 1
    if within or n_ranges > 1:
        partition_cols = [*within, _RANGE_COLUMN]
        range_stats = partitioned.groupBy(*partition_cols).agg(
            count("*").alias("_n"), F.max("_place").alias("_last")
        )
        offset = (
            F.sum("_n").over(_cumulative_window(within, [_RANGE_COLUMN]))
            - col("_last")
            - 1
        )
        partitioned = lookup_join(
            partitioned,
            materialize(range_stats.select(*partition_cols, offset.alias("_shift"))),
            partition_cols,
        )
        row_number += col("_shift")
    return partitioned.select(*df.columns, row_number.alias(output_col))


def assign_ids(
    df: DataFrame,
    batch_sizes: DataFrame,
    batch_col: str,
    position_col: str,
    output_col: str,
    after: int = 0,
) -> DataFrame:
    """Add consecutive ids starting at ``after + 1``, ordered by batch and then by position.

    ``position_col`` is 0-based within each batch, and ``batch_sizes`` has each batch's ``n_rows``.
    Only the sizes are sorted. Each batch's first id is then looked up in place by the files holding
    its rows, so ``df`` is not shuffled regardless of the number of batches.
    """
    batch_ends = running_total(
        batch_sizes.select(batch_col, "n_rows"), col("n_rows"), [batch_col], "_end"
    )
    first_ids = batch_ends.select(
        batch_col, (col("_end") - col("n_rows") + after + 1).alias("_first")
    )
    joined = lookup_in_place(df, first_ids, batch_col)
    return joined.select(
        (col("_first") + col(position_col)).alias(output_col), *df.columns
    )


def top_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    top: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``top`` rows of each group with their 1-based rank.

    Spark also applies rank limits below 1,000 before the shuffle, so a group's task receives at
    most ``top`` rows from each upstream task, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= top)


def top_cases_by_score(
    scored_cases: DataFrame, group_col: str, score_col: str, top: int
) -> DataFrame:
    """Return each group's ``top`` cases by score with ``hit_rank``, breaking ties by lowest id."""
    rounded = scored_cases.withColumn(
        "_rounded", rint(col(score_col) / SCORE_PRECISION)
    )
    order_by = [desc("_rounded"), "case_id"]
    return top_per_group(rounded, group_col, order_by, top, "hit_rank").drop("_rounded")


def find_runs(
    df: DataFrame, group_col: str, value_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return one row per run of consecutive equal non-null values in each group (gaps and islands).

    The output has the group, a 1-based ``run``, its value, ``start``, ``end`` and ``n_rows``.
    ``start`` is the run's minimum of the first ordering column; ``end`` is the next run's start.

    Runs are detected independently in each range partition. If a range starts with the value that
    ended the previous range, the two runs are merged.
    """
    partition_cols = [group_col, _RANGE_COLUMN]
    previous_value = lag(value_col).over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    partitioned, _ = _assign_range_ids(df.repartitionByRange(group_col, *order_by))
    local_runs = materialize(
        partitioned.withColumn(
            "_changes", (~col(value_col).eqNullSafe(previous_value)).cast("int")
        )
        .withColumn(
            "_piece",
            F.sum("_changes").over(_cumulative_window(partition_cols, order_by)),
        )
        .groupBy(*partition_cols, "_piece", value_col)
        .agg(F.min(order_by[0]).alias("start"), count("*").alias("n_rows"))
    )
    range_stats = local_runs.groupBy(*partition_cols).agg(
        F.max("_piece").alias("_n_pieces"),
        min_by(value_col, "_piece").alias("_first"),
        max_by(value_col, "_piece").alias("_last"),
    )
    previous_range_value = lag("_last").over(
        Window.partitionBy(group_col).orderBy(_RANGE_COLUMN)
    )
    n_new_runs = col("_n_pieces") - col("_first").eqNullSafe(previous_range_value).cast(
        "int"
    )
    offset = F.sum("_n_new").over(
        _cumulative_window([group_col], [_RANGE_COLUMN])
    ) - col("_n_pieces")
    range_offsets = range_stats.withColumn("_n_new", n_new_runs).select(
        *partition_cols, offset.alias("_before")
    )

    # Also emit each local run under the previous run number, so its start can set that run's end.
    current_run = col("_before") + col("_piece")
    is_current_run = col("run") == current_run
    return (
        shuffle_join(local_runs, range_offsets, partition_cols)
        .withColumn("run", explode(array(current_run, current_run - 1)))
        .filter(col("run") > 0)
        .groupBy(group_col, "run")
        .agg(
            F.min(when(is_current_run, col(value_col))).alias(value_col),
            F.min(when(is_current_run, col("start"))).alias("start"),
            F.min(when(~is_current_run, col("start"))).alias("end"),
            F.sum(when(is_current_run, col("n_rows"))).alias("n_rows"),
        )
    )
