import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from docketlens.operators.frames import create_literal_df, update_where
from docketlens.operators.joins import lookup_join, cross_join_axis, zero_fill
from docketlens.operators.ordering import assign_ids, find_runs, number_rows
from docketlens.operators.sizing import (
    SMALL_TABLE_SETTING,
    is_small,
    shuffle_partitions,
)
from docketlens.plans.harvesting import harvest_cases
from docketlens.sources.files import exists, input_file_sizes
from docketlens.sources.tables import write_table
from docketlens.sources.workspace import materialize, release
from tests.building import timestamp_at_hour, payload, result, write_tables
from tests.comparing import assert_rows, listed


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(cramped_spark, how):
    keys = [1] * 40 + [None] * 20 + [9] * 20 + [2, 3, 3]
    df = create_literal_df(cramped_spark, enumerate(keys), "id int, key int")
    lookup_rows = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (2**40, "e")]
    lookup_df = create_literal_df(
        cramped_spark, lookup_rows, "key bigint, value string"
    )
    assert_rows(
        lookup_join(df, lookup_df, "key", how), listed(df.join(lookup_df, "key", how))
    )


def test_hot_key_is_spread_across_partitions(cramped_spark):
    df = cramped_spark.range(900).withColumn("key", col("id") * 0)
    joined_df = lookup_join(df, cramped_spark.range(5).toDF("key"), "key")
    partition_sizes = [
        n for _, n in listed(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 900 and max(partition_sizes) < 450


def test_is_small_uses_uncompressed_row_size(spark):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "100000")
    ids_df = session.range(500, numPartitions=1)
    df = materialize(ids_df.withColumn("text", repeat(lit("x"), 1000)))
    assert not is_small(df)
    assert is_small(df.select("id"))
    assert not is_small(df.select("id"), growth=16)


def test_highly_compressed_table_is_not_small_at_default_limit(spark):
    ids_df = spark.range(60_000, numPartitions=1)
    df = materialize(ids_df.select(repeat(lit("x"), 10_000).alias("text")))
    assert sum(input_file_sizes(df, 9).values()) < 117_000
    assert not is_small(df)


def test_many_harvests_of_one_page_do_not_skew_partitions(any_spark, tmp_path):
    session = any_spark.newSession()
    session.conf.set(
        SMALL_TABLE_SETTING, any_spark.conf.get(SMALL_TABLE_SETTING, str(64 << 20))
    )
    page = (
        1,
        "u",
        "us",
        timestamp_at_hour(0),
        payload(*(result(n, ["text " * 200]) for n in range(20))),
    )
    harvests = [(harvest_id, "u") for harvest_id in range(20_000)]
    cases_df = harvest_cases(
        session, write_tables(tmp_path, case_pages=[page], harvests=harvests)
    )
    partition_sizes = [
        n for _, n in listed(cases_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 400_000 and max(
        partition_sizes
    ) < 2 * 400_000 / shuffle_partitions(session)


def test_release_deletes_only_scratch_tables(spark, out_dir):
    scratch_df = materialize(spark.range(3))
    saved_df = write_table(spark.range(3), out_dir, "numbers")
    scratch_files = input_file_sizes(scratch_df, 9)
    release(scratch_df.filter("id > 0"), saved_df, spark.range(3))
    assert scratch_files and not any(exists(spark, path) for path in scratch_files)
    assert saved_df.count() == 3


def test_cross_join_axis_handles_large_axis(any_spark):
    df = create_literal_df(any_spark, [("a",), ("a",), (None,)], "word string")
    grid_df = cross_join_axis(df, any_spark.range(2500))
    assert_rows(
        grid_df, [(word, point) for word in ("a", "a", None) for point in range(2500)]
    )


def test_zero_fill_fills_missing_counts_and_matches_null_keys(spark):
    grid_df = create_literal_df(spark, [("a",), ("b",), (None,)], "date string")
    counts_df = create_literal_df(
        spark, [("a", 2), (None, 3), ("c", 4)], "date string, n bigint"
    )
    assert_rows(
        zero_fill(grid_df, counts_df, ["date"]), [("a", 2), ("b", 0), (None, 3)]
    )


def test_update_where_changes_only_matching_rows(spark):
    df = create_literal_df(
        spark, [("a", 1), ("b", 2), (None, 3)], "name string, id bigint"
    )
    updated_df = update_where(df, col("name") == "a", "id", 51)
    assert updated_df.dtypes == df.dtypes
    assert_rows(updated_df, [("a", 51), ("b", 2), (None, 3)])


@pytest.fixture
def readings():
    """Return (group, time, value) rows with one group large enough to span all range partitions."""
    rng = random.Random(2)
    times = rng.sample(range(-500, 500), 300)
    return [(rng.choice("abbbbbbbbc"), time, rng.choice("xxxxxxy")) for time in times]


def test_row_numbers_continue_across_range_partitions(cramped_spark, readings):
    df = create_literal_df(
        cramped_spark, readings, "group string, time int, value string"
    )
    sorted_rows = sorted(readings)
    expected_global = [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 1)
    ]
    expected_per_group = [
        (*row, row_number)
        for _, group in groupby(sorted_rows, lambda row: row[0])
        for row_number, row in enumerate(group, 1)
    ]
    assert_rows(number_rows(df, ["group", "time"], "n"), expected_global)
    assert_rows(number_rows(df, ["time"], "n", within=["group"]), expected_per_group)


def test_runs_continue_across_range_partitions(cramped_spark, readings):
    df = create_literal_df(
        cramped_spark, readings, "group string, time int, value string"
    )
    expected = []
    for group, group_rows in groupby(sorted(readings), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(group_rows, lambda row: row[2])]
        start_times = [run[0][1] for run in runs] + [None]
        for run_number, run in enumerate(runs, 1):
            expected.append(
                (
                    group,
                    run_number,
                    run[0][2],
                    run[0][1],
                    start_times[run_number],
                    len(run),
                )
            )
    assert_rows(find_runs(df, "group", "value", ["time"]), expected)


def test_assigned_ids_are_consecutive_across_batch_gaps(cramped_spark):
    batch_sizes = {2**40: 2, -3: 1, 7: 0, 8: 3}
    rows = sorted(
        (batch, pos) for batch, size in batch_sizes.items() for pos in range(size)
    )
    numbered_df = assign_ids(
        create_literal_df(cramped_spark, rows[::-1], "batch bigint, pos int"),
        create_literal_df(
            cramped_spark, batch_sizes.items(), "batch bigint, n_rows int"
        ),
        *("batch", "pos", "id"),
        after=10,
    )
    assert_rows(numbered_df, [(row_id, *row) for row_id, row in enumerate(rows, 11)])
