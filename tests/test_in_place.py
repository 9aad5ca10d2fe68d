import pytest
from pyspark.sql.functions import array, col, count, create_map

from docketlens.operators.frames import create_literal_df
from docketlens.operators.in_place import lookup_in_place, filter_by_ids
from docketlens.operators.joins import lookup_join
from docketlens.operators.ordering import assign_ids
from docketlens.operators.sizing import SMALL_TABLE_SETTING, is_small
from docketlens.sources.workspace import materialize
from tests.building import make_incompressible_text
from tests.comparing import assert_rows, listed
from tests.measuring import measure_workload


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_in_place_matches_standard_join(cramped_spark, how):
    df = create_literal_df(
        cramped_spark, enumerate([1, 1, 1, None, 9, 2, 1] * 5), "id int, key int"
    )
    lookup_rows = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (5, "e")]
    lookup_df = create_literal_df(cramped_spark, lookup_rows, "key int, value string")
    assert_rows(
        lookup_in_place(df, lookup_df, "key", how),
        listed(df.join(lookup_df, "key", how)),
    )
    assert listed(cramped_spark.sql("SHOW TABLES LIKE 'docketlens*'")) == []


def test_lookup_join_handles_hot_key_with_nested_map_column(cramped_spark):
    tags = array(create_map("id", "id")).alias("tags")
    df = cramped_spark.range(50).select("id", (col("id") * 0).alias("key"), tags)
    assert (
        len(lookup_join(df, cramped_spark.range(1).toDF("key"), "key").collect()) == 50
    )


def test_filter_by_ids_packs_ids_over_broadcast_limit_without_copying_rows(spark):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "10000")
    numbers = [-(2**63), *range(-1_500, 1_500), 2**63 - 1]
    keys = [(layer, number) for layer in "ab" for number in numbers]
    selected_keys = [
        key
        for key in keys
        if key[1] % 5 != ord(key[0]) % 5 and key[1] not in range(200)
    ]
    schema = "layer string, number bigint"
    df, ids_df = (
        materialize(create_literal_df(session, rows, schema))
        for rows in (keys, selected_keys)
    )
    assert not is_small(ids_df)
    filtered_df = filter_by_ids(df, ids_df)
    assert set(df.inputFiles()) < set(filtered_df.inputFiles())
    assert_rows(filtered_df, selected_keys)
    assert_rows(filter_by_ids(df, ids_df, listed=False), set(keys) - set(selected_keys))


def test_assign_ids_avoids_row_shuffle_and_broadcast(cramped_spark, tmp_path):
    rows = [
        (7 * batch, pos, make_incompressible_text(3 * batch + pos))
        for batch in range(200)
        for pos in range(3)
    ]
    unordered_rows = sorted(rows, key=lambda row: row[2])
    df = materialize(
        create_literal_df(
            cramped_spark, unordered_rows, "batch long, pos int, body string"
        )
    )
    batch_sizes_df = df.groupBy("batch").agg(count("*").alias("n_rows"))

    def assign_and_check_ids():
        numbered_df = assign_ids(df, batch_sizes_df, "batch", "pos", "id")
        assert_rows(numbered_df, [(n, *row) for n, row in enumerate(rows, 1)])

    metrics = measure_workload(cramped_spark, tmp_path, assign_and_check_ids)
    assert metrics.shuffled_bytes < 0.03 * sum(len(body) for *_, body in rows)
