"""Bitmap-packed IDs and key prefiltering match Python set results and avoid most of the shuffle."""

import random

import pytest
from pyspark.sql.functions import format_string, lit

from docketlens.operators.frames import create_literal_df
from docketlens.operators.id_sets import subtract_ids
from docketlens.operators.joins import find_missing_keys, shuffle_join
from docketlens.operators.screening import prefilter_by_keys
from docketlens.operators.sizing import SMALL_TABLE_SETTING
from docketlens.sources.workspace import materialize, clone_session_with
from tests.comparing import assert_rows, listed
from tests.measuring import measure_workload

_ID_SCHEMA = "origin string, row_id bigint"


def test_subtract_ids_matches_set_difference(spark):
    rng = random.Random(41)
    row_ids = [*range(-130, 130), -(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1, None]
    all_ids = [(origin, row_id) for origin in ("a", "b", None) for row_id in row_ids]
    ids = rng.choices(all_ids, k=3_000)
    excluded_ids = rng.choices(all_ids, k=500)
    remaining_df = subtract_ids(
        create_literal_df(spark, ids, _ID_SCHEMA),
        create_literal_df(spark, excluded_ids, _ID_SCHEMA),
    )
    assert remaining_df.columns == ["origin", "row_id"]
    assert_rows(
        remaining_df, {pair for pair in {*ids} - {*excluded_ids} if pair[1] is not None}
    )


def test_subtract_ids_handles_empty_inputs(spark):
    ids_df = spark.range(63, 66)
    empty_df = spark.range(0)
    assert_rows(subtract_ids(ids_df, empty_df), zip([63, 64, 65]))
    assert_rows(subtract_ids(empty_df, ids_df), [])


def test_consecutive_ids_are_shuffled_as_bitmaps(spark, tmp_path):
    ids_df = spark.range(200_000)
    excluded_df = ids_df.filter("id <> 77777")

    def measure_shuffle_bytes(remaining_df):
        metrics = measure_workload(
            spark, tmp_path, lambda: assert_rows(remaining_df, [(77_777,)])
        )
        return metrics.shuffled_bytes

    anti_join_df = shuffle_join(ids_df, excluded_df, "id", "left_anti")
    assert 20 * measure_shuffle_bytes(
        subtract_ids(ids_df, excluded_df)
    ) < measure_shuffle_bytes(anti_join_df)


def _create_urls_df(session, *range_args):
    return session.range(*range_args).select(
        "id", format_string("page-%08d", "id").alias("url")
    )


@pytest.mark.parametrize(
    ("limit", "most_others"),
    [(1_000_000, 0), (50_000, 0.0005), (4_000, 0.15), (2_000, 0.5), (500, 1)],
    ids=["broadcast", "light filter", "fuller filter", "heavy filter", "no filter"],
)
def test_prefilter_keeps_all_matches_with_bounded_false_positive_rate(
    spark, limit, most_others
):
    session = clone_session_with(spark, SMALL_TABLE_SETTING, limit)
    filtered_df = prefilter_by_keys(
        _create_urls_df(session, 40_000), _create_urls_df(session, 0, 40_000, 20), "url"
    )
    assert filtered_df.columns == ["id", "url"]
    row_ids = [row_id for row_id, _ in listed(filtered_df)]
    assert sorted(n for n in row_ids if n % 20 == 0) == list(range(0, 40_000, 20))
    assert len(row_ids) - 2_000 <= most_others * 38_000


def test_prefilter_false_positives_do_not_affect_missing_keys(spark):
    session = clone_session_with(spark, SMALL_TABLE_SETTING, 2_000)
    hot_key_df = _create_urls_df(session, 15_000).withColumn(
        "url", lit("page-00000000")
    )
    stored_df = _create_urls_df(session, 30_000).union(hot_key_df)
    missing_df = find_missing_keys(
        materialize(_create_urls_df(session, 0, 40_000, 20)), stored_df, "url"
    )
    assert_rows(missing_df.select("id"), zip(range(30_000, 40_000, 20)))
