"""Test that jobs avoid unnecessary shuffles and writes."""

import pytest

from docketlens.operators.frames import create_literal_df
from docketlens.operators.ordering import number_rows
from docketlens.plans import harvesting, loading, revisions, upkeep, vocabulary
from docketlens.sources.workspace import materialize
from docketlens.streaming import pages
from tests.building import (
    court,
    timestamp_at_hour,
    append_table_file,
    make_incompressible_text,
    payload,
    result,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.measuring import measure_workload


def _make_page_row(page_id: int, hours: int) -> tuple:
    """Build a row for either pages table, with an account or jurisdiction as large as its case."""
    text = make_incompressible_text(page_id)
    return (
        page_id,
        f"page-{page_id}",
        text,
        timestamp_at_hour(hours),
        payload(result(page_id, [text])),
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (upkeep.upsert_case_versions, "fetched_pages"),
        (vocabulary.refresh_token_counts, "case_pages"),
        (harvesting.merge_responses, "case_pages"),
        (harvesting.merge_responses, "fetched_pages"),
        (revisions.revise_reports, "fetched_pages"),
        (pages.stream_response_cache, "fetched_pages"),
        (pages.stream_daily_quota, "fetched_pages"),
    ],
)
def test_incremental_batch_does_not_shuffle_or_rewrite_existing_data(
    spark, tmp_path, out_dir, job, table
):
    data_dir = write_tables(
        tmp_path, **{table: [_make_page_row(n, n % 72) for n in range(500)]}
    )
    initial_metrics = measure_workload(
        spark, tmp_path, lambda: job(spark, data_dir, out_dir)
    )
    assert initial_metrics.written_bytes > 1_500_000

    append_table_file(data_dir, table, [_make_page_row(500, 24 * 40)])
    incremental_metrics = measure_workload(
        spark, tmp_path, lambda: job(spark, data_dir, out_dir)
    )
    assert incremental_metrics.shuffled_bytes < 100_000
    assert 0 < incremental_metrics.written_bytes < 100_000


@pytest.mark.parametrize("job", [harvesting.lookup_responses, loading.load_cases])
def test_pages_are_parsed_once_without_shuffling_text_at_any_scale(
    any_spark, tmp_path, job
):
    data_dir = write_tables(
        tmp_path,
        courts=[court(1, None)],
        harvests=[(n, f"page-{n}") for n in range(100, 700)],
    )
    for offset in range(3):
        append_table_file(
            data_dir,
            "case_pages",
            [_make_page_row(n, 0) for n in range(offset, 600, 3)],
        )
    metrics = measure_workload(
        any_spark,
        tmp_path,
        lambda: assert_matches_sql(job(any_spark, data_dir), job, data_dir),
    )
    assert metrics.parsing_queries == 1
    assert metrics.shuffled_bytes < 0.05 * 600 * len(make_incompressible_text(0))


def test_number_rows_shuffles_once(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [make_incompressible_text(n) for n in range(500)]
    df = materialize(create_literal_df(session, zip(texts), "text string"))

    def check_row_numbers():
        assert_rows(number_rows(df, ["text"], "n"), zip(sorted(texts), range(1, 501)))

    assert measure_workload(
        session, tmp_path, check_row_numbers
    ).shuffled_bytes < 1.2 * sum(map(len, texts))
