"""Streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pytest

from docketlens.streaming import cases, pages
from docketlens.streaming.runner import (
    FILES_PER_BATCH_SETTING,
    create_small_state_session,
)
from tests import awkward
from tests.building import append_table_file, write_tables
from tests.comparing import assert_matches_sql

_STREAMED_TABLES = {
    pages.stream_load_cases: "case_pages",
    pages.stream_response_cache: "fetched_pages",
    pages.stream_daily_quota: "fetched_pages",
    cases.stream_state_dashboard: "cases",
    cases.stream_word_frequency: "cases",
    cases.stream_search_alerts: "cases",
}


@pytest.mark.parametrize("job", _STREAMED_TABLES)
def test_stream_resumes_without_data_loss_or_duplicates(spark, tmp_path, out_dir, job):
    session = spark.newSession()
    session.conf.set(FILES_PER_BATCH_SETTING, "1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    tables = awkward.tables()
    source_table = _STREAMED_TABLES[job]
    rows = random.Random(5).sample(tables[source_table], len(tables[source_table]))
    data_dir = write_tables(tmp_path, **(tables | {source_table: rows[0::3]}))
    append_table_file(data_dir, source_table, rows[1::3])
    assert_matches_sql(job(session, data_dir, out_dir), job, data_dir)

    # Delete the second batch's commit to simulate a crash just after its output was written.
    commits = list(Path(out_dir).glob("*.checkpoint/commits/*1*"))
    assert commits
    for commit in commits:
        commit.unlink()
    append_table_file(data_dir, source_table, rows[2::3])
    assert_matches_sql(job(session, data_dir, out_dir), job, data_dir)


def test_small_state_session_caps_partitions_and_preserves_other_settings(spark):
    session = spark.newSession()
    partitions_key = "spark.sql.shuffle.partitions"
    session.conf.set(partitions_key, "5000")
    session.conf.set(FILES_PER_BATCH_SETTING, "3")
    cloned_session = create_small_state_session(session)
    assert (
        int(cloned_session.conf.get(partitions_key))
        <= spark.sparkContext.defaultParallelism
    )
    assert cloned_session.conf.get(FILES_PER_BATCH_SETTING) == "3"
    assert session.conf.get(partitions_key) == "5000"
