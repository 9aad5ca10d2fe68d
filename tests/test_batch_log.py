"""Test that batch compaction changes the files scanned without changing the rows returned."""

import shutil
from pathlib import Path

import pytest

from docketlens.operators.frames import create_literal_df
from docketlens.sources.batch_log import BatchLog
from tests.building import make_incompressible_text
from tests.comparing import assert_rows
from tests.measuring import measure_workload
from tests.stopping import stopped_in

_SCHEMA = "n bigint, text string"
_FULL_BYTES = 50_000


@pytest.fixture
def log(spark, out_dir):
    return BatchLog(spark, out_dir, "notes", _SCHEMA)


def _append(spark, log, *batches):
    for row_ids in batches:
        log.append(
            create_literal_df(
                spark, [(n, make_incompressible_text(n)) for n in row_ids], _SCHEMA
            )
        )


def _list_scanned_folders(log):
    folders = {Path(path).parent.name for path in log.read().inputFiles()}
    return sorted(name.removeprefix("batch=") for name in folders)


def test_compaction_merges_adjacent_small_batches_and_skips_full_batches(
    spark, tmp_path, log
):
    _append(spark, log, [0], [1], range(2, 40), [40], [], [41])
    pre_compaction_df = log.read()
    metrics = measure_workload(spark, tmp_path, lambda: log.compact(_FULL_BYTES))
    assert metrics.shuffled_bytes == 0 and metrics.written_bytes < _FULL_BYTES
    assert _list_scanned_folders(log) == ["0-1", "2", "3-5"]
    assert_rows(pre_compaction_df.select("n"), zip(range(42)))

    _append(spark, log, [42])
    log.compact(_FULL_BYTES)
    assert (
        measure_workload(
            spark, tmp_path, lambda: log.compact(_FULL_BYTES)
        ).written_bytes
        == 0
    )
    assert len(log.unread_folders()) == 7
    for folder in log.unread_folders():
        shutil.rmtree(folder)
    _append(spark, log, [43])
    assert _list_scanned_folders(log) == ["0-1", "2", "3-6", "7"]
    assert_rows(log.read(), [(n, make_incompressible_text(n)) for n in range(44)])


def test_interrupted_compaction_or_append_is_ignored(spark, log):
    _append(spark, log, [0], [1])
    with stopped_in("notes_merged"):
        log.compact()
    with stopped_in("notes"):
        _append(spark, log, [99])
    assert (_list_scanned_folders(log), log.next_batch()) == (["0", "1"], 2)
    _append(spark, log, [2])
    log.compact()
    assert _list_scanned_folders(log) == ["0-2"]
    assert_rows(log.read().select("n"), zip(range(3)))


def test_consecutive_rewrites_replace_all_batches(spark, log):
    _append(spark, log, range(4))
    log.rewrite(lambda df: df.filter("n > 0"))
    log.rewrite(lambda df: df.filter("n < 3"))
    _append(spark, log, [7])
    assert_rows(log.read().select("n"), zip([1, 2, 7]))


def test_compact_and_rewrite_are_noops_on_empty_log(log):
    log.compact()
    log.rewrite(lambda df: df)
    assert (log.next_batch(), log.read().count(), log.unread_folders()) == (0, 0, [])
