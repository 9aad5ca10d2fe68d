import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from docketlens.llm.batches import (
    BATCH_SETTING,
    MEMO_SLICE_BYTES,
    configure_arrow_batch_size,
)
from docketlens.operators.frames import create_literal_df
from docketlens.sources.tables import read_saved, write_table
from tests.comparing import assert_rows, listed
from tests.llm import corpus


def _write_corpus(spark, directory, rows, labels):
    documents_df = corpus.documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    write_table(
        create_literal_df(spark, labels, "doc_id bigint, quality int"),
        directory,
        "labels",
    )
    return write_table(documents_df, directory, "documents")


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, out_dir):
    rng = random.Random(18)
    clean = [(n, corpus.generate_prose(rng, 25)) for n in range(100, 300)]
    clean.append((300, corpus.generate_prose(rng, 3_000)))
    low_quality = [(n, corpus.generate_corrupted_text(rng)) for n in range(400, 420)]
    # Deliberately corrupted text with prose-like statistics, and a fake password.
    substitutions = str.maketrans("aeiotnrs", "qxzjvwfb")
    garbled = [
        (n, corpus.generate_prose(rng, 25).translate(substitutions))
        for n in range(500, 560)
    ]
    duplicates = [(600, clean[0][1]), (601, clean[1][1] + " and more"), clean[2]]
    text_with_secret = corpus.generate_prose(rng, 25) + " password=madeup123"
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        *clean,
        *low_quality,
        *garbled,
        *duplicates,
        (700, text_with_secret, None, None),
    ]
    labels = [(n, 1) for n, _ in clean] + [(n, 0) for n, _ in low_quality + garbled]
    documents_df = _write_corpus(spark, str(tmp_path), rows, labels)

    pieces_df = corpus_pipeline.run(spark, str(tmp_path), out_dir)
    redacted = [*clean, (700, text_with_secret.replace("madeup123", "[REDACTED]"))]
    expected = {
        "quality_rules": [*clean, (700, text_with_secret), *duplicates, *garbled],
        "quality_classifier": [*clean, (700, text_with_secret), *duplicates],
        "near_duplicates": [*clean, (700, text_with_secret)],
        "secret_scan": redacted,
    }
    for stage, expected_rows in expected.items():
        stage_df = read_saved(spark, out_dir, stage)
        assert stage_df.dtypes == documents_df.dtypes
        assert_rows(
            stage_df.select("doc_id", "text", "n_chars"),
            [(*r, len(r[1])) for r in expected_rows],
        )
    coverage_df = pieces_df.groupBy("doc_id").agg(
        F.sum("length") == F.max("doc_tokens")
    )
    assert_rows(coverage_df, [(doc_id, True) for doc_id, _ in redacted])


def test_arrow_batch_size_is_reduced_unless_explicitly_set(spark):
    session = spark.newSession()
    configure_arrow_batch_size(session)
    assert int(session.conf.get(BATCH_SETTING)) < MEMO_SLICE_BYTES
    session.conf.set(BATCH_SETTING, "20m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_SETTING) == "20m"


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_empty_or_fully_filtered_corpus_returns_no_pieces(spark, tmp_path, rows):
    _write_corpus(spark, str(tmp_path), rows, [])
    assert listed(corpus_pipeline.run(spark, str(tmp_path))) == []
