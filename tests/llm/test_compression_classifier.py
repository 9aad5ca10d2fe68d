import math
import random
from statistics import fmean

import pytest
import zstandard
from pyspark.sql.functions import col, crc32, when

from docketlens.llm import jobs
from docketlens.llm.compression_classifier import (
    drop_low_scores,
    fit_classifier,
    score_documents,
)
from docketlens.operators.frames import create_literal_df
from docketlens.sources.tables import read_saved, write_table
from tests.comparing import assert_rows, listed
from tests.llm import corpus


def _create_labels_df(spark, rows):
    return corpus.with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, quality int")
    )


def _reference_score(classifier, text):
    """Compute the score, prediction and margin by calling zstandard directly."""
    data, sizes = (text or "").encode(), []
    for content in classifier.dictionaries:
        dictionary = zstandard.ZstdCompressionDict(content)
        compress = zstandard.ZstdCompressor(3, dictionary, write_dict_id=False).compress
        sizes.append(
            sum(
                len(compress(data[offset : offset + 1024]))
                for offset in range(0, len(data), 1024)
            )
        )
    margin = (sizes[1] - sizes[0] + 150 * classifier.typical_margin) / (len(data) + 150)
    score = 1 / (1 + math.exp(-classifier.intercept - classifier.slope * margin))
    return score, int(score >= 0.3), margin


def test_held_out_scores_are_accurate_and_calibrated(spark, larger_tables):
    scored_df = jobs.quality_scores(spark, larger_tables).filter("held_out")
    rows = scored_df.join(
        read_saved(spark, larger_tables, "labels"), "doc_id"
    ).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert fmean(row.predicted == row.quality for row in rows) > 0.98
    assert fmean((row.score - row.quality) ** 2 for row in rows) < 0.025
    assert abs(fmean(row.score - row.quality for row in rows)) < 0.02


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, sample_tables, out_dir
):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df, documents_df = (
        read_saved(spark, sample_tables, name) for name in ("labels", "documents")
    )
    write_table(labels_df.withColumn("quality", flipped), out_dir, "labels")
    write_table(
        documents_df.select("doc_id", "text").repartition(3), out_dir, "documents"
    )
    assert jobs.train_classifier(spark, out_dir) == jobs.train_classifier(
        spark, sample_tables
    )


def test_scoring_handles_edge_cases_and_uses_full_text(spark):
    rng = random.Random(6)
    train_rows = [
        (
            n,
            (
                corpus.generate_prose(rng, 20)
                if n % 3
                else corpus.generate_corrupted_text(rng)
            ),
        )
        for n in range(600)
    ]
    labels = [(n, int(n % 3 > 0)) for n, _ in train_rows] + [
        (1, 1),
        (3, 1),
        (None, 0),
        (2, None),
    ]
    classifier = fit_classifier(
        corpus.documents(spark, train_rows), _create_labels_df(spark, labels), 400
    )

    corrupted_row = (
        77,
        corpus.generate_prose(rng, 100)
        + " ".join(corpus.generate_corrupted_text(rng) for _ in range(100)),
    )
    rows = [*corpus.make_edge_case_rows(), corrupted_row]
    df = corpus.documents(spark, rows)
    scores = listed(score_documents(df, classifier))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score, *_ in scores)
    assert scores[0][1:] == scores[1][1:]
    assert scores == [
        pytest.approx((n, *_reference_score(classifier, text))) for n, text in rows
    ]
    filtered_df = drop_low_scores(df, classifier)
    assert filtered_df.dtypes == df.dtypes
    assert_rows(filtered_df.select("doc_id", "text"), rows[:-1])


def test_training_covers_end_of_long_texts_and_respects_sample_limits(spark):
    rng = random.Random(7)
    suffix = "Quoth Jyx, vexed by fjords. "
    rows = [(n, corpus.generate_prose(rng, 300) + suffix) for n in range(40)]
    df = corpus.documents(spark, rows)
    labels_df = _create_labels_df(spark, [(n, 1) for n in range(40)])
    assert suffix[:20].encode() in fit_classifier(df, labels_df).dictionaries.good
    row_limited_model = fit_classifier(df, labels_df, sample_rows=5)
    assert (
        fit_classifier(df, labels_df, sample_bytes=len(rows[0][1]) * 11 // 2)
        == row_limited_model
    )


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (1, 0.6, 1), (0, 0, 0.4)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, label, low, high):
    df = corpus.documents(spark, list(enumerate(corpus.EDGE_CASE_TEXTS)))
    classifier = fit_classifier(
        df, _create_labels_df(spark, [(n, label) for n in range(30)])
    )
    assert all(
        low <= score <= high for _, score, *_ in listed(score_documents(df, classifier))
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = corpus.documents(spark, [])
    assert (
        listed(
            score_documents(
                empty_df, fit_classifier(empty_df, _create_labels_df(spark, []))
            )
        )
        == []
    )
