import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from docketlens.llm import jobs
from docketlens.llm.quality_rules import (
    apply_models,
    drop_outliers,
    fit_models,
    evaluate_quality,
)
from docketlens.llm.text_statistics import STATISTICS
from docketlens.operators.frames import create_literal_df
from docketlens.sources.tables import read_saved
from tests.comparing import assert_rows, listed
from tests.llm import corpus

# Mahalanobis distance exceeded by 1 in 100,000 samples from a six-dimensional normal distribution.
DISTANCE_THRESHOLD = 5.7539


def _reference_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    chars = "".join(words)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        *(len(words), len(chars), len(re.findall("[#*$%&|<>]", chars))),
        *(len(lines) - len(set(lines)), len(repeated), len(lines)),
        *(len(re.findall("[A-Z]", chars)), sum(a == b for a, b in pairwise(words))),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_statistics_match_reference(spark):
    rng = random.Random(3)
    phrase = "a b c d e f g h i "
    distinct = " ".join(map(str, range(42)))
    texts = [
        f"{phrase}{distinct} {phrase}",
        f"{phrase}{distinct[2:]} {phrase}",
        phrase,
        phrase,
    ]
    texts += ["x\nx\n x\n\n \n \nx\r\nx", distinct[:46], distinct[:49]]
    texts += ["".join(rng.choices("aaaaaB#  \n", k=n)) for n in range(0, 900, 30)]
    rows = corpus.make_edge_case_rows() + list(enumerate(texts, 100))
    quality_df = evaluate_quality(corpus.documents(spark, rows))
    assert_rows(
        quality_df.drop("kept", "distance"),
        [(n, *_reference_statistics(t)) for n, t in rows],
    )
    for failed, kept, distance in listed(
        quality_df.select("base_failed", "kept", "distance")
    ):
        assert (distance is None) == failed and kept == (
            not failed and distance <= DISTANCE_THRESHOLD
        )


def _mahalanobis_distances(points, centre, covariance):
    return np.sqrt(
        (np.linalg.solve(covariance, (points - centre).T).T * (points - centre)).sum(1)
    )


def _reference_mcd_estimate(points, noise):
    """Compute the reweighted minimum covariance determinant estimate with a full sort per step.

    The constants assume a six-dimensional normal distribution truncated at 75% and 97.5%.
    """
    quartiles = np.percentile(points, [25, 50, 75], axis=0)
    model = quartiles[1], np.diag(((quartiles[2] - quartiles[0]) / 1.349) ** 2) + noise
    for _ in range(20):
        inliers = points[
            np.argsort(_mahalanobis_distances(points, *model))[
                : -(len(points) // 4) or None
            ]
        ]
        model = inliers.mean(axis=0), 1.3615 * np.cov(inliers.T, bias=True) + noise
    inliers = points[_mahalanobis_distances(points, *model) ** 2 <= 14.449]
    return inliers.mean(axis=0), 1.0493 * np.cov(inliers.T, bias=True) + noise


def test_distances_match_reference_across_group_sizes(spark):
    sizes = {("en", str(size)): size for size in (3_000, 1, 59, 60)} | {("xx", "1"): 1}
    groups = np.repeat(list(sizes), list(sizes.values()), axis=0)
    rng, n_words = np.random.default_rng(25), 100_000
    # Word length correlates with capitalization. The first document has long words but few capitals.
    length_z = np.append(2, rng.normal(size=len(groups) - 1))
    capitals_z = np.append(-2, length_z[1:] + rng.normal(0, 0.2, len(groups) - 1))
    word_chars = np.rint(
        n_words * np.exp(1.5 + 0.1 * length_z + 0.05 * (groups[:, 1] == "59"))
    )
    n_capitals = np.rint(word_chars * np.sin(0.5 + 0.1 * capitals_z) ** 2)
    n_symbols = np.where(np.arange(len(groups)) % 10 == 9, word_chars // 9, 0)
    counts = np.column_stack([word_chars, n_capitals, n_symbols]).astype(int).tolist()
    rows = [
        (n, *group, *doc_counts)
        for n, (group, doc_counts) in enumerate(zip(groups.tolist(), counts))
    ]
    schema = "n int, lang string, source string, word_chars int, n_capitals int, n_symbols int"
    constants = {"n_words": n_words, "n_lines": 100, "base_failed": False}
    constants |= dict.fromkeys(["n_dup_lines", "n_repeat_words", "n_doubled_words"], 0)
    df = create_literal_df(spark, rows, schema)
    df = df.withColumns({name: lit(value) for name, value in constants.items()})
    scored_rows = sorted(apply_models(df, fit_models(df)).collect())

    ratio_features = np.arcsin(
        np.sqrt([n_symbols / word_chars, n_capitals / word_chars])
    )
    points = np.column_stack([np.log(word_chars / n_words), *ratio_features])
    noise = np.diag([0.25 / n_words, *[np.mean(0.25 / word_chars)] * 2])
    for group in sizes:
        model = _reference_mcd_estimate(points, noise)
        for mask in (groups[:, 0] == group[0], (groups == group).all(axis=1)):
            weight, group_model = 1 / (
                1 + (60 / mask.sum()) ** 2
            ), _reference_mcd_estimate(points[mask], noise)
            centre = weight * group_model[0] + (1 - weight) * model[0]
            group_cov, parent_cov = (
                s + np.outer(c - centre, c - centre) for c, s in (group_model, model)
            )
            model = centre, weight * group_cov + (1 - weight) * parent_cov
        actual = [scored_rows[n].distance for n in np.flatnonzero(mask)]
        assert actual == pytest.approx(
            _mahalanobis_distances(points[mask], *model), rel=0.03, abs=0.03
        )
    assert [row.n for row in scored_rows if not row.kept] == [
        0,
        *np.flatnonzero(n_symbols),
    ]


def test_fit_is_robust_to_twenty_percent_outliers(spark):
    rng = np.random.default_rng(4)
    log_lengths = np.concatenate([rng.normal(2, 0.3, 4_000), rng.normal(4, 0.1, 1_000)])
    rows = [(round(1_000 * np.exp(value)),) for value in log_lengths]
    constants = dict.fromkeys(STATISTICS, 0) | {
        "n_words": 1_000,
        "n_lines": 1,
        "lang": "en",
    }
    constants |= {
        "word_chars": col("word_chars"),
        "base_failed": False,
        "source": "web",
    }
    df = create_literal_df(spark, rows, "word_chars bigint")
    models_df = fit_models(
        df.withColumns({name: lit(v) for name, v in constants.items()})
    )
    for _, centre, precision in listed(models_df):
        assert centre[0] == pytest.approx(2, abs=0.02)
        assert precision[0] ** -0.5 == pytest.approx(0.3, abs=0.03)


def test_outliers_are_detected_per_language_and_source(any_spark):
    rng = random.Random(5)

    def generate_table_row():
        return " | ".join(corpus.words(rng, 80))

    inliers = [
        (corpus.generate_prose(rng, rng.randint(4, 40)), "en", "web")
        for _ in range(200)
    ]
    inliers += [(corpus.generate_prose(rng, 10), None, None) for _ in range(70)]
    inliers += [(generate_table_row(), "en", "tables") for _ in range(60)]
    inliers += [(corpus.generate_prose(rng, 10), "en", "rare")]
    outliers = [
        (corpus.generate_corrupted_text(rng), *group)
        for group in [("en", "web"), (None, None)] * 4
    ]
    outliers += [
        (generate_table_row(), "en", "web"),
        (corpus.generate_prose(rng, 10).upper(), "en", "rare"),
    ]
    outliers += [(corpus.generate_prose(rng, 10).upper(), "en", "only junk")] * 5
    df = corpus.documents(
        any_spark, [(n % 300, *row) for n, row in enumerate(inliers + outliers)]
    )
    filtered_df = drop_outliers(df)
    assert filtered_df.dtypes == df.dtypes
    assert_rows(filtered_df.select("text", "lang", "source"), inliers)


def test_empty_input_returns_no_rows(spark):
    assert listed(evaluate_quality(corpus.documents(spark, []))) == []


def test_verdicts_agree_with_unseen_labels(spark, sample_tables):
    verdicts_df = jobs.quality_verdicts(spark, sample_tables).filter("NOT base_failed")
    labelled_df = verdicts_df.join(read_saved(spark, sample_tables, "labels"), "doc_id")
    retention_rates = dict(
        listed(labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.05
