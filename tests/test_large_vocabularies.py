"""A vocabulary too large to broadcast gives the same results with little extra shuffle."""

import random
from functools import partial

from docketlens.models.prediction import predict_decision_date
from docketlens.models.related_words import related_search_words
from docketlens.operators.sizing import SMALL_TABLE_SETTING
from tests.building import case, write_tables
from tests.comparing import assert_same_table
from tests.measuring import measure_workload

N_CASES, N_COMMON_WORDS_EACH = 600, 400


def _extra_shuffle_bytes_per_word(spark, tmp_path, job):
    """Return the extra bytes shuffled per token when rare words exceed the broadcast limit."""
    rng, cases, results = random.Random(5), [], []
    for n in range(N_CASES):
        common_words = " ".join(
            f"w{word_id}" for word_id in rng.sample(range(500), N_COMMON_WORDS_EACH)
        )
        rare_words = f"a{n} b{n} c{n // 2}"
        body = {0: common_words, 1: rare_words}.get(
            n % 50, f"{common_words} {rare_words}"
        )
        cases.append(case(n, body, date=f"2016-01-{1 + n % 28:02}"))
    folder = write_tables(
        tmp_path / "tables", cases=cases, search_terms=[(1, "w1"), (2, "a7 w2")]
    )
    low_limit_session = spark.newSession()
    low_limit_session.conf.set(SMALL_TABLE_SETTING, 90_000)

    def measure_shuffle_bytes(session):
        metrics = measure_workload(
            spark, tmp_path, lambda: results.append(job(session, folder).toArrow())
        )
        return metrics.shuffled_bytes

    extra_bytes = measure_shuffle_bytes(low_limit_session) - measure_shuffle_bytes(
        spark
    )
    assert results[0].num_rows
    assert_same_table(*results)
    return extra_bytes / (N_CASES * N_COMMON_WORDS_EACH)


def test_related_words_shuffle_cases_instead_of_matrix_entries(spark, tmp_path):
    job = partial(related_search_words, n_dimensions=4, n_passes=1)
    assert _extra_shuffle_bytes_per_word(spark, tmp_path, job) < 5


def test_predictions_shuffle_only_rare_words(spark, tmp_path):
    assert _extra_shuffle_bytes_per_word(spark, tmp_path, predict_decision_date) < 1
