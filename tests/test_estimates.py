"""Test that approximate results stay within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, lit, when

from docketlens.operators import sketches
from docketlens.plans import estimates
from docketlens.sources.tables import read_saved
from tests import awkward, plain
from tests.building import case, court, state, write_tables
from tests.comparing import assert_rows, listed


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write edge cases plus a corpus with a long-tailed vocabulary; return the tables and path."""
    rng, tables = random.Random(6), awkward.tables()

    def generate_body():
        length = int(rng.lognormvariate(4, 1))
        return " ".join(f"t{int(rng.paretovariate(0.2))}" for _ in range(length))

    decision_dates = ["2016-01-04", "2016-01-04", "2016-03", "2018-07-09"]
    tables["cases"] += [
        case(
            1000 + n,
            generate_body(),
            rng.choice([1, 1, 2, None]),
            rng.choice(decision_dates),
        )
        for n in range(3000)
    ]
    tables["search_terms"] += [(100 + n, f"t{n}") for n in range(200)]
    return tables, write_tables(tmp_path_factory.mktemp("corpus"), **tables)


def _tokens_by_period(get_period, cases):
    token_counts = defaultdict(Counter)
    for *_, date, _, body in cases:
        token_counts[get_period(date)].update((body or "").split())
    return token_counts


def test_vocabulary_sizes(spark, corpus):
    tables, data_dir = corpus
    by_month = _tokens_by_period(plain.month, tables["cases"])
    rows = sorted(listed(estimates.approx_vocabulary_size(spark, data_dir)))
    assert [row[0] for row in rows] == sorted(by_month.keys() - {None})
    seen = set()
    for month, n_tokens, vocab_size, cumulative_vocab_size in rows:
        seen |= by_month[month].keys()
        assert n_tokens == by_month[month].total()
        assert vocab_size == pytest.approx(len(by_month[month]), rel=0.05)
        assert cumulative_vocab_size == pytest.approx(len(seen), rel=0.05)


def test_length_quantiles(spark, corpus):
    tables, data_dir = corpus
    by_court = defaultdict(list)
    for *_, court_id, body in tables["cases"]:
        if body is not None:
            by_court[court_id].append(len(body.split()))
    rows = listed(estimates.approx_length_quantiles(spark, data_dir))
    assert {row[:2] for row in rows} == {
        (key, len(lengths)) for key, lengths in by_court.items()
    }
    for court_id, n_cases, *quantiles in rows:
        lengths = by_court[court_id]
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in lengths
            assert (
                sum(length < quantile for length in lengths) / n_cases
                <= probability + 0.005
            )
            assert (
                sum(length <= quantile for length in lengths) / n_cases
                >= probability - 0.005
            )


def test_frequent_phrases(spark, corpus):
    tables, data_dir = corpus
    exact_counts = Counter()
    for *_, body in tables["cases"]:
        tokens = (body or "").split()
        exact_counts.update(map(" ".join, zip(tokens, tokens[1:])))
    error_bound = 0.0001 * exact_counts.total()
    approx_counts = dict(listed(estimates.approx_frequent_phrases(spark, data_dir)))
    assert {
        phrase for phrase, n in exact_counts.items() if n >= 2 * error_bound
    } <= approx_counts.keys()
    assert all(exact_counts[phrase] >= error_bound for phrase in approx_counts)
    assert all(
        0 <= exact_counts[phrase] - n <= error_bound
        for phrase, n in approx_counts.items()
    )


def test_frequent_pairs_error_bound_holds_after_repeated_pruning(spark):
    second_token = when(col("id") % 10 == 0, "pair").otherwise(col("id").cast("string"))
    tokens = array(lit("common"), second_token).alias("tokens")
    tokens_df = spark.range(100_000, numPartitions=2).select(tokens)
    counts = dict(listed(sketches.count_frequent_pairs(tokens_df, capacity=50)))
    assert counts.pop(None) == 100_000
    assert len(counts) <= 2 * 50
    assert 10_000 - 100_000 / 50 <= counts["common pair"] <= 10_000


def test_word_counts(spark, corpus, out_dir):
    tables, data_dir = corpus
    by_year = _tokens_by_period(plain.year, tables["cases"])
    rows = listed(estimates.approx_word_counts(spark, data_dir, out_dir))
    words = {term for _, term in tables["search_terms"]} - {None}
    assert Counter(row[:2] for row in rows) == {
        (w, year): 1 for w in words for year in by_year
    }
    assert all(n_tokens == by_year[year].total() for _, year, n_tokens, _ in rows)
    errors = [
        (n_hits - by_year[year][word], n_tokens)
        for word, year, n_tokens, n_hits in rows
    ]
    assert min(error for error, _ in errors) >= 0
    assert sum(error > 0.0001 * n_tokens for error, n_tokens in errors) <= 0.01 * len(
        rows
    )
    sketch_sizes = listed(
        read_saved(spark, out_dir, "year_sketches").groupBy("year").count()
    )
    assert all(
        size <= sketches.SKETCH_DEPTH * sketches.SKETCH_WIDTH
        for _, size in sketch_sizes
    )


def test_sample_has_exact_size_and_is_independent_of_row_order(spark, tmp_path):
    stratum_sizes = {1: 30_001, 2: 700, 3: 12}
    # Put matching cases first so that sampling the lowest IDs would be heavily biased.
    cases = [
        case(
            court_id * 10**6 + n,
            "a Woman" if n < size / 4 else [None, "x"][n % 2],
            court_id,
        )
        for court_id, size in stratum_sizes.items()
        for n in range(size)
    ]
    dimension_tables = {
        "states": [state(n, f"State {n}", str(n)) for n in stratum_sizes],
        "courts": [court(n, n) for n in stratum_sizes],
    }
    forward_dir = write_tables(
        tmp_path / "forwards", cases=[*cases, case(1, "woman")], **dimension_tables
    )
    reversed_dir = write_tables(
        tmp_path / "backwards", cases=cases[::-1], **dimension_tables
    )
    rows = sorted(listed(estimates.sampled_match_rate(spark, forward_dir)))
    assert [row[:3] for row in rows] == [
        ("1", 30_001, 3001),
        ("2", 700, 200),
        ("3", 12, 12),
    ]
    assert all(
        abs(rate - 0.25) <= 2 / math.sqrt(n_sampled) for *_, n_sampled, rate in rows
    )
    assert rows[2][3] == 0.25
    assert_rows(estimates.sampled_match_rate(spark, reversed_dir), rows)
