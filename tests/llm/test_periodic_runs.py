import random
from itertools import product

import pytest

from docketlens.llm.periodic_runs import collapse_periodic_runs, find_periodic_runs
from tests.comparing import assert_rows, listed
from tests.llm import corpus, plain_runs


def _collect_runs(spark, rows, *limits):
    runs_df = find_periodic_runs(corpus.documents(spark, rows), *limits)
    return [
        (n, n_words, list(map(tuple, runs)), collapsed)
        for n, n_words, runs, collapsed in listed(runs_df)
    ]


def _generate_nested_repeats(rng, depth):
    """Generate synthetic words with nested repetitions that may end mid-period."""
    if not depth:
        return rng.choices(["a", "b", "A", "é"], k=rng.randint(1, 3))
    period = _generate_nested_repeats(rng, depth - 1) + _generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (period * 7)[: rng.randint(len(period), 6 * len(period))]


@pytest.mark.parametrize("limits", [(6, 4), (1, 3), (20, 5)])
def test_runs_match_brute_force(spark, limits):
    rng = random.Random(22)
    texts = [" ".join(letters) for letters in product("ab", repeat=10)]
    texts += [
        rng.choice(" \n\t").join(_generate_nested_repeats(rng, n % 4))
        for n in range(600)
    ]
    rows = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, *texts]),
        (7, texts[0]),
        (7, texts[0]),
        (None, "x " * 9),
    ]
    expected = []
    for doc_id, text in rows:
        runs = plain_runs.find_runs(words := plain_runs.split_words(text), *limits)
        expected.append(
            (doc_id, len(words), runs, plain_runs.collapse_runs(words, runs))
        )
    assert sorted(_collect_runs(spark, rows, *limits), key=repr) == sorted(
        expected, key=repr
    )


def test_run_requires_six_words_and_four_periods_within_one_document(spark):
    texts = [
        "a a a a a",
        "a a a a a a b",
        "x a b a b a b a",
        "b a b a b a b a b",
        "a a a",
        "a a a",
    ]
    assert sorted(_collect_runs(spark, enumerate(texts))) == [
        (0, 5, [], texts[0]),
        (1, 7, [(0, 6, 1)], "a b"),
        (2, 8, [], texts[2]),
        (3, 9, [(0, 9, 2)], "b a"),
        (4, 3, [], "a a a"),
        (5, 3, [], "a a a"),
    ]


def test_detects_long_runs_and_periods_without_truncation(spark):
    period = " ".join(map(str, range(65_537)))
    rows = [
        (1, "ha " * 500_000),
        (2, f"start {period} {period} {period} {period} 0 1 end"),
    ]
    assert sorted(_collect_runs(spark, rows)) == [
        (1, 500_000, [(0, 500_000, 1)], "ha"),
        (2, 262_152, [(1, 262_150, 65_537)], f"start {period} end"),
    ]


def test_collapse_only_modifies_texts_with_runs(spark):
    df = corpus.documents(
        spark, [*corpus.make_edge_case_rows(), (99, "so\nso so so so so so  what")]
    )
    collapsed_df = collapse_periodic_runs(df.withColumnRenamed("key", "found"))
    assert collapsed_df.dtypes == df.withColumnRenamed("key", "found").dtypes
    assert_rows(
        collapsed_df.select("doc_id", "text"),
        [*corpus.make_edge_case_rows(), (99, "so what")],
    )


def test_empty_input_and_null_text_have_no_runs(spark):
    assert _collect_runs(spark, []) == []
    assert _collect_runs(spark, [(1, None)]) == [(1, 0, [], "")]


def test_rejects_min_exponent_below_three(spark):
    with pytest.raises(ValueError, match="3 periods"):
        find_periodic_runs(corpus.documents(spark, []), min_exponent=2)
