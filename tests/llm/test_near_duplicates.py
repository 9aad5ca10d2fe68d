import random
import re
from itertools import combinations

import pytest

from docketlens.llm import jobs, near_duplicates
from docketlens.llm.minhash import (
    SimilarityConfig,
    generate_candidate_pairs,
    read_tile_members,
)
from docketlens.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from docketlens.sources.workspace import materialize
from tests import plain
from tests.comparing import assert_rows, assert_same_table, listed
from tests.llm import corpus


def _brute_force(rows, shingle_size):
    shingle_sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^ \t-\r]+", plain.fold(text or ""))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles = {tuple(words[start : start + shingle_size]) for start in starts}
        shingle_sets[doc_id] = max(shingle_sets.get(doc_id, set()), shingles, key=len)
    shingle_sets.pop(None, None)
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2):
        if a & b and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                n: low if component == high else component
                for n, component in component_ids.items()
            }
    return [
        (n, len(shingle_sets[n]), component_ids[n], n == component_ids[n])
        for n in shingle_sets
    ]


def _mutate_words(rng, words, n_changes):
    changed_indices = set(rng.sample(range(len(words)), n_changes))
    return " ".join(
        f"x{rng.random()}" if i in changed_indices else w for i, w in enumerate(words)
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the document ID pairs whose signatures are compared in each search pass."""
    original_candidates = near_duplicates._candidates
    passes = []

    def record_pairs(tiles_df, similarity, effort):
        passes.append([])
        tiles_df = materialize(tiles_df)
        for tiles in filter(len, tiles_df.toArrow()["members"].chunks):
            members = read_tile_members(tiles)
            for left, right in generate_candidate_pairs(
                members, tiles, similarity.threshold
            ):
                passes[-1] += map(
                    frozenset, zip(members.doc_id[left], members.doc_id[right])
                )
        return original_candidates(tiles_df, similarity, effort)

    monkeypatch.setattr(near_duplicates, "_candidates", record_pairs)
    return passes


def test_connected_components_match_brute_force(any_spark, compared):
    rng = random.Random(11)
    base, chain, passage, long_doc, borderline = (
        corpus.words(rng, n) for n in (120, 500, 80, 6_000, 53)
    )
    texts = [_mutate_words(rng, base, rng.randint(1, 4)) for _ in range(90)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 400, 10)]
    texts += [" ".join(passage + corpus.words(rng, n)) for n in range(8, 40)]
    texts += [_mutate_words(rng, long_doc, n) for n in (70, 80, 90, 100, 110, 120)]
    texts += [
        " ".join(borderline),
        " ".join(borderline[:43]),
        " ".join(borderline[11:]),
    ]
    texts += ["Same  TEXT", "same\ttext", "É", "é", None, ""] * 3
    rows = corpus.make_edge_case_rows() + list(
        zip(rng.sample(range(100, 10**12), len(texts)), texts)
    )
    df = corpus.documents(any_spark, rows)
    result_df = find_near_duplicates(
        df, SimilarityConfig(shingle_words=4), block_documents=2
    )
    assert_rows(result_df, _brute_force(rows, 4))
    assert any(compared) and all(len(pairs) == len(set(pairs)) for pairs in compared)


def test_templated_pages_avoid_quadratic_comparisons(spark, compared):
    template = corpus.words(random.Random(27), 200)
    # Two pages share 71% of their shingles. The short page is a near-duplicate of the first 100.
    unique_words = (
        [f"{n}-{i}" for i in range(40 if n < 100 else 52)] for n in range(1_500)
    )
    rows = [
        (n, " ".join(template + suffix))
        for n, suffix in enumerate([*unique_words, ["short"]])
    ]
    result_df = find_near_duplicates(corpus.documents(spark, rows), block_documents=8)
    connected_ids = [*range(100), 1_500]
    expected = [(n, 0 if n in connected_ids else n) for n, _ in rows]
    assert_rows(result_df.select("doc_id", "component_id"), expected)
    assert sum(map(len, compared)) < 50 * len(rows)


def test_deduplicates_large_cluster_without_verifying_all_pairs(spark, monkeypatch):
    rng = random.Random(12)
    original_confirm = near_duplicates._confirm
    pair_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_confirm",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_confirm(pairs, *args),
    )
    base = corpus.words(rng, 200)
    singleton = (-1, corpus.generate_prose(rng, 9))
    cluster = [(n, _mutate_words(rng, base, 1)) for n in range(2_000)]
    df = corpus.documents(
        spark, [*cluster, singleton, singleton, (-1, "short"), (None, "no id")]
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [cluster[0], singleton, (None, "no id")],
    )
    assert sum(pair_counts) < 2 * len(cluster)


def test_empty_input_returns_no_rows(spark):
    assert listed(find_near_duplicates(corpus.documents(spark, []))) == []


def test_rejects_threshold_too_low_for_signature_size(spark):
    assert (
        SimilarityConfig().min_collisions() == 34
        and SimilarityConfig(threshold=1).min_collisions() == 64
    )
    with pytest.raises(ValueError, match="more hashes"):
        find_near_duplicates(
            corpus.documents(spark, []), SimilarityConfig(threshold=0.1)
        )


def test_job_matches_reference_sql(spark, sample_tables):
    expected = corpus.run_sql(sample_tables, "documents", jobs.DUPLICATE_GROUPS_SQL)
    assert_same_table(jobs.duplicate_groups(spark, sample_tables).toArrow(), expected)
