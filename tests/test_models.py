"""Validate models by held-out accuracy or against their optimality conditions."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean, median_low

import numpy as np
import pytest

from docketlens.models.clustering import cluster_cases
from docketlens.models.forecast import forecast_caseload
from docketlens.models.odds import match_odds_model
from docketlens.models.prediction import predict_census_region, predict_decision_date
from docketlens.models.related_words import related_search_words
from docketlens.plans import shared_sql
from docketlens.plans.caseload import monthly_caseload_by_circuit
from tests import plain
from tests.building import case, court, state, write_tables
from tests.comparing import assert_rows, listed, to_sorted_rows, run_sql


def _generate_topic_cases(topics):
    """Generate single-topic cases whose words start with the topic's letter, plus edge cases."""
    rng, cases = random.Random(7), []
    for case_id in range(40 * len(topics)):
        topic_index = case_id % len(topics)
        words = [f"{topics[topic_index]}{rng.randrange(12)}" for _ in range(25)]
        cases.append(case(case_id, "The " + ", ".join(words), court_id=topic_index))
    edge_case_bodies = [None, "", "...", "the", cases[0][-1], cases[0][-1]]
    return cases + [
        case(-i, body, date=None) for i, body in enumerate(edge_case_bodies, 1)
    ]


def _unit_vectors(cases):
    term_counts = {
        row[0]: Counter(plain.words(row[-1])) for row in cases if plain.words(row[-1])
    }
    doc_freqs = Counter(word for words in term_counts.values() for word in words)
    idfs = {word: math.log(len(term_counts) / n) for word, n in doc_freqs.items()}
    vectors = {
        n: np.array([tf[w] * idf for w, idf in idfs.items()])
        for n, tf in term_counts.items()
    }
    return {
        n: vector / np.linalg.norm(vector)
        for n, vector in vectors.items()
        if vector.any()
    }


def _assert_is_a_k_means_solution(rows, cases):
    vectors = _unit_vectors(cases)
    vectors_by_cluster = defaultdict(list)
    assert sorted(row[0] for row in rows) == sorted(vectors)
    for case_id, cluster, _ in rows:
        vectors_by_cluster[cluster].append(vectors[case_id])
    assert vectors_by_cluster.keys() == set(range(12))
    centroids = np.array(
        [np.mean(vectors_by_cluster[cluster], axis=0) for cluster in range(12)]
    )
    n_misassigned = 0
    for case_id, cluster, distance in rows:
        distances = np.linalg.norm(centroids - vectors[case_id], axis=1)
        assert distance == pytest.approx(distances[cluster], abs=1e-6)
        n_misassigned += distances.min() < distances[cluster] - 1e-9
    assert n_misassigned <= 0.02 * len(rows)


def test_clustering_recovers_topics_deterministically(spark, tmp_path):
    cases = _generate_topic_cases("abcdefghijkl")
    rows = listed(cluster_cases(spark, write_tables(tmp_path / "first", cases=cases)))
    _assert_is_a_k_means_solution(rows, cases)
    assert len({(max(case_id, 0) % 12, cluster) for case_id, cluster, _ in rows}) == 12
    rerun_df = cluster_cases(spark, write_tables(tmp_path / "again", cases=cases[::-1]))
    assert_rows(rerun_df.drop("distance"), [row[:2] for row in rows])


def test_all_clusters_are_used_even_with_fewer_words_than_clusters(spark, tmp_path):
    bodies = ["x " * n + "y " * (121 - n) for n in range(1, 121)] + ["z"] * 100
    cases = [case(case_id, body) for case_id, body in enumerate(bodies)]
    rows = listed(cluster_cases(spark, write_tables(tmp_path, cases=cases)))
    _assert_is_a_k_means_solution(rows, cases)


def test_related_words_share_search_term_topic(spark, tmp_path):
    terms = ["A1", "c2, c3 unknown", "unknown", "", None]
    cases = _generate_topic_cases("abcdef")
    folder = write_tables(tmp_path, cases=cases, search_terms=list(enumerate(terms)))
    rows = sorted(listed(related_search_words(spark, folder, n_dimensions=8)))
    assert [(n, rank) for n, _, rank, *_ in rows] == [
        (n, r) for n in (0, 1) for r in range(1, 11)
    ]
    for _, term, _, word, similarity in rows:
        assert word[0] == term[0].lower() and word not in plain.words(term)
        assert 0.8 < similarity <= 1


def test_least_and_most_frequent_words_get_suggestions(spark, tmp_path):
    common_words = " ".join(f"w{word_id}" for word_id in range(6_000))
    cases = [
        *(case(n, f"the {common_words}") for n in range(3)),
        case(3, "the zebra zoo"),
    ]
    folder = write_tables(
        tmp_path, cases=cases, search_terms=[(1, "zebra"), (2, "the")]
    )
    rows = sorted(
        listed(related_search_words(spark, folder, top=1, n_dimensions=4, n_passes=1))
    )
    assert rows[0] == (1, "zebra", 1, "zoo", 1.0) and rows[1][:3] == (2, "the", 1)


def test_clustering_raises_when_not_converged(spark, tmp_path):
    with pytest.raises(ArithmeticError):
        cluster_cases(
            spark,
            write_tables(tmp_path, cases=_generate_topic_cases("ab")),
            max_iterations=0,
        )


def test_region_prediction_beats_majority_class_baseline(spark, larger_tables):
    rows = predict_census_region(spark, larger_tables).collect()
    train_counts = Counter(row.census_region for row in rows if row.role == "train")
    test_rows = [row for row in rows if row.role == "test"]
    baseline_accuracy = fmean(
        row.census_region == train_counts.most_common(1)[0][0] for row in test_rows
    )
    assert (
        fmean(row.census_region == row.predicted_region for row in test_rows)
        > baseline_accuracy + 0.36
    )
    assert all(
        row.predicted_region in train_counts and 0 <= row.confidence <= 1
        for row in rows
    )


def test_date_prediction_beats_median_baseline(spark, larger_tables):
    rows = predict_decision_date(spark, larger_tables).collect()
    train_dates = sorted(row.day for row in rows if row.role == "train")
    test_rows = [row for row in rows if row.role == "test"]
    median = median_low(train_dates)
    baseline_mae = fmean(abs((row.day - median).days) for row in test_rows)
    assert (
        fmean(abs((row.day - row.predicted_day).days) for row in test_rows)
        < 0.36 * baseline_mae
    )
    assert all(train_dates[0] <= row.predicted_day <= train_dates[-1] for row in rows)


def test_held_out_cases_do_not_leak_into_training(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        states=[
            state(1, "A", "A", "North"),
            state(2, "B", "B", "South"),
            state(3, "C", "C", ""),
        ],
        courts=[court(n, n) for n in (1, 2, 3)],
        cases=[
            *(case(1, "...", 1, "1900-01-01"), case(-5, "sun", 2, "2018-01-01")),
            *(case(2, "sun", 3, "2016-02-30"), case(3, "", 1), case(4, None, 1)),
        ],
    )
    assert_rows(
        predict_census_region(spark, folder),
        [
            (1, "train", "North", "North", 1.0),
            (-5, "test", "South", "North", 1.0),
            (2, "unlabelled", None, "North", 1.0),
        ],
    )
    predicted_dates_df = predict_decision_date(spark, folder).selectExpr(
        "role", "string(predicted_day)"
    )
    assert_rows(
        predicted_dates_df,
        [(role, "1900-01-01") for role in ("train", "test", "undated")],
    )


def test_odds_model_minimizes_regularized_log_loss(spark, awkward_tables):
    odds_ratios = dict(listed(match_odds_model(spark, awkward_tables)))
    coefficients = {feature: math.log(ratio) for feature, ratio in odds_ratios.items()}
    gradient = dict(coefficients)
    seen_features = set()
    query = (
        f"SELECT census_region, decision_date, body FROM {shared_sql.GEOLOCATED_CASES}"
    )
    for region, date, body in to_sorted_rows(run_sql(awkward_tables, query)):
        if body is None or plain.year(date) is None:
            continue
        features = {
            "intercept": 1,
            "log_length": math.log1p(len(body)) - 7,
            "year": plain.year(date) - 2016,
            f"region={region}": 1,
        }
        seen_features |= features.keys()
        margin = sum(coefficients[name] * value for name, value in features.items())
        for name, value in features.items():
            gradient[name] += (
                1 / (1 + math.exp(-margin)) - ("woman" in plain.fold(body))
            ) * value
    assert gradient == pytest.approx(dict.fromkeys(seen_features, 0), abs=1e-6)


def test_forecast_beats_last_month_baseline(spark, larger_tables):
    rows = forecast_caseload(spark, larger_tables).collect()
    start_month = min(row.month for row in rows)
    history = sorted(listed(monthly_caseload_by_circuit(spark, larger_tables)))
    last_counts = {
        circuit: n_cases
        for circuit, month, n_cases, *_ in history
        if month < start_month
    }
    assert sorted(row[:3] for row in rows) == [
        row[:3] for row in history if row[1] >= start_month
    ]
    baseline_mae = fmean(
        abs(last_counts[row.court_circuit] - row.n_cases) for row in rows
    )
    assert fmean(abs(row.forecast - row.n_cases) for row in rows) < baseline_mae


def _run_forecast(spark, folder, dates_by_circuit):
    circuit_dates = [
        (circuit, date) for circuit, dates in dates_by_circuit.items() for date in dates
    ]
    tables = {
        "courts": [court(n, None, circuit=str(n)) for n in dates_by_circuit],
        "cases": [
            case(case_id, "", *circuit_date)
            for case_id, circuit_date in enumerate(circuit_dates)
        ],
    }
    return sorted(listed(forecast_caseload(spark, write_tables(folder, **tables))))


def test_held_out_months_do_not_leak_into_forecast(spark, tmp_path):
    history = [f"{year}-{month:02}" for year in (2015, 2016) for month in range(1, 13)]
    history += ["2016-02"] * 2
    low_volume_rows = _run_forecast(
        spark, tmp_path / "quiet", {1: history + ["2017-03"]}
    )
    high_volume_rows = _run_forecast(
        spark, tmp_path / "busy", {1: history + ["2017-01", "2017-03"] * 9}
    )
    assert [row[3] for row in low_volume_rows] == [row[3] for row in high_volume_rows]
    assert low_volume_rows[1][3] > low_volume_rows[0][3] > 0


def test_forecast_returns_three_months_without_history(spark, tmp_path):
    assert _run_forecast(spark, tmp_path, {1: ["2017-01-09"], 2: ["2017"]}) == [
        ("1", "2016-11", 0, 0.0),
        ("1", "2016-12", 0, 0.0),
        ("1", "2017-01", 1, 0.0),
    ]


def test_forecast_learns_seasonality_from_all_prior_years(spark, tmp_path):
    flat_history = [
        f"{year}-{month:02}" for year in range(2001, 2017) for month in range(1, 13)
    ]
    rows = _run_forecast(
        spark, tmp_path, {1: [*flat_history, *["2002-03"] * 15, "2017-03"]}
    )
    assert rows[2][3] == pytest.approx(2 * rows[1][3])
