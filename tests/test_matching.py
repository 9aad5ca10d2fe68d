import random
from itertools import product

from pyspark.sql.functions import explode, inline

from docketlens.operators import similarity
from docketlens.operators.frames import create_literal_df
from docketlens.operators.frequency import term_counts_by_date
from docketlens.operators.matching import join_on_pattern, match_terms, fuzzy_join_names
from docketlens.operators.postings import build_posting_lists
from docketlens.plans.retrieval import similar_cases
from docketlens.plans.search import boolean_search, keyword_in_context, proximity_search
from tests import plain
from tests.building import case, write_tables
from tests.comparing import assert_matches_sql, assert_rows, listed

_ALPHABET = "aaAbbÉé \\\n\U0001d41a"


def _generate_texts(seed, count, max_length, alphabet=_ALPHABET):
    rng = random.Random(seed)
    lengths = rng.choices(range(max_length + 1), k=count)
    return sorted({"".join(rng.choices(alphabet, k=length)) for length in lengths})


def _create_string_df(spark, column, values):
    return create_literal_df(spark, [(value,) for value in values], f"{column} string")


def _create_cases_df(spark, bodies):
    return create_literal_df(spark, enumerate(bodies), "case_id bigint, body string")


def test_match_terms_finds_all_matching_case_term_pairs(any_spark):
    bodies = _generate_texts(1, 80, 14)
    terms = sorted({*_generate_texts(2, 120, 4, _ALPHABET + "%%__"), *bodies[::9]})
    matches_df = match_terms(
        _create_cases_df(any_spark, [*bodies, None]),
        _create_string_df(any_spark, "term", [*terms, *terms[:5], None]),
        ["case_id"],
    )
    pairs = [(case_id, term) for case_id in range(len(bodies)) for term in terms]
    assert_rows(
        matches_df,
        [
            (n, term)
            for n, term in pairs
            if plain.matches_like_pattern(bodies[n], f"%{term}%")
        ],
    )


def test_match_terms_handles_wildcard_only_terms(spark):
    matches_df = match_terms(
        _create_cases_df(spark, ["", "a"]),
        _create_string_df(spark, "term", ["%", "_"]),
        ["case_id"],
    )
    assert_rows(matches_df, [(0, "%"), (1, "%"), (1, "_")])


def test_join_on_pattern_returns_each_match_once(spark):
    names = _generate_texts(3, 80, 8)
    patterns = sorted(
        {*_generate_texts(4, 200, 5, _ALPHABET + "%%%__"), *names[::7], names[-1] + "%"}
    )
    matches_df = join_on_pattern(
        _create_string_df(spark, "pattern", patterns),
        "pattern",
        _create_string_df(spark, "name", names),
        "name",
    )
    assert_rows(
        matches_df,
        [
            (p, name)
            for p in patterns
            for name in names
            if plain.matches_like_pattern(name, p)
        ],
    )


def test_fuzzy_join_finds_all_names_within_edit_distance(spark):
    texts = _generate_texts(5, 120, 7)
    names = _generate_texts(6, 120, 7)
    matches_df = fuzzy_join_names(
        _create_string_df(spark, "a", texts),
        "a",
        _create_string_df(spark, "b", names),
        "b",
        2,
    )
    pairs = [
        (*pair, plain.edit_distance(*map(plain.fold, pair)))
        for pair in product(texts, names)
    ]
    assert_rows(matches_df.distinct(), [pair for pair in pairs if pair[2] <= 2])


def test_posting_lists_include_every_token_position(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    bodies = [None, *_generate_texts(7, 60, 30), "...", None]
    postings_df = build_posting_lists(_create_cases_df(session, bodies)).select(
        "word", inline("postings")
    )
    tokenized_bodies = map(plain.words, bodies)
    expected = [
        (case_id, *occurrence)
        for case_id, words in enumerate(tokenized_bodies)
        for occurrence in enumerate(words)
    ]
    assert_rows(postings_df.select("case_id", explode("places"), "word"), expected)


def test_similar_cases_are_independent_of_batch_and_pass_size(
    spark, awkward_tables, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    monkeypatch.setattr(similarity, "_QUERIES_PER_PASS", 3)
    assert_matches_sql(
        similar_cases(session, awkward_tables), similar_cases, awkward_tables
    )


def test_term_counts_handle_long_and_empty_word_lists(spark):
    rows = [("d1", "w1 w1 w40 x"), (None, "w2"), ("d2", None)]
    cases_df = create_literal_df(spark, rows, "decision_date string, body string")
    words = [f"w{word_id}" for word_id in range(50)] + ["w1"]
    expected = [
        (
            word_pos,
            word,
            date,
            (body or "").split().count(word),
            len((body or "").split()),
        )
        for word_pos, word in enumerate(words)
        for date, body in rows
    ]
    assert_rows(term_counts_by_date(cases_df, words), expected)
    assert_rows(term_counts_by_date(cases_df, []), [])


def test_keyword_in_context_returns_full_context_for_nearby_matches(spark, tmp_path):
    bodies = _generate_texts(8, 40, 40)
    folder = write_tables(
        tmp_path, cases=[case(n, body) for n, body in enumerate(bodies)]
    )
    expected = []
    for case_id, body in enumerate(bodies):
        end = 0
        while (start := plain.fold(body).find("aa", end)) >= 0:
            end = start + 2
            expected.append(
                (case_id, start + 1, body[:start][-7:], body[start:end], body[end:][:7])
            )
    assert_rows(keyword_in_context(spark, folder, "aA", width=7), expected)


def test_proximity_search_handles_dense_matches_in_linear_time(spark, tmp_path):
    folder = write_tables(tmp_path, cases=[case(1, "Women, employer. " * 30_000)])
    assert listed(proximity_search(spark, folder, within=2)) == [(1, 59_999, 1)]


def test_boolean_search_ignores_empty_term_lists(spark, tmp_path):
    folder = write_tables(
        tmp_path, cases=[case(1, "a patent"), case(2, "a tax"), case(3, None)]
    )
    matches_df = boolean_search(spark, folder, all_of=[], any_of=[])
    assert listed(matches_df.select("case_id", "found")) == [(2, [])]


def test_boolean_search_treats_wildcards_as_literals(spark, tmp_path):
    folder = write_tables(
        tmp_path, cases=[case(1, "100 dollars, A_B"), case(2, "100% of aXb")]
    )
    matches_df = boolean_search(spark, folder, all_of=[], any_of=["100%", "a_b"])
    assert_rows(matches_df.select("case_id", "found"), [(1, ["a_b"]), (2, ["100%"])])
