import random
import time
from datetime import date

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, struct, transform

from docketlens.functions import courts, dates, numbers, patterns, text
from docketlens.operators.frames import create_literal_df
from tests import plain
from tests.comparing import listed


@pytest.fixture
def apply(spark):
    def apply_to_values(column_fn, values):
        df = create_literal_df(spark, [(value,) for value in values], "value string")
        return dict(listed(df.select("value", column_fn(col("value")))))

    return apply_to_values


def test_tokenize_and_strip_match_python_on_all_unicode_whitespace(apply):
    texts = [
        f"{char}a{char}{char}B,{char}" for char in map(chr, [*range(0x3100), 0xFEFF])
    ]
    assert apply(text.tokenize, texts) == {value: value.split() for value in texts}
    assert apply(text.strip_text, texts) == {value: value.strip() for value in texts}


def test_null_and_blank_texts_have_no_tokens(apply):
    expected = {None: 0, "": 0, " \n": 0, "a \U0001d41a": 2}
    assert apply(text.token_count, expected) == expected


def test_split_words_lowercases_only_ascii_letters(apply):
    texts = [
        "The WOMAN's École",
        "\u212aelvin \u0130Z",
        "a_b 50% x² \u0663",
        "e\u0301 \U0001d41aB",
    ]
    expected = {value: plain.words(value) for value in texts}

    def lowercase_each_word(value):
        return transform(
            text.split_cased_words(value), lambda word: text.ascii_lower_word(word)
        )

    assert apply(text.split_words, texts) == expected
    assert apply(lowercase_each_word, texts) == expected


def test_wildcard_patterns_match_reference_implementation(spark):
    rng = random.Random(1)

    def generate_text(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randrange(6)))

    pairs = [
        (generate_text("aAb\n\U0001d41a"), generate_text("aB%%_")) for _ in range(3000)
    ]
    for char in "\\^$.|?*+()[]{}-&#'\" éÉkK\u212a":
        pairs += [(f"a{suffix}", f"%{char}") for suffix in (char, "x", "é", "k")]
    result_df = create_literal_df(spark, pairs, "value string, pattern string").select(
        "*",
        patterns.matches_pattern("value", col("pattern")),
        patterns.contains_pattern("value", col("pattern")),
    )
    for value, pattern, full_match, substring_match in listed(result_df):
        assert full_match == plain.matches_like_pattern(value, pattern), (
            value,
            pattern,
        )
        assert substring_match == plain.matches_like_pattern(value, f"%{pattern}%"), (
            value,
            pattern,
        )


def test_multiple_wildcards_avoid_catastrophic_backtracking(spark):
    long_text_df = create_literal_df(
        spark, [("motion denied appeal " * 100_000,)], "body string"
    )
    start_time = time.monotonic()
    result_df = long_text_df.select(
        patterns.contains_pattern("body", "motion%denied%appeal%qqzx"),
        patterns.matches_pattern("body", "%motion%denied%appeal%qqzx"),
    )
    assert listed(result_df) == [(False, False)]
    assert time.monotonic() - start_time < 30


def test_round_rate_matches_python_round(spark):
    fractions_df = spark.range(1, 401).select(
        "id", explode(sequence(lit(0), "id")).alias("k")
    )
    rounded_df = fractions_df.select(
        "*", numbers.round_rate(numbers.safe_divide("k", "id"))
    )
    assert [
        (n, k) for n, k, rate in listed(rounded_df) if rate != round(k / n, 2)
    ] == []


def test_coerce_int_accepts_only_integer_literals(apply):
    expected = {"7": 7, "-2147483648": -(2**31), "+007": 7}
    expected |= dict.fromkeys(
        ["2147483648", "1[a]", "1.0", "1e3", "7\n", "\u0667", "", None]
    )
    assert apply(numbers.coerce_int, expected) == expected


def test_missing_or_invalid_date_parts_parse_to_null(apply):
    def parse_date_parts(value):
        parsers = (dates.decision_year, dates.decision_month, dates.calendar_day)
        return struct(*(parse(value) for parse in parsers))

    expected = {
        "2016-02-29": (2016, "2016-02", date(2016, 2, 29)),
        "2017-02-29": (2017, "2017-02", None),
        "2016-01-04T10:00": (2016, "2016-01", None),
        "2016-01": (2016, "2016-01", None),
        "2016-13-01": (2016, None, None),
        "2016-1-4": (2016, None, None),
        "16-01-04": (None, None, None),
        None: (None, None, None),
    }
    assert apply(parse_date_parts, expected) == expected


def test_month_index_round_trips(apply):
    months = ["0001-01", "2016-12", "2017-01", "9999-12"]
    round_tripped = apply(
        lambda month: dates.index_to_month(dates.month_to_index(month)), months
    )
    assert list(round_tripped.values()) == months


def test_extracts_state_from_court_name_suffix(apply):
    expected = {
        "Northern District of Arden": "Arden",
        "District of New\u00a0Arden ": "New Arden",
        "District of the Far Outer Isles": "Outer Isles",
        "District OF Arden": "OF Arden",
        "Columbia": "District of Columbia",
        "Arden": None,
        "": None,
        None: None,
    }
    assert apply(courts.state_from_court_name, expected) == expected


def test_circuit_code_strips_ordinal_suffix(apply):
    expected = {"11th": "11", "2nd": "2", "D.C.": "D.C.", "1ST": "1ST", "first": ""}
    assert apply(courts.circuit_code, expected) == expected
