"""Tests for URL filtering rules. All URLs are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql.functions import spark_partition_id

from docketlens.llm import jobs
from docketlens.llm.url_filters import ALLOW, BLOCK, apply_url_rules, create_rule_table
from docketlens.operators.frames import create_literal_df
from tests.comparing import assert_rows, assert_same_table, listed
from tests.llm import corpus


def _create_pages_df(spark, rows):
    return corpus.with_conflicting_columns(
        create_literal_df(spark, rows, "page_id bigint, url string")
    )


def test_verdicts_match_brute_force_despite_hash_prefix_collisions(any_spark):
    rng = random.Random(17)

    def random_host_and_path(max_labels, max_path_length):
        labels = rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        path = "".join(rng.choices("ab/", k=rng.randrange(max_path_length)))
        return ".".join(labels), f"/{path}"

    rules = [
        (rng.choice([ALLOW, BLOCK]), *random_host_and_path(3, 4)) for _ in range(150)
    ]
    url_parts = [random_host_and_path(4, 7) for _ in range(600)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("unknown", None))
        expected.append((page_id, host, path, rule, verdict))
    pages_df = _create_pages_df(
        any_spark, enumerate(f"http://{host}{path}?q=/a" for host, path in url_parts)
    )
    rules_df = create_literal_df(
        any_spark, rules, "verdict string, host string, path string"
    )
    assert_rows(
        apply_url_rules(pages_df, rules_df, default="unknown", prefix_bytes=1), expected
    )


def test_edge_case_urls_and_rules_have_defined_verdicts(spark):
    long_path = "/en/" + "x/" * 100_000
    cases = [
        (None, "", "", None, ALLOW),
        ("example.net/", "", "", None, ALLOW),
        (
            "HTTP://É.Example.NET/en/A#b",
            "É.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://anexample.net/en/", "anexample.net", "/en/", "net/", BLOCK),
        ("http://a.org?to=http://b.net/", "a.org", "", None, ALLOW),
        ("http://a.net", "a.net", "", None, BLOCK),
        ("http://ann@example.com.:80/de/", "ann@example.com.:80", "/de/", None, BLOCK),
        (
            f"://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
        ("http://whole.example", "whole.example", "", "whole.example", BLOCK),
    ]
    rows = [*enumerate(cases), (3, cases[3]), (3, cases[2]), (None, cases[3])]
    edge_case_rules = [(BLOCK, None, "/"), (BLOCK, "", ""), (None, "org", "")]
    rules_df = create_rule_table(
        spark, [*jobs.URL_RULES, *edge_case_rules, (BLOCK, "Whole.example", None)]
    )
    verdicts_df = apply_url_rules(
        _create_pages_df(spark, [(page_id, url) for page_id, (url, *_) in rows]),
        rules_df,
    )
    assert_rows(verdicts_df, [(page_id, *expected) for page_id, (_, *expected) in rows])


def test_skewed_duplicate_rows_are_spread_across_partitions(spark):
    session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "100")
    rows = [(None, "http://a.net/")] * 8_000
    pages_df = _create_pages_df(session, rows).repartition(8)
    verdicts_df = apply_url_rules(pages_df, create_rule_table(session, jobs.URL_RULES))
    verdicts, partition_ids = zip(
        *listed(verdicts_df.select("verdict", spark_partition_id()))
    )
    assert Counter(verdicts) == {BLOCK: len(rows)}
    assert max(Counter(partition_ids).values()) < len(rows) / 2


def test_empty_inputs_return_no_rows_or_default_verdict(spark):
    assert (
        listed(
            apply_url_rules(
                _create_pages_df(spark, []), create_rule_table(spark, jobs.URL_RULES)
            )
        )
        == []
    )
    verdicts_df = apply_url_rules(
        _create_pages_df(spark, [(1, "http://a.net/")]), create_rule_table(spark, [])
    )
    assert listed(verdicts_df) == [(1, "a.net", "/", None, ALLOW)]


def test_job_matches_reference_sql_and_stays_in_jvm(spark, sample_tables, capsys):
    verdicts_df = jobs.url_verdicts(spark, sample_tables)
    verdicts_df.explain("formatted")
    assert not re.search(
        "Python|Arrow|RDD|Cartesian|NestedLoop|html", capsys.readouterr().out
    )
    expected = corpus.run_sql(sample_tables, "pages", jobs.URL_VERDICTS_SQL)
    assert_same_table(verdicts_df.toArrow(), expected)
