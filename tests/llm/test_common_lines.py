import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import create_map, lit

from docketlens.llm import jobs
from docketlens.llm.common_lines import deduplicate_lines, drop_common_lines
from docketlens.sources.workspace import materialize
from tests import plain
from tests.comparing import assert_rows, assert_same_table, listed
from tests.llm import corpus
from tests.measuring import measure_workload


def _brute_force(rows, min_documents, min_length):
    def normalize(line):
        return plain.fold(line.strip(" \t\n\v\f\r"))

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add(text if doc_id is None else doc_id)
    common_lines = {
        k
        for k, ids in docs_by_line.items()
        if len(k) >= min_length and len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if normalize(line) not in common_lines]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize(("min_documents", "min_length"), [(10, 1), (3, 0), (2, 3)])
def test_line_deduplication_matches_brute_force(any_spark, min_documents, min_length):
    rng = random.Random(21)
    alphabet = [*"aAbÉéKk🙂 \x85 \t\r\v\f", "\n", "\n", "\n", "\n", "\n"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(200)]
    rows = corpus.make_edge_case_rows() + [
        (rng.choice([n, n, 100, None]), t) for n, t in enumerate(texts)
    ]
    result_df = deduplicate_lines(
        corpus.documents(any_spark, rows), min_documents, min_length
    )
    assert_rows(result_df, _brute_force(rows, min_documents, min_length))


def test_line_frequency_counts_distinct_documents(any_spark):
    rows = [(n, f"Ten\n own {n}\nnine\n\n\tTEN \r") for n in range(9)]
    rows += [(9, "ten"), *[(10, "one\n" * 10)] * 10, (11, None)]
    df = corpus.documents(any_spark, rows).withColumn(
        "tags", create_map(lit(1), lit(2))
    )
    cleaned_df = drop_common_lines(df.withColumns({"lines": lit(1), "dropped": lit(2)}))
    assert cleaned_df.dtypes == [*df.dtypes, ("lines", "int"), ("dropped", "int")]
    expected = [(n, f" own {n}\nnine\n") for n in range(9)] + [(9, ""), *rows[10:]]
    assert_rows(cleaned_df.select("doc_id", "text"), expected)


def test_preserves_line_order_in_large_document(spark):
    unique_lines = [f"line {n}" for n in range(150_000)]
    rows = [(0, "\nmenu\n".join(unique_lines)), (1, "Menu")]
    result_df = deduplicate_lines(corpus.documents(spark, rows), min_documents=2)
    assert_rows(
        result_df, [(0, 299_999, 149_999, "\n".join(unique_lines)), (1, 1, 1, "")]
    )


def test_avoids_python_udfs_and_shuffling_text(any_spark, tmp_path, capsys):
    texts = [f"menu\n{random.Random(n).randbytes(4_000).hex()}" for n in range(500)]
    rows = [*enumerate(texts), *[(None, texts[0])] * 250]
    df = materialize(corpus.documents(any_spark, rows))
    results = []

    def deduplicate():
        results.append(deduplicate_lines(df))
        assert_rows(results[0], _brute_force(rows, 10, 1))

    metrics = measure_workload(any_spark, tmp_path, deduplicate)
    assert metrics.shuffled_bytes < 0.05 * sum(map(len, texts))
    results[0].explain()
    assert not re.search("Python|Arrow|RDD", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert (
        listed(deduplicate_lines(drop_common_lines(corpus.documents(spark, [])))) == []
    )


def test_job_matches_reference_sql(spark, sample_tables):
    expected = corpus.run_sql(sample_tables, "documents", jobs.DEDUPLICATED_LINES_SQL)
    assert_same_table(jobs.deduplicated_lines(spark, sample_tables).toArrow(), expected)
