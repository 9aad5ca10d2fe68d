"""From raw documents to packed training sequences: filter, deduplicate, redact and pack.

Usage: python corpus_pipeline.py DATA_DIR OUT_DIR

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages process texts without truncation and return no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from docketlens.llm import jobs
from docketlens.llm.batches import configure_arrow_batch_size
from docketlens.llm.compression_classifier import drop_low_scores
from docketlens.llm.near_duplicates import drop_near_duplicates
from docketlens.llm.quality_rules import drop_outliers
from docketlens.llm.secret_scan import redact_secrets
from docketlens.session import get_session
from docketlens.sources.tables import write_table
from docketlens.sources.workspace import materialize, release


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null or empty text counts as too short. A null language or source forms its own group. Duplicate
    rows are all counted and get the same result, regardless of id. Extra columns are preserved.
    """
    configure_arrow_batch_size(spark)
    return drop_outliers(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop low-scoring documents, using a classifier trained on the raw, unfiltered corpus.

    Scores depend only on the text, so duplicate rows get the same result. Null or empty text gets a
    typical score, and rows scoring exactly the threshold are kept. Extra columns are preserved.
    """
    configure_arrow_batch_size(spark)
    return drop_low_scores(docs, jobs.train_classifier(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Texts that are null or have no words never match, and rows with a null id are always kept. Among
    rows sharing an id, one with the most shingles is kept. Extra columns are preserved.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credential components with a placeholder and recompute ``n_chars``.

    All rows, including duplicates, and all extra columns are preserved. Null text stays null, with
    a null ``n_chars``. Overlapping matches are merged into a single redaction.
    """
    configure_arrow_batch_size(spark)
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per chunk, with its token ids and sequence position.

    Null or empty text yields only the end-of-document token. Duplicate rows and rows with a null id
    are packed normally, and ties are broken by hash. Extra columns are dropped.
    """
    configure_arrow_batch_size(spark)
    return jobs.pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each for the next.

    If ``out_dir`` is set, each output is saved there under its stage name. Otherwise only the final
    output is retained, until the application ends.
    """
    docs = jobs.scan_documents(spark, sf_dir)
    for name, stage in STAGES:
        previous_df = docs
        result_df = stage(spark, docs, sf_dir)
        docs = (
            write_table(result_df, out_dir, name) if out_dir else materialize(result_df)
        )
        release(previous_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="folder of the tables documents and labels")
    parser.add_argument("out_dir", help="folder to save the result of each stage in")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir, arguments.out_dir).drop("ids").show()
