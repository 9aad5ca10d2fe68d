"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

Each line is normalised and reduced to a 128-bit hash. Documents are counted per hash, the positions
of common lines are collected per document, and each text is rebuilt from its remaining lines.
Everything runs in Spark SQL.

Only hashes and positions are aggregated and joined, with partial aggregation before each shuffle,
so even a line found in a third of all documents causes no skew. Text is never shuffled, so
duplicate rows don't concentrate in one task either. If the positions are too large to broadcast,
they are routed to the files of a materialized copy of the texts, which is stored in the shared
directory and survives executor loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from docketlens.functions.text import ascii_lower_word
from docketlens.operators.frames import with_expensive_column
from docketlens.operators.in_place import lookup_in_place
from docketlens.operators.joins import lookup_join
from docketlens.sources.workspace import materialize, release

MIN_DOCUMENTS = 10

_WHITESPACE_CHARS = " \t\n\v\f\r"
_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]
# Rows with the same id may have different text, so line positions must be keyed by both.
_VERSION_KEYS = ["document", "text_hash"]


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _version_columns() -> list[Column]:
    text_hash = xxhash64("text")
    document_key = when(isnull("doc_id"), text_hash).otherwise(xxhash64("doc_id"))
    return [document_key.alias("document"), text_hash.alias("text_hash")]


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the version keys, zero-based ``place`` and hash of lines that meet ``min_length``."""
    # Hash in a separate select before exploding; otherwise the text is rehashed for every line.
    versions_df = documents.select(*_version_columns(), "text")
    lines_df = versions_df.select(
        *_VERSION_KEYS, posexplode(_split_lines()).alias("place", "line")
    )
    keyed_df = with_expensive_column(
        lines_df, "key", ascii_lower_word(btrim("line", lit(_WHITESPACE_CHARS)))
    )
    hash_cols = (xxhash64(lit(name), "key").alias(name) for name in _LINE_HASH_COLUMNS)
    return keyed_df.filter(length("key") >= min_length).select(
        *_VERSION_KEYS, "place", *hash_cols
    )


def _find_positions_to_drop(
    documents: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the ``dropped`` line positions for each document version that has a common line."""

    def find_frequent_hashes(lines_df: DataFrame, count_expr: Column) -> DataFrame:
        counts_df = lines_df.groupBy(_LINE_HASH_COLUMNS).agg(count_expr.alias("n"))
        return materialize(counts_df.filter(col("n") >= min_documents).drop("n"))

    # Prefilter by occurrence count, which avoids shuffling ids and eliminates nearly all lines.
    lines_df = materialize(_hash_lines(documents, min_length))
    frequent_hashes_df = find_frequent_hashes(lines_df, count("*"))
    candidates_df = materialize(
        lookup_join(lines_df, frequent_hashes_df, _LINE_HASH_COLUMNS, "left_semi")
    )
    release(lines_df, frequent_hashes_df)
    common_hashes_df = find_frequent_hashes(candidates_df, count_distinct("document"))
    common_lines_df = lookup_join(
        candidates_df, common_hashes_df, _LINE_HASH_COLUMNS, "left_semi"
    )
    positions_df = materialize(
        common_lines_df.groupBy(_VERSION_KEYS).agg(
            collect_set("place").alias("dropped")
        )
    )
    release(candidates_df, common_hashes_df)
    return positions_df


def _rebuild_documents(
    documents: DataFrame, passthrough_col: Column, min_documents: int, min_length: int
) -> DataFrame:
    """Remove common lines, returning ``carried, n_lines, n_dropped, kept_text`` for every row."""
    if min_documents < 1 or min_length < 0:
        raise ValueError(
            "A common line needs at least one document, and no length is negative."
        )
    positions_df = _find_positions_to_drop(documents, min_documents, min_length)
    keyed_df = documents.select(
        passthrough_col.alias("carried"), "text", *_version_columns()
    )
    joined_df = with_expensive_column(
        lookup_in_place(keyed_df, positions_df, _VERSION_KEYS, "left"),
        "lines",
        _split_lines(),
    )
    n_lines = array_size("lines")
    retained_positions = array_except(sequence(lit(0), n_lines - 1), "dropped")
    retained_text = array_join(
        transform(retained_positions, lambda pos: get("lines", pos)), "\n"
    )
    return joined_df.select(
        "carried",
        n_lines.cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        coalesce(retained_text, "text", lit("")).alias("kept_text"),
    )


def deduplicate_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = 1
) -> DataFrame:
    """Remove common lines from the full ``text``; return ``doc_id, n_lines, n_dropped, kept_text``.

    Lines are split on U+000A. A line's *key* is the line trimmed of spaces and U+0009 to U+000D,
    with A-Z lowercased. If a key has at least ``min_length`` code points and appears in at least
    ``min_documents`` documents, every line with that key is removed. Other lines are unchanged.

    Null or empty text counts as one empty line. Each input row produces one output row, so empty
    input returns no rows. Rows with the same id count as one document, as do rows with a null id
    and the same text. Other columns are ignored.
    """
    rebuilt_df = _rebuild_documents(documents, col("doc_id"), min_documents, min_length)
    return rebuilt_df.withColumnRenamed("carried", "doc_id")


def drop_common_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = 1
) -> DataFrame:
    """Remove common lines from ``text`` as in ``deduplicate_lines``, preserving all other columns.

    Text with no common lines is unchanged, and null stays null. Text with only common lines becomes
    an empty string.
    """
    # Replace text with a not-null flag to preserve column order and nulls without a second copy.
    passthrough_col = struct("*").withField("text", isnotnull("text"))
    rebuilt_df = _rebuild_documents(
        documents, passthrough_col, min_documents, min_length
    )
    text = when(col("carried.text"), col("kept_text"))
    return rebuilt_df.select(
        col("carried").withField("text", text).alias("row")
    ).select("row.*")
