"""A persistent trigram index that lets searches skip files that cannot contain a match.

A *trigram* is three consecutive characters with A-Z lower-cased. A body is a *candidate* for a
pattern if it has every trigram of the literal segments between the pattern's wildcards. Any large
file contains nearly all trigrams, so the index tracks them per case: one row per trigram and
*block* of up to 64 cases in a file, with a bitmap of those cases. A search reads the rows for its
trigrams, and scans a file only if the bitmaps of some block have a non-empty intersection.

The index is used only for file pruning. Unindexed files are always scanned, and the exact predicate
is applied to all scanned rows, so results match a full scan even when the index is stale.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    bit_and,
    bit_count,
    col,
    count,
    explode,
    lit,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from docketlens.functions.text import ascii_lower
from docketlens.operators.frames import create_literal_df
from docketlens.operators.joins import lookup_join, shuffle_join
from docketlens.sources.batch_log import BatchLog
from docketlens.sources.tables import scan_files
from docketlens.sources.workspace import materialize

# Pickle this module by value so that executors do not need docketlens installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INDEX_TABLE = "case_trigrams"

_COLUMNS = ["trigram", "file", "block", "cases"]
_SCHEMA = ", ".join(f"{name} bigint" for name in _COLUMNS)
_CASES_PER_BLOCK = 64
_CHARACTER_BITS = 21
# Every non-null body is indexed under this value, to support patterns with no trigrams.
_ANY_BODY_SENTINEL = -1
# Marks a file as indexed. Its one marker row is committed atomically with its trigrams.
_INDEXED_FILE_SENTINEL = -2
_MAX_FILTER_TRIGRAMS = 1_000
_FILES_PER_BATCH = 10_000


def _file_key() -> Column:
    """Hash a file's metadata into a key that changes when the file is rewritten."""
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    return xxhash64(*(f"_metadata.{name}" for name in metadata_fields)).alias("file")


def _pack_trigram(first, second, third):
    """Pack a trigram's code points, given as columns or arrays, into one integer."""
    return (first * 2**_CHARACTER_BITS + second) * 2**_CHARACTER_BITS + third


def _index_block(bodies: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a block's distinct trigrams, each with a bitmap of the bodies that contain it."""
    trigrams_per_body = []
    for body in pc.ascii_lower(bodies).to_pylist():
        code_points = np.frombuffer((body or "").encode("utf-32-le"), "<i4").astype(
            np.int64
        )
        trigrams = _pack_trigram(code_points[:-2], code_points[1:-1], code_points[2:])
        trigrams_per_body.append(
            trigrams if body is None else np.append(trigrams, _ANY_BODY_SENTINEL)
        )
    encoded = pc.dictionary_encode(np.concatenate(trigrams_per_body))
    bitmasks = np.repeat(
        1 << np.arange(len(trigrams_per_body)), list(map(len, trigrams_per_body))
    )
    bitmaps = np.zeros(len(encoded.dictionary), np.int64)
    np.bitwise_or.at(bitmaps, encoded.indices.to_numpy(), bitmasks)
    return encoded.dictionary, bitmaps


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        file_keys, row_indices = batch["file"].to_numpy(), batch["row_index"].to_numpy()
        is_block_start = (file_keys[1:] != file_keys[:-1]) | (
            np.diff(row_indices // _CASES_PER_BLOCK) != 0
        )
        for start, stop in pairwise(
            [0, *(1 + np.flatnonzero(is_block_start)), len(batch)]
        ):
            trigrams, bitmaps = _index_block(batch["body"][start:stop])
            file_key, block = (
                np.full(len(bitmaps), values[start])
                for values in (file_keys, row_indices)
            )
            yield pa.record_batch([trigrams, file_key, block, bitmaps], _COLUMNS)


def _required_trigrams(pattern: Column) -> Column:
    """Return the distinct trigrams a match must contain, or the any-body sentinel if none."""

    def encode_trigram(text: Column) -> Column:
        return _pack_trigram(
            *(F.ascii(text.substr(pos, 1)).cast("long") for pos in (1, 2, 3))
        )

    trigrams = regexp_extract_all(ascii_lower(pattern), lit("(?=([^%_]{3}))[^%_]"), 1)
    encoded = transform(array_distinct(trigrams), encode_trigram)
    return when(array_size(trigrams) > 0, encoded).otherwise(lit([_ANY_BODY_SENTINEL]))


def _get_indexed_files(index: DataFrame) -> DataFrame:
    return index.filter(col("trigram") == _INDEXED_FILE_SENTINEL).select("file")


def _count_candidates(index: DataFrame, terms: DataFrame) -> DataFrame:
    term_trigrams = terms.select("term").dropna().distinct()
    term_trigrams = term_trigrams.withColumn(
        "trigrams", _required_trigrams(col("term"))
    )
    n_required = array_size("trigrams")
    trigram = explode("trigrams")
    term_trigrams = materialize(
        term_trigrams.select("term", n_required.alias("n"), trigram.alias("trigram"))
    )
    filter_trigrams = (
        term_trigrams.select("trigram").distinct().take(_MAX_FILTER_TRIGRAMS + 1)
    )
    if len(filter_trigrams) <= _MAX_FILTER_TRIGRAMS:
        index = index.filter(
            col("trigram").isin([row.trigram for row in filter_trigrams])
        )
    blocks = lookup_join(index, term_trigrams, "trigram").groupBy(
        "term", "n", "file", "block"
    )
    intersections = blocks.agg(
        count("*").alias("n_found"), bit_and("cases").alias("cases")
    )
    candidates = intersections.filter(
        (col("n_found") == col("n")) & (col("cases") != 0)
    )
    return candidates.groupBy("term", "file").agg(
        F.sum(bit_count("cases")).alias("n_candidates")
    )


class TrigramIndex:
    """Index of the current ``cases_path`` files, stored as ``case_trigrams`` in ``index_dir``."""

    def __init__(self, spark: SparkSession, cases_path: str, index_dir: str):
        # The binaryFile source lists files without opening them if content is not selected.
        listing = spark.read.format("binaryFile").load(cases_path)
        self._files = materialize(listing.select(_file_key(), "_metadata.file_path"))
        self._table = BatchLog(spark, index_dir, INDEX_TABLE, _SCHEMA)
        self._spark = spark

    def _still_present(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self._files.select("file"), "file", "left_semi")

    def _scan(self, files: list[Row]) -> DataFrame:
        return scan_files(
            self._spark, [unquote(row.file_path) for row in files], "cases"
        )

    def update(self) -> int:
        """Index new and rewritten files without shuffling their data, and return the file count.

        Files are committed in batches, so an interrupted update keeps its completed batches.
        """
        indexed_files = _get_indexed_files(self._table.read())
        unindexed_files = shuffle_join(
            self._files, indexed_files, "file", "left_anti"
        ).collect()
        for start in range(0, len(unindexed_files), _FILES_PER_BATCH):
            batch = unindexed_files[start : start + _FILES_PER_BATCH]
            bodies = self._scan(batch).select(
                _file_key(), "_metadata.row_index", "body"
            )
            # Sort by trigram so that searches can skip pages using Parquet statistics.
            entries = bodies.mapInArrow(_index_blocks, _SCHEMA).sortWithinPartitions(
                "trigram"
            )
            markers = [(_INDEXED_FILE_SENTINEL, row.file, 0, 0) for row in batch]
            self._table.append(
                entries.union(
                    create_literal_df(self._spark, markers, _SCHEMA).coalesce(1)
                )
            )
        return len(unindexed_files)

    def compact(self) -> list[str]:
        """Drop entries for deleted files, merge and sort all batches, and return unused folders.

        This clusters each trigram in one range of the index instead of across every index file.
        A file that reappears, e.g. after a restore, is always scanned until the next update.
        """
        self._table.rewrite(lambda df: self._still_present(df).orderBy(_COLUMNS[:-1]))
        return self._table.unread_folders()

    def count_candidates(self, terms: DataFrame) -> DataFrame:
        """Return ``term, file, n_candidates`` per distinct term and indexed file that may match."""
        counts = _count_candidates(self._table.read(), terms)
        return self._still_present(counts).select(counts.columns)

    def cases_for(self, word: str) -> DataFrame:
        """Return all cases, with a null body for those in files that cannot contain the word.

        A null body never matches, so a filter on the word skips those files entirely, and a match
        rate query reads only their other columns.
        """
        index = self._table.read()
        candidate_files = _count_candidates(
            index, create_literal_df(self._spark, [(word,)], "term string")
        )
        pruned_files = shuffle_join(
            _get_indexed_files(index), candidate_files, "file", "left_anti"
        )
        skip_flags = pruned_files.withColumn("skipped", lit(True))
        files = shuffle_join(self._files, skip_flags, "file", "left").collect()
        skipped_cases = self._scan([row for row in files if row.skipped]).drop("body")
        searched_cases = self._scan([row for row in files if not row.skipped])
        return searched_cases.unionByName(skipped_cases, allowMissingColumns=True)
