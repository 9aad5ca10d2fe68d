"""Word positions and posting lists for a positional inverted index of cases."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, isnotnull, posexplode_outer

from docketlens.functions.text import ascii_lower_word, split_cased_words

_POSTING_LISTS_SCHEMA = (
    "word string, postings array<struct<case_id bigint, n_hits int, places array<int>>>"
)


def explode_word_positions(cases: DataFrame) -> DataFrame:
    """Return ``case_id, n_words, place, word`` for each word occurrence; ``place`` is 0-based."""
    # An outer explode stops the optimizer from tokenizing again just to filter out empty arrays.
    return (
        cases.select("case_id", split_cased_words("body").alias("words"))
        .withColumn("n_words", array_size("words"))
        .select("case_id", "n_words", posexplode_outer("words").alias("place", "word"))
        .filter(isnotnull("word"))
        .withColumn("word", ascii_lower_word("word"))
    )


def build_posting_lists(cases: DataFrame) -> DataFrame:
    """Return each ``word`` with ``postings``: ``case_id, n_hits, places`` per case containing it.

    Each Arrow batch of cases is indexed independently, so a word has one row per batch. This avoids
    a shuffle and bounds even the most frequent word's posting list by the batch size. Rows within a
    batch are sorted by word.
    """

    def invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def group_into_lists(values, is_group_start):
            offsets = np.append(np.flatnonzero(is_group_start), len(values))
            return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

        for batch in batches:
            words = pc.ascii_lower(batch["words"].flatten()).dictionary_encode()
            lengths = batch["words"].value_lengths().fill_null(0).to_numpy()
            sort_order = np.argsort(words.indices.to_numpy(), kind="stable")
            row_indices = np.repeat(np.arange(batch.num_rows), lengths)[sort_order]
            positions = sort_order - (np.cumsum(lengths) - lengths)[row_indices]

            is_new_word = np.diff(words.indices.to_numpy()[sort_order], prepend=-1) != 0
            is_new_posting = is_new_word | (np.diff(row_indices, prepend=-1) != 0)
            case_ids = batch["case_id"].take(row_indices[is_new_posting])
            positions_by_case = group_into_lists(
                pa.array(positions, pa.int32()), is_new_posting
            )
            postings = pa.StructArray.from_arrays(
                [case_ids, positions_by_case.value_lengths(), positions_by_case],
                ["case_id", "n_hits", "places"],
            )
            posting_lists = group_into_lists(postings, is_new_word[is_new_posting])
            inverted_index = pa.record_batch(
                [words.dictionary, posting_lists], ["word", "postings"]
            )
            yield inverted_index.take(pc.sort_indices(words.dictionary))

    tokenized = cases.select("case_id", split_cased_words("body").alias("words"))
    return tokenized.mapInArrow(invert_batches, _POSTING_LISTS_SCHEMA)
