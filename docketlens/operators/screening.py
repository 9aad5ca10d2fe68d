"""Prefilter rows that cannot match a join to reduce its shuffle.

A batch looks up some of the keys of a much larger table. When there are too many keys to broadcast,
a Bloom filter of them still fits. The filter is *blocked* (Putze, Sanders and Singler, WEA 2007):
all bits for a key fall in one 64-bit word. It can therefore be an ordinary table, built by an
aggregation and applied with a broadcast join, with its size fixed in advance.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    lit,
    pmod,
    xxhash64,
)

from docketlens.operators.id_sets import BITS, BITS_PER_WORD, WORD, bit_mask
from docketlens.operators.sizing import is_small, small_table_bytes

# Size of one filter word stored as a row of two numbers, as estimated by ``is_small``.
_WORD_BYTES = 24
# The false positive rate is under 0.01% at one key per word and about 40% at this limit.
_MAX_KEYS_PER_WORD = 32
_MAX_BITS_PER_KEY = 6


def _bloom_word_and_mask(
    key_col: str, n_words: int, n_bits: int
) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key."""
    key_hash = xxhash64(key_col)
    masks = (bit_mask(xxhash64(key_hash, lit(seed))) for seed in range(n_bits))
    return pmod(key_hash, lit(n_words)).alias(WORD), reduce(Column.bitwiseOR, masks)


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Keep the rows whose ``key_col`` may be in ``keys``, using a broadcast filter.

    ``df`` is not shuffled. False positives are possible, so an exact join or aggregation must
    follow. The result is exact if ``keys`` passes ``is_small``. If the keys would saturate even the
    largest broadcastable Bloom filter, all rows are kept. ``keys`` is scanned twice, and
    ``key_col`` must have the same type in both DataFrames.
    """
    keys = keys.select(key_col)
    if is_small(keys):
        return df.join(broadcast(keys), key_col, "left_semi").select(df.columns)
    n_keys = keys.agg(approx_count_distinct(key_col)).first()[0] + 1
    max_words = small_table_bytes(df.sparkSession) // _WORD_BYTES
    if n_keys > _MAX_KEYS_PER_WORD * max_words:
        return df
    n_words = min(max_words, n_keys)
    n_bits = min(BITS_PER_WORD * n_words // (2 * n_keys), _MAX_BITS_PER_KEY)
    word_index, mask = _bloom_word_and_mask(key_col, n_words, n_bits)
    bloom_filter = keys.groupBy(word_index).agg(bit_or(mask).alias(BITS))
    probed = df.select("*", word_index).join(broadcast(bloom_filter), WORD)
    return probed.filter(mask.bitwiseAND(bitwise_not(BITS)) == 0).select(df.columns)
