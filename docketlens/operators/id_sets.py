"""Bitmap-encoded id sets.

Every column of an id table is a key, and the last is an integer id. Pages and downloads are
numbered in ingestion order, so their ids form long contiguous runs. Each bitmap *word* covers 64
consecutive ids, and ids are packed into words map-side, before any shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
)

WORD, BITS = "_word", "_bits"
BITS_PER_WORD = 64


def _place(id_col: Column | str) -> Column:
    return pmod(id_col, lit(BITS_PER_WORD)).cast("int")


def bitmap_word_key(id_col: str) -> Column:
    """Return the key of an id's bitmap word, which is the lowest id that the word covers."""
    return (col(id_col) - _place(id_col)).alias(WORD)


def bit_mask(id_col: Column | str) -> Column:
    """Return a mask with only the id's bit set."""
    return call_function("shiftleft", lit(1).cast("long"), _place(id_col))


def is_bit_set(id_col: str) -> Column:
    """Return whether the id's bit is set in ``BITS``, treating null as false."""
    return getbit(BITS, _place(id_col)).eqNullSafe(1)


def pack_ids(ids: DataFrame) -> DataFrame:
    """Pack ids into one row per non-empty word, with the other keys, ``WORD`` and ``BITS``."""
    *group_cols, id_col = ids.columns
    return ids.groupBy(*group_cols, bitmap_word_key(id_col)).agg(
        bit_or(bit_mask(id_col)).alias(BITS)
    )


def subtract_ids(ids: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the distinct ids that are not in ``excluded_ids``, ignoring null ids.

    Uses a single aggregation and no join, so either side may contain any number of duplicates.
    """
    *group_cols, id_col = ids.columns
    mask = bit_mask(id_col)
    empty_mask = lit(0).cast("long")
    candidates = ids.select(
        *group_cols,
        bitmap_word_key(id_col),
        mask.alias("_offered"),
        empty_mask.alias("_taken")
    )
    combined = candidates.union(
        excluded_ids.select(*group_cols, bitmap_word_key(id_col), empty_mask, mask)
    )
    difference = bit_or("_offered").bitwiseAND(bitwise_not(bit_or("_taken")))
    bitmap = (
        combined.groupBy(*group_cols, WORD)
        .agg(difference.alias(BITS))
        .filter(col(BITS) != 0)
    )
    bit_positions = bitmap.withColumn(
        "_place", explode(sequence(lit(0), lit(BITS_PER_WORD - 1)))
    )
    decoded_id = (col(WORD) + col("_place")).alias(id_col)
    return bit_positions.filter(is_bit_set("_place")).select(*group_cols, decoded_id)
