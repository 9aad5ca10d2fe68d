"""Joins between a narrow table and wide text rows that never shuffle the wide side.

Attributes of a page or case, such as its id or whether to keep it, are computed from its keys
alone. These joins then send the result to the task that reads the text, regardless of table size.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from docketlens.operators.id_sets import WORD, is_bit_set, pack_ids, bitmap_word_key
from docketlens.operators.joins import shuffle_join
from docketlens.operators.sizing import is_small
from docketlens.sources.workspace import HOME, materialize, park

# Broadcasting saves no write if the rows are already checkpointed by ``park``, so the lookup table
# must be smaller by this factor for a broadcast to be worthwhile.
_CHECKPOINT_EXPANSION_FACTOR = 16
_MAX_RANGE_FILTER_IDS = 10_000
_MAX_FILTER_RANGES = 16


def lookup_in_place(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide rows to a narrow lookup table that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``lookup`` is broadcast if it
    passes ``is_small``. Otherwise ``df`` is checkpointed with ``park``, unless it already was, and
    each of its files is joined to only the lookup rows for the keys it contains. A hot key then
    costs one row per file, and each task holds only the lookup rows that its own files need.
    """
    keys = [on] if isinstance(on, str) else list(on)
    is_checkpointed = HOME in df.columns
    if is_small(lookup, _CHECKPOINT_EXPANSION_FACTOR if is_checkpointed else 1):
        return df.join(broadcast(lookup), keys, how)
    if not is_checkpointed:
        return lookup_in_place(park(df), lookup, keys, how).drop(HOME)
    lookup_by_file = materialize(
        shuffle_join(df.select(HOME, *keys).distinct(), lookup, keys)
    )
    return df.join(lookup_by_file.hint("shuffle_hash"), [HOME, *keys], how)


def _build_range_filter(id_col: str, values: Sequence[int]) -> Column:
    """Build a predicate that covers all values with a few ranges, excluding the widest gaps."""
    values = sorted(set(values))
    gap_indices = sorted(range(1, len(values)), key=lambda i: values[i - 1] - values[i])
    boundaries = sorted({0, *gap_indices[: _MAX_FILTER_RANGES - 1], len(values)})
    ranges = ((values[start], values[stop - 1]) for start, stop in pairwise(boundaries))
    return expr(
        " OR ".join(f"`{id_col}` BETWEEN {lo}L AND {hi}L" for lo, hi in ranges)
        or "false"
    )


def filter_by_ids(df: DataFrame, ids: DataFrame, listed: bool = True) -> DataFrame:
    """Keep the rows that match a materialized id table, or exclude them if ``listed`` is false.

    Every column of ``ids`` is a key, and the last is an integer id. When keeping a small set of
    ids, range predicates are also pushed down so that Parquet can skip the rows between them. Id
    sets too large to broadcast fall back to ``filter_by_bitmap``.
    """
    id_col = ids.columns[-1]
    if is_small(ids):
        if (
            listed
            and len(id_rows := ids.select(id_col).take(_MAX_RANGE_FILTER_IDS))
            < _MAX_RANGE_FILTER_IDS
        ):
            df = df.filter(_build_range_filter(id_col, [row[0] for row in id_rows]))
        filtered = df.join(
            broadcast(ids), ids.columns, "left_semi" if listed else "left_anti"
        )
        return filtered.select(df.columns)
    return filter_by_bitmap(df, ids, listed)


def filter_by_bitmap(df: DataFrame, ids: DataFrame, listed: bool = True) -> DataFrame:
    """Like ``filter_by_ids``, for large id sets, which are read once and need not be materialized.

    Ids are packed into a bitmap, so a run of 64 takes the space of one. ``df`` is checkpointed with
    ``park`` only if the bitmap is still too large to broadcast.
    """
    *group_cols, id_col = ids.columns
    bitmap = materialize(pack_ids(ids))
    joined = lookup_in_place(
        df.select("*", bitmap_word_key(id_col)), bitmap, [*group_cols, WORD], "left"
    )
    return joined.filter(is_bit_set(id_col) == listed).select(df.columns)
