"""Compare two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff two tables with unique keys, returning the keys, ``old``, ``new`` and ``outcome``.

    ``old`` and ``new`` are structs of the non-key columns, null where that side lacks the key. The
    outcome is ``added``, ``removed``, ``changed`` or ``kept``. Key and value comparisons are
    null-safe.
    """
    key = struct(*keys).alias("key")
    values = struct(old.drop(*keys).columns)
    before = old.select(key, values.alias("old"))
    after = new.select(key, values.alias("new"))
    outcome = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old") == col("new"), "kept")
        .otherwise("changed")
    )
    return before.join(after, "key", "full").select(
        "key.*", "old", "new", outcome.alias("outcome")
    )
