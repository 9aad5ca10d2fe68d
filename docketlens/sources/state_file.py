"""Parse the states CSV file: a header followed by one 17-field record per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    get,
    isnotnull,
    lit,
    when,
)

N_FIELDS = 17

# Output columns mapped to their 0-based CSV field indexes.
STATE_FIELDS = {
    "state_name": 1,
    "state_abbr": 2,
    "press_abbr": 10,
    "census_region": 13,
    "census_division": 15,
    "state_circuit": 16,
}

# The CSV reader returns null for both missing and empty fields, so count fields with a regex.
_HAS_ALL_FIELDS = rf'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,){{{N_FIELDS - 1}}}'


def scan_states_csv(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into a ``fields`` array of 17 strings, or null if it has fewer.

    Quotes are escaped by doubling, backslashes are literal, and empty fields remain ``''``.
    """
    names = [f"field_{index}" for index in range(N_FIELDS)]
    record = from_csv(
        "line", ", ".join(f"{name} string" for name in names), {"escape": '"'}
    )
    fields = array(*(coalesce(f"record.{name}", lit("")) for name in names))
    return (
        lines.filter(col("line_no") > lines.agg(F.min("line_no")).scalar())
        .withColumn("record", record)
        .withColumn("fields", when(col("line").rlike(_HAS_ALL_FIELDS), fields))
        .drop("record")
    )


def project_states(records: DataFrame) -> DataFrame:
    """Select ``line_no`` and the six ``STATE_FIELDS`` columns from each complete record."""
    state_columns = [
        get("fields", index).alias(name) for name, index in STATE_FIELDS.items()
    ]
    return records.filter(isnotnull("fields")).select("line_no", *state_columns)
