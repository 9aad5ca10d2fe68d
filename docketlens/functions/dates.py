"""Column expressions for parsing decision dates.

Decision dates are stored as raw source strings, which may be partial (``2016-01``) or invalid
(``2016-02-30``). A plain cast would fill in the missing day for the first and fail on the second.
These functions return null unless the string contains a valid value for the requested date part.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    regexp_extract,
    rlike,
    substring,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def decision_year(date: Column | str) -> Column:
    """Extract the year as an integer if the string starts with four digits."""
    return when(rlike(date, lit(r"\A[0-9]{4}")), substring(date, 1, 4).try_cast("int"))


def decision_month(date: Column | str) -> Column:
    """Extract the ``yyyy-MM`` prefix if it is a valid month."""
    has_valid_month = rlike(date, lit(r"\A[0-9]{4}-(0[1-9]|1[0-2])"))
    return when(has_valid_month, substring(date, 1, 7))


def calendar_day(date: Column | str) -> Column:
    """Parse the string if it is a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return regexp_extract(date, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0).try_cast(
        "date"
    )


def month_to_index(month: Column | str) -> Column:
    """Convert a ``yyyy-MM`` month to an integer index where consecutive months differ by 1."""
    return (
        substring(month, 1, 4).cast("int") * 12 + substring(month, 6, 2).cast("int") - 1
    )


def index_to_month(month_index: Column) -> Column:
    """Convert a month index back to ``yyyy-MM``. Inverse of ``month_to_index``."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def year_partition(date: Column | str) -> Column:
    """Return the partition value for a decision date: its year, or -1 if it has none."""
    return coalesce(decision_year(date), lit(-1))
