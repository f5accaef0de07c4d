"""Functions for UTC `timestamp_ntz` values. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    minute,
    regexp_replace,
    second,
    substring_index,
    translate,
    trunc,
    unix_date,
    when,
)

from friperie.functions.expressions import ColumnOrName, column

_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"


def to_epoch(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to Unix epoch seconds, rounded down."""
    return (hour_number(timestamp) * 60 + minute(timestamp)) * 60 + second(timestamp)


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a timestamp."""
    return expr(_EPOCH) + column(seconds) * expr("interval '1' second")


def to_stamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyyMMdd_HHmmss for file names, dropping fractional seconds."""
    truncated = substring_index(column(timestamp).cast("string"), ".", 1)
    return translate(truncated, " -:", "_")


def from_stamp(text: ColumnOrName) -> Column:
    """Parse a yyyyMMdd_HHmmss string as a timestamp, returning null if it is invalid."""
    pattern = r"\A(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"
    iso = regexp_replace(text, pattern, "$1-$2-$3 $4:$5:$6")
    return when(column(text).rlike(pattern), iso.try_cast("timestamp_ntz"))


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(day_of(timestamp), "week")


def hour_number(timestamp: ColumnOrName) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return unix_date(day_of(timestamp)).cast("bigint") * 24 + hour(timestamp)
