"""Date, epoch time and duration functions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    nullifzero,
    pmod,
    substr,
    timestamp_add,
    timestamp_diff,
    unix_seconds,
    when,
)

from demoyard.functions import ColumnOrName, as_column
from demoyard.functions.text import concat_parts

NOT_AVAILABLE = "N/A"

# The Gregorian calendar repeats every 400 years.
CYCLE_YEARS = 400
CYCLE_MILLIS = 146_097 * 86_400_000


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is malformed or invalid."""
    text = as_column(text)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def epoch_micros(utc_time: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ value, interpreted as UTC, to epoch microseconds."""
    return timestamp_diff("MICROSECOND", _epoch(), utc_time)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def format_millis(millis: ColumnOrName) -> Column:
    """Format epoch milliseconds as `yyyy-MM-dd HH:mm:ss` in UTC, or `N/A` if null or zero."""
    epoch_ms = nullifzero(millis)
    # Count full 400-year cycles separately, since a bigint can exceed the timestamp range.
    offset_ms = pmod(epoch_ms, lit(CYCLE_MILLIS))
    timestamp = timestamp_add("SECOND", floor(offset_ms / 1000), _epoch())
    cycles = F.round(epoch_ms / CYCLE_MILLIS - offset_ms / CYCLE_MILLIS).cast("bigint")
    year = format_string("%04d", F.year(timestamp) + cycles * CYCLE_YEARS)
    formatted = concat(year, substr(timestamp.cast("string"), lit(5)))
    return coalesce(formatted, lit(NOT_AVAILABLE))


def format_duration(start_millis: ColumnOrName, end_millis: ColumnOrName) -> Column:
    """Format elapsed time as `42s`, `2.0m` or `1.5h`, or `N/A` if either input is null or zero.

    Uses decimal arithmetic so that ties are exact, and rounds them half to even.
    """
    millis = nullifzero(end_millis).cast("decimal(24,4)") - nullifzero(start_millis)

    def format_in_unit(unit_millis: int, decimals: int, suffix: str) -> Column:
        return concat_parts(
            bround(millis / unit_millis, decimals).cast("string"), suffix
        )

    formatted = (
        when(millis < 60_000, format_in_unit(1000, 0, "s"))
        .when(millis < 3_600_000, format_in_unit(60_000, 1, "m"))
        .otherwise(format_in_unit(3_600_000, 1, "h"))
    )
    return coalesce(formatted, lit(NOT_AVAILABLE))
