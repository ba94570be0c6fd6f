"""Log timestamps as epoch milliseconds.

Times are represented internally as integers and converted to timestamps or dates only on output,
so results don't depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    regexp_like,
    rpad,
    substring,
    unix_date,
    weekday,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# A thread that logs nothing for longer than this is considered idle rather than slow.
IDLE_MS = MINUTE_MS

# MM-dd-yy HH:mm:ss:SSS, with a fraction of one to three digits.
_TIMESTAMP_PATTERN = r"\A\d\d-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d:\d{1,3}\z"


def parse_millis(ts_text: Column | str) -> Column:
    """Parse `MM-dd-yy HH:mm:ss:SSS` (UTC, years 2000-2099) to epoch millis, or null if invalid."""
    year = substring(ts_text, 7, 2)
    month_day = substring(ts_text, 1, 5)
    date = concat(lit("20"), year, lit("-"), month_day).try_cast("date")
    millis = (
        unix_date(date).cast("bigint") * DAY_MS
        + substring(ts_text, 10, 2).try_cast("int") * HOUR_MS
        + substring(ts_text, 13, 2).try_cast("int") * MINUTE_MS
        + substring(ts_text, 16, 2).try_cast("int") * SECOND_MS
        + rpad(substring(ts_text, 19, 3), 3, "0").try_cast("int")
    )
    return when(regexp_like(ts_text, lit(_TIMESTAMP_PATTERN)), millis)


def period_start(epoch_time: Column, interval: int) -> Column:
    """Floor an epoch time to a multiple of `interval`, given in the same unit."""
    return epoch_time - pmod(epoch_time, lit(interval))


def utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(millis / DAY_MS).cast("int"))


def utc_monday(millis: Column) -> Column:
    """Return the start date (Monday) of the UTC week containing `millis`."""
    date = utc_date(millis)
    return date_sub(date, weekday(date))


def working_gap() -> Column:
    """Return an entry's `time_diff_ms`, or null if it exceeds the idle threshold."""
    gap = col("time_diff_ms")
    return when(gap <= IDLE_MS, gap)
