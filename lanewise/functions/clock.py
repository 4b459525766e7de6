"""Time arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    when,
)

from lanewise.config import MotionParams
from lanewise.rules import DAY_S, HOUR_S, MAX_UNIX_TIME


def is_valid_time(seconds: Column) -> Column:
    """Check that a sender's timestamp is in range. NaN sorts above every number, so it fails."""
    return (seconds >= 0) & (seconds < MAX_UNIX_TIME)


def is_near_valid_time(seconds: Column, tolerance_s: float) -> Column:
    """Check that a log time is within ``tolerance_s`` of the valid range; NaN and infinity fail."""
    return seconds.between(-tolerance_s, MAX_UNIX_TIME + tolerance_s)


def bucket_index(value: Column, width: float) -> Column:
    """Return the zero-based index of the fixed-width bucket that contains ``value``."""
    return floor(value / width)


def floor_to(value: Column, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    return bucket_index(value, width) * width


def window_starts(seconds: Column, params: MotionParams) -> Column:
    """Return an array of the start times of all sliding windows that contain the timestamp."""
    latest_start = floor_to(seconds, params.slide_s)
    return array(
        *(latest_start - offset for offset in range(0, params.window_s, params.slide_s))
    )


def event_time(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to microseconds, or null if invalid."""
    return when(is_valid_time(seconds), timestamp_micros(floor(seconds * 1e6)))


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(bucket_index(seconds, DAY_S).cast("int"))


def utc_hour(seconds: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return pmod(bucket_index(seconds, HOUR_S), 24).cast("int")


def format_duration(seconds: Column) -> Column:
    """Format a duration in the largest whole unit that fits; return null for one day or more."""

    def format_in_unit(unit_s: int, unit: str) -> Column:
        return concat(bucket_index(seconds, unit_s).cast("string"), lit(f" {unit}"))

    return (
        when(seconds < 60, format_in_unit(1, "seconds"))
        .when(seconds < HOUR_S, format_in_unit(60, "minutes"))
        .when(seconds < DAY_S, format_in_unit(HOUR_S, "hours"))
    )
