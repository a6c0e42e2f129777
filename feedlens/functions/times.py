"""UTC date and time arithmetic for post timestamps."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    rlike,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

from feedlens.functions.numbers import floor_div

HOUR = timedelta(hours=1)
HALF_HOUR = timedelta(minutes=30)
DAY = timedelta(days=1)

# Creation times at or above this value (the year 2096) are milliseconds sent by mistake.
_MAX_EPOCH_SECONDS = 4e9

_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?\z"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and `timestamp`."""
    return floor_div(unix_micros(timestamp), to_micros(period))


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period."""
    return timestamp_micros(period_index(timestamp, period) * to_micros(period))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to `timestamp`, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return floor_div(unix_micros(end) - unix_micros(start), 1_000_000)


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to fractional epoch seconds, the unit of `created_utc`."""
    return unix_micros(timestamp) / 1e6


def day_start(day: date | None) -> Column:
    """Return midnight UTC at the start of the given date."""
    return timestamp_micros(unix_date(lit(day).cast("date")) * to_micros(DAY))


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def has_creation_time() -> Column:
    """Check that `created_utc` is in the valid range. Feeds also send 0, -1 and milliseconds."""
    return (col("created_utc") > 0) & (col("created_utc") < _MAX_EPOCH_SECONDS)


def created_at() -> Column:
    """Return a post's creation time truncated to seconds, or null if it is out of range."""
    return when(has_creation_time(), timestamp_seconds(floor("created_utc")))


def created_day() -> Column:
    """Return a post's UTC creation date, or null if it is out of range."""
    return utc_day(created_at()).alias("created_day")


def parse_iso_time(text: Column | str) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.ffffff]` as UTC. Other formats and invalid dates return null."""
    is_well_formed = rlike(text, lit(_ISO_TIME_PATTERN))
    return when(is_well_formed, concat(text, lit("Z")).try_cast("timestamp"))


def format_iso_time(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC as `YYYY-MM-DDTHH:MM:SS.ffffff`.

    The string is built from its components because `date_format` uses the session time zone.
    """

    def format_component(prefix: str, unit: timedelta, modulus: int) -> Column:
        digits = pmod(period_index(timestamp, unit), lit(modulus)).cast("string")
        return concat(lit(prefix), lpad(digits, len(str(modulus - 1)), "0"))

    return concat(
        utc_day(timestamp).cast("string"),
        format_component("T", HOUR, 24),
        format_component(":", timedelta(minutes=1), 60),
        format_component(":", timedelta(seconds=1), 60),
        format_component(".", timedelta(microseconds=1), 1_000_000),
    )
