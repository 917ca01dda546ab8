"""Column expressions for parsing, comparing and truncating timestamps."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_extract,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
    zeroifnull,
)

from wattshed.settings import Bounds

QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Positions and allowed values of the separators in `YYYY-MM-DDTHH:MM:SS`.
_SEPARATOR_POSITIONS = (5, 8, 11, 14, 17)
_SEPARATORS = ("--T::", "-- ::")
_UTC_SUFFIXES = ("+00:00", "Z", "")
_OFFSET_PATTERN = r"^[+-](?:[01]\d|2[0-3]):[0-5]\d\z"
# Capture groups: wall-clock time, offset sign, offset hours and offset minutes.
_LENIENT_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?\z"
)


def to_seconds(duration: timedelta) -> int:
    """Convert a duration to whole seconds."""
    return int(duration.total_seconds())


def epoch_timestamp_ntz() -> Column:
    """Return the Unix epoch as a timestamp without a time zone."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_instant(text: Column) -> Column:
    """Strictly parse `YYYY-MM-DD`, `T` or a space, `HH:MM:SS`, then `Z`, `[+-]HH:MM` or nothing (UTC).

    Any other format returns null, whereas a plain cast would accept partial dates and interpret
    them in the session time zone. This runs on every raw reading, so the common formats avoid
    regexes and time zone lookups: the format is validated here, and the digits by the cast.
    """
    text_bytes = text.cast("binary")

    def substring(start: int, length: int) -> Column:
        return text_bytes.substr(start, length).cast("string")

    separators = concat(
        *(text_bytes.substr(position, 1) for position in _SEPARATOR_POSITIONS)
    )
    has_valid_format = separators.cast("string").isin(*_SEPARATORS) & substring(
        19, 1
    ).between("0", "9")
    wall_clock_seconds = (
        substring(1, 19).try_cast("timestamp_ntz") - epoch_timestamp_ntz()
    ).cast("long")

    suffix = substring(20, 7)
    sign = when(suffix.startswith("-"), -1).otherwise(1)
    parsed_offset = sign * (
        substring(21, 2).cast("int") * 60 + substring(24, 2).cast("int")
    )
    is_utc = suffix.isin(*_UTC_SUFFIXES)
    offset_minutes = when(is_utc, 0).when(suffix.rlike(_OFFSET_PATTERN), parsed_offset)
    return when(
        has_valid_format, timestamp_seconds(wall_clock_seconds - offset_minutes * 60)
    )


def parse_loose_instant(text: Column) -> Column:
    """Parse like `parse_instant`, but with optional seconds and up to microsecond precision.

    The offset may also be `[+-]HHMM` or `[+-]HH`. The regex runs only when strict parsing fails.
    """
    wall_clock, sign, hours, minutes = (
        regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, n) for n in (1, 2, 3, 4)
    )
    wall_clock_seconds = (
        wall_clock.try_cast("timestamp_ntz") - epoch_timestamp_ntz()
    ).cast("decimal(18, 6)")
    offset_seconds = (
        zeroifnull(hours.try_cast("int")) * 3600
        + zeroifnull(minutes.try_cast("int")) * 60
    )
    fallback = timestamp_seconds(
        wall_clock_seconds
        - when(sign == "-", -offset_seconds).otherwise(offset_seconds)
    )
    return coalesce(parse_instant(text), fallback)


def may_be_within_bounds(text: str, bounds: Bounds) -> Column:
    """Build a prefilter on unparsed timestamps that never rejects one within the bounds.

    A timestamp string starts with its date, and UTC offsets are under a day. The filter is thus a
    string range padded by a day on each side, which lets Parquet skip row groups and pages.
    """
    start_ordinal, end_ordinal = (bound.toordinal() for bound in bounds)
    first_date = date.fromordinal(max(start_ordinal - 1, date.min.toordinal()))
    last_date = date.fromordinal(min(end_ordinal + 1, date.max.toordinal()))
    # The tilde sorts after any character that can follow the date.
    return (col(text) >= first_date.isoformat()) & (
        col(text) < f"{last_date.isoformat()}~"
    )


def within(timestamp_col: str, bounds: Bounds) -> Column:
    """Check whether a timestamp is in a half-open range; supports Parquet predicate pushdown."""
    start, end = bounds
    return (col(timestamp_col) >= lit(start)) & (col(timestamp_col) < lit(end))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed whole seconds, unaffected by daylight saving time (DST) transitions."""
    return unix_seconds(end) - unix_seconds(start)


def time_bucket_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / to_seconds(interval))


def time_bucket_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC hour, day or other fixed interval."""
    return timestamp_seconds(
        time_bucket_index(timestamp, interval) * to_seconds(interval)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")
