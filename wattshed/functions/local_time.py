"""Column expressions for local dates, hours, weekends and seasons."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    from_utc_timestamp,
    get,
    lit,
    month,
    pmod,
    substring,
    timestamp_add,
    unix_micros,
    weekday,
)

from wattshed.functions.instants import (
    HOUR,
    time_bucket_index,
    utc_date,
    epoch_timestamp_ntz,
)

# Meteorological seasons: three months each, starting in December.
SEASONS = ("winter", "spring", "summer", "autumn")

# First and last local hour of the late-afternoon demand peak.
EVENING_PEAK_HOURS = (16, 19)


def to_local_timestamp(timestamp: Column | str, time_zone: str) -> Column:
    """Convert to local time without a zone. It repeats when DST ends, so never join on it."""
    micros = unix_micros(from_utc_timestamp(timestamp, time_zone))
    return timestamp_add("MICROSECOND", micros, epoch_timestamp_ntz())


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the local date of a timestamp."""
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def local_hour(timestamp: Column | str, time_zone: str) -> Column:
    """Return the local hour of a timestamp, from 0 to 23."""
    return pmod(
        time_bucket_index(from_utc_timestamp(timestamp, time_zone), HOUR), 24
    ).cast("int")


def is_weekend(date_col: Column | str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(date_col) >= 5


def season_from_date(date_col: Column | str) -> Column:
    """Return the season of a date."""
    return get(lit(list(SEASONS)), (month(date_col) % 12 / 3).cast("int"))


def local_season(timestamp: Column | str, time_zone: str) -> Column:
    """Return the season of a timestamp's local date."""
    return season_from_date(local_date(timestamp, time_zone))


def season_order(season_col: str = "season") -> Column:
    """Return a season's sort key, from 1 for winter to 4 for autumn."""
    return array_position(lit(list(SEASONS)), col(season_col)).cast("int")


def is_evening_peak(hour_col: str = "hour") -> Column:
    """Check whether a local hour falls in the late-afternoon demand peak."""
    return col(hour_col).between(*EVENING_PEAK_HOURS)


def rollup_period_labels(month_start_col: str) -> Column:
    """Return the periods that a month rolls up into, such as ['2024-07', '2024', 'all']."""
    date_str = col(month_start_col).cast("string")
    return array(substring(date_str, 1, 7), substring(date_str, 1, 4), lit("all"))
