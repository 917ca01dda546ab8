"""The two reporting views: quarter-hourly coverage, and hourly weather joined with generation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, try_divide, when

from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY, with_area_regions
from wattshed.functions.instants import HOUR, time_bucket_start
from wattshed.functions.local_time import (
    is_weekend,
    local_date,
    local_hour,
    local_season,
    season_from_date,
)
from wattshed.sources.feeds import KINDS, SOURCES

# Maps the zoom region columns of `pivot_coverage_and_zoom` to their standard names.
_ZOOM_COLUMNS = {
    "zoom_solar_mw": "solar_mw",
    "zoom_wind_mw": "wind_mw",
    "has_zoom_solar": "has_solar",
    "has_zoom_wind": "has_wind",
}


def filter_fact_by_region(
    fact: DataFrame, areas: DataFrame, region_column: str
) -> DataFrame:
    """Return the fact rows whose region is their area's `coverage_region` or `zoom_region`."""
    return (
        with_area_regions(fact, areas)
        .filter(col("region") == col(region_column))
        .select(fact.columns)
    )


def pivot_by_source(
    readings: DataFrame,
    keys: Sequence[str] = AREA_TIMESTAMP_KEY,
    sources: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Pivot one region's readings to summed `<source>_mw` and `has_<source>` per area and timestamp.

    Adds `<source>_dayahead_mw` if the input has forecasts. A single aggregation avoids one join per
    source. `keys` may include columns that are functionally dependent on the area and timestamp,
    and `sources` optionally maps each source name to a row predicate. Input without a `source`
    column is treated as already pivoted and returned unchanged.
    """
    if "source" not in readings.columns:
        return readings
    sources = sources or {kind: col("source") == kind for kind in KINDS}
    agg_exprs = []
    for source, is_source in sources.items():
        agg_exprs.append(
            F.sum(when(is_source, col("measured_mw"))).alias(f"{source}_mw")
        )
        agg_exprs.append(bool_or(is_source).alias(f"has_{source}"))
        if "dayahead_mw" in readings.columns:
            forecast = F.sum(when(is_source, col("dayahead_mw")))
            agg_exprs.append(forecast.alias(f"{source}_dayahead_mw"))
    return readings.groupBy(*keys).agg(*agg_exprs)


def pivot_coverage_and_zoom(readings: DataFrame, areas: DataFrame) -> DataFrame:
    """Apply `pivot_by_source` to each area's coverage region and zoom region in a single pass.

    Use `select_coverage_power` and `select_zoom_power` to split the result.
    """
    is_coverage, is_zoom = (
        col("region") == col(f"{prefix}_region") for prefix in ("coverage", "zoom")
    )
    sources = {kind: is_coverage & (col("source") == kind) for kind in KINDS}
    sources |= {f"zoom_{kind}": is_zoom & (col("source") == kind) for kind in SOURCES}
    region_readings = with_area_regions(readings, areas).filter(is_coverage | is_zoom)
    return pivot_by_source(region_readings, sources=sources).drop(
        "has_solar", "has_wind"
    )


def select_coverage_power(power_df: DataFrame) -> DataFrame:
    """Select the input for `coverage` from the result of `pivot_coverage_and_zoom`."""
    return power_df.drop(*_ZOOM_COLUMNS)


def select_zoom_power(power_df: DataFrame) -> DataFrame:
    """Select the zoom region's generation from the result of `pivot_coverage_and_zoom`.

    The result is valid input for `aggregate_hourly_generation` and `source_pairs`.
    """
    zoom_df = power_df.select(*AREA_TIMESTAMP_KEY, *_ZOOM_COLUMNS).withColumnsRenamed(
        _ZOOM_COLUMNS
    )
    return zoom_df.filter(col("has_solar") | col("has_wind"))


def with_coverage_ratio(power_df: DataFrame) -> DataFrame:
    """Add total renewable generation and its uncapped ratio to load.

    The total is null if solar or wind is null. The ratio is also null if load is zero or null.
    """
    return power_df.withColumn(
        "renewable_mw", col("solar_mw") + col("wind_mw")
    ).withColumn("coverage_ratio", try_divide("renewable_mw", "load_mw"))


def coverage(
    area_readings: DataFrame, keys: Sequence[str] = AREA_TIMESTAMP_KEY
) -> DataFrame:
    """Return load, solar, wind and the coverage ratio for every timestamp with a load row."""
    power_df = pivot_by_source(area_readings, keys).filter("has_load")
    return with_coverage_ratio(power_df.drop(*(f"has_{source}" for source in KINDS)))


def with_basic_calendar(df: DataFrame, time_zone: str) -> DataFrame:
    """Derive the local date, hour, weekend flag and season, which is cheaper than joining them."""
    return df.withColumn(
        "date_local", local_date("datetime_utc", time_zone)
    ).withColumns(
        {
            "hour": local_hour("datetime_utc", time_zone),
            "is_weekend": is_weekend("date_local"),
            "season": season_from_date("date_local"),
        }
    )


def covered(coverage_df: DataFrame) -> DataFrame:
    """Return the rows of the coverage view with a non-null coverage ratio."""
    return coverage_df.filter(col("coverage_ratio").isNotNull())


def source_pairs(
    readings: DataFrame, keys: Sequence[str] = AREA_TIMESTAMP_KEY
) -> DataFrame:
    """Return one region's solar and wind generation at the timestamps where both have a row."""
    paired_df = pivot_by_source(readings, keys).filter(
        col("has_solar") & col("has_wind")
    )
    return paired_df.select(*keys, "solar_mw", "wind_mw")


def resample_hourly(generation: DataFrame) -> DataFrame:
    """Compute mean generation per area, region, source and UTC hour, including partial hours."""
    hour = time_bucket_start("datetime_utc", HOUR).alias("hour_utc")
    return generation.groupBy("area_id", "region", "source", hour).agg(
        count("*").alias("n_rows"),
        count("measured_mw").alias("n_values"),
        avg("measured_mw").alias("mean_mw"),
    )


def aggregate_hourly_generation(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum one region's solar and wind generation per timestamp, then average per UTC hour.

    `extra_keys` are additional grouping columns that are functionally dependent on area and hour.
    """
    return (
        pivot_by_source(readings, [*AREA_TIMESTAMP_KEY, *extra_keys])
        .groupBy(
            "area_id",
            time_bucket_start("datetime_utc", HOUR).alias("datetime_utc"),
            *extra_keys,
        )
        .agg(
            avg("solar_mw").alias("solar_mw"),
            avg("wind_mw").alias("wind_mw"),
            (bool_or("has_solar") & bool_or("has_wind")).alias("has_both"),
        )
    )


def weather_hourly(
    zoom_weather: DataFrame, zoom_readings: DataFrame, time_zone: str
) -> DataFrame:
    """Join a region's weather at each hour with its generation over the following hour.

    Hours missing a weather, solar or wind row are dropped; null values are retained.
    """
    weather = zoom_weather.withColumn("season", local_season("datetime_utc", time_zone))
    return join_weather_and_generation(
        weather, aggregate_hourly_generation(zoom_readings)
    )


def join_weather_and_generation(
    weather: DataFrame,
    hourly_generation: DataFrame,
    keys: Sequence[str] = AREA_TIMESTAMP_KEY,
) -> DataFrame:
    """Join weather with the result of `aggregate_hourly_generation`, as in `weather_hourly`.

    `weather` must already have a `season` column.
    """
    return weather.join(hourly_generation.filter("has_both"), list(keys)).select(
        *AREA_TIMESTAMP_KEY,
        "season",
        "solar_mw",
        "wind_mw",
        "ssrd_w_m2",
        "wind_speed_ms",
    )
