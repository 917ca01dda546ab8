"""Streaming job for the regional weather series."""

from pyspark.sql import DataFrame

from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY
from wattshed.cleaning.regions import RegionLookup
from wattshed.cleaning.weather import (
    compute_regional_means_from_raw,
    filter_relevant_cells,
)
from wattshed.jobs.incremental import IncrementalView, VersionedTable
from wattshed.settings import DEFAULTS, Settings
from wattshed.sources.feeds import Feeds
from wattshed.streaming.runner import StreamJob

REGIONAL_WEATHER = VersionedTable("regional_weather", AREA_TIMESTAMP_KEY)


def regional_weather_job(feeds: Feeds, settings: Settings = DEFAULTS) -> StreamJob:
    """Build the job that maintains `REGIONAL_WEATHER`, recomputing each area-hour with new cells."""
    region_lookup = RegionLookup(feeds.read("region_boxes"))

    def build_series(log_df: DataFrame) -> DataFrame:
        return compute_regional_means_from_raw(
            log_df.withColumnRenamed("datetime_utc", "valid_time"), region_lookup
        )

    cells_df = filter_relevant_cells(
        feeds.stream("weather_cells"), region_lookup, settings.utc_bounds
    )
    weather_view = IncrementalView(REGIONAL_WEATHER, build_series)
    return StreamJob(
        cells_df.withColumnRenamed("valid_time", "datetime_utc"), weather_view.absorb
    )
