"""Build dimension tables from the keys present in the fact tables.

The input is an *observations* DataFrame with columns `area_id`, `datetime_utc`, `region` and
`source`. It may contain duplicates, and load and weather are also treated as sources.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    day,
    explode,
    hour,
    lit,
    minute,
    month,
    weekday,
    when,
    year,
)

from wattshed.functions.local_time import (
    is_weekend,
    season_from_date,
    to_local_timestamp,
)
from wattshed.operators.columns import create_literal_df, union_all
from wattshed.sources.feeds import KINDS, SOURCES
from wattshed.sources.folders import checkpoint

_OBSERVATION_KEY = ("area_id", "datetime_utc", "region", "source")
_FEEDS = (*KINDS, "weather")


def get_fact_observations(
    load_df: DataFrame, generation_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Union the observation keys of the three fact tables and add an `is_generation` flag."""
    fact_dfs = (
        load_df.withColumn("source", lit("load")),
        generation_df,
        weather_df.withColumn("source", lit("weather")),
    )
    return union_all(
        df.select(*_OBSERVATION_KEY, lit(df is generation_df).alias("is_generation"))
        for df in fact_dfs
    )


def get_feed_observations(
    valid_readings_df: DataFrame, regional_cells_df: DataFrame
) -> DataFrame:
    """Derive the observation keys directly from the feeds, without building the fact tables.

    This is safe because the keys do not depend on which version deduplication keeps.
    """
    regions = (
        when(col("kind") == "load", array("coverage_region"))
        .when(col("kind") == "solar", array("region"))
        .otherwise(array("region", "coverage_region"))
    )
    electricity_df = valid_readings_df.select(
        "area_id", "datetime_utc", explode(regions), "kind"
    )
    weather_df = regional_cells_df.select(
        "area_id", "valid_time", "region", lit("weather")
    )
    return electricity_df.union(weather_df).toDF(*_OBSERVATION_KEY)


def get_distinct_timestamps(observations_df: DataFrame) -> DataFrame:
    """Return the distinct timestamps across all areas. Gaps are not filled."""
    return observations_df.select("datetime_utc").distinct()


def dim_datetime(observations_df: DataFrame, time_zone: str) -> DataFrame:
    """Build the datetime dimension with local calendar attributes for each observed timestamp."""
    return with_calendar_attributes(get_distinct_timestamps(observations_df), time_zone)


def with_calendar_attributes(df: DataFrame, time_zone: str) -> DataFrame:
    """Add all local calendar columns derived from `datetime_utc`. Monday is weekday 0."""
    local_ts = col("datetime_local")
    local_date = col("date_local")
    return (
        df.withColumn("datetime_local", to_local_timestamp("datetime_utc", time_zone))
        .withColumn("date_local", local_ts.cast("date"))
        .withColumns(
            {
                "year": year(local_date),
                "month": month(local_date),
                "day": day(local_date),
                "hour": hour(local_ts),
                "minute": minute(local_ts),
                "weekday": weekday(local_date),
                "is_weekend": is_weekend(local_date),
                "season": season_from_date(local_date),
            }
        )
    )


def dim_region(observations_df: DataFrame) -> DataFrame:
    """Build the region dimension: one row per observed area and region, with `has_<feed>` flags."""
    return observations_df.groupBy("area_id", "region").agg(
        *(bool_or(col("source") == feed).alias(f"has_{feed}") for feed in _FEEDS)
    )


def dim_source(spark: SparkSession) -> DataFrame:
    """Build the source dimension with one row per generation source."""
    return create_literal_df(spark, [{"source": source} for source in SOURCES])


@dataclass(frozen=True)
class DimensionKeys:
    """The distinct timestamps and distinct feed keys of the observations, as separate DataFrames."""

    instants: DataFrame
    feeds: DataFrame

    @classmethod
    def of(cls, observations_df: DataFrame) -> DimensionKeys:
        """Compute both key sets in a single pass using grouping sets."""
        ts_cols = ["datetime_utc"]
        feed_cols = observations_df.drop(*ts_cols).columns
        keys_df = checkpoint(
            observations_df.groupingSets(
                [ts_cols, feed_cols], *ts_cols, *feed_cols
            ).count()
        )
        has_timestamp = col("datetime_utc").isNotNull()
        return cls(
            keys_df.filter(has_timestamp).select(ts_cols),
            keys_df.filter(~has_timestamp).select(feed_cols),
        )

    def dimensions(self, time_zone: str) -> dict[str, DataFrame]:
        """Return the three dimension tables, keyed by table name."""
        return {
            "dim_datetime": with_calendar_attributes(self.instants, time_zone),
            "dim_region": dim_region(self.feeds),
            "dim_source": dim_source(self.feeds.sparkSession),
        }

    def extending(self, existing_dims: Mapping[str, DataFrame]) -> DimensionKeys:
        """Return the union of these keys and the keys of the existing dimension tables."""
        feed_names = array(*(when(col(f"has_{feed}"), feed) for feed in _FEEDS))
        feeds_df = existing_dims["dim_region"].withColumn(
            "source", explode(array_compact(feed_names))
        )
        timestamps_df = get_distinct_timestamps(
            union_all([self.instants, existing_dims["dim_datetime"]])
        )
        return DimensionKeys(timestamps_df, union_all([self.feeds, feeds_df]))


def build_dimensions(
    observations_df: DataFrame, time_zone: str
) -> dict[str, DataFrame]:
    """Build the three dimension tables, keyed by name, in a single pass over the observations."""
    return DimensionKeys.of(observations_df).dimensions(time_zone)
