"""Aggregate the hourly weather grid into one time series per region."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from wattshed.cleaning.regions import RegionLookup
from wattshed.functions.instants import within
from wattshed.functions.measures import (
    cell_weight,
    finite,
    hourly_joules_to_watts,
    wind_speed,
)
from wattshed.functions.statistics import weighted_mean
from wattshed.operators.spread import PartitionPlan, file_partition_keys
from wattshed.operators.versions import get_latest_records_partitioned
from wattshed.settings import Bounds
from wattshed.sources.feeds import GRID_VARIABLES

AREA_HOUR_KEY = ("area_id", "valid_time")
CELL_HOUR_KEY = (*AREA_HOUR_KEY, "latitude", "longitude")
SERIES_VARIABLES = ("ssrd", "u10", "v10", "wind_speed")


def get_latest_cells(
    raw_cells: DataFrame, partition_plan: PartitionPlan | None = None
) -> DataFrame:
    """Return the latest record per cell and hour, with the wind speed added.

    Speed is computed per cell, before any averaging, so that opposing winds do not cancel out.
    """
    return (
        get_latest_records_partitioned(
            raw_cells,
            AREA_HOUR_KEY,
            ["latitude", "longitude"],
            GRID_VARIABLES,
            partition_plan,
        )
        .select(
            *CELL_HOUR_KEY, *(finite(col(name)).alias(name) for name in GRID_VARIABLES)
        )
        .withColumn("wind_speed", wind_speed(col("u10"), col("v10")))
    )


def compute_regional_means(
    cells: DataFrame,
    region_lookup: RegionLookup,
    partition_plan: PartitionPlan | None = None,
) -> DataFrame:
    """Compute surface-weighted means per area, region and hour. Cells must be deduplicated first."""
    return (
        region_lookup.assign(cells.withColumn("weight", cell_weight()))
        .groupBy(
            "area_id",
            "region",
            "valid_time",
            *file_partition_keys(partition_plan, AREA_HOUR_KEY),
        )
        .agg(
            count("*").alias("n_cells"),
            *(weighted_mean(name, "weight").alias(name) for name in SERIES_VARIABLES),
        )
        .select("area_id", "region", "valid_time", "n_cells", *SERIES_VARIABLES)
        .withColumnRenamed("valid_time", "datetime_utc")
    )


def filter_relevant_cells(
    raw_cells: DataFrame, region_lookup: RegionLookup, bounds: Bounds
) -> DataFrame:
    """Keep only the raw rows that can affect a regional series, to avoid shuffling the rest."""
    return region_lookup.covered(raw_cells.filter(within("valid_time", bounds)))


def compute_regional_means_from_raw(
    raw_cells: DataFrame,
    region_lookup: RegionLookup,
    partition_plan: PartitionPlan | None = None,
) -> DataFrame:
    """Deduplicate raw cells to their latest version, then apply `compute_regional_means`.

    Deduplication distributes an hour's cells across all tasks, making partial aggregation
    ineffective. Repartitioning by area and hour shuffles each cell once instead of once per box,
    and the grid size bounds the rows per key. With a `partition_plan`, the cells are already
    co-located.
    """
    cells = get_latest_cells(raw_cells, partition_plan)
    return compute_regional_means(
        cells if partition_plan else cells.repartition(*AREA_HOUR_KEY),
        region_lookup,
        partition_plan,
    )


def regional_weather(
    raw_cells: DataFrame,
    boxes: DataFrame,
    bounds: Bounds,
    partition_plan: PartitionPlan | None = None,
) -> DataFrame:
    """Compute the hourly weather series of every region within the time bounds."""
    cells = raw_cells.filter(within("valid_time", bounds))
    region_lookup = RegionLookup.indexed(cells, boxes)
    return compute_regional_means_from_raw(
        region_lookup.covered(cells), region_lookup, partition_plan
    )


def build_weather_fact(series: DataFrame, bounds: Bounds) -> DataFrame:
    """Filter the regional series to the period, add unit suffixes and derive radiation in watts."""
    return series.filter(within("datetime_utc", bounds)).select(
        "area_id",
        "datetime_utc",
        "region",
        col("ssrd").alias("ssrd_j_m2"),
        hourly_joules_to_watts(col("ssrd")).alias("ssrd_w_m2"),
        col("u10").alias("u10_ms"),
        col("v10").alias("v10_ms"),
        col("wind_speed").alias("wind_speed_ms"),
    )
