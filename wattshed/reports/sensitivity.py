"""Sensitivity reports: how output correlates with weather. All take the hourly weather view."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rank, when

from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY
from wattshed.functions.measures import round_for_comparison
from wattshed.functions.statistics import pearson
from wattshed.operators.columns import explode_variants
from wattshed.operators.ranking import RankSpec, compute_ranks
from wattshed.settings import Thresholds

# Maps each source to its (weather column, output column) pair.
WEATHER_AND_OUTPUT = {
    "solar": ("ssrd_w_m2", "solar_mw"),
    "wind": ("wind_speed_ms", "wind_mw"),
}

RANKED_COLUMNS = {
    "solar_rank": "solar_mw",
    "ssrd_rank": "ssrd_w_m2",
    "wind_rank": "wind_mw",
    "speed_rank": "wind_speed_ms",
}


def unpivot_by_source(hourly_df: DataFrame) -> DataFrame:
    """Unpivot to one row per hour and source, adding that source's `weather` and `output`."""
    return hourly_df.select(
        "*",
        explode_variants(
            {
                "source": lit(source),
                "weather": col(weather_col),
                "output": col(output_col),
            }
            for source, (weather_col, output_col) in WEATHER_AND_OUTPUT.items()
        ),
    )


def weather_ranks(hourly_df: DataFrame) -> DataFrame:
    """Rank hours globally, across all areas, by each of the four `RANKED_COLUMNS`."""
    rank_specs = {
        name: RankSpec(round_for_comparison(column))
        for name, column in RANKED_COLUMNS.items()
    }
    return compute_ranks(hourly_df, AREA_TIMESTAMP_KEY, rank_specs)


def with_ranks_in_area(hourly_df: DataFrame) -> DataFrame:
    """Add the four rank columns within each area. Partition size is bounded by the date range."""
    area_window = Window.partitionBy("area_id")
    return hourly_df.withColumns(
        {
            name: rank()
            .over(area_window.orderBy(round_for_comparison(column).asc_nulls_last()))
            .cast("long")
            for name, column in RANKED_COLUMNS.items()
        }
    )


def _linear_correlations(thresholds: Thresholds) -> list[Column]:
    # Irradiance and solar output are both zero at night, which inflates the all-hours correlation.
    daytime_ssrd = when(
        col("ssrd_w_m2") > thresholds.daytime_ssrd_w_m2, col("ssrd_w_m2")
    )
    return [
        count("*").alias("n_hours"),
        pearson("solar_mw", "ssrd_w_m2").alias("corr_solar_ssrd"),
        pearson("solar_mw", daytime_ssrd).alias("corr_solar_ssrd_day"),
        pearson("wind_mw", "wind_speed_ms").alias("corr_wind_speed"),
    ]


def overall(hourly_df: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Compute linear, cubic and rank correlations between output and weather, per area.

    The rank correlations differ from standard Spearman: ties get the minimum rank rather than the
    average, and nulls are ranked last rather than dropped.
    """
    aggregates = (
        *_linear_correlations(thresholds),
        pearson("wind_mw", F.pow("wind_speed_ms", 3)).alias("corr_wind_speed_cubed"),
        pearson("solar_rank", "ssrd_rank").alias("spearman_solar_ssrd"),
        pearson("wind_rank", "speed_rank").alias("spearman_wind_speed"),
    )
    summary_df = with_ranks_in_area(hourly_df).groupBy("area_id").agg(*aggregates)
    return summary_df.select(
        "area_id",
        "n_hours",
        "corr_solar_ssrd",
        "corr_solar_ssrd_day",
        "spearman_solar_ssrd",
        "corr_wind_speed",
        "corr_wind_speed_cubed",
        "spearman_wind_speed",
    )


def by_season(hourly_df: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Compute linear correlations between output and weather, per area and season."""
    return hourly_df.groupBy("area_id", "season").agg(*_linear_correlations(thresholds))
