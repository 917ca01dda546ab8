"""Per-cell weather grid statistics for choosing plant sites and locations to monitor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from wattshed.cleaning.regions import CELL_KEY
from wattshed.functions.instants import within
from wattshed.functions.local_time import local_season
from wattshed.functions.measures import all_not_null, hourly_joules_to_watts
from wattshed.functions.statistics import pearson, fraction_true
from wattshed.operators.order_statistics import (
    quantiles,
    aggregate_with_order_statistics,
)
from wattshed.settings import DEFAULTS, Settings
from wattshed.sources.folders import checkpoint

CALM_WIND_THRESHOLD_MS = 2.0


def cell_output_correlation(
    cells_df: DataFrame, hourly_generation_df: DataFrame, areas_df: DataFrame
) -> DataFrame:
    """Correlate each cell's weather with its area's total solar and wind output, for known areas."""
    generation_df = hourly_generation_df.withColumnRenamed("datetime_utc", "valid_time")
    return (
        cells_df.join(areas_df.select("area_id"), "area_id", "left_semi")
        .join(generation_df, ["area_id", "valid_time"], "left")
        .groupBy(*CELL_KEY)
        .agg(
            count_if(all_not_null("ssrd", "solar_mw")).alias("n_solar"),
            pearson("ssrd", "solar_mw").alias("corr_solar_ssrd"),
            count_if(all_not_null("wind_speed", "wind_mw")).alias("n_wind"),
            pearson("wind_speed", "wind_mw").alias("corr_wind_speed"),
        )
    )


def build_resource_map(cells_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarise irradiance, wind speed and the share of dark, calm hours per cell and season."""
    hourly_df = checkpoint(
        cells_df.filter(within("valid_time", settings.utc_bounds)).select(
            *CELL_KEY,
            local_season("valid_time", settings.time_zone).alias("season"),
            hourly_joules_to_watts(col("ssrd")).alias("ssrd_w_m2"),
            "wind_speed",
        )
    )
    is_dark = col("ssrd_w_m2") <= settings.thresholds.daytime_ssrd_w_m2
    is_calm = col("wind_speed") < CALM_WIND_THRESHOLD_MS
    is_dark_and_calm = when(all_not_null("ssrd_w_m2", "wind_speed"), is_dark & is_calm)
    return aggregate_with_order_statistics(
        hourly_df,
        [*CELL_KEY, "season"],
        {"strong_wind": quantiles("wind_speed", 0.9)},
        count("*").alias("n_hours"),
        avg("ssrd_w_m2").alias("mean_ssrd_w_m2"),
        avg("wind_speed").alias("mean_speed_ms"),
        fraction_true(is_dark_and_calm).alias("share_dark_calm"),
    ).select(
        *CELL_KEY,
        "season",
        "n_hours",
        "mean_ssrd_w_m2",
        "mean_speed_ms",
        col("strong_wind")[0].alias("p90_speed_ms"),
        "share_dark_calm",
    )
