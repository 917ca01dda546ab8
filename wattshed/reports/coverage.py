"""Coverage reports: the share of load met by solar and wind. All reports take the coverage view.

Reports that compute quantiles forward `largest_group` to `aggregate_with_order_statistics`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from wattshed.cleaning.views import covered
from wattshed.functions.statistics import fraction_true
from wattshed.operators.order_statistics import (
    quantiles,
    aggregate_with_order_statistics,
)
from wattshed.settings import Thresholds

MOVING_AVERAGE_DAYS = 7
POWER_COLUMNS = ("load_mw", "solar_mw", "wind_mw")

_QUANTILE_LEVELS = {"median_coverage": 0.5, "p10_coverage": 0.1, "p90_coverage": 0.9}


def mean_coverage() -> Column:
    """Return the aggregate for mean coverage: the mean of per-row ratios, not a ratio of sums."""
    return avg("coverage_ratio").alias("mean_coverage")


def mean_power_aggregates() -> list[Column]:
    """Return aggregates for mean load, solar and wind, each ignoring nulls independently."""
    return [avg(name).alias(f"mean_{name}") for name in POWER_COLUMNS]


def _aggregate_with_quantiles(
    coverage_df: DataFrame,
    keys: list[str],
    largest_group: int | None,
    *extra_aggregates: Column,
) -> DataFrame:
    order_stats = {"spread": quantiles("coverage_ratio", *_QUANTILE_LEVELS.values())}
    aggregates = count("*").alias("n_qh"), mean_coverage(), *extra_aggregates
    summary_df = aggregate_with_order_statistics(
        coverage_df, keys, order_stats, *aggregates, largest_group=largest_group
    )
    return summary_df.withColumns(
        {name: col("spread")[i] for i, name in enumerate(_QUANTILE_LEVELS)}
    )


def overall(
    coverage_df: DataFrame,
    thresholds: Thresholds = Thresholds(),
    largest_group: int | None = None,
) -> DataFrame:
    """Compute coverage mean, quantiles, min, max and share above each threshold, per area."""
    ratio = col("coverage_ratio")
    tail_aggregates = {
        "min_coverage": F.min(ratio),
        "max_coverage": F.max(ratio),
        "share_above_mid": fraction_true(ratio > thresholds.coverage_mid_threshold),
        "share_above_high": fraction_true(ratio > thresholds.coverage_high_threshold),
    }
    return _aggregate_with_quantiles(
        coverage_df,
        ["area_id"],
        largest_group,
        count(ratio).alias("n_coverage"),
        *(column.alias(name) for name, column in tail_aggregates.items()),
    ).select(
        "area_id",
        "n_qh",
        "n_coverage",
        "mean_coverage",
        *_QUANTILE_LEVELS,
        *tail_aggregates,
    )


def by_season(coverage_df: DataFrame, largest_group: int | None = None) -> DataFrame:
    """Compute the coverage distribution and mean load, solar and wind, per area and season."""
    return _aggregate_with_quantiles(
        coverage_df, ["area_id", "season"], largest_group, *mean_power_aggregates()
    ).select(
        "area_id",
        "season",
        "n_qh",
        "mean_coverage",
        *_QUANTILE_LEVELS,
        *(f"mean_{name}" for name in POWER_COLUMNS),
    )


def by_hour_season(coverage_df: DataFrame) -> DataFrame:
    """Compute mean coverage, load, solar and wind per area, season and local hour."""
    return coverage_df.groupBy("area_id", "season", "hour").agg(
        mean_coverage(), *mean_power_aggregates()
    )


def by_weekend(coverage_df: DataFrame, largest_group: int | None = None) -> DataFrame:
    """Compare coverage on weekends, when load is lower, with weekdays, per area."""
    keys = ["area_id", "is_weekend"]
    return _aggregate_with_quantiles(coverage_df, keys, largest_group).select(
        *keys, "mean_coverage", "median_coverage"
    )


def daily(coverage_df: DataFrame) -> DataFrame:
    """Compute mean coverage per area and local date, omitting dates with no coverage value."""
    return (
        covered(coverage_df)
        .groupBy("area_id", "date_local")
        .agg(mean_coverage().alias("coverage"))
    )


def trailing_mean(column: str, keys: list[str]) -> Column:
    """Return the moving average over the current and six preceding rows, ignoring date gaps.

    The input has one row per day, so window partition size depends on the date range rather than
    the data volume.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy("date_local")
        .rowsBetween(1 - MOVING_AVERAGE_DAYS, 0)
    )
    return avg(column).over(window)


def daily_ma7(coverage_df: DataFrame) -> DataFrame:
    """Compute daily coverage and its seven-day moving average."""
    return daily(coverage_df).withColumn(
        "coverage_ma7", trailing_mean("coverage", ["area_id"])
    )
