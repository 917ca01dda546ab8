"""Time series decomposition of hourly coverage into trend, seasonal cycles and a remainder."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    create_map,
    explode,
    greatest,
    lit,
    rint,
    unix_date,
)

from wattshed.cleaning.views import covered
from wattshed.functions.instants import HOUR, to_seconds, time_bucket_start
from wattshed.functions.local_time import local_date, local_hour, local_season
from wattshed.functions.smoothing import Smoother
from wattshed.functions.statistics import mean_where, weighted_mean
from wattshed.operators.columns import union_all
from wattshed.operators.joins import materialize_lookup
from wattshed.operators.order_statistics import (
    quantiles,
    aggregate_with_order_statistics,
)
from wattshed.operators.sequences import with_time_range_window
from wattshed.sources.folders import checkpoint

HALF_WEEK = timedelta(hours=84)

# Smoothing window half-widths in days; a wider window makes the component change more slowly.
_DAILY_CYCLE_SMOOTHER = Smoother(("area_id", "hour"), "day", 21)
_YEARLY_CYCLE_SMOOTHER = Smoother(("area_id",), "day", 45)
_TREND_SMOOTHER = Smoother(("area_id",), "day", 730)
# Weight of the same time of year in the yearly cycle, keyed by offset in years.
_YEAR_OFFSET_WEIGHTS = {-2: 0.5, -1: 0.8, 0: 1.0, 1: 0.8, 2: 0.5}
_DAYS_PER_YEAR = 365.25
# An hour whose absolute remainder is this multiple of the median gets a weight of 0.25.
_OUTLIER_SCALE_FACTOR = 6
_MIN_REMAINDER = 1e-6


def compute_hourly_coverage(coverage_df: DataFrame) -> DataFrame:
    """Return the mean coverage per area and UTC hour."""
    hour = time_bucket_start("datetime_utc", HOUR).alias("hour_utc")
    return (
        covered(coverage_df)
        .groupBy("area_id", hour)
        .agg(avg("coverage_ratio").alias("coverage"))
    )


def decompose_classical(coverage_df: DataFrame, time_zone: str) -> DataFrame:
    """Decompose coverage into a 7-day moving average, a daily cycle per season, and a remainder."""

    def build_trend_columns(time_window: WindowSpec) -> dict[str, Column]:
        week_window = time_window.rangeBetween(
            -to_seconds(HALF_WEEK), to_seconds(HALF_WEEK)
        )
        return {"trend": avg("coverage").over(week_window)}

    # Each window partition has about one row per day of the season.
    season_hour_window = Window.partitionBy(
        "area_id",
        local_season("hour_utc", time_zone),
        local_hour("hour_utc", time_zone),
    )
    detrended = col("coverage") - col("trend")
    daily_cycle = avg(detrended).over(season_hour_window)
    hourly_df = with_time_range_window(
        compute_hourly_coverage(coverage_df),
        ["area_id"],
        "hour_utc",
        HALF_WEEK,
        build_trend_columns,
    )
    return hourly_df.withColumns(
        {
            "daily_cycle": F.round(daily_cycle, 9),
            "remainder": F.round(detrended - daily_cycle, 9),
        }
    )


def decompose_robust_stl(
    coverage_df: DataFrame, time_zone: str, robust_iterations: int = 2
) -> DataFrame:
    """Decompose coverage into `trend` + `yearly_cycle` + `daily_cycle` + `remainder`.

    Follows STL (Cleveland et al., 1990): the trend and cycles vary slowly over time, each cycle is
    smoothed along its own subseries, and the fit is repeated with a lower `weight` on outliers, so
    that spikes end up in the remainder. Unlike STL it tolerates gaps, and no task processes more
    than a few rows per day of an area.
    """
    hourly_df = checkpoint(
        compute_hourly_coverage(coverage_df).withColumns(
            {
                "day": unix_date(local_date("hour_utc", time_zone)),
                "hour": local_hour("hour_utc", time_zone),
                "weight": lit(1.0),
            }
        )
    )
    fit_df = _fit_components(hourly_df)
    for _ in range(robust_iterations):
        fit_df = _fit_components(
            _update_robustness_weights(checkpoint(fit_df)).select(hourly_df.columns)
        )
    component_cols = ("trend", "yearly_cycle", "daily_cycle", "remainder")
    return fit_df.select("area_id", "hour_utc", "coverage", *component_cols, "weight")


def _fit_components(hourly_df: DataFrame) -> DataFrame:
    hourly_df = checkpoint(_with_daily_cycle(hourly_df))
    daily_levels_df = hourly_df.groupBy("area_id", "day").agg(
        weighted_mean(col("coverage") - col("daily_cycle"), "weight").alias("level"),
        F.sum("weight").alias("weight"),
    )
    fitted = col("trend") + col("yearly_cycle") + col("daily_cycle")
    return hourly_df.join(
        _fit_trend_and_yearly_cycle(daily_levels_df), ["area_id", "day"]
    ).withColumn("remainder", col("coverage") - fitted)


def _with_daily_cycle(hourly_df: DataFrame) -> DataFrame:
    """Smooth each local hour across nearby days, then subtract the daily mean to centre the cycle.

    The mean is taken over 24 placeholder rows, so that a partly observed day does not bias it.
    """
    days_df = hourly_df.select("area_id", "day").distinct()
    placeholders_df = days_df.withColumn("hour", explode(lit(list(range(24)))))
    day_window = Window.partitionBy("area_id", "day")
    daily_mean = mean_where(col("hour_utc").isNull(), "typical").over(day_window)
    return (
        union_all([hourly_df, placeholders_df])
        .withColumn(
            "typical", _DAILY_CYCLE_SMOOTHER.mean(col("coverage"), col("weight"))
        )
        .withColumn("daily_cycle", col("typical") - daily_mean)
        .filter(col("hour_utc").isNotNull())
        .drop("typical")
    )


def _fit_trend_and_yearly_cycle(daily_levels_df: DataFrame) -> DataFrame:
    """Fit the trend, then smooth the detrended levels across nearby days and neighbouring years."""
    year_weight_map = create_map(
        *(lit(item) for entry in _YEAR_OFFSET_WEIGHTS.items() for item in entry)
    )
    detrended = col("level") - col("trend")
    weight = col("weight")
    return (
        daily_levels_df.withColumn("trend", _TREND_SMOOTHER.line(col("level"), weight))
        .select("*", explode(year_weight_map).alias("years", "echo_weight"))
        .withColumn("day", col("day") + rint(col("years") * _DAYS_PER_YEAR).cast("int"))
        .withColumn(
            "yearly_cycle",
            _YEARLY_CYCLE_SMOOTHER.mean(detrended, weight * col("echo_weight")),
        )
        .filter(col("years") == 0)
        .select("area_id", "day", "trend", "yearly_cycle")
    )


def _update_robustness_weights(fit_df: DataFrame) -> DataFrame:
    """Compute Geman-McClure weights from remainders scaled by the area's median absolute remainder.

    Unlike STL's bisquare weights they never reach 0, so an outlier always gets less weight than
    the neighbouring hours whose remainders it has inflated.
    """
    fit_df = fit_df.withColumn("miss", F.abs("remainder"))
    medians_df = aggregate_with_order_statistics(
        fit_df, ["area_id"], {"median_miss": quantiles("miss", 0.5)}
    )
    scale = greatest(col("median_miss")[0], lit(_MIN_REMAINDER)) * _OUTLIER_SCALE_FACTOR
    weight = (1 + (col("miss") / scale) ** 2) ** -2
    return fit_df.join(materialize_lookup(medians_df), "area_id").withColumn(
        "weight", weight
    )
