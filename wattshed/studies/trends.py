"""Monthly and yearly trends in output and coverage, and forecast accuracy metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    sqrt,
    trunc,
    try_divide,
    when,
    year,
)

from wattshed.cleaning.readings import SERIES_KEY
from wattshed.cleaning.views import covered
from wattshed.functions.local_time import rollup_period_labels, local_date, local_season
from wattshed.functions.measures import all_not_null, energy_mwh
from wattshed.reports.coverage import mean_coverage, trailing_mean


def compute_year_over_year(coverage_df: DataFrame) -> DataFrame:
    """Compare each local month's coverage and renewable output with the same month a year earlier."""
    prior_year_window = (
        Window.partitionBy("area_id", "month").orderBy("year").rangeBetween(-1, -1)
    )
    prior_coverage = F.max("mean_coverage").over(prior_year_window)
    prior_renewable = F.max("mean_renewable_mw").over(prior_year_window)
    return (
        covered(coverage_df)
        .groupBy(
            "area_id",
            year("date_local").alias("year"),
            F.month("date_local").alias("month"),
        )
        .agg(
            count("*").alias("n_qh"),
            mean_coverage(),
            avg("renewable_mw").alias("mean_renewable_mw"),
        )
        .withColumns(
            {
                "prior_coverage": prior_coverage,
                "coverage_change": col("mean_coverage") - prior_coverage,
                "renewable_ratio": try_divide("mean_renewable_mw", prior_renewable),
            }
        )
    )


def compute_energy_rollup(generation_df: DataFrame, time_zone: str) -> DataFrame:
    """Roll up each series' energy, peak and capacity factor by local month, by year and overall.

    Yearly and overall totals are derived from the monthly ones, so readings are aggregated only once.
    """
    has_capacity = col("capacity_mw") > 0
    month = trunc(local_date("datetime_utc", time_zone), "month")
    monthly_df = (
        generation_df.filter(col("measured_mw").isNotNull())
        .groupBy(*SERIES_KEY, month.alias("month"))
        .agg(
            count("*").alias("n_qh"),
            energy_mwh("measured_mw").alias("energy_mwh"),
            F.max("measured_mw").alias("peak_mw"),
            F.sum(when(has_capacity, col("measured_mw"))).alias("produced"),
            F.sum(when(has_capacity, col("capacity_mw"))).alias("installed"),
        )
    )
    return (
        monthly_df.withColumn("span", explode(rollup_period_labels("month")))
        .groupBy(*SERIES_KEY, "span")
        .agg(
            F.sum("n_qh").alias("n_qh"),
            F.sum("energy_mwh").alias("energy_mwh"),
            F.max("peak_mw").alias("peak_mw"),
            try_divide(F.sum("produced"), F.sum("installed")).alias("capacity_factor"),
        )
    )


def compute_forecast_error(series_df: DataFrame, time_zone: str) -> DataFrame:
    """Compute the day-ahead forecast's bias, MAE, RMSE and relative MAE per series and season."""
    error = col("dayahead_mw") - col("measured_mw")
    return (
        series_df.filter(all_not_null("measured_mw", "dayahead_mw"))
        .groupBy(*SERIES_KEY, local_season("datetime_utc", time_zone).alias("season"))
        .agg(
            count("*").alias("n_qh"),
            avg(error).alias("bias_mw"),
            avg(F.abs(error)).alias("mae_mw"),
            sqrt(avg(error * error)).alias("rmse_mw"),
            try_divide(avg(F.abs(error)), avg(F.abs("measured_mw"))).alias(
                "relative_mae"
            ),
        )
    )


def compute_daily_moving_average(series_df: DataFrame, time_zone: str) -> DataFrame:
    """Compute each series' mean power per local date and its seven-day moving average."""
    return (
        series_df.filter(col("measured_mw").isNotNull())
        .groupBy(*SERIES_KEY, local_date("datetime_utc", time_zone).alias("date_local"))
        .agg(avg("measured_mw").alias("mean_mw"))
        .withColumn("mean_mw_ma7", trailing_mean("mean_mw", list(SERIES_KEY)))
    )
