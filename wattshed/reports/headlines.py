"""Extract one row of key metrics per area from the computed reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from wattshed.functions.local_time import is_evening_peak
from wattshed.functions.statistics import mean_where
from wattshed.operators.columns import union_all

# The local hour highlighted for each season in headlines and charts.
HEADLINE_HOURS = {"summer": 14, "winter": 18}

MetricsByReport = Mapping[str, Mapping[str, Column]]


def _report_value(column: str, **filters: object) -> Column:
    """Return `column` for the one row per area that matches `filters`, and null for other rows."""
    value = col(column)
    for key, filter_value in filters.items():
        value = when(col(key) == filter_value, value)
    return value


def _report_values(*columns: str) -> dict[str, Column]:
    return {name: _report_value(name) for name in columns}


def _summer_and_winter_values(prefix: str, column: str) -> dict[str, Column]:
    return {
        f"{prefix}_{season}": _report_value(column, season=season)
        for season in ("summer", "winter")
    }


def _combine_metrics(
    reports: Mapping[str, DataFrame], metrics: MetricsByReport
) -> DataFrame:
    """Return one row per area in the first report of `metrics`, with null for missing metrics.

    A union followed by an aggregation needs one shuffle, whereas joins would need one per report.
    """
    unioned_df = union_all(
        reports[report_name].select(
            "area_id",
            lit(index == 0).alias("is_listed"),
            *(metric.alias(name) for name, metric in report_metrics.items()),
        )
        for index, (report_name, report_metrics) in enumerate(metrics.items())
    )
    metric_names = [
        name for report_metrics in metrics.values() for name in report_metrics
    ]
    return (
        unioned_df.groupBy("area_id")
        .agg(*(F.max(name).alias(name) for name in [*metric_names, "is_listed"]))
        .filter("is_listed")
        .drop("is_listed")
    )


def headlines(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the 34 headline metrics for each area."""
    ma7_aggregates = [
        F.min("coverage_ma7").alias("ma7_min"),
        F.max("coverage_ma7").alias("ma7_max"),
    ]
    ma7_range_df = reports["coverage_daily_ma7"].groupBy("area_id").agg(*ma7_aggregates)
    metrics = {
        "coverage_overall": _report_values(
            "mean_coverage",
            "median_coverage",
            "p10_coverage",
            "p90_coverage",
            "max_coverage",
            "share_above_mid",
            "share_above_high",
        ),
        "coverage_by_season": _summer_and_winter_values("coverage", "mean_coverage"),
        "coverage_by_hour_season": {
            f"coverage_{season}_hour_{hour}": _report_value(
                "mean_coverage", season=season, hour=hour
            )
            for season, hour in HEADLINE_HOURS.items()
        },
        "ma7_range": _report_values("ma7_min", "ma7_max"),
        "summer_peaks": {
            "solar_mw_summer_peak": _report_value("solar_mw_peak"),
            "solar_mw_summer_offpeak": _report_value("solar_mw_offpeak"),
            "solar_load_share_summer_peak": _report_value("solar_load_share_peak"),
            "coverage_summer_peak": _report_value("coverage_peak"),
            "coverage_summer_offpeak": _report_value("coverage_offpeak"),
        },
        "solar_load_corr_by_season": _summer_and_winter_values(
            "corr_solar_load", "corr_solar_load"
        ),
        "summer_daily_peak_coincidence": {
            "summer_share_same_hour": _report_value("share_same_hour"),
            "summer_mean_hour_max_load": _report_value("mean_hour_max_load"),
            "summer_mean_hour_max_solar": _report_value("mean_hour_max_solar"),
            "summer_median_hour_gap": _report_value("median_abs_hour_gap"),
        },
        "summer_hour_band": {
            "coverage_summer_midday": _report_value(
                "mean_coverage", hour_band="midday"
            ),
            "coverage_summer_evening": _report_value(
                "mean_coverage", hour_band="evening"
            ),
        },
        "weather_sensitivity": _report_values(
            "corr_solar_ssrd", "corr_solar_ssrd_day", "corr_wind_speed"
        ),
        "complementarity_overall": _report_values("corr_solar_wind"),
        "stress_overall": _stress_metrics(),
        "stress_by_season": _summer_and_winter_values("share_stress", "share_stress"),
    }
    return _combine_metrics({**reports, "ma7_range": ma7_range_df}, metrics)


def _stress_metrics() -> dict[str, Column]:
    return {
        "share_stress": _report_value("share_stress"),
        "coverage_stress": _report_value("mean_coverage_stress"),
    }


def recommendation_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return metrics that support winter evening flexibility over more solar for summer peaks."""
    is_winter_evening = (col("season") == "winter") & is_evening_peak()
    evening_stress_count = F.sum(when(is_evening_peak(), col("n_stress")))
    evening_coverage = mean_where(is_winter_evening, "mean_coverage").alias("value")
    evening_share = try_divide(evening_stress_count, F.sum("n_stress")).alias("value")
    summaries = {
        "evenings": reports["coverage_by_hour_season"]
        .groupBy("area_id")
        .agg(evening_coverage),
        "evening_stress": reports["stress_by_hour"]
        .groupBy("area_id")
        .agg(evening_share),
    }
    midday_coverage = _report_value(
        "mean_coverage", season="summer", hour=HEADLINE_HOURS["summer"]
    )
    metrics = {
        "evenings": {"winter_evening_coverage": _report_value("value")},
        "coverage_by_hour_season": {"summer_midday_coverage": midday_coverage},
        "evening_stress": {"share_stress_in_evening": _report_value("value")},
        "summer_peaks": {
            "solar_peak_ratio": try_divide(
                _report_value("solar_mw_peak"), _report_value("solar_mw_offpeak")
            )
        },
        "stress_overall": _stress_metrics(),
        "complementarity_overall": _report_values("corr_solar_wind"),
    }
    return _combine_metrics({**reports, **summaries}, metrics).fillna(
        {"share_stress_in_evening": 0.0}
    )


def refresh_summary(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return a few metrics per area for sanity-checking the results of a refresh."""
    metrics = {
        "coverage_overall": _report_values(
            "n_qh", "n_coverage", "mean_coverage", "median_coverage"
        ),
        "complementarity_overall": _report_values("corr_solar_wind"),
        "weather_sensitivity": _report_values(
            "n_hours", "corr_solar_ssrd", "corr_wind_speed"
        ),
    }
    return _combine_metrics(reports, metrics).fillna({"n_hours": 0})
