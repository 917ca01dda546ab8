"""Queries for statistical fits and ML models. Predictors use a chronological train/test split."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.cleaning.readings import (
    AREA_TIMESTAMP_KEY,
    filter_readings_by_region,
    build_wind_fact,
)
from wattshed.cleaning.views import filter_fact_by_region
from wattshed.dataset import Dataset
from wattshed.models import (
    day_types,
    load_forecast,
    power_curve,
    regression,
    stress_risk,
    weibull,
)
from wattshed.plans.inputs import is_history, create_scratch_store
from wattshed.reports.stress import compute_historical_limits
from wattshed.settings import DEFAULTS, Settings
from wattshed.sources.folders import checkpoint


def wind_weibull_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a Weibull distribution to the wind speed of each grid cell."""
    return weibull.fit_weibull(Dataset(spark, data_dir, settings).cells())


def weather_output_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Regress each zoom region's output on radiation and wind speed using least squares."""
    return regression.fit_least_squares(
        Dataset(spark, data_dir, settings).weather_hourly()
    )


def robust_solar_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each zoom region's solar output per unit of radiation, robust to outliers."""
    return regression.fit_robust_solar(
        Dataset(spark, data_dir, settings).weather_hourly(), settings.thresholds
    )


def wind_power_curve_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the zoom region's hourly wind load factor from wind speed."""
    dataset = Dataset(spark, data_dir, settings)
    store = create_scratch_store(spark, "power-curve")
    wind_df = build_wind_fact(
        filter_readings_by_region(dataset.admitted(["wind"]), "zoom_region"),
        dataset.areas,
    )
    zoom_wind_df = filter_fact_by_region(wind_df, dataset.areas, "zoom_region")
    examples_df = checkpoint(
        power_curve.build_training_examples(dataset.weather_hourly(), zoom_wind_df)
    )
    power_curve.train(store, examples_df.filter(is_history(settings)))
    return power_curve.predict(
        store.committed(), examples_df.filter(~is_history(settings))
    )


def load_forecast_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast quarter-hourly load two days ahead from calendar features and past load."""
    store = create_scratch_store(spark, "load-forecast")
    examples_df = checkpoint(
        load_forecast.select_training_examples(
            Dataset(spark, data_dir, settings).load()
        )
    )
    load_forecast.train(
        store, examples_df.filter(is_history(settings)), settings.time_zone
    )
    return load_forecast.predict(store.committed(), examples_df).filter(
        ~is_history(settings)
    )


def stress_risk_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each quarter-hour's stress probability from the operator's day-ahead forecasts."""
    store = create_scratch_store(spark, "stress-risk")
    coverage_df = checkpoint(
        Dataset(spark, data_dir, settings).coverage(["measured_mw", "dayahead_mw"])
    )
    examples_df = stress_risk.examples(
        coverage_df,
        compute_historical_limits(
            coverage_df.filter(is_history(settings)), settings.thresholds
        ),
    )
    stress_risk.train(store, examples_df.filter(is_history(settings)))
    predictions_df = stress_risk.predict(
        store.committed(), examples_df.filter(~is_history(settings))
    )
    return predictions_df.select(*AREA_TIMESTAMP_KEY, "is_stress", "risk")


def day_type_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster the daily coverage profiles of all areas into six day types."""
    profiles_df = day_types.build_day_profiles(
        Dataset(spark, data_dir, settings).coverage()
    )
    return day_types.cluster_days(create_scratch_store(spark, "day-types"), profiles_df)
