"""Entry points for trend, adequacy and siting studies and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.cleaning.views import aggregate_hourly_generation
from wattshed.dataset import Dataset
from wattshed.plans.inputs import (
    get_stress_flagged_coverage,
    create_scratch_store,
    materialize_coverage,
    materialize_weather_hourly,
)
from wattshed.reports import coverage
from wattshed.settings import DEFAULTS, Settings
from wattshed.studies import (
    adequacy,
    decomposition,
    estimates,
    flexibility,
    interconnection,
    lulls,
    siting,
    trends,
    weather_response,
)


def coverage_year_over_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare monthly coverage and renewable output year over year."""
    return trends.compute_year_over_year(Dataset(spark, data_dir, settings).coverage())


def energy_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up energy and capacity factor per region and source by month, by year and overall."""
    generation_df = Dataset(spark, data_dir, settings).generation(
        ["measured_mw", "capacity_mw"]
    )
    return trends.compute_energy_rollup(generation_df, settings.time_zone)


def forecast_error(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute day-ahead forecast errors for load, solar and wind by region and season."""
    series_df = Dataset(spark, data_dir, settings).series(
        ["measured_mw", "dayahead_mw"]
    )
    return trends.compute_forecast_error(series_df, settings.time_zone)


def moving_average(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the daily mean and seven-day moving average of each load, solar and wind series."""
    return trends.compute_daily_moving_average(
        Dataset(spark, data_dir, settings).series(), settings.time_zone
    )


def coverage_decomposition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose hourly coverage into a weekly trend, a per-season daily cycle and a remainder."""
    return decomposition.decompose_classical(
        Dataset(spark, data_dir, settings).coverage(), settings.time_zone
    )


def coverage_stl_decomposition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose hourly coverage with robust STL: trend, slowly varying daily and yearly cycles."""
    return decomposition.decompose_robust_stl(
        Dataset(spark, data_dir, settings).coverage(), settings.time_zone
    )


def residual_duration_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute duration curves for load and residual load (load minus solar and wind)."""
    return adequacy.compute_duration_curves(
        materialize_coverage(spark, data_dir, settings)
    )


def residual_ramps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the ten steepest upward ramps in residual load per area, season and horizon."""
    return adequacy.find_steepest_ramps(Dataset(spark, data_dir, settings).coverage())


def stress_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find contiguous stress episodes with their duration, severity and uncovered energy."""
    return adequacy.stress_episodes(
        get_stress_flagged_coverage(spark, data_dir, settings)
    )


def winter_evening_flex_need(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the flexible energy and power needed to reach 50% coverage on winter evenings."""
    return adequacy.compute_winter_evening_flex_need(
        Dataset(spark, data_dir, settings).coverage()
    )


def grid_risk_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a 0-100 risk index for each quarter-hour from its uncovered load and ramp."""
    return adequacy.compute_risk_index(Dataset(spark, data_dir, settings).coverage())


def storm_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the observed wind power curve, including the drop in output during storms."""
    return weather_response.compute_observed_power_curve(
        materialize_weather_hourly(spark, data_dir, settings)
    )


def weather_lag_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate output with weather at leads and lags of up to six hours."""
    return weather_response.compute_lag_correlation(
        Dataset(spark, data_dir, settings).weather_hourly()
    )


def scatter_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draw a deterministic, weighted sample of hours per area and season for scatter plots."""
    return weather_response.draw_scatter_sample(
        materialize_weather_hourly(spark, data_dir, settings)
    )


def cell_output_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate each grid cell's weather with its area's total solar and wind output."""
    dataset = Dataset(spark, data_dir, settings)
    generation_df = aggregate_hourly_generation(dataset.output_parts("coverage_region"))
    return siting.cell_output_correlation(dataset.cells(), generation_df, dataset.areas)


def cell_resource_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each grid cell's seasonal solar and wind resource and share of dark, calm hours."""
    return siting.build_resource_map(
        Dataset(spark, data_dir, settings).cells(), settings
    )


def calm_weather_systems(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find wind lulls as connected components of calm cells across space and time."""
    return lulls.find_lulls(Dataset(spark, data_dir, settings).cells())


def complementary_areas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each area, find the other area with the most complementary daily coverage."""
    return interconnection.find_complementary_areas(
        coverage.daily(Dataset(spark, data_dir, settings).coverage())
    )


def approx_coverage_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate coverage quantiles across all areas, by season and overall."""
    return estimates.coverage_quantiles(Dataset(spark, data_dir, settings).coverage())


def approx_stress_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each area's stress thresholds and the share of quarter-hours that breach them."""
    return estimates.stress_share(
        materialize_coverage(spark, data_dir, settings), settings.thresholds
    )


def approx_wind_speed_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store monthly wind speed sketches and derive monthly, yearly and overall quantiles."""
    sketches_df = estimates.monthly_speed_sketches(
        Dataset(spark, data_dir, settings).cells()
    )
    stored_df = create_scratch_store(spark, "sketches").publish(
        estimates.SPEED_SKETCHES, sketches_df
    )
    return estimates.speed_quantiles(stored_df)


def approx_grid_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate distinct counts of hours, cells and cell-hours in each area's raw grid."""
    return estimates.grid_profile(
        Dataset(spark, data_dir, settings).raw("weather_cells")
    )


def storage_dispatch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate a four-hour battery rated at 10% of mean load, dispatched to target 50% coverage."""
    return flexibility.simulate_storage_dispatch(
        Dataset(spark, data_dir, settings).coverage()
    )


def demand_shift_schedule(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Shift up to 10% of each day's load to flatten the residual load as much as possible."""
    return flexibility.compute_demand_shift_schedule(
        Dataset(spark, data_dir, settings).coverage()
    )


def import_sharing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate imports and exports when areas pool their surplus above 50% coverage."""
    return flexibility.import_sharing(Dataset(spark, data_dir, settings).coverage())


def buildout_scenarios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate coverage, shortfall and surplus with solar and wind scaled by up to 3x."""
    return flexibility.simulate_buildout_scenarios(
        Dataset(spark, data_dir, settings).coverage()
    )
