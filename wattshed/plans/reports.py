"""Entry points for the standard reports and chart tables, computed directly from the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY
from wattshed.dataset import Dataset
from wattshed.plans.inputs import (
    get_stress_flagged_coverage,
    materialize_coverage,
    materialize_view,
    materialize_weather_hourly,
)
from wattshed.reports import (
    charts,
    complementarity,
    coverage,
    headlines,
    peaks,
    sensitivity,
    stress,
)
from wattshed.settings import DEFAULTS, Settings


def coverage_overall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise solar and wind coverage of load per area: mean, quantiles, extremes and shares."""
    return coverage.overall(
        materialize_coverage(spark, data_dir, settings), settings.thresholds
    )


def coverage_by_season(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the coverage distribution and mean power values per area and season."""
    return coverage.by_season(materialize_coverage(spark, data_dir, settings))


def coverage_by_hour_season(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean coverage, load, solar and wind per area, season and local hour."""
    return coverage.by_hour_season(Dataset(spark, data_dir, settings).coverage())


def coverage_by_weekend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare coverage on weekends and weekdays."""
    return coverage.by_weekend(materialize_coverage(spark, data_dir, settings))


def coverage_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean coverage per area and local date."""
    return coverage.daily(Dataset(spark, data_dir, settings).coverage())


def coverage_daily_ma7(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily coverage and its seven-day moving average."""
    return coverage.daily_ma7(Dataset(spark, data_dir, settings).coverage())


def summer_peaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare solar, wind and coverage in the top decile of summer load with the rest of summer."""
    summer_df = peaks.filter_complete_summer_rows(
        Dataset(spark, data_dir, settings).coverage()
    )
    return peaks.summer_peaks(
        materialize_view(summer_df, settings), settings.thresholds
    )


def solar_load_corr_by_season(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate solar and wind output with load per season."""
    return peaks.load_correlation_by_season(
        Dataset(spark, data_dir, settings).coverage()
    )


def daily_peak_hours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the local hours of peak load and peak solar output for each summer day."""
    return peaks.daily_peak_hours(Dataset(spark, data_dir, settings).coverage())


def summer_daily_peak_coincidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the time offset between the daily load and solar peaks in summer."""
    return peaks.daily_peak_coincidence(Dataset(spark, data_dir, settings).coverage())


def summer_hour_band(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate summer load, output and coverage by hour band: midday, evening and other."""
    return peaks.summer_hour_band(Dataset(spark, data_dir, settings).coverage())


def weather_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate the zoom region's solar output with radiation and wind output with wind speed."""
    hourly_df = Dataset(spark, data_dir, settings).weather_hourly()
    return sensitivity.overall(hourly_df, settings.thresholds)


def weather_sensitivity_by_season(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate the zoom region's output with weather per season."""
    return sensitivity.by_season(
        Dataset(spark, data_dir, settings).weather_hourly(), settings.thresholds
    )


def weather_ranks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank hourly output and weather values across all areas."""
    return sensitivity.weather_ranks(
        materialize_weather_hourly(spark, data_dir, settings)
    )


def weather_ranks_in_area(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank hourly output and weather values within each area."""
    ranked_df = sensitivity.with_ranks_in_area(
        Dataset(spark, data_dir, settings).weather_hourly()
    )
    return ranked_df.select(*AREA_TIMESTAMP_KEY, *sensitivity.RANKED_COLUMNS)


def complementarity_overall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the solar-wind correlation and each source's share of their combined output."""
    return complementarity.overall(Dataset(spark, data_dir, settings).coverage())


def complementarity_by_season(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the solar-wind correlation and generation mix per season."""
    return complementarity.by_season(Dataset(spark, data_dir, settings).coverage())


def complementarity_regional(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure solar-wind complementarity within the zoom region."""
    return complementarity.regional(Dataset(spark, data_dir, settings).source_pairs())


def stress_overall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise stress intervals (high load, low output): frequency, coverage and hour of day."""
    return stress.overall(get_stress_flagged_coverage(spark, data_dir, settings))


def stress_by_season(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute stress frequency and severity using per-season thresholds."""
    return stress.by_season(
        materialize_coverage(spark, data_dir, settings), settings.thresholds
    )


def stress_by_hour(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate stress intervals by local hour."""
    return stress.by_hour(get_stress_flagged_coverage(spark, data_dir, settings))


def coverage_percent_ranks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute percent ranks of quarter-hour load and output across areas, overall and by season."""
    partitions = {"": (), "season_": ("season",)}
    return stress.load_and_output_percent_ranks(
        materialize_coverage(spark, data_dir, settings), partitions
    )


def percent_ranks_in_area(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute percent ranks of quarter-hour load and output within each area."""
    partitions = {"": ("area_id",)}
    return stress.load_and_output_percent_ranks(
        materialize_coverage(spark, data_dir, settings), partitions
    )


def percent_ranks_in_area_season(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute percent ranks of quarter-hour load and output within each area and season."""
    partitions = {"": ("area_id", "season")}
    return stress.load_and_output_percent_ranks(
        materialize_coverage(spark, data_dir, settings), partitions
    )


def recommendation_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the metrics favouring winter evening flexibility over more solar for summer peaks."""
    coverage_df = materialize_coverage(spark, data_dir, settings)
    flagged_df = stress.flag_stress(coverage_df, settings.thresholds)
    reports = {
        "coverage_by_hour_season": coverage.by_hour_season(coverage_df),
        "stress_by_hour": stress.by_hour(flagged_df),
        "summer_peaks": peaks.summer_peaks(coverage_df, settings.thresholds),
        "stress_overall": stress.overall(flagged_df),
        "complementarity_overall": complementarity.overall(coverage_df),
    }
    return headlines.recommendation_metrics(reports)


def coverage_heatmap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot coverage percentages into a matrix of seasons by local hours."""
    return charts.coverage_heatmap(coverage_by_hour_season(spark, data_dir, settings))


def hourly_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each season's mean hourly profile, with solar and wind stacked against load."""
    return charts.hourly_profile(coverage_by_hour_season(spark, data_dir, settings))


def weather_corr_long(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return seasonal output-weather correlations in long format, one row per bar."""
    return charts.weather_correlation_bars(
        weather_sensitivity_by_season(spark, data_dir, settings)
    )


def mix_long(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return seasonal solar and wind shares in long format, one row per bar."""
    return charts.generation_mix_bars(
        complementarity_by_season(spark, data_dir, settings)
    )


def season_charts_long(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the seasonal weather correlation and generation mix chart tables."""
    correlations_df = weather_corr_long(spark, data_dir, settings)
    return correlations_df.unionByName(mix_long(spark, data_dir, settings))


def peak_comparison_long(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return mean solar and wind output during and outside summer load peaks, one row per bar."""
    return charts.peak_comparison_bars(summer_peaks(spark, data_dir, settings))


def stress_hour_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each local hour's share of an area's stress intervals and flag the evening peak."""
    return charts.stress_hour_bars(stress_by_hour(spark, data_dir, settings))


def order_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return mean coverage by season and by summer hour band, with labels and display order."""
    coverage_df = materialize_coverage(spark, data_dir, settings)
    return charts.coverage_bars(
        coverage.by_season(coverage_df), peaks.summer_hour_band(coverage_df)
    )


def density_2d(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bin hourly weather and output values into a 42x42 histogram."""
    return charts.weather_output_density(
        materialize_weather_hourly(spark, data_dir, settings)
    )
