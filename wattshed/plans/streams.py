"""Entry points for the streaming jobs. Each runs until all available files are processed."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.jobs.series_ingest import FILE_QUALITY
from wattshed.settings import DEFAULTS, Settings
from wattshed.sources.feeds import Feeds
from wattshed.sources.folders import new_scratch_path
from wattshed.streaming import electricity, sessions, weather


def stream_series_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each incoming extract exactly once and return the per-file quality records."""
    job = electricity.series_file_job(Feeds(spark, data_dir))
    return job.catch_up(new_scratch_path(spark, "live-files")).read(FILE_QUALITY)


def stream_load_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert readings into the load fact table, handling late, duplicate and corrected records."""
    job = electricity.load_job(Feeds(spark, data_dir), settings)
    return electricity.LOAD.read(job.catch_up(new_scratch_path(spark, "live-load")))


def stream_hourly_generation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute hourly mean solar and wind output per region, updating it as corrections arrive."""
    job = electricity.hourly_generation_job(Feeds(spark, data_dir), settings)
    return electricity.HOURLY_GENERATION.read(
        job.catch_up(new_scratch_path(spark, "live-generation"))
    )


def stream_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update quarter-hour coverage from the load, solar and wind streams."""
    job = electricity.coverage_job(Feeds(spark, data_dir), settings)
    return electricity.COVERAGE.read(
        job.catch_up(new_scratch_path(spark, "live-coverage"))
    )


def stream_regional_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update hourly regional weather from new and revised grid cell records."""
    job = weather.regional_weather_job(Feeds(spark, data_dir), settings)
    return weather.REGIONAL_WEATHER.read(
        job.catch_up(new_scratch_path(spark, "live-weather"))
    )


def stream_stress_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return active alerts for live quarter-hours that breach the historical stress thresholds."""
    root_dir = new_scratch_path(spark, "live-alerts")
    job = electricity.build_alert_job(
        Feeds(spark, data_dir), root_dir, settings.history_end, settings
    )
    return electricity.ALERTS.read(job.catch_up(root_dir))


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each feed's readings, merging sessions when late data closes a gap."""
    job = sessions.session_job(Feeds(spark, data_dir))
    return sessions.read_sessions(
        job.catch_up(new_scratch_path(spark, "live-sessions"))
    )
