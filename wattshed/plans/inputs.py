"""Shared inputs and helpers for the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY
from wattshed.cleaning.views import with_basic_calendar, with_coverage_ratio
from wattshed.dataset import Dataset
from wattshed.jobs.refresh import OutputPaths
from wattshed.reports import stress
from wattshed.reports.coverage import POWER_COLUMNS
from wattshed.settings import Settings
from wattshed.sources.folders import checkpoint, new_scratch_path
from wattshed.sources.store import Store

# Rows fetched before this cutoff form the baseline for incremental loads.
LAST_FULL_LOAD = datetime(2026, 2, 1, tzinfo=UTC)
# Exclusive fetch time cutoff for the first incremental update after the full load.
LAST_UPDATE = datetime(2026, 8, 1, tzinfo=UTC)


def is_history(settings: Settings) -> Column:
    """Check whether a row's timestamp falls in the first two thirds of the period."""
    return col("datetime_utc") < lit(settings.history_end)


def is_in_full_load() -> Column:
    """Check whether a row was fetched before `LAST_FULL_LOAD`."""
    return col("fetched_at") < lit(LAST_FULL_LOAD)


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, new_scratch_path(spark, label))


def create_scratch_home(spark: SparkSession) -> OutputPaths:
    """Return new output paths for the batch jobs in the shared scratch directory."""
    return OutputPaths(new_scratch_path(spark, "home"))


def materialize_view(view: DataFrame, settings: Settings) -> DataFrame:
    """Checkpoint the coverage view's key and power columns, then re-add the derived columns."""
    power_df = checkpoint(view.select(*AREA_TIMESTAMP_KEY, *POWER_COLUMNS))
    return with_basic_calendar(with_coverage_ratio(power_df), settings.time_zone)


def materialize_coverage(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Materialize the coverage view for queries that read it more than once."""
    return materialize_view(Dataset(spark, data_dir, settings).coverage(), settings)


def materialize_weather_hourly(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Materialize the hourly weather view for queries that read it more than once."""
    return checkpoint(Dataset(spark, data_dir, settings).weather_hourly())


def get_stress_flagged_coverage(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return the rows that have a coverage value, with an `is_stress` flag."""
    return stress.flag_stress(
        materialize_coverage(spark, data_dir, settings), settings.thresholds
    )
