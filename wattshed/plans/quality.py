"""Entry points for data quality checks and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattshed.cleaning.dimensions import build_dimensions
from wattshed.dataset import Dataset
from wattshed.plans.inputs import LAST_FULL_LOAD, create_scratch_store
from wattshed.quality import audits, grid, keys
from wattshed.settings import DEFAULTS, Settings
from wattshed.sources.feeds import KINDS


def quarantine_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine the readings dropped during cleaning and return each with its rejection reason."""
    dataset = Dataset(spark, data_dir, settings)
    raw_feeds = {kind: dataset.raw(f"{kind}_readings") for kind in KINDS}
    unused_df = audits.find_unused_readings(
        raw_feeds, dataset.areas, settings.local_bounds
    )
    quarantine_df = create_scratch_store(spark, "quarantine").publish(
        audits.QUARANTINE, unused_df
    )
    raw_datetime = col("datetime").alias("raw_datetime")
    return quarantine_df.select(
        "kind", "reading_id", "area_id", raw_datetime, "reason", "n_copies"
    )


def check_primary_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count null and duplicate primary keys per raw table and area."""
    dataset = Dataset(spark, data_dir, settings)
    return keys.check_raw_keys(dataset.readings(), dataset.raw("weather_cells"))


def check_foreign_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count current fact rows with no match in the dimensions from the last full load."""
    snapshot = Dataset(
        spark, data_dir, settings, fetched_before=LAST_FULL_LOAD
    ).observations()
    dimensions = build_dimensions(snapshot, settings.time_zone)
    return keys.check_foreign_keys(
        Dataset(spark, data_dir, settings).facts(), dimensions
    )


def month_completeness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each month of the period for wind and radiation data to identify months to refetch."""
    return grid.month_completeness(
        Dataset(spark, data_dir, settings).cells(), settings.period
    )


def check_region_boxes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the grid cells in each regional bounding box and flag empty boxes."""
    dataset = Dataset(spark, data_dir, settings)
    return grid.check_boxes(dataset.raw("weather_cells"), dataset.boxes)


def series_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps in the load, solar and wind time series."""
    return audits.find_series_gaps(Dataset(spark, data_dir, settings).series())


def stuck_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find meters that report the same positive value for two hours or more."""
    return audits.find_stuck_readings(Dataset(spark, data_dir, settings).series())


def revision_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report late arrivals and the frequency and size of revisions for each feed."""
    return audits.audit_revisions(Dataset(spark, data_dir, settings).readings())
