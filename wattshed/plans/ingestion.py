"""Queries that ingest and read downloaded files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from wattshed.dataset import Dataset
from wattshed.jobs import series_ingest, weather_ingest
from wattshed.jobs.refresh import RefreshPipeline
from wattshed.operators.columns import union_all
from wattshed.plans.inputs import (
    is_in_full_load,
    create_scratch_home,
    create_scratch_store,
)
from wattshed.settings import DEFAULTS, Settings
from wattshed.sources.feeds import Feeds
from wattshed.sources.grid_archives import (
    ARCHIVE_PROBLEMS,
    find_archive_problems,
    merge_variables,
)


def ingest_series_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the downloaded extracts and return the status of each: landed, skipped or failed."""
    downloads_df = Feeds(spark, data_dir).read("series_files")
    return series_ingest.land_series(
        create_scratch_store(spark, "series"), downloads_df
    )


def ingest_weather_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the monthly weather archives as grid cells and return the status of each download."""
    archives_df = Feeds(spark, data_dir).read("grid_archives")
    return weather_ingest.land_months(
        create_scratch_store(spark, "weather"), archives_df, settings.period
    )


def ingest_weather_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the weather archives and publish each region's hourly series as CSV."""
    feeds = Feeds(spark, data_dir)
    store = create_scratch_store(spark, "weather")
    archives_df = feeds.read("grid_archives")
    boxes_df = feeds.read("region_boxes")
    weather_ingest.ingest_weather(store, archives_df, boxes_df, settings)
    return weather_ingest.read_series(store)


def ingest_incremental(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a full load followed by an incremental load, and count the downloads by status."""
    ingest_fns = {
        "series_files": series_ingest.land_series,
        "grid_archives": partial(weather_ingest.land_months, period=settings.period),
    }
    status_dfs = []
    for table_name, ingest_fn in ingest_fns.items():
        downloads_df = Feeds(spark, data_dir).read(table_name)
        store = create_scratch_store(spark, table_name)
        ingest_fn(store, downloads_df.filter(is_in_full_load()))
        status_dfs.append(
            ingest_fn(store, downloads_df).withColumn("table_name", lit(table_name))
        )
    return (
        union_all(status_dfs)
        .groupBy("table_name", "area_id", "status")
        .agg(count("*").alias("n_downloads"), count_if("is_current").alias("n_current"))
    )


def scan_series_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse all extracts into typed rows, quarantining malformed files and lines in the store."""
    store = create_scratch_store(spark, "lines")
    series_ingest.parse_new_files(store, Feeds(spark, data_dir).read("series_files"))
    store.commit()
    return store.read(series_ingest.LINES)


def merge_grid_variables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse all archives into cells; record invalid entries and missing variables in the store."""
    archives_df = Feeds(spark, data_dir).read("grid_archives")
    create_scratch_store(spark, "archives").publish(
        ARCHIVE_PROBLEMS, find_archive_problems(archives_df).distinct()
    )
    return merge_variables(archives_df).drop("month_start")


def scan_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the weather archives and read the period's complete months back as one table."""
    store = create_scratch_store(spark, "weather")
    weather_ingest.land_months(
        store, Feeds(spark, data_dir).read("grid_archives"), settings.period
    )
    return weather_ingest.read_landed_cells(store, settings).drop("month_start")


def filter_period(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all readings within the period's local dates, regardless of area or region."""
    return series_ingest.build_extract_rows(
        Dataset(spark, data_dir, settings).readings_in_period()
    )


def filter_regions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter the period's readings to the regions configured for each area."""
    areas_df = Dataset(spark, data_dir, settings).areas
    return series_ingest.filter_listed_regions(
        filter_period(spark, data_dir, settings), areas_df
    )


def select_extract_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one CSV extract per kind for the period and configured regions, and return the rows."""
    dataset = Dataset(spark, data_dir, settings)
    return series_ingest.write_extracts(
        create_scratch_store(spark, "extracts"),
        dataset.readings_in_period(),
        dataset.areas,
        settings.local_bounds,
    )


def ingest_quality_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest all downloads and return the data quality violations.

    These are failed extracts, malformed lines, incomplete months and empty bounding boxes.
    """
    pipeline = RefreshPipeline(
        Feeds(spark, data_dir), create_scratch_home(spark), settings
    )
    return pipeline.land_and_check().select("fault", "subject_id", "line_no", "area_id")
