"""Ingest monthly weather archives into a raw grid cell table and hourly series per region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc, when

from wattshed.cleaning.regions import RegionLookup
from wattshed.cleaning.weather import SERIES_VARIABLES, compute_regional_means
from wattshed.functions.instants import utc_month, within
from wattshed.jobs.ledger import DownloadLedger
from wattshed.operators.joins import materialize_lookup
from wattshed.quality.grid import check_boxes
from wattshed.settings import DEFAULTS, Period, Settings
from wattshed.sources.feeds import GRID_VARIABLES
from wattshed.sources.formats import read_csv_by_name
from wattshed.sources.grid_archives import (
    ARCHIVE_COLUMNS,
    merge_variables,
    with_variable_count,
)
from wattshed.sources.store import Store, Table

_TARGET_COLUMNS = ("area_id", "month_start")

LEDGER = DownloadLedger(Table("weather_downloads"), "archive_id", _TARGET_COLUMNS)
CELLS = Table("weather_cells", partition=lambda: col("month_start"))
SERIES = Table("weather_series", "csv", order=("area_id", "region", "datetime_utc"))
INCOMPLETE_MONTHS = Table("incomplete_months", "csv")
EMPTY_BOXES = Table("empty_boxes", "csv")

_SERIES_TYPES = {
    "area_id": "bigint",
    "region": "string",
    "datetime_utc": "timestamp",
    **dict.fromkeys(SERIES_VARIABLES, "double"),
}


def land_months(
    store: Store, archives: DataFrame, period: Period = Period(), force: bool = False
) -> DataFrame:
    """Upsert the current archive's cells per area and month, and return every download's status.

    The cells and the ledger are committed atomically, so a month is never partially written. An
    incomplete month is reloaded by its next download; a complete month is reloaded only by a
    forced download or `force`.
    """
    metadata_df = with_variable_count(archives).select(
        *ARCHIVE_COLUMNS,
        "fetched_at",
        "forced",
        "n_variables",
        col("month_start").between(period.first_month, period.end).alias("is_wanted"),
        (col("n_variables") > 0).alias("is_usable"),
        (col("n_variables") == len(GRID_VARIABLES)).alias("is_complete"),
    )
    landed_df = LEDGER.record(store, metadata_df, force)
    if landed_df is not None:
        landed_df = materialize_lookup(landed_df.select(*ARCHIVE_COLUMNS))
        selected_archives_df = archives.join(landed_df, "archive_id", "left_semi")
        months = CELLS.partitions_of(landed_df) if store.has(CELLS) else None
        store.upsert(
            CELLS,
            merge_variables(selected_archives_df),
            landed_df.select(*_TARGET_COLUMNS),
            months,
        )
        store.commit()
    return LEDGER.report(store).select(
        *ARCHIVE_COLUMNS, "n_variables", "status", "is_current"
    )


def read_complete_cells(store: Store) -> DataFrame:
    """Read the cells of the current archives that contain all variables."""
    complete_ids_df = LEDGER.current(store).filter("is_complete").select("archive_id")
    return store.read(CELLS).join(
        materialize_lookup(complete_ids_df), "archive_id", "left_semi"
    )


def read_landed_cells(store: Store, settings: Settings = DEFAULTS) -> DataFrame:
    """Read the period's complete months, dropping rows timestamped outside their archive month."""
    in_archive_month = utc_month("valid_time") == trunc("month_start", "month")
    return read_complete_cells(store).filter(
        within("valid_time", settings.utc_bounds) & in_archive_month
    )


def find_incomplete_months(store: Store) -> DataFrame:
    """Return the downloaded months that are still missing a variable and must be fetched again."""
    n_stored_variables = when(col("is_current"), col("n_variables")).otherwise(0)
    return (
        LEDGER.report(store)
        .filter("is_wanted")
        .groupBy(*_TARGET_COLUMNS)
        .agg(
            F.max(n_stored_variables).alias("n_variables"),
            count("*").alias("n_downloads"),
        )
        .filter(col("n_variables") < len(GRID_VARIABLES))
    )


def ingest_weather(
    store: Store,
    archives: DataFrame,
    boxes: DataFrame,
    settings: Settings = DEFAULTS,
    force: bool = False,
) -> DataFrame:
    """Land the archives, then publish the hourly series and its missing-data reports.

    Returns the download status report; use `read_series` to read the series.
    """
    download_report_df = land_months(store, archives, settings.period, force)
    publish_series(store, boxes, settings)
    return download_report_df


def publish_series(
    store: Store, boxes: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Aggregate the landed cells into hourly series and write them with missing-data reports."""
    cells_df = read_landed_cells(store, settings)
    empty_boxes_df = (
        check_boxes(cells_df, boxes)
        .filter("is_empty")
        .select("box_id", "area_id", "region")
    )
    store.overwrite_all(
        {
            SERIES.fully_sorted(): compute_regional_means(
                cells_df, RegionLookup.indexed(cells_df, boxes)
            ).drop("n_cells"),
            INCOMPLETE_MONTHS: find_incomplete_months(store),
            EMPTY_BOXES: empty_boxes_df,
        }
    )
    store.commit()


def read_series(store: Store) -> DataFrame:
    """Read the published hourly series from CSV, matching columns by name."""
    return read_series_files(store.spark, store.locations(SERIES))


def read_series_files(
    spark: SparkSession, paths: list[str], area_id: int | None = None
) -> DataFrame:
    """Read hourly series from CSV files, which may omit the `area_id` column if it is passed in."""
    if area_id is None:
        return read_csv_by_name(spark, paths, _SERIES_TYPES)
    column_types = {
        name: dtype for name, dtype in _SERIES_TYPES.items() if name != "area_id"
    }
    return read_csv_by_name(spark, paths, column_types).withColumn(
        "area_id", lit(area_id).cast("long")
    )
