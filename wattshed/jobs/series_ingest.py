"""Land, parse and filter load, solar and wind extracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    lit,
    octet_length,
    size,
    when,
    zeroifnull,
)

from wattshed.functions.instants import utc_month, within
from wattshed.jobs.ledger import DownloadLedger
from wattshed.operators.joins import materialize_lookup
from wattshed.session import run_concurrently
from wattshed.settings import Bounds
from wattshed.sources import series_csv
from wattshed.sources.folders import checkpoint
from wattshed.sources.store import Store, Table

_TARGET_COLUMNS = ("area_id", "kind", "file_name")

LEDGER = DownloadLedger(Table("series_downloads"), "file_id", _TARGET_COLUMNS)
# Partitioned by download month, so landing new targets does not rewrite existing data.
RESPONSE_BODIES = Table("series_bodies", partition=lambda: utc_month("fetched_at"))
LINES = Table("series_lines")
REJECTED_LINES = Table("rejected_lines")
FILE_QUALITY = Table("file_quality")
EXTRACTS = Table(
    "extracts", "csv", partition=lambda: col("kind"), order=("reading_id",)
)


def land_series(store: Store, downloads: DataFrame, force: bool = False) -> DataFrame:
    """Upsert each extract's current response body and return the status of all downloads so far.

    The bodies and the ledger are committed atomically, so an interrupted run leaves no target
    partially written and reruns are idempotent. `force` lands all non-empty downloads again.
    """
    n_bytes = zeroifnull(octet_length("body")).cast("long")
    metadata_df = downloads.select(
        "file_id",
        *_TARGET_COLUMNS,
        "fetched_at",
        "forced",
        n_bytes.alias("n_bytes"),
        lit(True).alias("is_wanted"),
        (n_bytes > 0).alias("is_usable"),
        (n_bytes > 0).alias("is_complete"),
    )
    landed_df = LEDGER.record(store, metadata_df, force)
    if landed_df is not None:
        bodies_df = (
            downloads.join(
                materialize_lookup(landed_df.select("file_id")), "file_id", "left_semi"
            )
            .select("file_id", *_TARGET_COLUMNS, "fetched_at", "body")
            .dropDuplicates(["file_id"])
        )
        store.upsert(RESPONSE_BODIES, bodies_df, landed_df.select(*_TARGET_COLUMNS))
        store.commit()
    bytes_written = when(col("status") == "landed", col("n_bytes")).otherwise(0)
    return LEDGER.report(store).select(
        "file_id",
        *_TARGET_COLUMNS,
        "status",
        bytes_written.alias("bytes_written"),
        "is_current",
    )


def read_landed_readings(store: Store, lenient: bool = False) -> DataFrame:
    """Parse the landed extracts into readings."""
    return series_csv.to_readings(
        series_csv.parse_files(store.read(RESPONSE_BODIES), lenient)
    )


def parse_new_files(store: Store, downloads: DataFrame) -> None:
    """Append the accepted lines, rejected lines and quality summary of each file not yet parsed.

    The caller commits, so a streaming job can record its batch in the same commit.
    """
    if store.has(FILE_QUALITY):
        downloads = downloads.join(store.read(FILE_QUALITY), "file_id", "left_anti")
    parsed_df = checkpoint(
        series_csv.parse_files(downloads.dropDuplicates(["file_id"]))
    )
    run_concurrently(
        store.spark,
        {
            "lines": lambda: store.append(
                LINES, series_csv.get_accepted_lines(parsed_df)
            ),
            "rejected": lambda: store.append(
                REJECTED_LINES, series_csv.get_rejected_lines(parsed_df)
            ),
            "quality": lambda: store.append(
                FILE_QUALITY, series_csv.summarise_file_quality(parsed_df)
            ),
        },
    )


def filter_listed_regions(readings: DataFrame, areas: DataFrame) -> DataFrame:
    """Filter readings to known areas and their listed regions.

    An empty region list matches all regions. Load readings are not filtered by region.
    """
    region_lists_df = areas.select("area_id", "solar_regions", "wind_regions")
    is_solar = col("kind") == "solar"
    allowed_regions = when(is_solar, col("solar_regions")).otherwise(
        col("wind_regions")
    )
    is_allowed = (size(allowed_regions) == 0) | array_contains(
        allowed_regions, col("region")
    )
    return (
        readings.join(region_lists_df, "area_id")
        .filter((col("kind") == "load") | is_allowed)
        .select(readings.columns)
    )


def build_extract_rows(readings: DataFrame) -> DataFrame:
    """Select the extract columns and drop exact duplicates, keeping superseded versions."""
    columns = ("kind", "reading_id", "area_id", "datetime_utc", "region", "measured_mw")
    return readings.select(*columns).distinct()


def write_extracts(
    store: Store, readings: DataFrame, areas: DataFrame, bounds: Bounds
) -> DataFrame:
    """Write one CSV extract per kind, filtered to the period and the listed regions."""
    filtered_df = filter_listed_regions(
        readings.filter(within("datetime_utc", bounds)), areas
    )
    return store.publish(EXTRACTS, build_extract_rows(filtered_df))
