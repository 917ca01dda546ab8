"""Streaming ingestion of load, solar and wind series from a landing folder of CSV extracts.

Each file is read once, so a run processes only new files. Versions are ordered by file name and
line, as in `build_from_folder`, so the series match that job's fact tables regardless of the order
in which the files arrive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattshed.cleaning import views
from wattshed.cleaning.readings import (
    AREA_TIMESTAMP_KEY,
    union_load_and_generation,
    build_generation_fact,
    build_load_fact,
)
from wattshed.jobs.folder_build import (
    FILE_ERRORS_TABLE,
    extract_valid_readings,
    find_file_errors,
)
from wattshed.jobs.incremental import IncrementalView, VersionedTable
from wattshed.settings import DEFAULTS, Settings
from wattshed.sources.csv_folder import CsvFolder
from wattshed.sources.folders import checkpoint_to_parquet
from wattshed.sources.store import Store
from wattshed.streaming.runner import StreamJob

SERIES = VersionedTable("series", AREA_TIMESTAMP_KEY)


def build_extract_job(
    csv_folder: CsvFolder, areas_df: DataFrame, settings: Settings = DEFAULTS
) -> StreamJob:
    """Build the job that maintains `SERIES`.

    Files are parsed leniently, and each invalid file or line is appended to `FILE_ERRORS_TABLE`
    exactly once. A correction must arrive as a new file whose name sorts later; replacing or
    deleting a file has no effect. Lines for an unregistered area are reported as errors, and are
    not reprocessed once the area is registered.
    """

    def build_series(log_df: DataFrame) -> DataFrame:
        return union_load_and_generation(
            build_load_fact(log_df), build_generation_fact(log_df, areas_df)
        )

    series_view = IncrementalView(SERIES, build_series)

    def process_batch(store: Store, lines_df: DataFrame) -> None:
        parsed_df = checkpoint_to_parquet(
            csv_folder.parse_batch(lines_df, lenient=True), "parsed"
        )
        store.append(FILE_ERRORS_TABLE, find_file_errors(parsed_df, areas_df))
        series_view.absorb(
            store,
            extract_valid_readings(parsed_df, areas_df, settings).drop("zoom_region"),
        )

    return StreamJob(csv_folder.stream(), process_batch)


def read_live_coverage(
    store: Store, areas_df: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Return quarter-hour coverage from `SERIES`, optionally for UTC months such as '2024-07-01'."""
    series_df = SERIES.read(store, months).drop("dayahead_mw")
    return views.coverage(
        views.filter_fact_by_region(series_df, areas_df, "coverage_region")
    )
