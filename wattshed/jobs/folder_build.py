"""Building the warehouse straight from a folder of CSV extracts, without landing them first."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wattshed.cleaning.readings import (
    filter_valid_readings,
    build_generation_fact,
    build_load_fact,
)
from wattshed.cleaning.weather import build_weather_fact
from wattshed.errors import MissingInputError, SettingsError
from wattshed.jobs.refresh import OutputPaths
from wattshed.jobs.warehouse import Warehouse, build_warehouse
from wattshed.quality.strict import raise_on_violations
from wattshed.settings import DEFAULTS, Settings
from wattshed.sources.buckets import estimate_bucket_count
from wattshed.sources.csv_folder import FILE_COLUMNS, CsvFolder
from wattshed.sources.folders import checkpoint_to_parquet
from wattshed.sources.series_csv import to_readings
from wattshed.sources.store import Store, Table

FILE_ERRORS_TABLE = Table("file_faults")


@dataclass(frozen=True)
class FolderBuildResult:
    """The new warehouse and the errors found in the input files."""

    warehouse: Warehouse
    faults: DataFrame


def build_from_folder(
    extracts: CsvFolder,
    areas: DataFrame,
    paths: OutputPaths,
    settings: Settings = DEFAULTS,
    strict: bool = False,
    weather: DataFrame | None = None,
) -> FolderBuildResult:
    """Rebuild the load and generation facts from the files currently in a folder.

    Files are parsed leniently because other tools may have saved them. Duplicate measurements are
    resolved by keeping the last file name in code point order, then the last line. File errors are
    written first, and a `strict` build fails if there are any. The existing weather fact is
    retained unless hourly series are passed as `weather`.
    """
    spark = extracts.spark
    if weather is None:
        other_facts = _read_retained_facts(spark, paths, settings)
    else:
        other_facts = {
            "fact_weather": build_weather_fact(weather, settings.local_bounds)
        }
    parsed_df = checkpoint_to_parquet(extracts.parse(lenient=True), "parsed")
    store = Store(spark, paths.faults)
    errors_df = store.publish(FILE_ERRORS_TABLE, find_file_errors(parsed_df, areas))
    if strict:
        (errors_path,) = store.locations(FILE_ERRORS_TABLE)
        raise_on_violations(
            errors_df.drop("raw_line"), errors_path, "faults in the files"
        )
    valid_df = extract_valid_readings(parsed_df, areas, settings)
    facts = {
        "fact_load": build_load_fact(valid_df),
        "fact_generation": build_generation_fact(valid_df, areas),
    }
    n_buckets = estimate_bucket_count(extracts.n_bytes())
    warehouse = build_warehouse(
        paths.warehouse, other_facts | facts, areas, settings, n_buckets
    )
    return FolderBuildResult(warehouse, errors_df)


def extract_valid_readings(
    parsed_df: DataFrame, areas: DataFrame, settings: Settings
) -> DataFrame:
    """Convert parsed lines to readings and keep those that are valid for cleaning."""
    # Files have no fetch timestamp, so their names alone determine version precedence.
    undated_df = parsed_df.withColumn("fetched_at", lit(None).cast("timestamp"))
    return filter_valid_readings(
        to_readings(undated_df, ["file_name", "path"]), areas, settings.local_bounds
    )


def find_file_errors(parsed_df: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the invalid files and lines of a parsed folder. File-level errors have `line_no` 0.

    | `fault`             | Description                                            |
    |---------------------|--------------------------------------------------------|
    | `misplaced`         | The area or kind cannot be inferred from the file path |
    | `empty`             | The file is empty                                      |
    | `no_datetime`       | The header has no `datetime` column                    |
    | `unknown_area`      | The file's area is not registered                      |
    | `bad_quoting`       | A quoted field in the line is not closed properly      |
    | `wrong_field_count` | The line has more or fewer fields than the header      |
    | `bad_datetime`      | The line's timestamp cannot be parsed                  |
    """
    is_header = col("line_no") == 1
    file_error = when(col("status") != "ok", col("status")).when(
        col("coverage_region").isNull(), "unknown_area"
    )
    return (
        parsed_df.filter(is_header | col("reason").isNotNull())
        .join(areas.select("area_id", "coverage_region"), "area_id", "left")
        .select(
            *FILE_COLUMNS,
            when(is_header, 0).otherwise(col("line_no")).alias("line_no"),
            when(is_header, file_error).otherwise(col("reason")).alias("fault"),
            "raw_line",
        )
        .filter(col("fault").isNotNull())
    )


def _read_retained_facts(
    spark: SparkSession, paths: OutputPaths, settings: Settings
) -> dict[str, DataFrame]:
    """Read the existing warehouse's weather fact, if it has one."""
    try:
        existing = Warehouse(spark, paths.warehouse)
    except MissingInputError:
        return {}
    weather = existing.table("fact_weather")
    if weather.isEmpty():
        return {}
    if replace(existing.settings, thresholds=settings.thresholds) != settings:
        raise SettingsError(
            f"{paths.warehouse} holds the weather of another period or time zone"
        )
    return {"fact_weather": weather}
