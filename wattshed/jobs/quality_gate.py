"""Run data quality checks on landed downloads before building downstream tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from wattshed.errors import MissingInputError
from wattshed.jobs import series_ingest, weather_ingest
from wattshed.operators.columns import union_all
from wattshed.quality.grid import check_boxes
from wattshed.quality.strict import raise_on_violations
from wattshed.sources.feeds import Feeds
from wattshed.sources.grid_archives import ARCHIVE_PROBLEMS, find_archive_problems
from wattshed.sources.series_csv import parse_files
from wattshed.sources.store import Store, Table

FAULTS = Table("faults")


def validate_landed_data(
    store: Store,
    series_store: Store,
    weather_store: Store,
    feeds: Feeds,
    strict: bool = False,
    lenient: bool = False,
) -> DataFrame:
    """Validate the raw stores, overwrite the faults table with the results, and return it.

    | `fault`            | `subject_id`  | Description                                          |
    |--------------------|---------------|------------------------------------------------------|
    | `failed_extract`   | last download | No download of the extract has landed                |
    | `no_datetime`      | file          | The landed file has no readable header               |
    | `bad_line`         | file          | Line `line_no` is rejected; `raw_line` has its text  |
    | `incomplete_month` | last download | No complete archive for the month has landed         |
    | `empty_box`        | box           | It contains no cell of the area's complete archives  |

    Unusable archive entries are written to a separate table. With `strict`, any fault raises an
    error. `lenient` enables lenient parsing of the extracts.
    """
    fault_dfs, extra_tables = [], {}
    if series_store.has(series_ingest.RESPONSE_BODIES):
        fault_dfs += _find_series_faults(series_store, lenient)
    if weather_store.has(weather_ingest.CELLS):
        fault_dfs += _find_weather_faults(weather_store, feeds.read("region_boxes"))
        extra_tables[ARCHIVE_PROBLEMS] = find_archive_problems(
            feeds.read("grid_archives")
        ).distinct()
    if not fault_dfs:
        raise MissingInputError("there is nothing to check; land the downloads first")
    faults = store.overwrite_all({FAULTS: union_all(fault_dfs), **extra_tables})[
        FAULTS.name
    ]
    store.commit()
    if strict:
        raise_on_violations(
            faults.drop("raw_line"), *store.locations(FAULTS), "faults in the downloads"
        )
    return faults


def _find_series_faults(store: Store, lenient: bool) -> list[DataFrame]:
    is_bad_line = col("reason").isNotNull()
    parse_errors = parse_files(
        store.read(series_ingest.RESPONSE_BODIES), lenient
    ).filter(is_bad_line | (col("status") == "no_datetime"))
    fault = when(is_bad_line, "bad_line").otherwise(col("status"))
    line_columns = {
        "line_no": when(is_bad_line, col("line_no")).otherwise(0),
        "raw_line": col("raw_line"),
    }
    return [
        _to_fault_records(
            series_ingest.LEDGER.unsettled(store),
            "failed_extract",
            "file_id",
            "file_name",
        ),
        _to_fault_records(parse_errors, fault, "file_id", "reason", **line_columns),
    ]


def _find_weather_faults(store: Store, boxes: DataFrame) -> list[DataFrame]:
    incomplete_months = weather_ingest.LEDGER.unsettled(store)
    empty_boxes = check_boxes(weather_ingest.read_complete_cells(store), boxes).filter(
        "is_empty"
    )
    return [
        _to_fault_records(
            incomplete_months, "incomplete_month", "archive_id", "month_start"
        ),
        _to_fault_records(empty_boxes, "empty_box", "box_id", "region"),
    ]


def _to_fault_records(
    df: DataFrame,
    fault: Column | str,
    subject_column: str,
    detail_column: str,
    **line: Column
) -> DataFrame:
    return df.select(
        lit(fault).alias("fault"),
        col(subject_column).alias("subject_id"),
        line.get("line_no", lit(0)).alias("line_no"),
        "area_id",
        col(detail_column).cast("string").alias("detail"),
        line.get("raw_line", lit(None)).cast("string").alias("raw_line"),
    )
