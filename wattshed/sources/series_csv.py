"""Reading downloaded CSV extracts, each with its own layout, into typed lines.

A download is one row with the text in `body`. Parsing is all native expressions and shuffles
nothing, so it works on streams too.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    nullif,
    posexplode_outer,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from wattshed.functions.csv_text import parse_number, split_fields, split_lines, unquote
from wattshed.functions.instants import parse_instant, parse_loose_instant
from wattshed.operators.columns import evaluate_once, explode_variants
from wattshed.sources.feeds import KINDS

FILE_COLUMNS = ("file_id", "area_id", "kind")
_STRING_COLUMNS = ("region", "gridconnectiontype")
_NUMERIC_COLUMNS = ("measured_mw", "dayahead_mw", "capacity_mw", "load_factor")
_LINE_COLUMNS = (
    "line_no",
    "area_id",
    "kind",
    "datetime_utc",
    *_STRING_COLUMNS,
    *_NUMERIC_COLUMNS,
)

# The name under which each column appears in a header. Load is the `measured_mw` of its kind.
_HEADER_NAMES = {
    "datetime_utc": "datetime",
    "region": "region",
    "gridconnectiontype": "gridconnectiontype",
    "load_mw": "totalload",
    "measured_mw": "measured",
    "dayahead_mw": "dayaheadforecast",
    "capacity_mw": "monitoredcapacity",
    "load_factor": "loadfactor",
}


def with_header_layout(
    files: DataFrame, first_line: Column, lenient: bool = False
) -> DataFrame:
    """Read each header once: the file's status, its field count and where each column stands.

    An empty file has a null first line.
    """
    header = transform(split_fields(first_line, lenient), unquote)
    status = (
        when(array_contains("header", "datetime"), "ok")
        .when(first_line.isNull(), "empty")
        .otherwise("no_datetime")
    )
    indexes = {
        f"{name}_index": (array_position("header", header_name) - 1).cast("int")
        for name, header_name in _HEADER_NAMES.items()
    }
    layout = {"status": status, "n_fields": size("header"), **indexes}
    with_header = files.select("*", evaluate_once(header).alias("header"))
    return with_header.select(*files.columns, explode_variants([layout]))


def parse_files(files: DataFrame, lenient: bool = False) -> DataFrame:
    """One row per non-empty line of the readable files, and one for each other file.

    `status` describes the file. `reason` says why a data line is rejected, and `raw_line` then
    holds its text. Use the functions below to take the result apart. A `lenient` parse also takes
    stray quotes in unquoted fields, and the instants of `parse_loose_instant`.
    """
    file = (*FILE_COLUMNS, "fetched_at")
    first_line = when(
        col("body") != "", split_lines(substring_index("body", "\n", 2))[0]
    )
    lines = when(col("status") == "ok", split_lines(col("body")))
    numbered = (
        with_header_layout(files.select(*file, "body"), first_line, lenient)
        .select("*", posexplode_outer(lines).alias("index", "line"))
        .withColumn("line_no", coalesce("index", lit(0)) + 1)
    )
    return parse_lines(numbered, file, lenient)


def parse_lines(
    lines: DataFrame, file: Sequence[str], lenient: bool = False
) -> DataFrame:
    """`parse_files` for rows of `line` and `line_no` that have their file's columns and layout."""
    indexes = {
        name: col(f"{name}_index")
        for name in ("datetime_utc", *_STRING_COLUMNS, *_NUMERIC_COLUMNS)
    }
    of_load = when(col("kind") == "load", col("load_mw_index"))
    indexes["measured_mw"] = of_load.otherwise(indexes["measured_mw"])
    texts = {name: unquote(get("fields", index)) for name, index in indexes.items()}
    instant = (parse_loose_instant if lenient else parse_instant)(col("datetime_utc"))
    reason = (
        when(col("line_no") == 1, None)
        .when(col("fields").isNull(), "bad_quoting")
        .when(size("fields") != col("n_fields"), "wrong_field_count")
        .when(col("datetime_utc").isNull(), "bad_datetime")
    )
    return (
        lines.filter(~col("line").eqNullSafe(""))
        .withColumn("fields", evaluate_once(split_fields(col("line"), lenient)))
        .select("*", explode_variants([texts]))
        .withColumn("datetime_utc", evaluate_once(instant))
        .select(
            *file,
            "status",
            "line_no",
            "datetime_utc",
            *(nullif(col(name), lit("")).alias(name) for name in _STRING_COLUMNS),
            *(parse_number(col(name)).alias(name) for name in _NUMERIC_COLUMNS),
            reason.alias("reason"),
            when(reason.isNotNull(), col("line")).alias("raw_line"),
        )
    )


def _is_accepted() -> Column:
    return (col("line_no") > 1) & col("reason").isNull()


def get_accepted_lines(parsed: DataFrame, file: str = "file_id") -> DataFrame:
    """The well-formed data lines, typed, after the column that names their file."""
    return parsed.filter(_is_accepted()).select(file, *_LINE_COLUMNS)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """The other data lines, with their text and the reason."""
    return parsed.filter(col("reason").isNotNull()).select(
        *FILE_COLUMNS, "line_no", "reason", "raw_line"
    )


def summarise_file_quality(parsed: DataFrame) -> DataFrame:
    """Per file: its status, its accepted and rejected lines, and the time that it covers."""
    accepted_instant = when(_is_accepted(), col("datetime_utc"))
    return parsed.groupBy(*FILE_COLUMNS, "status").agg(
        count(accepted_instant).alias("n_accepted"),
        count("reason").alias("n_rejected"),
        F.min(accepted_instant).alias("first_utc"),
        F.max(accepted_instant).alias("last_utc"),
    )


def to_readings(
    parsed: DataFrame, file_order: Sequence[str] = ("file_id",)
) -> DataFrame:
    """The accepted lines in the shape that cleaning takes; a later file or line is newer."""
    return parsed.filter(_is_accepted() & col("kind").isin(*KINDS)).select(
        "kind",
        "area_id",
        "datetime_utc",
        when(col("kind") != "load", col("region")).alias("region"),
        when(col("kind") == "wind", col("gridconnectiontype")).alias(
            "gridconnectiontype"
        ),
        *_NUMERIC_COLUMNS,
        "fetched_at",
        struct(*file_order, "line_no").alias("reading_id"),
    )
