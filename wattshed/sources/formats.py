"""Reader and writer options for lossless round trips in each file format."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattshed.errors import MissingInputError
from wattshed.functions.instants import parse_instant
from wattshed.functions.measures import finite

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"},
    "json": {"ignoreNullFields": "false"},
}

READ_OPTIONS = {
    "parquet": {},
    # Any non-default `nullValue` keeps quoted empty strings distinct from nulls.
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": "\u0000",
    },
    "json": {},
}


def read_csv_by_name(
    spark: SparkSession, paths: list[str], column_types: Mapping[str, str]
) -> DataFrame:
    """Read CSV columns by header name and cast them to the declared types.

    Spark applies an explicit schema by position, so an extra column would misalign the values.
    """
    try:
        raw_df = spark.read.options(**READ_OPTIONS["csv"]).csv(paths)
    except AnalysisException as error:
        raise MissingInputError(f"no CSV to read at {', '.join(paths)}") from error
    missing_columns = [name for name in column_types if name not in raw_df.columns]
    if missing_columns:
        raise MissingInputError(
            f"the CSV at {', '.join(paths)} lacks {', '.join(missing_columns)}"
        )

    def cast_column(name: str):
        if column_types[name] == "timestamp":
            return parse_instant(col(name))
        value = col(name).try_cast(column_types[name])
        return finite(value) if column_types[name] == "double" else value

    return raw_df.select(*(cast_column(name).alias(name) for name in column_types))
