"""The raw input tables: one Parquet file or folder per table, named `<table>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattshed.errors import MissingInputError
from wattshed.sources.folders import Folder

KINDS = ("load", "solar", "wind")
SOURCES = ("solar", "wind")

_INGESTION_COLUMNS = {
    "reading_id": "bigint",
    "area_id": "bigint",
    "fetched_at": "timestamp",
}
_GENERATION_COLUMNS = {
    "datetime": "string",
    "region": "string",
    "measured": "double",
    "dayaheadforecast": "double",
    "monitoredcapacity": "double",
}

# Required columns and types for each table. Extra columns are passed through but not used.
REQUIRED_COLUMNS = {
    "areas": {
        "area_id": "bigint",
        "coverage_region": "string",
        "zoom_region": "string",
        "solar_regions": "array<string>",
        "wind_regions": "array<string>",
    },
    "region_boxes": {
        "box_id": "bigint",
        "area_id": "bigint",
        "region": "string",
        "north": "double",
        "west": "double",
        "south": "double",
        "east": "double",
    },
    "load_readings": {
        **_INGESTION_COLUMNS,
        "datetime": "string",
        "totalload": "double",
        "dayaheadforecast": "double",
    },
    "solar_readings": {
        **_INGESTION_COLUMNS,
        **_GENERATION_COLUMNS,
        "loadfactor": "double",
    },
    "wind_readings": {
        **_INGESTION_COLUMNS,
        **_GENERATION_COLUMNS,
        "gridconnectiontype": "string",
    },
    "weather_cells": {
        **_INGESTION_COLUMNS,
        "valid_time": "timestamp",
        "latitude": "double",
        "longitude": "double",
        "u10": "double",
        "v10": "double",
        "ssrd": "double",
    },
    "series_files": {
        "file_id": "bigint",
        "area_id": "bigint",
        "kind": "string",
        "file_name": "string",
        "forced": "boolean",
        "fetched_at": "timestamp",
        "body": "string",
    },
    "grid_archives": {
        "archive_id": "bigint",
        "area_id": "bigint",
        "month_start": "date",
        "forced": "boolean",
        "fetched_at": "timestamp",
        "grids": "array<struct<file_path:string,var_name:string,times:array<timestamp>,"
        "latitudes:array<double>,longitudes:array<double>,samples:array<double>>>",
    },
}

# Aliases that weather providers use for each grid column, in order of preference.
GRID_ALIASES = {
    "valid_time": ("valid_time", "time", "datetime"),
    "latitude": ("latitude", "lat"),
    "longitude": ("longitude", "lon"),
    "u10": ("u10", "10m_u_component_of_wind"),
    "v10": ("v10", "10m_v_component_of_wind"),
    "ssrd": ("ssrd", "surface_solar_radiation_downwards"),
}
GRID_VARIABLES = ("u10", "v10", "ssrd")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Rename and cast required columns to the table's declared schema. Raise if one is missing."""
    actual_types = dict(df.dtypes)
    for name, declared_type in REQUIRED_COLUMNS[table].items():
        aliases = GRID_ALIASES.get(name, (name,))
        source_name = next((alias for alias in aliases if alias in actual_types), None)
        if source_name is None:
            raise MissingInputError(f"{table} has no column {' or '.join(aliases)}")
        if source_name != name:
            df = df.withColumnRenamed(source_name, name)
        if actual_types[source_name] != declared_type:
            df = df.withColumn(name, df[name].try_cast(declared_type))
    return df


@dataclass(frozen=True)
class Feeds:
    """Batch and streaming reader for a folder of raw input tables."""

    spark: SparkSession
    folder: str
    max_files_per_batch: int = 1000

    def _path(self, table: str) -> str:
        folder = Folder(self.spark, self.folder)
        if not folder.exists(f"{table}.parquet"):
            raise MissingInputError(f"input table {table} is absent from {self.folder}")
        return folder.path_of(f"{table}.parquet")

    def n_bytes(self, tables: Iterable[str]) -> int:
        """Return the total size of the given tables in bytes."""
        return sum(
            Folder(self.spark, self._path(table)).total_bytes() for table in tables
        )

    def read(self, table: str) -> DataFrame:
        """Read a table in batch mode and conform it to the declared schema."""
        return conform(self.spark.read.parquet(self._path(table)), table)

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream using the declared schema."""
        path = self._path(table)
        if Folder(self.spark, self.folder).is_file(f"{table}.parquet"):
            # The streaming file source accepts a single file only as a glob pattern.
            path = f"{self.folder}/{{{table}.parquet}}"
        columns = REQUIRED_COLUMNS[table]
        aliases = {
            name: [f"`{alias}`" for alias in GRID_ALIASES.get(name, (name,))]
            for name in columns
        }
        # Future files cannot be inspected up front, so the schema declares every alias.
        schema = ", ".join(
            f"{alias} {columns[name]}" for name in columns for alias in aliases[name]
        )
        return (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.max_files_per_batch)
            # By default, Spark skips files more than a week older than the newest file it has seen.
            .option("maxFileAge", "36500d")
            .parquet(path)
            .selectExpr(
                *(f"coalesce({', '.join(aliases[name])}) AS {name}" for name in columns)
            )
        )
