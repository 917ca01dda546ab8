"""Star schema definitions: three dimension tables and three fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

_INSTANT_AND_REGION_COLUMNS = {
    "area_id": "bigint",
    "datetime_utc": "timestamp",
    "region": "string",
}


@dataclass(frozen=True)
class Schema:
    """A table's columns and primary key. Only `measures` are nullable, and only facts have them."""

    required: Mapping[str, str]
    key: tuple[str, ...]
    measures: tuple[str, ...] = ()
    control_measure: str | None = None

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns, by name, and cast them to their declared types."""
        column_types = {**self.required, **dict.fromkeys(self.measures, "double")}
        return df.select(
            *(col(name).cast(data_type) for name, data_type in column_types.items())
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema."""
        null_columns = dict.fromkeys([*self.required, *self.measures], lit(None))
        return self.conform(spark.range(0).withColumns(null_columns)).limit(0)


DIMENSIONS = {
    "dim_datetime": Schema(
        required={
            "datetime_utc": "timestamp",
            "datetime_local": "timestamp_ntz",
            "date_local": "date",
            "year": "int",
            "month": "int",
            "day": "int",
            "hour": "int",
            "minute": "int",
            "weekday": "int",
            "is_weekend": "boolean",
            "season": "string",
        },
        key=("datetime_utc",),
    ),
    "dim_region": Schema(
        required={
            "area_id": "bigint",
            "region": "string",
            "has_load": "boolean",
            "has_solar": "boolean",
            "has_wind": "boolean",
            "has_weather": "boolean",
        },
        key=("area_id", "region"),
    ),
    "dim_source": Schema(required={"source": "string"}, key=("source",)),
}

FACTS = {
    "fact_load": Schema(
        required=_INSTANT_AND_REGION_COLUMNS,
        key=tuple(_INSTANT_AND_REGION_COLUMNS),
        measures=("load_mw", "dayahead_mw"),
        control_measure="load_mw",
    ),
    "fact_generation": Schema(
        required={**_INSTANT_AND_REGION_COLUMNS, "source": "string"},
        key=(*_INSTANT_AND_REGION_COLUMNS, "source"),
        measures=("measured_mw", "dayahead_mw", "capacity_mw", "load_factor"),
        control_measure="measured_mw",
    ),
    "fact_weather": Schema(
        required=_INSTANT_AND_REGION_COLUMNS,
        key=tuple(_INSTANT_AND_REGION_COLUMNS),
        measures=("ssrd_j_m2", "ssrd_w_m2", "u10_ms", "v10_ms", "wind_speed_ms"),
        control_measure="ssrd_w_m2",
    ),
}

STAR_SCHEMA = {**DIMENSIONS, **FACTS}

# The raw input tables, which grow over time, that each fact table is built from.
RAW_TABLES = {
    "fact_load": ("load_readings",),
    "fact_generation": ("solar_readings", "wind_readings"),
    "fact_weather": ("weather_cells",),
}

# A fact table with one of these columns references the dimension by the dimension's primary key.
FOREIGN_KEYS = {
    "datetime_utc": "dim_datetime",
    "region": "dim_region",
    "source": "dim_source",
}
