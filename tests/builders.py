"""Builders for raw test tables and their rows. Columns that a test omits get default values."""

from __future__ import annotations

import itertools
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import utc

DEFAULT_AREA_ID = 1
WHOLE, ZOOM, OTHER = "Whole", "South", "North"
DEFAULT_FETCHED_AT = utc("2024-08-01T00:00:00")

_ids = itertools.count(1)
_instant = pa.timestamp("us", "UTC")
_double = pa.float64()
_text = pa.string()
_reading_metadata_fields = {
    "reading_id": pa.int64(),
    "area_id": pa.int64(),
    "fetched_at": _instant,
}
_generation_fields = {
    **_reading_metadata_fields,
    "datetime": _text,
    "region": _text,
    **dict.fromkeys(["measured", "dayaheadforecast", "monitoredcapacity"], _double),
}
_download_metadata_fields = {
    "area_id": pa.int64(),
    "forced": pa.bool_(),
    "fetched_at": _instant,
}
_grid_fields = {
    "file_path": _text,
    "var_name": _text,
    "times": pa.list_(_instant),
    **dict.fromkeys(["latitudes", "longitudes", "samples"], pa.list_(_double)),
}
_TABLE_SCHEMAS = {
    "areas": {
        "area_id": pa.int64(),
        **dict.fromkeys(["coverage_region", "zoom_region"], _text),
        **dict.fromkeys(["solar_regions", "wind_regions"], pa.list_(_text)),
    },
    "region_boxes": {
        "box_id": pa.int64(),
        "area_id": pa.int64(),
        "region": _text,
        **dict.fromkeys(["north", "west", "south", "east"], _double),
    },
    "load_readings": {
        **_reading_metadata_fields,
        "datetime": _text,
        "totalload": _double,
        "dayaheadforecast": _double,
    },
    "solar_readings": {**_generation_fields, "loadfactor": _double},
    "wind_readings": {**_generation_fields, "gridconnectiontype": _text},
    "weather_cells": {
        **_reading_metadata_fields,
        "valid_time": _instant,
        **dict.fromkeys(["latitude", "longitude", "u10", "v10", "ssrd"], _double),
    },
    "series_files": {
        "file_id": pa.int64(),
        **_download_metadata_fields,
        "kind": _text,
        "file_name": _text,
        "body": _text,
    },
    "grid_archives": {
        "archive_id": pa.int64(),
        **_download_metadata_fields,
        "month_start": pa.date32(),
        "grids": pa.list_(pa.struct(_grid_fields)),
    },
}


def append_table_file(base_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append the rows to a raw table as a new Parquet part file."""
    table_dir = Path(base_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, pa.schema(_TABLE_SCHEMAS[table_name]))
    pq.write_table(arrow_table, table_dir / f"part-{next(_ids):08d}.parquet")


def write_raw_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Write all raw tables. Omitted tables are empty, except for a default area with two boxes."""
    defaults = {"areas": [area()], "region_boxes": [box(WHOLE), box(ZOOM)]}
    for table_name in _TABLE_SCHEMAS:
        append_table_file(
            base_dir, table_name, {**defaults, **tables}.get(table_name, [])
        )
    return str(base_dir)


def quarter_hour_timestamps(start: str, count: int) -> list[str]:
    return [
        (utc(start) + timedelta(minutes=15 * step)).isoformat() for step in range(count)
    ]


def area(area_id: int = DEFAULT_AREA_ID, **columns) -> dict:
    regions = {
        "coverage_region": WHOLE,
        "zoom_region": ZOOM,
        "solar_regions": [],
        "wind_regions": [],
    }
    return {"area_id": area_id, **regions, **columns}


def box(
    region: str, bounds=(90, -180, -90, 180), area_id: int = DEFAULT_AREA_ID
) -> dict:
    bound_columns = dict(zip(["north", "west", "south", "east"], bounds))
    return {"box_id": next(_ids), "area_id": area_id, "region": region, **bound_columns}


def _with_reading_metadata(**columns) -> dict:
    return {
        "reading_id": next(_ids),
        "area_id": DEFAULT_AREA_ID,
        "fetched_at": DEFAULT_FETCHED_AT,
        **columns,
    }


def load(timestamp: str | None, mw: float | None, **columns) -> dict:
    return _with_reading_metadata(datetime=timestamp, totalload=mw, **columns)


def solar(
    timestamp: str | None, mw: float | None, region: str | None = WHOLE, **columns
) -> dict:
    return _with_reading_metadata(
        datetime=timestamp, measured=mw, region=region, **columns
    )


def wind(
    timestamp: str | None, mw: float | None, region: str | None = ZOOM, **columns
) -> dict:
    return _with_reading_metadata(
        datetime=timestamp, measured=mw, region=region, **columns
    )


def cell(
    timestamp: str, latitude: float = 50.0, longitude: float = 4.0, **columns
) -> dict:
    return _with_reading_metadata(
        valid_time=utc(timestamp), latitude=latitude, longitude=longitude, **columns
    )


def _with_download_metadata(minute: int, **columns) -> dict:
    fetched_at = DEFAULT_FETCHED_AT + timedelta(minutes=minute)
    return {
        "area_id": DEFAULT_AREA_ID,
        "forced": False,
        "fetched_at": fetched_at,
        **columns,
    }


def series_file(file_id: int, body: str | None, minute: int = 0, **columns) -> dict:
    file_columns = {"kind": "load", "file_name": "extract.csv", **columns}
    return _with_download_metadata(minute, file_id=file_id, body=body, **file_columns)


def grid(
    var_name: str | None,
    samples: list | None = None,
    times: list[datetime] | None = None,
    **columns,
) -> dict:
    return {
        "file_path": "grid.nc",
        "var_name": var_name,
        "times": [utc("2024-01-01T00:00:00")] if times is None else times,
        "latitudes": [50.0],
        "longitudes": [4.0],
        "samples": [1.0] if samples is None else samples,
        **columns,
    }


def archive(archive_id: int, grids: list | None, minute: int = 0, **columns) -> dict:
    columns = {"month_start": date(2024, 1, 1), **columns}
    return _with_download_metadata(
        minute, archive_id=archive_id, grids=grids, **columns
    )
