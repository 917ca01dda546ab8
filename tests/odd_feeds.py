"""Small synthetic feeds with a high share of edge cases and deliberately malformed rows."""

from __future__ import annotations

import itertools
import math
from datetime import date, datetime, timedelta, timezone
from functools import cache
from pathlib import Path
from random import Random

from tests import builders as b
from tests.builders import OTHER, WHOLE, ZOOM
from tests.helpers import utc

# Region names that only survive a CSV round trip with correct quoting and escaping.
EDGE_CASE_NAMES = [' Côte, "haute" ', "", "two\nlines\\"]
UNKNOWN_AREA_ID = 99

# Windows span the period boundaries, both DST transitions, a week boundary and the end of history.
_WINDOW_STARTS = [
    "2023-08-31T20:00:00",
    "2023-10-28T22:00:00",
    "2024-01-17T14:00:00",
    "2024-01-17T21:00:00",
    "2024-03-30T22:00:00",
    "2024-07-13T09:00:00",
    "2025-01-17T14:00:00",
    "2025-08-31T19:00:00",
    "2026-08-31T19:00:00",
]
_HOURS_PER_WINDOW = 7
_FETCH_TIMES = [
    utc("2025-01-01T00:00:00"),
    utc("2026-02-01T00:00:00"),
    utc("2026-09-05T00:00:00"),
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2024-02-30T10:00:00Z",
    "2024-01-17",
    "2024-01-17T14:00:00.0",
]


@cache
def odd_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    tables = {
        "areas": [
            b.area(1, solar_regions=[WHOLE], wind_regions=[ZOOM, None]),
            b.area(2, zoom_region=WHOLE),
            b.area(3, zoom_region=EDGE_CASE_NAMES[0]),
            b.area(4),
        ],
        "region_boxes": [
            b.box(ZOOM, (50.25, 0, 50, 0.25)),
            b.box(ZOOM, (50, -1, 49, 0)),
            b.box(OTHER, (49, 1, 51, -1)),
            b.box(WHOLE, area_id=2),
            b.box(WHOLE, area_id=UNKNOWN_AREA_ID),
            *(b.box(name, area_id=3) for name in EDGE_CASE_NAMES),
        ],
        **_generate_readings(rng),
        "weather_cells": _generate_cells(rng),
        "series_files": _generate_series_files(rng),
        "grid_archives": _generate_archives(rng),
    }
    for rows in list(tables.values())[2:]:
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return tables


def write_edge_case_feeds(folder: Path) -> str:
    return b.write_raw_tables(folder, **odd_tables())


def _generate_timestamps(step: timedelta) -> list[datetime]:
    count = timedelta(hours=_HOURS_PER_WINDOW) // step
    return [utc(start) + step * n for start in _WINDOW_STARTS for n in range(count)]


def _random_timestamp_string(rng: Random, timestamp: datetime) -> str | None:
    if rng.random() < 0.02:
        return rng.choice(_INVALID_TIMESTAMPS)
    if rng.random() < 0.02:
        timestamp += timedelta(seconds=450)
    offset = timezone(timedelta(minutes=rng.choice([0, 120, -210])))
    naive_string = f"{timestamp:%Y-%m-%d %H:%M:%S}"
    return rng.choice(
        [timestamp.astimezone(offset).isoformat(), naive_string, f"{naive_string}Z"]
    )


def _random_value(rng: Random, low: float, high: float) -> float | None:
    if rng.random() < 0.08:
        return rng.choice([None, math.nan, math.inf, -math.inf, 0.0, -0.0])
    return round(rng.uniform(low, high) * 4) / 4


def _generate_versions(rng: Random, area_id: int) -> list[dict]:
    count = rng.choices([0, 1, 2, 3], weights=[1, 16, 2, 1])[0]
    return [
        {"area_id": area_id, "fetched_at": rng.choice(_FETCH_TIMES)}
        for _ in range(count)
    ]


def _generate_readings(rng: Random) -> dict[str, list[dict]]:
    load, solar, wind = [], [], []
    regions = [WHOLE, ZOOM, EDGE_CASE_NAMES[0], None]
    for area_id, timestamp in itertools.product(
        [1, 2, 3, UNKNOWN_AREA_ID], _generate_timestamps(timedelta(minutes=15))
    ):
        for version in _generate_versions(rng, area_id):
            is_stuck = area_id == 2 and timestamp.month == 1
            mw = 77.0 if is_stuck else _random_value(rng, 60, 90)
            forecast = _random_value(rng, 60, 90)
            load.append(
                b.load(
                    _random_timestamp_string(rng, timestamp),
                    mw,
                    dayaheadforecast=forecast,
                    **version,
                )
            )
        for region, connection_type in itertools.product(
            regions, ["solar", None, "Tso"]
        ):
            for version in _generate_versions(rng, area_id):
                row = b.wind(
                    _random_timestamp_string(rng, timestamp),
                    _random_value(rng, -1, 20),
                    region,
                    gridconnectiontype=connection_type,
                    dayaheadforecast=_random_value(rng, 0, 20),
                    monitoredcapacity=_random_value(rng, 20, 21),
                    loadfactor=_random_value(rng, 0, 100),
                    **version,
                )
                (solar if connection_type == "solar" else wind).append(row)
    load.append(b.load("2024-05-05T05:00:00Z", None, area_id=4))
    return {"load_readings": load, "solar_readings": solar, "wind_readings": wind}


def _generate_cells(rng: Random) -> list[dict]:
    grid_points = itertools.product(
        [1, 2, 3, UNKNOWN_AREA_ID], [50.0, 50.25], [-0.25, 0.0, 0.25]
    )
    return [
        b.cell(
            timestamp.isoformat(),
            latitude,
            longitude,
            u10=_random_value(rng, -3, 3),
            v10=_random_value(rng, -2, 2),
            ssrd=_random_value(rng, 0, 400_000),
            **version,
        )
        for area_id, latitude, longitude in grid_points
        for timestamp in _generate_timestamps(timedelta(hours=1))
        for version in _generate_versions(rng, area_id)
    ]


def _generate_csv_body(rng: Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(
            [None, "", "\n", "\N{BOM}", "datetime", "Datetime,x\n1,2", '"datetime\nx']
        )
    numeric_strings = [
        "1.5",
        "-2",
        "+.5",
        "3.",
        "1e2",
        '"7"',
        "12",
        "40",
        "",
        "NA",
        " 1",
        "1e999",
        "1d",
        "0x1",
    ]
    values_by_column = {
        "region": [WHOLE, ZOOM, f'"{ZOOM}"', '" Côte, ""haute"" "', ""],
        "gridconnectiontype": ["Tso", "", '""'],
        "note": ["", "x", "x", "x", '"a,b"', 'a"b', '"open', '"a"b', "a,b"],
        **dict.fromkeys(
            ["totalload", "measured", "dayaheadforecast", "monitoredcapacity"],
            numeric_strings,
        ),
    }
    header = ["datetime", "measured", *rng.sample(list(values_by_column), 6)]
    rng.shuffle(header)
    lines = [",".join(rng.choice([name, f'"{name}"']) for name in header)]
    for row_index in range(60):
        timestamp = utc("2024-01-01T00:00:00") + timedelta(
            minutes=15 * (row_index // 4)
        )
        values_by_column["datetime"] = [_random_timestamp_string(rng, timestamp) or ""]
        lines.append(
            ",".join(rng.choice(values_by_column[name]) for name in header)
            if row_index % 17
            else ""
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\N{BOM}"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )


def _generate_download_metadata(rng: Random) -> dict:
    return {
        "area_id": rng.choice([1, 2]),
        "forced": rng.random() < 0.3,
        "fetched_at": rng.choice(_FETCH_TIMES)
        + timedelta(minutes=rng.choice([0, 5, 90])),
    }


def _generate_series_files(rng: Random) -> list[dict]:
    return [
        b.series_file(
            file_id,
            _generate_csv_body(rng),
            kind=rng.choice(["load", "solar", "wind", "hydro"]),
            file_name=rng.choice(["a.csv", "A.csv"]),
            **_generate_download_metadata(rng),
        )
        for file_id in range(70)
    ]


def _generate_grid(rng: Random, var_name: str | None) -> dict | None:
    hours = [utc("2023-12-31T23:00:00") + timedelta(hours=n) for n in range(5)]
    axes = {
        "times": rng.sample(hours, 4),
        "latitudes": rng.sample([49.75, 50.0, 50.25], 2),
        "longitudes": rng.sample([-0.25, rng.choice([0.0, -0.0]), 0.25, 0.5], 3),
    }
    samples = [_random_value(rng, -5, 5) for _ in range(24)]
    path = rng.choice(["a.nc", "B.nc", "é.nc", None])
    grid = b.grid(var_name, samples, file_path=path, **axes)
    invalid_overrides = [
        {"samples": samples[1:]},
        {"samples": None},
        {"latitudes": [50.0, 50.0]},
        {"latitudes": [50.0, None]},
        {"times": None},
        {"times": [], "samples": []},
    ]
    return {**grid, **rng.choice(invalid_overrides)} if rng.random() < 0.2 else grid


def _generate_archives(rng: Random) -> list[dict]:
    var_names = [
        "u10",
        "u10",
        "10m_u_component_of_wind",
        "v10",
        "10m_v_component_of_wind",
        "ssrd",
    ]
    var_names += ["surface_solar_radiation_downwards", "U10", None]
    months = [date(2024, 1, 1), date(2024, 1, 1), date(2023, 12, 1), date(2023, 8, 1)]
    contents = [None, [], [None]]
    contents += [
        [_generate_grid(rng, name) for name in rng.sample(var_names, 7)]
        for _ in range(45)
    ]
    return [
        b.archive(
            archive_id,
            grids,
            month_start=rng.choice(months),
            **_generate_download_metadata(rng),
        )
        for archive_id, grids in enumerate(contents)
    ]
