import math
from dataclasses import replace
from datetime import date

import pytest

from tests import builders as b
from tests.builders import OTHER, WHOLE, ZOOM
from tests.helpers import (
    assert_same_rows,
    collect_as_map,
    collect_single_row,
    collect_records,
    utc,
)
from wattshed import Period, Settings
from wattshed.cleaning import dimensions
from wattshed.errors import MissingInputError
from wattshed.sources.feeds import Feeds, conform

NOON = "2024-07-06T10:00:00"
LATER_FETCHED_AT = utc("2024-09-01T00:00:00")


def test_load_dedup_keeps_latest_record_even_if_value_is_missing(dataset_of):
    correction = b.load(
        "2024-07-06 12:00:00+02:00",
        math.nan,
        dayaheadforecast=8050,
        fetched_at=LATER_FETCHED_AT,
    )
    dataset = dataset_of(
        load_readings=[correction, b.load(NOON, 8000, dayaheadforecast=8100)]
    )
    assert collect_single_row(dataset.load()) == {
        "area_id": b.DEFAULT_AREA_ID,
        "datetime_utc": utc(NOON),
        "region": WHOLE,
        "load_mw": None,
        "dayahead_mw": 8050,
    }
    assert (
        collect_single_row(replace(dataset, fetched_before=LATER_FETCHED_AT).load())[
            "load_mw"
        ]
        == 8000
    )


def test_period_is_half_open_in_configured_timezone(dataset_of):
    timestamps = [
        "2023-12-31T14:45:00",
        "2023-12-31T15:00:00",
        "2024-01-02T14:45:00",
        "2024-01-02T15:00:00",
    ]
    dataset = dataset_of(
        load_readings=[b.load(ts, mw) for mw, ts in enumerate(timestamps)]
    )
    settings = Settings(Period(date(2024, 1, 1), date(2024, 1, 2)), "Asia/Tokyo")
    assert collect_as_map(
        replace(dataset, settings=settings).coverage(), "load_mw", "hour"
    ) == {1: 0, 2: 23}


def test_solar_regions_are_not_summed(dataset_of):
    rows = [b.solar(NOON, 100, loadfactor=10), b.solar(NOON, 30, ZOOM, loadfactor=7.5)]
    generation_df = dataset_of(solar_readings=rows).generation()
    assert collect_as_map(generation_df, "measured_mw", "load_factor") == {
        100: 10,
        30: 7.5,
    }


def test_wind_is_summed_per_region_and_in_total(dataset_of):
    rows = [
        b.wind(NOON, 10, gridconnectiontype="Tso", monitoredcapacity=100),
        b.wind(NOON, 5, gridconnectiontype="Dso", monitoredcapacity=50),
        b.wind(NOON, 20, OTHER, gridconnectiontype="Tso", monitoredcapacity=200),
        b.wind(NOON, None, OTHER),
        b.wind(NOON, math.inf, "Silent"),
        b.wind(NOON, 0, "Unbuilt", monitoredcapacity=0),
        b.wind(NOON, 999, None),
        b.wind(NOON, 999, WHOLE),
    ]
    generation_rows = collect_records(dataset_of(wind_readings=rows).generation())
    assert {
        row["region"]: (row["measured_mw"], row["load_factor"])
        for row in generation_rows
    } == {
        ZOOM: (15, 0.1),
        OTHER: (20, 0.1),
        "Silent": (None, None),
        "Unbuilt": (0, None),
        WHOLE: (35, 0.1),
    }


def test_coverage_ratio_requires_solar_wind_and_nonzero_load(dataset_of):
    complete_ts, no_wind_ts, zero_load_ts, no_load_ts = b.quarter_hour_timestamps(
        NOON, 4
    )
    dataset = dataset_of(
        load_readings=[
            b.load(complete_ts, 8000),
            b.load(no_wind_ts, 7000),
            b.load(zero_load_ts, 0),
        ],
        solar_readings=[
            b.solar(ts, 100)
            for ts in (complete_ts, no_wind_ts, zero_load_ts, no_load_ts)
        ],
        wind_readings=[
            b.wind(ts, 50) for ts in (complete_ts, zero_load_ts, no_load_ts)
        ],
    )
    ratios = collect_as_map(dataset.coverage(), "load_mw", "coverage_ratio")
    assert ratios == {8000: 150 / 8000, 7000: None, 0: None}


def test_regional_mean_is_latitude_weighted_and_averages_scalar_wind_speed(dataset_of):
    cells = [
        b.cell(NOON, 0, u10=3, v10=0, ssrd=0),
        b.cell(NOON, 60, u10=-6, v10=0, ssrd=3 * 3600),
    ]
    dataset = dataset_of(weather_cells=cells, region_boxes=[b.box(ZOOM, (60, 4, 0, 4))])
    means = collect_single_row(
        dataset.weather().select("ssrd_w_m2", "u10_ms", "wind_speed_ms")
    )
    assert means == pytest.approx({"ssrd_w_m2": 1, "u10_ms": 0, "wind_speed_ms": 4})


def test_conform_resolves_grid_column_aliases(dataset_of):
    cells_df = dataset_of(weather_cells=[b.cell(NOON, u10=3, v10=4)]).raw(
        "weather_cells"
    )
    aliases = {
        "valid_time": "time",
        "latitude": "lat",
        "u10": "10m_u_component_of_wind",
    }
    assert_same_rows(
        conform(cells_df.withColumnsRenamed(aliases), "weather_cells"), cells_df
    )
    with pytest.raises(MissingInputError, match="ssrd or surface_solar"):
        conform(cells_df.drop("ssrd"), "weather_cells")


def test_error_names_missing_table_or_timestamp_column(spark, dataset_of, tmp_path):
    with pytest.raises(MissingInputError, match="load_readings is absent"):
        Feeds(spark, str(tmp_path)).read("load_readings")
    with pytest.raises(MissingInputError, match="load_readings has no column datetime"):
        conform(dataset_of().raw("load_readings").drop("datetime"), "load_readings")


def test_dim_datetime_uses_local_time_and_handles_dst_transitions(dataset_of):
    timestamps = b.quarter_hour_timestamps("2023-10-28T22:00:00", 101)
    timestamps += b.quarter_hour_timestamps("2024-03-30T23:00:00", 93)
    dataset = dataset_of(load_readings=[b.load(ts, 1) for ts in [*timestamps, NOON]])
    calendar_df = dimensions.dim_datetime(dataset.observations(), "Europe/Brussels")
    rows_per_day = collect_as_map(
        calendar_df.groupBy("date_local").count(), "date_local", "count"
    )
    assert (rows_per_day[date(2023, 10, 29)], rows_per_day[date(2024, 3, 31)]) == (
        100,
        92,
    )
    saturday_row = collect_single_row(
        calendar_df.filter("month = 7").select(
            "hour", "weekday", "is_weekend", "season"
        )
    )
    assert saturday_row == {
        "hour": 12,
        "weekday": 5,
        "is_weekend": True,
        "season": "summer",
    }
