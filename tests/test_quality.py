import math
import re

import pytest
from pyspark.sql.functions import lit

from tests import builders as b
from tests.helpers import collect_as_map, collect_single_row, collect_records, utc
from wattshed import Settings
from wattshed.cleaning.dimensions import (
    DimensionKeys,
    build_dimensions,
    get_fact_observations,
)
from wattshed.errors import DataQualityError, SettingsError
from wattshed.quality import audits, grid, keys

NOON = "2024-07-06T10:00:00"


def test_strict_key_check_fails_only_on_violations(dataset_of):
    valid_data = dataset_of(load_readings=[b.load(NOON, 1)])
    report = keys.check_raw_keys(
        valid_data.readings(), valid_data.raw("weather_cells"), strict=True
    )
    assert collect_single_row(report)["is_valid"]
    duplicate_data = dataset_of(load_readings=[b.load(NOON, 1), b.load(f"{NOON}Z", 2)])
    with pytest.raises(DataQualityError, match="load_readings"):
        keys.check_raw_keys(
            duplicate_data.readings(), duplicate_data.raw("weather_cells"), strict=True
        )


def test_foreign_key_check_counts_orphans_and_fails_in_strict_mode(dataset_of):
    dimensions = build_dimensions(
        dataset_of(load_readings=[b.load(NOON, 1)]).observations(), "UTC"
    )
    facts = dataset_of(
        solar_readings=[b.solar(NOON, 1), b.solar(NOON, 1, "New")]
    ).facts()
    report = collect_records(keys.check_foreign_keys(facts, dimensions))
    assert len(report) == 7
    assert [tuple(row.values()) for row in report if row["n_orphans"]] == [
        ("fact_generation", "region", 2, 1, 1)
    ]
    with pytest.raises(DataQualityError, match="fact_generation"):
        keys.check_foreign_keys(facts, dimensions, strict=True)


def test_strict_box_check_reports_empty_box(dataset_of):
    boxes = [b.box("Here"), b.box("Elsewhere", (60, 10, 59, 11))]
    data = dataset_of(weather_cells=[b.cell(NOON)], region_boxes=boxes)
    with pytest.raises(DataQualityError, match="Elsewhere"):
        grid.check_boxes(data.cells(), data.boxes, strict=True)


def test_box_check_error_includes_path_to_all_violations(spark, dataset_of):
    boxes = [b.box(f"Nowhere {i}", (60, 10, 59, 11)) for i in range(25)]
    data = dataset_of(
        weather_cells=[b.cell(NOON)], region_boxes=[b.box("Here"), *boxes]
    )
    with pytest.raises(DataQualityError, match="25 in all") as exc_info:
        grid.check_boxes(data.cells(), data.boxes, strict=True)
    violations_df = spark.read.parquet(
        re.search(r"listed in (\S+)", str(exc_info.value))[1]
    )
    assert collect_as_map(violations_df, "box_id", "region") == {
        box["box_id"]: box["region"] for box in boxes
    }


def test_require_foreign_keys_checks_every_dimension(dataset_of):
    dimensions = build_dimensions(
        dataset_of(load_readings=[b.load(NOON, 1)]).observations(), "UTC"
    )
    data = dataset_of(solar_readings=[b.solar("2024-07-07T10:00:00", 1, "New")])
    tidal_df = data.generation().withColumn("source", lit("tide"))
    referenced_keys = DimensionKeys.of(
        get_fact_observations(data.load(), tidal_df, data.weather())
    )
    with pytest.raises(DataQualityError, match="3 in all"):
        keys.require_foreign_keys(referenced_keys, dimensions)


@pytest.mark.parametrize("edge", [None, math.nan])
def test_validate_box_bounds_rejects_null_and_nan(dataset_of, edge):
    with pytest.raises(SettingsError, match="four numbers"):
        grid.validate_box_bounds(
            dataset_of(region_boxes=[b.box("Open", (1, 0, edge, 1))]).boxes
        )


def test_unused_readings_keep_raw_columns_and_first_matching_reason(dataset_of):
    superseded = b.wind(NOON, 5)
    rows = [
        b.wind(None, 1, area_id=404),
        b.wind("n/a", 2, None),
        b.wind("2020-01-01T00:00:00", 3, None),
        b.wind(NOON, 4, b.WHOLE),
        superseded,
        superseded,
        b.wind(NOON, 6),
    ]
    data = dataset_of(wind_readings=rows)
    unused_df = audits.find_unused_readings(
        {"wind": data.raw("wind_readings")}, data.areas, Settings().local_bounds
    )
    assert set(data.raw("wind_readings").columns) < set(unused_df.columns)
    assert [
        (row["reason"], row["n_copies"])
        for row in collect_records(unused_df, "measured")
    ] == [
        ("unknown_area", 1),
        ("bad_datetime", 1),
        ("outside_period", 1),
        ("bad_region", 1),
        ("superseded", 2),
    ]


def test_detects_stuck_readings_and_gaps_across_week_boundary(dataset_of):
    values = [*[5] * 7, None, *[5] * 8, *[0] * 9]
    timestamps = b.quarter_hour_timestamps("2024-01-17T21:00:00", len(values))
    series = dataset_of(
        load_readings=[b.load(*row) for row in zip(timestamps, values)]
    ).series()
    assert collect_as_map(audits.find_stuck_readings(series), "first_utc", "n_qh") == {
        utc(timestamps[8]): 8
    }
    assert collect_as_map(
        audits.find_series_gaps(series), "last_seen", "n_null_rows"
    ) == {utc(timestamps[6]): 1}
