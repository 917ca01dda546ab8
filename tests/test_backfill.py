"""Test reconciling, backfilling and repairing selected dates or areas without affecting others."""

import re
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests import builders as b
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    get_physical_plan,
    utc,
    values,
)
from wattshed import Dataset
from wattshed.cli import main
from wattshed.errors import MissingInputError, SettingsError
from wattshed.jobs.backfill import backfill, reconcile
from wattshed.jobs.corrections import build_with_history, merge_into_warehouse
from wattshed.jobs.refresh import OutputPaths
from wattshed.jobs.repair import repair_warehouse
from wattshed.jobs.warehouse import Warehouse
from wattshed.schemas import STAR_SCHEMA
from wattshed.sources.store import Store

# The first hour of July in local time is still June in UTC.
MAY = "2024-05-06T10:00:00"
JUNE = "2024-06-30T21:00:00"
JULY = "2024-06-30T22:00:00"
FIRST_OF_JULY = date(2024, 7, 1), date(2024, 7, 1)

FEEDS = {
    "areas": [b.area(1), b.area(2)],
    "region_boxes": [b.box(b.ZOOM)],
    "load_readings": [
        b.load(JULY, 100),
        b.load(JUNE, 100),
        b.load(JULY, 200, area_id=2),
    ],
    "solar_readings": [b.solar(MAY, 10), b.solar(JULY, 1, b.OTHER)],
    "wind_readings": [
        b.wind(JULY, 10, gridconnectiontype=kind) for kind in ("Tso", "Dso")
    ],
    "weather_cells": [b.cell(MAY, ssrd=7200.0), b.cell(JULY, u10=3.0)],
}
# Load readings and a weather cell are updated under their existing IDs, July's solar reading and
# one wind series are deleted, and area 2 gets its first solar reading.
REVISED_FEEDS = FEEDS | {
    "load_readings": [row | {"totalload": 200} for row in FEEDS["load_readings"]],
    "solar_readings": [FEEDS["solar_readings"][0], *[b.solar(JULY, 5, area_id=2)] * 2],
    "wind_readings": FEEDS["wind_readings"][:1],
    "weather_cells": [
        row | {"u10": None, "v10": row.get("u10")} for row in FEEDS["weather_cells"]
    ],
}


@pytest.fixture(scope="module")
def first_home(spark, tmp_path_factory) -> OutputPaths:
    paths = OutputPaths(str(tmp_path_factory.mktemp("home")))
    feeds_dir = b.write_raw_tables(tmp_path_factory.mktemp("feeds"), **FEEDS)
    build_with_history(paths.warehouse, Dataset(spark, feeds_dir))
    return paths


@pytest.fixture
def home(first_home, tmp_path) -> OutputPaths:
    return OutputPaths(str(shutil.copytree(first_home.root, tmp_path / "home")))


def list_fact_files(paths: OutputPaths, month: str = "*") -> set[Path]:
    return set(Path(paths.warehouse).glob(f"fact_*/*/part={month}/part-*"))


def test_date_and_area_filters_are_pushed_down_to_feed_scans(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    dst_date = date(2023, 10, 29)
    subset = dataset.between(date(2020, 1, 1), dst_date).between(
        dst_date, date(2030, 1, 1)
    )
    subset = subset.of_areas([1, 2]).of_areas([1, 3])
    pushdown_pattern = r"PushedFilters: .*EqualTo\(area_id,1\).*\(datetime,2023-10-2"
    assert re.search(pushdown_pattern, get_physical_plan(subset.load()))
    assert "GreaterThanOrEqual(valid_time,2023-10-2" in get_physical_plan(
        subset.cells()
    )
    expected = (
        dataset.coverage()
        .filter(f"area_id = 1 AND date_local = '{dst_date}'")
        .toArrow()
    )
    assert expected.num_rows
    assert_same_table(subset.coverage().toArrow(), expected)
    assert subset.between(*FIRST_OF_JULY).load().isEmpty()


def test_reconcile_reports_differences_without_modifying_warehouse(
    spark, dataset_of, home
):
    dataset = dataset_of(**REVISED_FEEDS)
    output_path = f"{home.root}/differences"
    date_args = ["--from", "2024-07-01", "--to", "2024-07-01"]
    assert (
        main(
            [
                "reconcile",
                dataset.folder,
                home.root,
                *date_args,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    diff_df = spark.read.parquet(output_path).filter(
        "coalesce(stored_value, feed_value) IS NOT NULL"
    )
    assert values(diff_df.drop("datetime_utc")) == [
        (1, b.OTHER, "solar", "extra", "measured_mw", 1, None),
        (1, b.ZOOM, "weather", "changed", "u10_ms", 3, None),
        (1, b.ZOOM, "weather", "changed", "v10_ms", None, 3),
        (1, b.ZOOM, "wind", "changed", "measured_mw", 20, 10),
        (1, b.WHOLE, "load", "changed", "load_mw", 100, 200),
        (1, b.WHOLE, "wind", "changed", "measured_mw", 20, 10),
        (2, b.WHOLE, "solar", "missing", "measured_mw", None, 5),
    ]
    assert Store(spark, home.warehouse).version == 1


def test_backfill_reloads_only_selected_subset_and_supports_later_merges(
    dataset_of, home
):
    dataset = dataset_of(**REVISED_FEEDS)
    subset = dataset.between(*FIRST_OF_JULY).of_areas([1])
    spark = dataset.spark
    initial_edition = Warehouse(spark, home.warehouse).edition
    may_files = list_fact_files(home, "2024-05-01")
    backfill(home.warehouse, subset, allow_removal=True)
    warehouse = Warehouse(spark, home.warehouse)
    assert values(
        warehouse.table("fact_load"), "area_id", "datetime_utc", "load_mw"
    ) == [(1, utc(JUNE), 100), (1, utc(JULY), 200), (2, utc(JULY), 200)]
    assert_same_rows(
        warehouse.table("fact_generation"), dataset.of_areas([1]).generation()
    )
    assert_same_rows(warehouse.table("fact_weather"), dataset.weather())
    assert (b.OTHER,) not in values(warehouse.table("dim_region"), "region")
    assert values(warehouse.areas_changed_since(initial_edition)) == [(1,)]
    assert list_fact_files(home, "2024-05-01") == may_files

    # Corrupt the May partition so that the runs below fail if they read it.
    for file in may_files:
        file.write_bytes(bytes(file.stat().st_size))
    files_before = list_fact_files(home)
    assert (
        backfill(home.warehouse, subset).isEmpty()
        and list_fact_files(home) == files_before
    )
    next_batch = dataset_of(areas=FEEDS["areas"], region_boxes=FEEDS["region_boxes"])
    b.append_table_file(
        next_batch.folder, "wind_readings", [b.wind(JULY, 7, gridconnectiontype="Tso")]
    )
    changes_df = merge_into_warehouse(
        home.warehouse, next_batch, ["fact_generation"]
    ).generation_changes()
    assert set(values(changes_df, "old_mw", "new_mw")) == {(10, 7)}


def test_backfill_rejects_deletes_unless_allowed(dataset_of, home):
    dataset = dataset_of(**REVISED_FEEDS)
    with pytest.raises(MissingInputError, match="removal is not allowed"):
        backfill(home.warehouse, dataset)
    with pytest.raises(SettingsError, match="fetched lately"):
        reconcile(home.warehouse, replace(dataset, fetched_since=b.DEFAULT_FETCHED_AT))
    assert Store(dataset.spark, home.warehouse).version == 1


def test_area_with_changed_regions_requires_full_backfill(spark, dataset_of, home):
    dataset = dataset_of(
        **FEEDS | {"areas": [b.area(1, zoom_region=b.OTHER), b.area(2)]}
    )
    initial_edition = Warehouse(spark, home.warehouse).edition
    with pytest.raises(SettingsError, match="all their days"):
        backfill(home.warehouse, dataset.between(*FIRST_OF_JULY))
    assert main(["backfill", dataset.folder, home.root, "--areas", "1"]) == 0
    warehouse = Warehouse(spark, home.warehouse)
    assert values(warehouse.areas_changed_since(initial_edition)) == [(1,)]
    assert values(warehouse.coverage(), "area_id") == [(1,), (1,), (2,)]


@pytest.mark.parametrize("lost", ["fact_*[dnr]/*/part=2024-06-01", "dim_region/*"])
def test_repair_restores_missing_files_without_rewriting_other_partitions(
    spark, first_home, home, lost
):
    original = Warehouse(spark, first_home.warehouse)
    may_files = list_fact_files(home, "2024-05-01")
    for file in Path(home.warehouse).glob(f"{lost}/part-*"):
        file.unlink()
    assert main(["verify", home.warehouse]) == 1
    assert main(["repair", home.root]) == 0
    assert (
        main(["verify", home.warehouse]) == 0
        and repair_warehouse(spark, home.warehouse) == []
    )
    repaired = Warehouse(spark, home.warehouse)
    for name in STAR_SCHEMA:
        assert_same_rows(repaired.table(name), original.table(name))
    assert repaired.areas_changed_since(original.edition).isEmpty()
    assert list_fact_files(home, "2024-05-01") == may_files


def test_repair_fails_when_history_table_file_is_missing(spark, home):
    next(Path(home.warehouse).glob("fact_load_history/*/*/part-*")).unlink()
    with pytest.raises(MissingInputError, match="can restore .*fact_load_history"):
        repair_warehouse(spark, home.warehouse)
