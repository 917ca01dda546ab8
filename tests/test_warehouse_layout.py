"""Tests that warehouse queries prune monthly partitions and avoid shuffling the fact tables."""

import re
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests import builders as b
from tests.helpers import (
    assert_same_rows,
    collect_single_row,
    get_physical_plan,
    utc,
    values,
)
from wattshed import Dataset, Settings
from wattshed.cli import main
from wattshed.errors import MissingInputError, SettingsError
from wattshed.jobs.refresh import OutputPaths
from wattshed.jobs.warehouse import (
    TABLES,
    Warehouse,
    build_from_dataset,
    build_warehouse,
)
from wattshed.sources.buckets import estimate_bucket_count
from wattshed.sources.folders import checkpoint
from wattshed.sources.store import Store

LOCAL_JULY_FILTER = "date_local BETWEEN '2024-07-01' AND '2024-07-31'"
UTC_JULY_FILTER = (
    "datetime_utc >= '2024-07-01T00:00:00Z' AND datetime_utc < '2024-08-01T00:00:00Z'"
)


@pytest.fixture(scope="module")
def data(spark, odd_dir) -> Dataset:
    return Dataset(spark, odd_dir)


@pytest.fixture(scope="module")
def view(data):
    return checkpoint(data.coverage())


@pytest.fixture(scope="module")
def home(data, tmp_path_factory) -> OutputPaths:
    paths = OutputPaths(str(tmp_path_factory.mktemp("it's a home")))
    build_warehouse(paths.warehouse, data.facts(), data.areas, n_buckets=4)
    return paths


@pytest.fixture(scope="module")
def warehouse(spark, home) -> Warehouse:
    return Warehouse(spark, home.warehouse)


def copy_with_other_months_corrupted(
    month_glob: str, paths: OutputPaths, target_dir: Path
) -> str:
    """Copy the warehouse and corrupt the fact files of every month not matching `month_glob`."""
    copy_dir = shutil.copytree(paths.warehouse, target_dir / "warehouse")
    for file in copy_dir.glob("fact_*/*/*/part-*"):
        if not file.parent.match(f"part={month_glob}-01"):
            file.write_bytes(bytes(file.stat().st_size))
    return str(copy_dir)


@pytest.fixture(scope="module")
def only_july_readable(spark, home, tmp_path_factory) -> Warehouse:
    return Warehouse(
        spark,
        copy_with_other_months_corrupted(
            "2024-07", home, tmp_path_factory.mktemp("copy")
        ),
    )


def test_date_range_uses_partition_pruning_and_predicate_pushdown(
    only_july_readable, view
):
    july_df = only_july_readable.between(date(2024, 7, 1), date(2024, 7, 31)).coverage()
    pattern = r"PartitionFilters: .*part#\d+ <= 2024-07-31.*\nPushedFilters: .*LessThan\(datetime_utc"
    assert re.search(pattern, get_physical_plan(july_df))
    assert_same_rows(july_df, view.filter(LOCAL_JULY_FILTER))


@pytest.mark.parametrize(
    "condition",
    [
        LOCAL_JULY_FILTER,
        UTC_JULY_FILTER,
        "season = 'summer' AND hour = 12",
    ],
)
def test_sql_filter_prunes_partitions(only_july_readable, view, condition):
    df = only_july_readable.run_report(
        "july", f"SELECT * FROM coverage_view WHERE {condition}"
    )
    assert not df.isEmpty()
    assert_same_rows(df, view.filter(condition))


@pytest.mark.parametrize(
    ("name", "condition", "months"),
    [
        ("weather_hourly", "season = 'summer'", "*-0[678]"),
        ("weather_hourly", UTC_JULY_FILTER, "2024-07"),
        ("source_pairs", UTC_JULY_FILTER, "2024-07"),
    ],
)
def test_regional_views_prune_partitions(data, home, tmp_path, name, condition, months):
    partly_readable = Warehouse(
        data.spark, copy_with_other_months_corrupted(months, home, tmp_path)
    )
    df = partly_readable.run_report("part", f"SELECT * FROM {name} WHERE {condition}")
    assert not df.isEmpty()
    assert_same_rows(df, getattr(data, name)().filter(condition))


def test_filter_on_fact_join_prunes_both_sides(only_july_readable, data):
    join_sql = "fact_load JOIN fact_weather USING (area_id, datetime_utc)"
    df = only_july_readable.run_report(
        "july", f"SELECT load_mw FROM {join_sql} WHERE {UTC_JULY_FILTER}"
    )
    expected_df = (
        data.load()
        .join(data.weather(), ["area_id", "datetime_utc"])
        .filter(UTC_JULY_FILTER)
    )
    assert not df.isEmpty()
    assert_same_rows(df, expected_df.select("load_mw"))


def test_filter_on_fact_table_prunes_partitions(only_july_readable, data):
    in_july = col("datetime_utc").between(
        utc("2024-07-01T00:00:00"), utc("2024-07-31T00:00:00")
    )
    load_df = only_july_readable.table("fact_load")
    assert_same_rows(load_df.filter(in_july), data.load().filter(in_july))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_df.collect()


def test_local_day_spanning_two_utc_months_is_complete(warehouse, view):
    day_df = warehouse.between(date(2025, 9, 1), date(2025, 9, 1)).coverage()
    assert {ts.month for (ts,) in values(day_df, "datetime_utc")} == {8, 9}
    assert_same_rows(day_df, view.filter("date_local = '2025-09-01'"))


def test_date_range_without_data_is_empty_and_reversed_range_raises(warehouse):
    empty_range = warehouse.between(date(2024, 11, 2), date(2024, 11, 9))
    assert empty_range.coverage().count() == empty_range.weather_hourly().count() == 0
    with pytest.raises(SettingsError):
        warehouse.between(date(2024, 5, 2), date(2024, 5, 1))


def test_last_hour_of_day_is_complete_in_half_hour_offset_time_zone(spark, tmp_path):
    mw_by_ts = dict(
        zip(b.quarter_hour_timestamps("2024-07-06T18:00:00", 4), [1, 1, 5, 5])
    )
    raw_dir = b.write_raw_tables(
        tmp_path,
        solar_readings=[b.solar(ts, mw, b.ZOOM) for ts, mw in mw_by_ts.items()],
        wind_readings=[b.wind(ts, mw) for ts, mw in mw_by_ts.items()],
        weather_cells=[b.cell("2024-07-06T18:00:00")],
    )
    data = Dataset(spark, raw_dir, Settings(time_zone="Asia/Kolkata"))
    day = build_from_dataset(f"{tmp_path}/built", data).between(
        date(2024, 7, 6), date(2024, 7, 6)
    )
    assert collect_single_row(day.weather_hourly())["solar_mw"] == 3


@pytest.mark.parametrize("max_keys", [200, 1], ids=["filter", "join"])
def test_area_filter_applies_to_every_view(
    spark, warehouse, data, view, monkeypatch, max_keys
):
    monkeypatch.setattr("wattshed.operators.joins.MAX_KEYS_IN_FILTER", max_keys)
    filtered = warehouse.of_areas(spark.range(2, 4).toDF("area_id"))
    assert ("In(area_id, [2,3])" in get_physical_plan(filtered.coverage())) == (
        max_keys == 200
    )
    assert_same_rows(filtered.coverage(), view.filter("area_id IN (2, 3)"))
    assert_same_rows(
        filtered.weather_hourly(), data.weather_hourly().filter("area_id IN (2, 3)")
    )
    assert filtered.edition is None


def test_views_combine_bucketed_facts_without_shuffle(warehouse, data, view):
    stored_views = warehouse.coverage(), warehouse.source_pairs()
    for df, expected_df in zip(stored_views, [view, data.source_pairs()]):
        assert "Bucketed: true" in get_physical_plan(
            df
        ) and "hashpartitioning" not in get_physical_plan(df)
        assert df.rdd.getNumPartitions() == 4
        assert_same_rows(df, expected_df)


def test_partitions_have_one_file_per_bucket_and_no_catalog_tables_leak(
    spark, home, warehouse
):
    partition_dirs = Store(spark, home.warehouse).locations(TABLES["fact_generation"])
    assert {len(list(Path(path).glob("part-*"))) for path in partition_dirs} == {4}
    warehouse.coverage()
    assert [
        table.name for table in spark.catalog.listTables() if not table.isTemporary
    ] == []


@pytest.mark.parametrize("later_buckets", [4, 2])
def test_append_preserves_bucketing_only_when_bucket_counts_match(
    store, data, later_buckets
):
    table = TABLES["fact_generation"]
    generation_df = data.generation()
    for source, store.n_buckets in {"solar": 4, "wind": later_buckets}.items():
        store.append(table, generation_df.filter(col("source") == source))
    counts_df, expected_df = (
        df.groupBy("area_id", "datetime_utc").count()
        for df in (store.scan(table), generation_df)
    )
    assert ("hashpartitioning" in get_physical_plan(counts_df)) == (later_buckets != 4)
    assert_same_rows(counts_df, expected_df)


def test_bucket_count_scales_with_square_root_of_size():
    assert [
        estimate_bucket_count(size) for size in (0, 10**9, 10**12, 10**14)
    ] == [1, 32, 1024, 8192]


def test_calendar_is_computed_when_too_large_to_broadcast(warehouse, view, monkeypatch):
    monkeypatch.setattr("wattshed.jobs.warehouse.MAX_CALENDAR_BYTES", 0)
    assert "dim_datetime" not in get_physical_plan(warehouse.coverage())
    assert_same_rows(warehouse.coverage(), view)


def test_missing_fact_file_raises_missing_input_error(spark, home, tmp_path):
    copy_dir = shutil.copytree(home.warehouse, tmp_path / "warehouse")
    next(copy_dir.glob("fact_load/*/part=2024-07-01/part-*")).unlink()
    with pytest.raises(MissingInputError, match="lost from .*part=2024-07-01"):
        Warehouse(spark, str(copy_dir)).coverage()


def test_scan_command_filters_by_date_range_and_area(spark, home, view, tmp_path):
    filter_args = ["--from", "2024-07-01", "--to", "2024-07-31", "--areas", "1"]
    assert (
        main(
            [
                "scan",
                "coverage_view",
                home.root,
                *filter_args,
                "--output",
                f"{tmp_path}/rows",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rows"),
        view.filter(f"{LOCAL_JULY_FILTER} AND area_id = 1"),
    )
