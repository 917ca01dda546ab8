"""Test that incremental merges and updates recompute only what new rows affect."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from tests import builders as b
from tests.helpers import assert_same_rows, collect_as_map, utc, values
from wattshed import Dataset
from wattshed.errors import MissingInputError
from wattshed.jobs import analysis
from wattshed.jobs.corrections import (
    add_history,
    build_with_history,
    merge_into_warehouse,
)
from wattshed.jobs.refresh import OutputPaths
from wattshed.jobs.update import update
from wattshed.jobs.warehouse import Warehouse, build_from_dataset
from wattshed.sources.store import Store

NOON = "2024-07-06T10:00:00"
SPRING = utc("2026-03-01T00:00:00")
AUTUMN = utc("2026-09-01T00:00:00")


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    """Three areas with a coverage of 0.2. Area 1 is corrected in spring and area 2 in autumn."""
    area_kwargs = [{"area_id": area_id} for area_id in (1, 2, 3)]
    raw_dir = b.write_raw_tables(
        tmp_path_factory.mktemp("three-areas"),
        areas=[b.area(**area) for area in area_kwargs],
        load_readings=[b.load(NOON, 100, **area) for area in area_kwargs],
        solar_readings=[b.solar(NOON, 10, **area) for area in area_kwargs],
        wind_readings=[
            *(b.wind(NOON, 10, **area) for area in area_kwargs),
            *[b.wind(NOON, 20, area_id=1, fetched_at=SPRING)] * 2,
            b.wind(NOON, None, area_id=2, fetched_at=AUTUMN),
        ],
    )
    return Dataset(spark, raw_dir)


@pytest.fixture(scope="module")
def first_home(data, tmp_path_factory) -> OutputPaths:
    paths = OutputPaths(str(tmp_path_factory.mktemp("home")))
    warehouse = build_with_history(
        paths.warehouse, replace(data, fetched_before=SPRING)
    )
    analysis.analyze(warehouse, paths.reports)
    return paths


@pytest.fixture
def home(first_home, tmp_path) -> OutputPaths:
    return OutputPaths(str(shutil.copytree(first_home.root, tmp_path / "home")))


@pytest.fixture
def analysed_areas(monkeypatch) -> list[set[int]]:
    """Record the input area IDs of each `run_reports` call."""
    calls = []
    original_run_reports = analysis.run_reports

    def run_reports_spy(inputs, *args):
        calls.append({area_id for (area_id,) in values(inputs.view, "area_id")})
        return original_run_reports(inputs, *args)

    monkeypatch.setattr(analysis, "run_reports", run_reports_spy)
    return calls


def list_fact_files(root: str) -> set[Path]:
    return set(Path(root).glob("fact_*/*/*/part-*"))


def test_update_recomputes_only_changed_area(data, home, analysed_areas):
    spring_data = replace(data, fetched_before=AUTUMN)
    metrics = update(home, spring_data).filter("metric = 'mean_coverage'")
    assert values(metrics, "area_id", "new_value", "status") == [
        (1, 0.3, "restated"),
        (2, 0.2, "same"),
        (3, 0.2, "same"),
    ]
    files = list_fact_files(home.warehouse)
    assert set(values(update(home, spring_data), "status")) == {("same",)}
    assert analysed_areas == [{1}] and list_fact_files(home.warehouse) == files


def test_update_export_applies_all_merges_since_last_export(
    spark, data, home, analysed_areas
):
    merge_into_warehouse(home.warehouse, replace(data, fetched_before=AUTUMN))
    merge_into_warehouse(home.warehouse, data)
    warehouse = Warehouse(spark, home.warehouse)
    assert values(analysis.update_export(warehouse, home.reports)) == [(1,), (2,)]
    assert analysed_areas == [{1, 2}]
    updated = analysis.load_analysis(spark, home.reports, home.warehouse)
    assert collect_as_map(
        updated.reports["coverage_daily_ma7"], "area_id", "coverage"
    ) == {1: 0.3, 3: 0.2}
    recomputed = analysis.analyze(warehouse, f"{home.root}/afresh")
    assert_same_rows(updated.headlines, recomputed.headlines)
    for name, expected_df in recomputed.reports.items():
        assert_same_rows(updated.reports[name], expected_df)


@pytest.mark.parametrize("cause", ["shortened file", "rebuild"])
def test_corrupt_or_stale_export_triggers_full_refresh(
    spark, data, home, monkeypatch, cause
):
    if cause == "rebuild":
        build_from_dataset(home.warehouse, data)
    else:
        next(Path(home.reports).glob("coverage_by_weekend/*/part-*")).write_text("")
    analyze_calls = []
    monkeypatch.setattr(analysis, "analyze", lambda *args: analyze_calls.append(args))
    areas = analysis.update_export(Warehouse(spark, home.warehouse), home.reports)
    assert values(areas) == [(1,), (2,), (3,)] and len(analyze_calls) == 1


def test_generation_build_and_merge_require_only_generation_sources(
    spark, data, tmp_path
):
    ignore_other_tables = shutil.ignore_patterns("load_*", "weather_*", "region_*")
    data = Dataset(
        spark,
        str(shutil.copytree(data.folder, tmp_path / "in", ignore=ignore_other_tables)),
    )
    root = str(tmp_path / "warehouse")
    build_with_history(root, replace(data, fetched_before=SPRING), ["fact_generation"])
    changes = (
        merge_into_warehouse(root, data).generation_changes().filter("region = 'Whole'")
    )
    assert collect_as_map(changes, "area_id", "new_mw") == {1: 20, 2: None}
    history = spark.read.parquet(
        f"{root}/fact_generation_history", recursiveFileLookup=True
    )
    assert history.count() == 6 + 2
    with pytest.raises(MissingInputError, match="no history of fact_load"):
        merge_into_warehouse(root, data, ["fact_load"])


def test_missing_history_is_backfilled_unless_rows_would_be_lost(spark, data, home):
    build_from_dataset(home.warehouse, replace(data, fetched_before=SPRING))
    incremental_data = replace(data, fetched_since=SPRING)
    initial_store = Store(spark, home.warehouse)
    with pytest.raises(MissingInputError, match="the input lacks rows"):
        add_history(home.warehouse, incremental_data)
    assert initial_store.committed().version == initial_store.version
    metrics = update(home, incremental_data).filter("metric = 'mean_coverage'")
    assert collect_as_map(metrics, "area_id", "new_value") == {1: 0.3, 2: None, 3: 0.2}
    assert values(merge_into_warehouse(home.warehouse, data).generation_changes()) == []
