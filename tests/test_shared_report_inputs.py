"""Tests that reports share table scans and return the same rows as when run standalone."""

from collections import Counter
from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tests import builders as b
from tests.helpers import assert_same_rows, count_shuffles, get_physical_plan, values
from wattshed import Dataset, Settings, Thresholds
from wattshed.jobs.analysis import analyze, load_analysis, build_report_inputs
from wattshed.jobs.scenarios import compare_scenarios, get_scenario_paths
from wattshed.jobs.warehouse import (
    VIEWS,
    Warehouse,
    build_from_dataset,
    build_warehouse,
)
from wattshed.operators.order_statistics import (
    get_max_group_sizes,
    quantiles,
    aggregate_with_order_statistics,
)
from wattshed.reports.catalog import REPORTS
from wattshed.schemas import FACTS

# Midnight in this time zone is 18:30 UTC, in the middle of each range of timestamps.
SETTINGS = Settings(time_zone="Asia/Kolkata")
TIMESTAMPS = [
    ts
    for month in (1, 7)
    for ts in b.quarter_hour_timestamps(f"2024-0{month}-05T17:00:00", 12)
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    """Build synthetic feeds with gaps, nulls and duplicates.

    Area 2 is its own zoom region, and area 3 has no load readings.
    """

    def make_readings(make_row, step: int, area_ids=(1, 2, 3), **columns) -> list:
        rows = [
            make_row(
                ts, None if i % 7 == step else i * step % 11, area_id=area_id, **columns
            )
            for area_id in area_ids
            for i, ts in enumerate([*TIMESTAMPS, None])
            if i % step != 1
        ]
        return [*rows, *rows[::3]]

    area_hours = [(ts[:19], area_id) for ts in TIMESTAMPS[::4] for area_id in (1, 2, 3)]
    folder = b.write_raw_tables(
        tmp_path_factory.mktemp("feeds"),
        areas=[b.area(1), b.area(2, zoom_region=b.WHOLE), b.area(3)],
        region_boxes=[
            b.box(b.ZOOM),
            b.box(b.WHOLE, area_id=2),
            b.box(b.ZOOM, area_id=3),
        ],
        load_readings=make_readings(b.load, 6, area_ids=(1, 2)),
        solar_readings=[
            *make_readings(b.solar, 5),
            *make_readings(b.solar, 2, region=b.ZOOM),
        ],
        wind_readings=[
            *make_readings(b.wind, 3),
            *make_readings(b.wind, 4, region=b.OTHER),
        ],
        weather_cells=[
            b.cell(ts, area_id=area_id, ssrd=9e4 * i, u10=i % 4, v10=1.0)
            for i, (ts, area_id) in enumerate(area_hours)
        ],
    )
    return Dataset(spark, folder, SETTINGS)


@pytest.fixture(scope="module")
def built(data, tmp_path_factory) -> Warehouse:
    return build_from_dataset(str(tmp_path_factory.mktemp("warehouse")), data)


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the DataFrame of every scratch table written to Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_dfs.append(writer._df)
        or original_write(writer, path),
    )
    return written_dfs


def assert_same_views(warehouse: Warehouse) -> None:
    powers = warehouse.stored_powers()
    for view in VIEWS.values():
        shared_df = view(warehouse, powers)
        standalone_df = view(warehouse)
        assert_same_rows(
            shared_df.select(sorted(shared_df.columns)),
            standalone_df.select(sorted(standalone_df.columns)),
        )


def test_reports_scan_fact_generation_once(built, written):
    inputs = build_report_inputs(built)
    dfs = [*written, inputs.view, inputs.hourly, inputs.pairs]
    assert sum("fact_generation" in str(df.inputFiles()) for df in dfs) == 1


def test_large_fact_tables_are_joined_by_month_without_shuffle(
    built, written, monkeypatch
):
    monkeypatch.setattr("wattshed.sources.store.SLICE_BYTES_PER_BUCKET", 1)
    assert_same_views(built)
    (powers_df,) = written
    assert (
        get_physical_plan(powers_df).count("Bucketed: true") == 2
        and count_shuffles(powers_df) == 0
    )


def test_shared_views_match_when_day_ends_mid_hour(built):
    day = date(2024, 7, 5)
    assert_same_views(built.between(day, day))


def test_shared_views_match_with_duplicate_areas_and_null_regions(
    built, dataset_of, tmp_path
):
    edge_case_areas = [
        b.area(1),
        b.area(1),
        b.area(2, zoom_region=None),
        b.area(3, coverage_region=None),
    ]
    facts = {name: built.table(name) for name in FACTS}
    areas = dataset_of(areas=edge_case_areas).areas
    assert_same_views(
        build_warehouse(str(tmp_path), facts, areas, SETTINGS, n_buckets=2)
    )


def test_shared_views_match_for_empty_warehouse(data, tmp_path):
    assert_same_views(build_warehouse(str(tmp_path), {}, data.areas))


def test_reports_use_only_declared_thresholds(built):
    inputs = build_report_inputs(built)
    for report in REPORTS.values():
        declared = {
            name: getattr(inputs.thresholds, name) for name in report.depends_on
        }
        has_flags = {
            "stress_load_quantile",
            "stress_renewable_quantile",
        } <= declared.keys()
        flagged_df = inputs.flagged if has_flags else None
        report_df = report.compute(
            replace(inputs, thresholds=SimpleNamespace(**declared), flagged=flagged_df)
        )
        assert "area_id" in report_df.columns


def test_scenario_recomputes_only_reports_affected_by_its_thresholds(
    data, tmp_path, monkeypatch
):
    computed_reports = []

    def track_calls(name: str, compute):
        return lambda inputs: computed_reports.append(name) or compute(inputs)

    thresholds = Thresholds(peak_load_quantile=0.5, stress_load_quantile=0.2)
    scenarios = {"usual": SETTINGS, "wider": replace(SETTINGS, thresholds=thresholds)}
    expected = analyze(data, thresholds=thresholds)
    for name, report in REPORTS.items():
        monkeypatch.setitem(
            REPORTS, name, replace(report, compute=track_calls(name, report.compute))
        )
    compare_scenarios(data.spark, data.folder, scenarios, str(tmp_path))
    affected_reports = [
        "summer_peaks",
        "stress_overall",
        "stress_by_season",
        "stress_by_hour",
    ]
    assert Counter(computed_reports) == Counter([*REPORTS, *affected_reports])
    paths = get_scenario_paths(str(tmp_path), "wider")
    exported = load_analysis(data.spark, paths.reports, paths.warehouse)
    assert exported.settings == scenarios["wider"]
    for name in REPORTS:
        assert_same_rows(exported.reports[name], expected.reports[name])


def test_group_sizes_are_counted_once_for_all_reports(built, monkeypatch):
    dataframe_cls = type(built.spark.range(0))
    calls, original_first = [], dataframe_cls.first
    monkeypatch.setattr(
        dataframe_cls, "first", lambda df: calls.append(df) or original_first(df)
    )
    analyze(built)
    assert len(calls) == 1


def test_max_group_sizes_include_null_keys_and_duplicates(spark):
    df = spark.sql("VALUES (1, 'a'), (1, 'b'), (1, NULL), (NULL, NULL), (NULL, NULL)")
    groupings = ["col1"], ["col1", "col2"]
    assert get_max_group_sizes(df, *groupings) == [3, 2]
    assert get_max_group_sizes(df.limit(0), *groupings) == [0, 0]


@pytest.mark.parametrize("largest_group", [4, 9])
def test_group_size_hint_changes_plan_but_not_quantiles(spark, largest_group):
    df = spark.sql(
        "VALUES (1, 1D), (1, 1D), (1, 4D), (1, NULL), (2, NULL) AS t (key, value)"
    )
    order_statistics = {"picked": quantiles("value", 0.5, 0.75)}
    summary_df = aggregate_with_order_statistics(
        df, ["key"], order_statistics, max_sorted=4, largest_group=largest_group
    )
    assert ("Join" in get_physical_plan(summary_df)) == (largest_group > 4)
    assert values(summary_df) == [(1, [1, 2.5]), (2, [None, None])]
