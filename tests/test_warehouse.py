"""Tests for building, querying, exporting and merging corrections into the warehouse."""

import json
import shutil
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests import builders as b
from tests.helpers import (
    assert_same_rows,
    collect_as_map,
    collect_single_row,
    collect_records,
    utc,
)
from wattshed import Dataset, Period, Thresholds
from wattshed.cleaning.dimensions import build_dimensions
from wattshed.cli import main
from wattshed.errors import (
    DataQualityError,
    MissingInputError,
    ReportError,
    SettingsError,
)
from wattshed.jobs import analysis
from wattshed.jobs.corrections import build_with_history, merge_into_warehouse
from wattshed.jobs.warehouse import TABLES, Warehouse, build_warehouse
from wattshed.reports.catalog import REPORTS
from wattshed.sources.store import Store

NOON = "2024-07-06T10:00:00"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    raw_dir = b.write_raw_tables(
        tmp_path_factory.mktemp("one-instant"),
        load_readings=[b.load(NOON, 8000)],
        solar_readings=[b.solar(NOON, 100)],
        wind_readings=[b.wind(NOON, 50)],
        weather_cells=[b.cell(NOON, u10=3, v10=4, ssrd=3600)],
    )
    return Dataset(spark, raw_dir)


@pytest.fixture(scope="module")
def root(data, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("warehouse"))
    build_warehouse(root, data.facts(), data.areas)
    return root


@pytest.fixture(scope="module")
def export(spark, root, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("export"))
    analysis.analyze(Warehouse(spark, root), output_dir)
    return output_dir


def test_coverage_view_for_single_timestamp(spark, root):
    row = collect_single_row(Warehouse(spark, root).coverage())
    assert (row["load_mw"], row["solar_mw"], row["wind_mw"]) == (8000, 100, 50)
    assert row["coverage_ratio"] == 150 / 8000


def test_build_is_idempotent(spark, data, root):
    before_df = Warehouse(spark, root).describe()
    assert_same_rows(
        build_warehouse(root, data.facts(), data.areas).describe(), before_df
    )


@pytest.mark.parametrize(
    "spoil",
    [lambda df: df.union(df), lambda df: df.withColumn("region", lit(None))],
    ids=["duplicate key", "null key"],
)
def test_failed_quality_check_preserves_previous_warehouse(spark, data, root, spoil):
    with pytest.raises(DataQualityError, match="fact_load"):
        build_warehouse(
            root, {**data.facts(), "fact_load": spoil(data.load())}, data.areas
        )
    assert_same_rows(Warehouse(spark, root).table("fact_load"), data.load())


def test_missing_warehouse_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="build it first"):
        Warehouse(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="lacks the report.*no warehouse"):
        analysis.load_analysis(spark, str(tmp_path / "reports"), str(tmp_path))


def test_fact_files_are_sorted_by_timestamp_within_area(spark, odd_dir, store):
    table = TABLES["fact_generation"].fully_sorted()
    store.publish(table, Dataset(spark, odd_dir).generation())
    files = [
        file
        for folder in store.locations(table)
        for file in sorted(Path(folder).glob("*.parquet"))
    ]
    rows = pa.concat_tables(pq.ParquetFile(file).read() for file in files).to_pylist()
    stored_order = [
        (row["datetime_utc"], row["region"]) for row in rows if row["area_id"] == 1
    ]
    assert stored_order == sorted(stored_order) != []


def test_sql_report_binds_parameters_and_ignores_unused_ones(spark, root):
    sql = """
        -- Hours of large output
        WITH large AS (SELECT * FROM fact_generation WHERE measured_mw > :floor)
        SELECT source, hour FROM large JOIN dim_datetime USING (datetime_utc); -- local time
    """
    report_df = Warehouse(spark, root).run_report(
        "large", sql, {"floor": 60, "unused": "x"}
    )
    assert collect_single_row(report_df) == {"source": "solar", "hour": 12}


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT no_such_column FROM fact_load",
        "SELECT raise_error(region) FROM fact_load",
        "INSERT INTO fact_load SELECT * FROM fact_load",
        "WITH copy AS (SELECT * FROM fact_load) INSERT INTO fact_load SELECT * FROM copy",
        "DROP VIEW fact_load",
    ],
)
def test_failing_or_mutating_sql_raises_error_with_report_name(spark, root, sql):
    warehouse = Warehouse(spark, root)
    with pytest.raises(ReportError, match="'my_report'"):
        warehouse.run_report("my_report", sql)
    assert warehouse.table("fact_load").count() == 1


def read_part_file_lines(directory: str) -> list[str]:
    return [
        line
        for file in sorted(Path(directory).glob("part-*"))
        for line in file.read_text().splitlines()
    ]


def test_export_writes_headers_and_explicit_nulls(spark, export):
    store = Store(spark, export)
    assert len(analysis.REPORT_TABLES) == 17
    for table in analysis.REPORT_TABLES.values():
        assert read_part_file_lines(*store.locations(table))[0].startswith("area_id,")
    (metrics,) = map(
        json.loads, read_part_file_lines(*store.locations(analysis.HEADLINES_TABLE))
    )
    assert len(metrics) == 1 + 34
    assert (metrics["mean_coverage"], metrics["coverage_winter"]) == (150 / 8000, None)


def test_export_loads_without_warehouse_and_preserves_types(spark, export, tmp_path):
    reports = analysis.load_analysis(spark, export, str(tmp_path)).reports
    assert dict(reports["stress_by_hour"].dtypes)["hour"] == "int"
    assert (
        collect_single_row(reports["coverage_daily_ma7"])["date_local"]
        == utc(NOON).date()
    )


@pytest.mark.parametrize("lost", ["headlines", "stress_by_hour"])
def test_missing_export_table_is_recomputed_without_writing(
    spark, root, export, tmp_path, lost
):
    damaged_dir = shutil.copytree(
        export, tmp_path / "damaged", ignore=shutil.ignore_patterns(lost)
    )
    files_before = set(damaged_dir.rglob("*"))
    recovered = analysis.load_analysis(spark, str(damaged_dir), root)
    expected = analysis.load_analysis(spark, export, root)
    assert_same_rows(recovered.headlines, expected.headlines)
    assert_same_rows(
        recovered.reports["stress_by_hour"], expected.reports["stress_by_hour"]
    )
    assert set(damaged_dir.rglob("*")) == files_before


@pytest.mark.parametrize("name", ["headlines", "stress_by_hour"])
def test_truncated_export_file_is_recomputed(spark, root, export, tmp_path, name):
    damaged_dir = shutil.copytree(export, tmp_path / "damaged")
    (file,) = (damaged_dir / name).glob("*/part-*")
    # Truncate at a line boundary so that the remaining content would still parse.
    file.write_text("".join(file.read_text().splitlines(keepends=True)[:-1]))
    recovered = analysis.load_analysis(spark, str(damaged_dir), root)
    assert collect_single_row(recovered.reports["stress_by_hour"])["hour"] == 12
    assert collect_single_row(recovered.headlines)["mean_coverage"] == 150 / 8000
    assert (main(["verify", export]), main(["verify", str(damaged_dir)])) == (0, 1)


def test_dashboard_loads_without_other_reports_or_warehouse(spark, export, tmp_path):
    excluded = [name for name, report in REPORTS.items() if not report.on_dashboard]
    partial_dir = shutil.copytree(
        export, tmp_path / "partial", ignore=shutil.ignore_patterns(*excluded)
    )
    loaded = analysis.load_analysis(spark, str(partial_dir), str(tmp_path / "nothing"))
    assert (len(loaded.reports), loaded.weather_hourly) == (14, None)
    assert collect_single_row(loaded.headlines)["mean_coverage"] == 150 / 8000


def test_load_analysis_includes_period_and_optional_hourly_weather(spark, root, export):
    loaded = analysis.load_analysis(spark, export, root)
    assert loaded.settings.period == Period(date(2023, 9, 1), date(2026, 8, 31))
    assert loaded.weather_hourly.columns[-2:] == ["ssrd_w_m2", "wind_speed_ms"]
    assert analysis.load_analysis(spark, export, root, False).weather_hourly is None


def test_rerun_overwrites_export_and_recompute_uses_saved_thresholds(
    spark, root, export, tmp_path
):
    output_dir = str(shutil.copytree(export, tmp_path / "export"))
    analysis.analyze(
        Warehouse(spark, root), output_dir, Thresholds(coverage_mid_threshold=0.01)
    )
    loaded = analysis.load_analysis(spark, output_dir, root)
    assert (
        collect_single_row(loaded.reports["coverage_overall"])["share_above_mid"] == 1
    )
    assert collect_single_row(loaded.headlines)["share_above_mid"] == 1

    (report_dir,) = Store(spark, output_dir).locations(
        analysis.REPORT_TABLES["coverage_overall"]
    )
    next(Path(report_dir).glob("part-*")).unlink()
    recomputed = analysis.load_analysis(spark, output_dir, root)
    assert (
        collect_single_row(recomputed.reports["coverage_overall"])["share_above_mid"]
        == 1
    )


def test_merge_matches_full_rebuild_and_skips_unaffected_partitions(
    spark, tmp_path, stopped_before_commit
):
    late = {"fetched_at": utc("2026-03-01T00:00:00")}
    root = str(tmp_path / "warehouse")
    raw_dir = b.write_raw_tables(
        tmp_path / "feeds",
        load_readings=[
            b.load("2024-01-10T00:00:00", 9),
            b.load("2025-05-05T00:00:00", 8, **late),
        ],
        solar_readings=[b.solar(NOON, 7, "New", **late)],
        wind_readings=[
            b.wind("2024-01-10T00:00:00", 1),
            b.wind(NOON, 10, gridconnectiontype="Tso"),
            b.wind(NOON, 5, gridconnectiontype="Dso"),
            b.wind(NOON, 20, b.OTHER),
            b.wind(NOON, None, gridconnectiontype="Dso", **late),
        ],
        weather_cells=[
            b.cell(NOON, ssrd=2),
            b.cell(NOON, 50, 5, ssrd=4),
            b.cell(NOON, ssrd=8, **late),
        ],
    )
    build_with_history(root, Dataset(spark, raw_dir, fetched_before=late["fetched_at"]))
    corrections = Dataset(spark, raw_dir, fetched_since=late["fetched_at"])
    initial_store = Store(spark, root)
    with stopped_before_commit():
        merge_into_warehouse(root, corrections)
    assert initial_store.committed().version == initial_store.version

    changes_df = merge_into_warehouse(root, corrections).generation_changes()
    assert collect_as_map(changes_df, "new_mw", "old_mw") == {10: 15, 30: 35, 7: None}
    assert (
        collect_records(merge_into_warehouse(root, corrections).generation_changes())
        == []
    )
    full_dataset = Dataset(spark, raw_dir)
    merged = Warehouse(spark, root)
    dimensions = build_dimensions(
        full_dataset.observations(), full_dataset.settings.time_zone
    )
    for name, rebuilt_df in {**full_dataset.facts(), **dimensions}.items():
        assert_same_rows(merged.table(name), rebuilt_df)
    for table in (TABLES["fact_load"], TABLES["fact_generation"]):
        january_paths = initial_store.locations(table, ["2024-01-01"])
        assert (
            initial_store.committed().locations(table, ["2024-01-01"])
            == january_paths
            != []
        )

    b.append_table_file(raw_dir, "region_boxes", [b.box("Later")])
    with pytest.raises(SettingsError, match="need a rebuild"):
        merge_into_warehouse(root, Dataset(spark, raw_dir))


def test_merge_requires_warehouse_with_history(data, root, tmp_path):
    with pytest.raises(MissingInputError, match="build it first"):
        merge_into_warehouse(str(tmp_path), data)
    with pytest.raises(MissingInputError, match="keeps no history"):
        merge_into_warehouse(root, data)
