import pytest

from tests import builders as b
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    collect_single_row,
    collect_records,
    run_duckdb,
    utc,
)
from wattshed import Dataset
from wattshed.cli import STREAMS, main
from wattshed.jobs.analysis import load_analysis
from wattshed.jobs.quality_gate import FAULTS
from wattshed.jobs.refresh import OutputPaths, RefreshPipeline
from wattshed.jobs.warehouse import Warehouse
from wattshed.jobs.weather_ingest import SERIES
from wattshed.plans.statements import build_duckdb_sql
from wattshed.reports.headlines import refresh_summary
from wattshed.sources.feeds import GRID_VARIABLES, Feeds
from wattshed.sources.store import Store
from wattshed.streaming.electricity import LOAD

pytestmark = pytest.mark.usefixtures("spark")


def test_resumed_refresh_does_not_reingest_and_matches_duckdb(spark, odd_dir, tmp_path):
    paths = OutputPaths(str(tmp_path))
    assert main(["refresh", odd_dir, paths.root, "--stage", "ingest_series"]) == 0
    ingested_version = Store(spark, paths.series).version
    assert main(["refresh", odd_dir, paths.root]) == 0
    assert Store(spark, paths.series).version == ingested_version

    summary_df = refresh_summary(
        load_analysis(spark, paths.reports, paths.warehouse).reports
    )
    assert_same_table(
        summary_df.toArrow(),
        run_duckdb(build_duckdb_sql("end_to_end_refresh"), odd_dir),
    )
    errors_df = Store(spark, paths.faults).read(FAULTS).drop("detail", "raw_line")
    assert_same_table(
        errors_df.toArrow(),
        run_duckdb(build_duckdb_sql("ingest_quality_gate"), odd_dir),
    )


def test_stage_with_missing_input_exits_with_1(odd_dir, tmp_path, caplog):
    assert main(["refresh", odd_dir, str(tmp_path), "--stage", "analyze"]) == 1
    assert "no warehouse" in caplog.text


def test_invalid_settings_exit_with_2_before_writing_output(odd_dir, tmp_path):
    settings_path = tmp_path / "settings.toml"
    output_dir = tmp_path / "home"
    settings_path.write_text("[period]\nstart = 2025-01-01\nend = 2024-01-01\n")
    assert (
        main(["refresh", odd_dir, str(output_dir), "--settings", str(settings_path)])
        == 2
    )
    invalid_box_dir = b.write_raw_tables(
        tmp_path / "feeds", region_boxes=[b.box("Open", (1, 0, None, 1))]
    )
    assert main(["refresh", invalid_box_dir, str(output_dir)]) == 2
    assert not output_dir.exists()


def test_settings_command_prints_effective_settings(tmp_path, capsys):
    (tmp_path / "settings.toml").write_text('time_zone = "Europe/Lisbon"')
    assert main(["settings", "--settings", str(tmp_path / "settings.toml")]) == 0
    assert "Europe/Lisbon" in capsys.readouterr().out


def test_query_writes_output_and_refuses_to_overwrite(spark, odd_dir, tmp_path):
    command = ["query", "clean_load", odd_dir, "--output", str(tmp_path / "load")]
    assert main(command) == 0
    assert main(command) == 1
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "load")), Dataset(spark, odd_dir).load()
    )


def test_built_warehouse_supports_parameterized_sql(spark, tmp_path):
    input_dir = b.write_raw_tables(
        tmp_path / "feeds", load_readings=[b.load("2024-07-06T10:00:00", 80)]
    )
    paths = OutputPaths(str(tmp_path))
    sql_path = tmp_path / "scaled.sql"
    result_dir = str(tmp_path / "result")
    assert main(["build", input_dir, paths.root, "--no-history"]) == 0
    assert (
        collect_single_row(Warehouse(spark, paths.warehouse).coverage())["load_mw"]
        == 80
    )
    sql_path.write_text(
        "SELECT load_mw * :factor AS mw, :label AS label FROM fact_load"
    )
    parameters = ["--param", "factor=0.5", "--param", "label=half"]
    assert (
        main(["sql", str(sql_path), paths.root, *parameters, "--output", result_dir])
        == 0
    )
    assert collect_single_row(spark.read.parquet(result_dir)) == {
        "mw": 40,
        "label": "half",
    }


def test_stream_processes_available_data_and_stops(spark, odd_dir, tmp_path):
    assert main(["stream", "load", odd_dir, str(tmp_path)]) == 0
    live_store = Store(spark, OutputPaths(str(tmp_path)).live("load"))
    assert LOAD.read(live_store).count() == Dataset(spark, odd_dir).load().count()


@pytest.mark.parametrize("job", STREAMS)
def test_every_stream_can_be_started(spark, tmp_path, job):
    assert (
        main(["stream", job, b.write_raw_tables(tmp_path / "in"), str(tmp_path)]) == 0
    )
    assert "last_batch" in Store(spark, OutputPaths(str(tmp_path)).live(job)).notes


def test_merged_correction_is_visible_to_warehouse_sql(spark, tmp_path):
    noon = "2024-07-06T10:00:00"
    output_dir = str(tmp_path)
    sql_path = tmp_path / "wind.sql"
    readings = [
        b.wind(noon, 10, gridconnectiontype="Tso"),
        b.wind(noon, 5, gridconnectiontype="Dso"),
    ]
    input_dir = b.write_raw_tables(tmp_path / "in", wind_readings=readings)
    merge_command = [
        "merge",
        input_dir,
        output_dir,
        "--since",
        "2026-02-01",
        "--output",
        f"{output_dir}/changes",
    ]
    assert main(merge_command) == 1
    assert main(["build", input_dir, output_dir]) == 0
    correction = b.wind(
        noon, 7, gridconnectiontype="Dso", fetched_at=utc("2026-02-01T00:00:00")
    )
    b.append_table_file(
        input_dir,
        "wind_readings",
        [correction, b.wind(noon, 100, gridconnectiontype="Too early")],
    )
    assert main(merge_command) == 0
    changes_df = spark.read.parquet(f"{output_dir}/changes").select(
        "action", "old_mw", "new_mw"
    )
    assert list(map(tuple, changes_df.collect())) == [("updated", 15, 17)] * 2
    sql_path.write_text("SELECT DISTINCT measured_mw FROM fact_generation")
    assert (
        main(["sql", str(sql_path), output_dir, "--output", f"{output_dir}/wind"]) == 0
    )
    assert collect_single_row(spark.read.parquet(f"{output_dir}/wind")) == {
        "measured_mw": 17
    }

    (tmp_path / "utc.toml").write_text('time_zone = "UTC"')
    assert (
        main(["sql", str(sql_path), output_dir, "--settings", f"{output_dir}/utc.toml"])
        == 2
    )


def test_query_filters_by_configured_period(spark, tmp_path):
    readings = [b.load("2024-07-06T10:00:00", 1), b.load("2019-07-06T10:00:00", 2)]
    input_dir = b.write_raw_tables(tmp_path / "in", load_readings=readings)
    settings_path = tmp_path / "old.toml"
    settings_path.write_text("[period]\nstart = 2019-01-01\nend = 2019-12-31\n")
    options = ["--settings", str(settings_path), "--output", str(tmp_path / "load")]
    assert main(["query", "clean_load", input_dir, *options]) == 0
    assert (
        collect_single_row(spark.read.parquet(str(tmp_path / "load")))["load_mw"] == 2
    )


def test_strict_refresh_fails_until_later_downloads_fix_quality_errors(
    spark, tmp_path, caplog
):
    # The second data line is intentionally malformed.
    body = "datetime,totalload\n2024-01-01T00:00:00Z,1\nyesterday,2\n"
    input_dir = b.write_raw_tables(
        tmp_path / "in",
        region_boxes=[b.box("Far north", (61, 3, 59, 5))],
        series_files=[b.series_file(1, body)],
        grid_archives=[b.archive(1, [b.grid(name) for name in GRID_VARIABLES])],
    )
    paths = OutputPaths(str(tmp_path))
    assert main(["refresh", input_dir, paths.root, "--strict"]) == 1
    error_store = Store(spark, paths.faults)
    assert f"2 in all, listed in {error_store.locations(FAULTS)[0]}" in caplog.text
    errors = [
        (row["fault"], row["raw_line"])
        for row in collect_records(error_store.read(FAULTS), "fault")
    ]
    assert errors == [("bad_line", "yesterday,2"), ("empty_box", None)]
    assert (
        not Store(spark, paths.weather).has(SERIES)
        and Store(spark, paths.warehouse).version == 0
    )

    northern_grids = [b.grid(name, latitudes=[60.0]) for name in GRID_VARIABLES]
    b.append_table_file(
        input_dir, "series_files", [b.series_file(2, "datetime\n", 1, forced=True)]
    )
    b.append_table_file(
        input_dir, "grid_archives", [b.archive(2, northern_grids, 1, forced=True)]
    )
    assert (
        collect_records(
            RefreshPipeline(
                Feeds(spark, input_dir), paths, strict=True
            ).land_and_check()
        )
        == []
    )


def test_compare_fails_fast_on_invalid_scenario(odd_dir, tmp_path):
    (tmp_path / "good.toml").write_text("")
    (tmp_path / "bad.toml").write_text("[thresholds]\npeak_load_quantile = 2")
    scenarios = [str(tmp_path / name) for name in ("good.toml", "bad.toml")]
    assert main(["compare", odd_dir, str(tmp_path / "home"), *scenarios]) == 2
    assert not (tmp_path / "home").exists()
