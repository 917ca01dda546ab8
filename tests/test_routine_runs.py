"""Tests for updating, publishing and comparing complete studies."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

import pandas as pd
import pytest

from tests import builders as b
from tests.helpers import collect_single_row, collect_records, utc
from wattshed import Dataset, Settings, Thresholds
from wattshed.cli import main
from wattshed.errors import MissingInputError, SettingsError
from wattshed.jobs import publication
from wattshed.jobs.analysis import analyze
from wattshed.jobs.refresh import OutputPaths
from wattshed.jobs.update import update
from wattshed.jobs.warehouse import TABLES
from wattshed.plans import publishing
from wattshed.sources.folders import Folder
from wattshed.sources.store import Store

NOON = "2024-07-06T10:00:00"
LOW_THRESHOLD_SETTINGS = Settings(thresholds=Thresholds(coverage_mid_threshold=0.01))


@pytest.fixture(scope="module")
def arrivals(tmp_path_factory) -> str:
    """Write raw tables where area 1's load is corrected then retracted, and area 2's is late."""
    spring, autumn = (
        {"fetched_at": utc(f"2026-{month}-01T00:00:00")} for month in ("03", "09")
    )
    loads = [
        b.load(NOON, 100),
        b.load(NOON, 200, **spring),
        b.load(NOON, None, **autumn),
    ]
    return b.write_raw_tables(
        tmp_path_factory.mktemp("arrivals"),
        areas=[b.area(1), b.area(2)],
        load_readings=[*loads, b.load(NOON, 50, area_id=2, **spring)],
        solar_readings=[b.solar(NOON, 10)],
        wind_readings=[b.wind(NOON, 10)],
    )


@pytest.fixture(scope="module")
def started(spark, odd_dir, arrivals, tmp_path_factory):
    """Run the slow jobs concurrently, since query planning dominates on small tables."""
    export_dir = str(tmp_path_factory.mktemp("export"))
    with ThreadPoolExecutor() as pool:
        yield {
            "update": pool.submit(
                publishing.update_warehouse_and_reports,
                spark,
                arrivals,
                LOW_THRESHOLD_SETTINGS,
            ),
            "publish": pool.submit(publishing.publish_bi_dataset, spark, odd_dir),
            "compare": pool.submit(publishing.compare_study_settings, spark, odd_dir),
            "analysis": pool.submit(
                analyze, Dataset(spark, arrivals, LOW_THRESHOLD_SETTINGS), export_dir
            ),
        }


def test_updates_restate_headlines_using_export_thresholds(started):
    rows = [tuple(row.values()) for row in collect_records(started["update"].result())]
    assert len(rows) == 2 * 2 * 34
    metrics = {row[:3]: row[3:] for row in rows}
    assert metrics[1, 1, "mean_coverage"] == (0.2, 0.1, "restated")
    assert metrics[1, 1, "share_above_mid"] == (1, 1, "same")
    assert metrics[1, 2, "mean_coverage"] == (None, None, "new")
    assert metrics[2, 1, "mean_coverage"] == (0.1, None, "restated")
    assert metrics[2, 2, "mean_coverage"] == (None, None, "same")


@pytest.mark.slow
def test_cli_updates_publishes_and_lists_superseded_paths(
    spark, arrivals, tmp_path, capsys
):
    root, destination, output = (
        str(tmp_path / name) for name in ("home", "published", "figures")
    )
    assert main(["build", arrivals, root]) == 0
    resent_reading = b.load(NOON, 50, area_id=2, fetched_at=utc("2026-09-02T00:00:00"))
    update_dir = b.write_raw_tables(
        tmp_path / "later", load_readings=[resent_reading], areas=[], region_boxes=[]
    )
    shutil.copytree(arrivals, update_dir, dirs_exist_ok=True)
    assert (
        main(["update", update_dir, root, "--since", "2026-02-01", "--output", output])
        == 0
    )
    assert {row["status"] for row in collect_records(spark.read.parquet(output))} == {
        "same"
    }
    assert main(["publish", root, destination]) == 0
    assert publication.load_publication(spark, destination).headlines.count() == 2
    capsys.readouterr()
    assert main(["superseded", OutputPaths(root).warehouse]) == 0
    superseded_paths = tuple(capsys.readouterr().out.splitlines())
    store = Store(spark, OutputPaths(root).warehouse)
    active_paths = [
        path for table in TABLES.values() for path in store.locations(table)
    ]
    assert any("/fact_load/v1-" in path for path in superseded_paths)
    assert active_paths and not any(
        path.startswith(superseded_paths) for path in active_paths
    )


def test_update_requires_existing_warehouse(spark, arrivals, tmp_path):
    with pytest.raises(MissingInputError, match="build it first"):
        update(OutputPaths(str(tmp_path)), Dataset(spark, arrivals))


def test_interrupted_publication_is_detected_and_recovered(
    spark, started, tmp_path, monkeypatch, capsys
):
    first_analysis = started["analysis"].result()
    destination = str(tmp_path)
    original_move = Folder.move
    second_analysis = replace(
        first_analysis, headlines=first_analysis.headlines.where("area_id = 2")
    )

    def fail_on_headlines(folder, name, target):
        if name == "headlines":
            raise InterruptedError
        original_move(folder, name, target)

    publication.publish(first_analysis, destination)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", fail_on_headlines)
        publication.publish(second_analysis, destination)
    with pytest.raises(MissingInputError, match="no complete publication"):
        publication.load_publication(spark, destination)
    superseded_after_failure = publication.superseded(spark, destination)

    publication.publish(second_analysis, destination)
    stale_folders = {str(folder) for folder in tmp_path.glob("_*/*")}
    assert len(superseded_after_failure) == 1
    assert set(publication.superseded(spark, destination)) == stale_folders
    assert main(["locations", destination]) == 0
    locations = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    headlines_df = spark.read.json(locations["headlines"], recursiveFileLookup=True)
    assert collect_single_row(headlines_df)["area_id"] == 2
    (tmp_path / "weather_hourly").rename(tmp_path / "elsewhere")
    loaded = publication.load_publication(spark, destination)
    assert (loaded.settings, loaded.weather_hourly, len(loaded.reports)) == (
        LOW_THRESHOLD_SETTINGS,
        None,
        18,
    )


def test_corrupt_publication_is_never_loaded_as_complete(spark, started, tmp_path):
    destination = str(tmp_path)
    assert main(["verify", destination]) == 1
    publication.publish(started["analysis"].result(), destination)
    assert main(["verify", destination]) == 0
    next(tmp_path.glob("weather_hourly/part-*")).write_text("")
    assert publication.load_publication(spark, destination).weather_hourly is None
    next(tmp_path.glob("coverage_daily_ma7/part-*")).unlink()
    with pytest.raises(MissingInputError, match="coverage_daily_ma7 were lost"):
        publication.load_publication(spark, destination)
    assert len(publication.damaged(spark, destination)) == 2


def test_publish_does_not_overwrite_unmanaged_folder(started, tmp_path):
    (tmp_path / "headlines").mkdir()
    with pytest.raises(SettingsError, match="no publication"):
        publication.publish(started["analysis"].result(), str(tmp_path))
    assert [entry.name for entry in tmp_path.iterdir()] == ["headlines"]
