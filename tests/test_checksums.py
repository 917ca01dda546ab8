"""Test that checksums prevent serving modified reports, even when file sizes are unchanged."""

import shutil
from pathlib import Path

import pytest

from tests import builders as b
from tests.helpers import values
from wattshed import Dataset
from wattshed.cli import main
from wattshed.errors import MissingInputError
from wattshed.jobs import analysis, publication
from wattshed.jobs.refresh import OutputPaths
from wattshed.jobs.warehouse import Warehouse, build_from_dataset
from wattshed.sources.checksums import find_modified_tables, compute_text_checksums

NOON = "2024-07-06T10:00:00"


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory) -> OutputPaths:
    feeds_dir = b.write_raw_tables(
        tmp_path_factory.mktemp("feeds"),
        load_readings=[b.load(NOON, 100)],
        solar_readings=[b.solar(NOON, 10)],
        wind_readings=[b.wind(NOON, 10)],
    )
    paths = OutputPaths(str(tmp_path_factory.mktemp("home")))
    analysis.analyze(
        build_from_dataset(paths.warehouse, Dataset(spark, feeds_dir)), paths.reports
    )
    return paths


def corrupt_coverage_report(root: str) -> None:
    """Corrupt the coverage report by changing one digit."""
    for file in Path(root).glob("coverage_by_season/**/part-*"):
        file.write_text(file.read_text().replace("0.2", "0.9"))
        # Delete the .crc sidecar file to mimic object stores, which do not have one.
        file.with_name(f".{file.name}.crc").unlink()


def test_checksum_depends_on_content_not_file_layout(spark, tmp_path):
    contents = {
        "whole": ["a\nb\nb\n"],
        "split": ["b\n", "b\na\n"],
        "edited": ["a\nc\nc\n"],
        "shortened": ["a\nb\n"],
        "empty": [""],
        "absent": [],
    }
    table_files = {name: [] for name in contents}
    for name, texts in contents.items():
        for index, text in enumerate(texts):
            (file := tmp_path / f"{name}-{index}").write_text(text)
            table_files[name].append(str(file))
    expected_checksums = dict.fromkeys(
        table_files, compute_text_checksums(spark, table_files)["whole"]
    )
    assert find_modified_tables(spark, table_files, expected_checksums) == {
        "edited",
        "shortened",
        "empty",
        "absent",
    }
    assert find_modified_tables(spark, table_files, {}) == set()


def test_file_failing_crc_check_is_reported_as_modified(spark, tmp_path):
    table_files = {"digits": [str(tmp_path / "digits")]}
    spark.range(3, numPartitions=1).write.csv(*table_files["digits"])
    expected_checksums = compute_text_checksums(spark, table_files)
    next(tmp_path.glob("digits/part-*")).write_text("0\n1\n7\n")
    assert find_modified_tables(spark, table_files, expected_checksums) == {"digits"}


def test_modified_export_is_recomputed_instead_of_reused(
    spark, home, tmp_path, monkeypatch
):
    reports_dir = str(shutil.copytree(home.reports, tmp_path / "reports"))
    assert main(["verify", reports_dir]) == 0
    corrupt_coverage_report(reports_dir)
    assert main(["verify", reports_dir]) == 1
    report_df = analysis.load_analysis(spark, reports_dir, home.warehouse).reports[
        "coverage_by_season"
    ]
    assert values(report_df, "mean_coverage") == [(0.2,)]
    analyze_calls = []
    monkeypatch.setattr(analysis, "analyze", lambda *args: analyze_calls.append(args))
    analysis.update_export(Warehouse(spark, home.warehouse), reports_dir)
    assert len(analyze_calls) == 1


def test_modified_publication_is_rejected(spark, home, tmp_path):
    destination = str(tmp_path / "published")
    publication.publish(
        analysis.load_analysis(spark, home.reports, home.warehouse), destination
    )
    corrupt_coverage_report(destination)
    assert publication.damaged(spark, destination) == [
        f"{destination}/coverage_by_season"
    ]
    with pytest.raises(
        MissingInputError, match="coverage_by_season were lost or changed"
    ):
        publication.load_publication(spark, destination)
