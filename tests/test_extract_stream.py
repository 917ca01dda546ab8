"""Following a folder of CSV extracts. All files are made up, and some are faulty on purpose."""

import os

from tests import builders as b
from tests.helpers import values
from tests.test_csv_folder import LOAD_HEADER, NOON, write
from wattshed.cli import main
from wattshed.jobs.folder_build import FILE_ERRORS_TABLE
from wattshed.jobs.refresh import OutputPaths
from wattshed.sources.csv_folder import CsvFolder
from wattshed.sources.feeds import Feeds
from wattshed.sources.store import Store
from wattshed.streaming.extracts import SERIES, build_extract_job, read_live_coverage

WIND_HEADER = "datetime,region,gridconnectiontype,measured\n"


def test_deduplicates_by_file_name_order_and_reports_errors_once(spark, tmp_path):
    initial_files = {
        "load_b.csv": f"{LOAD_HEADER}{NOON},100\nsoon,1\n",
        "solar.csv": f"measured,region,datetime\r\n30,Land,{NOON}\r\n",
        "wind_a.csv": f"{WIND_HEADER}{NOON},South,Tso,5\n{NOON},South,Dso,7\n",
        "_load_z.csv": f"{LOAD_HEADER}{NOON},3\n",
    }
    folder = write(tmp_path / "[new] 100%", initial_files)
    paths = OutputPaths(str(tmp_path))
    command = [
        "stream-csv",
        folder,
        paths.root,
        "--area",
        "7",
        "--regions",
        "Land",
        "South",
    ]
    assert main(command) == 0
    late_files = {
        "load_a.csv": f"{LOAD_HEADER}{NOON},999\n",
        "wind_b.csv": f"{WIND_HEADER}2024-07-06 12:00+02,South,Dso,15\n",
        "notes.txt": "no extract",
    }
    write(tmp_path / "[new] 100%", late_files)
    os.utime(f"{folder}/wind_b.csv", (1, 1))
    assert main(command) == main(command) == 0

    store = Store(spark, paths.live("extracts"))
    areas_df = spark.sql(
        "SELECT 7L AS area_id, 'Land' AS coverage_region, 'South' AS zoom_region"
    )
    coverage_rows = values(
        read_live_coverage(store, areas_df), "load_mw", "wind_mw", "coverage_ratio"
    )
    assert store.version == 2 and coverage_rows == [(100, 20, 0.5)]
    assert values(store.read(FILE_ERRORS_TABLE), "path", "line_no", "fault") == [
        ("load_b.csv", 3, "bad_datetime"),
        ("notes.txt", 0, "misplaced"),
    ]


def test_starts_on_empty_folder_and_preserves_line_order_of_large_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    areas_df = Feeds(session, b.write_raw_tables(tmp_path / "feeds")).read("areas")
    (tmp_path / "in").mkdir()
    job = build_extract_job(CsvFolder(session, str(tmp_path / "in")), areas_df)
    assert SERIES.read(job.catch_up(f"{tmp_path}/live")).isEmpty()
    lines = "".join(f"{NOON},{line_no}\n" for line_no in range(2, 3000))
    write(tmp_path / "in", {"1/load/a.csv": f"{LOAD_HEADER}{lines}cut"})
    store = job.catch_up(f"{tmp_path}/live")
    assert values(SERIES.read(store), "source", "measured_mw") == [("load", 2999)]
    assert values(store.read(FILE_ERRORS_TABLE), "line_no", "raw_line") == [
        (3000, "cut")
    ]


def test_backlog_of_small_files_is_processed_in_one_batch(spark, tmp_path):
    areas_df = Feeds(spark, b.write_raw_tables(tmp_path / "feeds")).read("areas")
    files = {
        f"1/load/{n:04d}.csv": f"{LOAD_HEADER}{NOON},{n}\nsoon,1\n" for n in range(1100)
    }
    job = build_extract_job(CsvFolder(spark, write(tmp_path / "in", files)), areas_df)
    store = job.catch_up(f"{tmp_path}/live")
    assert store.version == 1
    assert values(SERIES.read(store), "measured_mw") == [(1099,)]
    assert values(store.read(FILE_ERRORS_TABLE), "path", "line_no") == [
        (path, 3) for path in files
    ]


def test_batches_are_limited_by_size_without_splitting_files(spark, tmp_path):
    areas_df = Feeds(spark, b.write_raw_tables(tmp_path / "feeds")).read("areas")
    folder = write(
        tmp_path / "in",
        {f"1/load/{n}.csv": f"{LOAD_HEADER}{NOON},{n}\n" for n in (1, 2)},
    )
    job = build_extract_job(CsvFolder(spark, folder, max_bytes_per_batch=10), areas_df)
    store = job.catch_up(f"{tmp_path}/live")
    assert store.version == 2
    assert values(SERIES.read(store), "measured_mw") == [(2,)]
