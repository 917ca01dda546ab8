"""Tests for reading CSV extracts. All files are synthetic, and many are intentionally malformed."""

import gzip
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, length, lit, spark_partition_id

from tests import builders as b
from tests.helpers import (
    assert_same_rows,
    collect_as_map,
    get_physical_plan,
    utc,
    values,
)
from wattshed import Settings
from wattshed.cli import main
from wattshed.errors import DataQualityError, MissingInputError, SettingsError
from wattshed.jobs.folder_build import build_from_folder
from wattshed.jobs.refresh import OutputPaths
from wattshed.jobs.series_ingest import RESPONSE_BODIES, land_series
from wattshed.jobs.warehouse import Warehouse, build_from_dataset
from wattshed.sources.csv_folder import CsvFolder, write_files
from wattshed.sources.feeds import KINDS, Feeds
from wattshed.sources.series_csv import get_accepted_lines, parse_files
from wattshed.sources.store import Store

NOON = "2024-07-06T10:00:00"
LOAD_HEADER = "datetime,totalload\n"
EXTRACTS_SCHEMA = "area_id long, kind string, file_name string, body string"
EDGE_CASE_BODIES = [
    "",
    "\n",
    "datetime",
    f"\n{LOAD_HEADER}{NOON},1",
    f"{LOAD_HEADER}{NOON},1\r",
    f"\ufeff{LOAD_HEADER}{NOON},1\r\n\r\n{NOON},2\r\r\n{NOON},3\r",
    f"\ufeff\ufeff{LOAD_HEADER}{NOON},1\n",
    f"{LOAD_HEADER}{NOON},1\r{NOON},2\n\ufeff{NOON},3\n",
]


def write(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_folder_contents(folder: str) -> dict[str, bytes]:
    files = (file for file in Path(folder).rglob("*") if file.is_file())
    return {str(file.relative_to(folder)): file.read_bytes() for file in files}


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory) -> Feeds:
    return Feeds(spark, b.write_raw_tables(tmp_path_factory.mktemp("areas")))


@pytest.mark.parametrize(("lenient", "split_bytes"), [(False, "128m"), (True, "1000")])
def test_parsing_files_matches_parsing_response_bodies(
    spark, odd_dir, tmp_path, lenient, split_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    source_df = (
        Feeds(spark, odd_dir).read("series_files").filter(length("body") > 1).distinct()
    )
    bodies = values(source_df.filter(col("kind").isin(*KINDS)), "kind", "body")[::3]
    bodies += [("load", body) for body in EDGE_CASE_BODIES]
    rows = [
        (-7, kind, f"{index}.csv", body) for index, (kind, body) in enumerate(bodies)
    ]
    folder = write(tmp_path, {"{}/{}/{}".format(*row): row[-1] for row in rows})
    downloads_df = session.createDataFrame(rows, EXTRACTS_SCHEMA).withColumns(
        {"file_id": col("file_name"), "fetched_at": lit(None)}
    )
    expected_df = parse_files(downloads_df, lenient).withColumnRenamed(
        "file_id", "file_name"
    )
    parsed_df = CsvFolder(session, folder).parse(lenient).drop("path")
    assert_same_rows(parsed_df, expected_df.select(parsed_df.columns))


def test_large_file_is_split_across_partitions_without_shuffle(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    body = "totalload,datetime\r\n" + "".join(
        f"{n},{NOON}\r\n" for n in range(2, 10_000)
    )
    lines_df = get_accepted_lines(
        CsvFolder(session, write(tmp_path, {"1/load/a": body})).parse(), "path"
    )
    counts_df = (
        lines_df.filter("measured_mw = line_no").groupBy(spark_partition_id()).count()
    )
    partition_counts = [count for _, count in counts_df.collect()]
    assert len(partition_counts) > 10 and sum(partition_counts) == 9_998
    assert "hashpartitioning(uri" not in get_physical_plan(lines_df)


def test_arbitrary_file_names_and_bodies_round_trip(spark, tmp_path):
    names = [
        "a.csv",
        "",
        ".csv",
        "..",
        "../../out",
        "_hidden",
        "a b+c%20:d*[e]{f}.gz",
        "%",
        "a\nb",
    ]
    names += ["A.csv", "x._COPYING_", "é" * 300, "é" * 301, "_" * 600]
    rows = [(1, "wind", name, f"\ufeff{name}\r") for name in names]
    folder = str(tmp_path / "Zoë's [new] 100% folder")
    extracts_df = spark.createDataFrame(
        [*rows, (1, "tide", "left out", "")], EXTRACTS_SCHEMA
    )
    assert write_files(extracts_df, folder) == len(names)
    assert sorted(read_folder_contents(folder).values()) == sorted(
        row[-1].encode() for row in rows
    )
    csv_folder = CsvFolder(spark, folder)
    assert values(csv_folder.downloads(), *extracts_df.columns) == sorted(rows)
    assert values(csv_folder.parse(), "file_name") == sorted(zip(names))
    with pytest.raises(SettingsError, match="exists already"):
        write_files(extracts_df, folder)


def test_build_parses_leniently_and_reports_errors_by_path(spark, feeds, tmp_path):
    files = {
        "1/load/a.csv": f"{LOAD_HEADER}{NOON},1\n{NOON}.25,7\n",
        "1/load/b.csv": f'{LOAD_HEADER}{NOON}Z,2\n2024-07-06 12:00+02,3\nsoon,4\n"{NOON},5\n{NOON}\n',
        "1/load/Z.csv": f"{LOAD_HEADER}{NOON},9\n",
        "1/solar/a.csv": f'measured,region,datetime\r\n10,5" panels,{NOON}-0000\r\n',
        "1/wind/a.csv": f"datetime,region,measured\n{NOON},South,20\n{NOON},North,5\n",
        "1/wind/error.csv": "<html>",
        "1/wind/empty.csv": "",
        "1/notes.txt": f"{LOAD_HEADER}{NOON},6\n",
        "2/load/a.csv": f"{LOAD_HEADER}{NOON},8\n",
    }
    folder = write(tmp_path / "in", files)
    paths = OutputPaths(str(tmp_path))
    original_contents = read_folder_contents(folder)
    result = build_from_folder(CsvFolder(spark, folder), feeds.read("areas"), paths)
    load_by_time = collect_as_map(
        result.warehouse.table("fact_load"), "datetime_utc", "load_mw"
    )
    assert load_by_time == {utc(NOON): 3, utc(f"{NOON}.25"): 7}
    generation_by_region = collect_as_map(
        result.warehouse.table("fact_generation"), "region", "measured_mw"
    )
    assert generation_by_region == {
        '5" panels': 10,
        "South": 20,
        "North": 5,
        "Whole": 25,
    }
    assert values(result.warehouse.coverage(), "load_mw", "wind_mw") == [
        (3, 25),
        (7, None),
    ]
    assert values(result.faults, "path", "line_no", "fault", "raw_line") == [
        ("1/load/b.csv", 4, "bad_datetime", "soon,4"),
        ("1/load/b.csv", 5, "bad_quoting", f'"{NOON},5'),
        ("1/load/b.csv", 6, "wrong_field_count", NOON),
        ("1/notes.txt", 0, "misplaced", None),
        ("1/wind/empty.csv", 0, "empty", None),
        ("1/wind/error.csv", 0, "no_datetime", None),
        ("2/load/a.csv", 0, "unknown_area", None),
    ]
    with pytest.raises(DataQualityError, match="7 in all"):
        build_from_folder(
            CsvFolder(spark, folder), feeds.read("areas"), paths, strict=True
        )
    assert (
        Store(spark, paths.warehouse).version == 1
        and read_folder_contents(folder) == original_contents
    )


def test_single_area_rebuild_applies_file_changes_and_preserves_weather(
    spark, dataset_of, tmp_path
):
    dataset = dataset_of(weather_cells=[b.cell(NOON, ssrd=8)])
    paths = OutputPaths(str(tmp_path))
    build_from_dataset(paths.warehouse, dataset)
    folder = write(
        tmp_path / "in",
        {"download_LOAD_2024.csv": f"{LOAD_HEADER}{NOON},1\n{NOON}-01,5\n"},
    )
    command = [
        "build-csv",
        folder,
        paths.root,
        "--input",
        dataset.folder,
        "--area",
        "1",
    ]
    assert main(command) == 0
    write(tmp_path / "in", {"download_LOAD_2024.csv": f"{LOAD_HEADER}{NOON},2\n"})
    solar_gzip = gzip.compress(
        f"datetime,region,measured\r\n{NOON},Whole,3\r\n".encode()
    )
    (tmp_path / "in" / "download_solar_2024.csv.gz").write_bytes(solar_gzip)
    assert main(command) == 0
    warehouse = Warehouse(spark, paths.warehouse)
    assert values(warehouse.coverage(), "load_mw", "solar_mw") == [(2, 3)]
    assert values(warehouse.table("fact_weather"), "ssrd_j_m2") == [(8,), (8,)]
    with pytest.raises(SettingsError, match="another period or time zone"):
        build_from_folder(
            CsvFolder(spark, folder, 1), dataset.areas, paths, Settings(time_zone="UTC")
        )


def test_builds_full_warehouse_from_csv_files_only(spark, tmp_path):
    files = {
        "raw/a_load_2024.csv": f"{LOAD_HEADER}{NOON},100\n",
        "raw/b_solar_2024.csv": f"datetime,region,measured\n{NOON},Land,30\n{NOON},South,10\n",
        "raw/c_wind_2024.csv": f"datetime,region,measured\n{NOON},South,5\n{NOON},North,15\n",
        "hourly.csv": f"datetime_utc,region,ssrd,u10,v10,wind_speed\n{NOON},South,7200,3,4,5\n",
    }
    root = write(tmp_path, files)
    options = [
        "--area",
        "7",
        "--regions",
        "Land",
        "South",
        "--weather",
        f"{root}/hourly.csv",
    ]
    assert main(["build-csv", f"{root}/raw", f"{root}/home", *options, "--strict"]) == 0
    warehouse = Warehouse(spark, OutputPaths(f"{root}/home").warehouse)
    assert values(warehouse.coverage(), "area_id", "coverage_ratio") == [(7, 0.5)]
    assert values(warehouse.weather_hourly(), "solar_mw", "wind_mw", "ssrd_w_m2") == [
        (10, 5, 2)
    ]


def test_missing_folder_fails_and_empty_folder_returns_no_rows(spark, feeds, tmp_path):
    with pytest.raises(MissingInputError, match="no folder of CSV extracts"):
        CsvFolder(spark, str(tmp_path / "absent"))
    command = ["build-csv", str(tmp_path / "absent"), str(tmp_path)]
    assert (main([*command, "--input", feeds.folder]), main(command)) == (1, 2)
    assert values(CsvFolder(spark, str(tmp_path)).parse()) == []


def test_folder_ingest_loads_only_new_and_modified_files(spark, feeds, tmp_path):
    folder = write(
        tmp_path / "in", {"1/load/a.csv": LOAD_HEADER, "1/load/b.csv": LOAD_HEADER}
    )
    paths = OutputPaths(str(tmp_path))
    options = ["--extracts", folder, "--stage", "ingest_series", "--strict"]
    assert main(["refresh", feeds.folder, paths.root, *options]) == 0
    store = Store(spark, paths.series)
    land_series(store, CsvFolder(spark, folder).downloads())
    assert store.version == 1

    write(tmp_path / "in", {"1/load/b.csv": f"{LOAD_HEADER}2024-07-06T10:00,1\n"})
    os.utime(tmp_path / "in/1/load/b.csv", (0, 0))
    assert main(["refresh", feeds.folder, paths.root, *options]) == 1
    assert main(["refresh", feeds.folder, paths.root, *options, "--lenient"]) == 0
    assert store.committed().read(RESPONSE_BODIES).count() == 2
    assert main(["unpack", paths.root, f"{tmp_path}/out"]) == 0
    assert read_folder_contents(f"{tmp_path}/out") == read_folder_contents(folder)
