from datetime import date

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    size,
    spark_partition_id,
    unix_seconds,
)

from tests import builders as b
from tests.helpers import (
    assert_same_rows,
    collect_as_map,
    collect_single_row,
    collect_records,
    utc,
)
from wattshed import Period
from wattshed.errors import MissingInputError
from wattshed.functions.instants import HOUR
from wattshed.jobs import series_ingest, weather_ingest
from wattshed.jobs.series_ingest import RESPONSE_BODIES, land_series
from wattshed.jobs.weather_ingest import CELLS, land_months
from wattshed.sources.feeds import Feeds
from wattshed.sources.grid_archives import (
    find_archive_problems,
    merge_variables,
    split_into_time_slices,
)
from wattshed.sources.store import Store

WIND_ONLY_GRIDS = [b.grid("u10", [3.0]), b.grid("v10", [4.0])]
COMPLETE_GRIDS = [*WIND_ONLY_GRIDS, b.grid("ssrd", [100.0])]


@pytest.fixture
def downloads(dataset_of):
    return lambda *rows: dataset_of(series_files=list(rows)).raw("series_files")


@pytest.fixture
def archives(dataset_of):
    return lambda *rows: dataset_of(grid_archives=list(rows)).raw("grid_archives")


def test_existing_extract_is_skipped_unless_download_is_forced(store, downloads):
    report_df = land_series(
        store,
        downloads(
            b.series_file(9, "", minute=0),
            b.series_file(2, "first", minute=1),
            b.series_file(3, "ignored", minute=1),
            b.series_file(4, "forcé", minute=200, forced=True),
            b.series_file(4, "forcé", minute=200, forced=True),
            b.series_file(5, None, minute=300, forced=True),
        ),
    )
    outcomes = collect_records(
        report_df.select("file_id", "status", "bytes_written", "is_current"), "file_id"
    )
    assert [tuple(row.values()) for row in outcomes] == [
        (2, "landed", 5, False),
        (3, "skipped", 0, False),
        (4, "landed", 6, True),
        (5, "failed", 0, False),
        (9, "failed", 0, False),
    ]
    assert (
        collect_single_row(store.committed().read(RESPONSE_BODIES))["body"] == "forcé"
    )


def test_rerun_is_idempotent_and_force_reloads(store, downloads, stopped_before_commit):
    files_df = downloads(b.series_file(1, "first"), b.series_file(2, "second"))
    with stopped_before_commit():
        land_series(store.committed(), files_df)
    assert not store.committed().has(RESPONSE_BODIES)

    first_report_df = land_series(store, files_df)
    assert_same_rows(land_series(store.committed(), files_df), first_report_df)
    assert store.committed().version == store.version

    forced_report_df = land_series(store, files_df, force=True)
    assert collect_as_map(forced_report_df, "file_id", "is_current") == {
        1: False,
        2: True,
    }
    assert collect_single_row(store.read(RESPONSE_BODIES))["body"] == "second"


@pytest.mark.parametrize(
    ("table", "land", "contents"),
    [
        ("series_files", land_series, RESPONSE_BODIES),
        ("grid_archives", land_months, CELLS),
    ],
)
def test_incremental_ingest_matches_full_load(
    spark, odd_dir, tmp_path, table, land, contents
):
    source_df = Feeds(spark, odd_dir).read(table)
    full_store = Store(spark, str(tmp_path / "once"))
    incremental_store = Store(spark, str(tmp_path / "steps"))
    is_early = col("fetched_at") < lit(utc("2026-02-01T00:03:00"))
    land(incremental_store, source_df.filter(is_early))
    assert_same_rows(
        land(incremental_store, source_df.filter(~is_early)),
        land(full_store, source_df),
    )
    assert_same_rows(incremental_store.read(contents), full_store.read(contents))


def test_incomplete_month_is_reloaded_and_complete_month_is_skipped(store, archives):
    february = b.archive(1, COMPLETE_GRIDS, month_start=date(2024, 2, 1))
    land_months(store, archives(february, b.archive(2, WIND_ONLY_GRIDS)))
    assert collect_single_row(weather_ingest.find_incomplete_months(store))[
        "month_start"
    ] == date(2024, 1, 1)
    february_files = store.locations(CELLS, ["2024-02-01"])

    later_archives = [
        b.archive(3, None, minute=1),
        b.archive(4, COMPLETE_GRIDS, minute=2),
        b.archive(5, WIND_ONLY_GRIDS, minute=3),
        {**february, "archive_id": 6},
        b.archive(7, COMPLETE_GRIDS, month_start=date(2020, 1, 1)),
    ]
    statuses = collect_as_map(
        land_months(store, archives(*later_archives)), "archive_id", "status"
    )
    assert [statuses[archive_id] for archive_id in range(3, 8)] == [
        "failed",
        "landed",
        "skipped",
        "skipped",
        "outside",
    ]
    assert collect_as_map(store.read(CELLS), "archive_id", "ssrd") == {1: 100, 4: 100}
    assert store.locations(CELLS, ["2024-02-01"]) == february_files != []

    land_months(store, archives(*later_archives), force=True)
    assert collect_as_map(store.read(CELLS), "archive_id", "ssrd") == {5: None, 6: 100}


def test_out_of_period_month_is_ingested_once_period_includes_it(store, archives):
    january_df = archives(b.archive(1, COMPLETE_GRIDS))
    summer = Period(date(2024, 6, 1), date(2024, 8, 31))
    assert (
        collect_single_row(land_months(store, january_df, summer))["status"]
        == "outside"
    )
    assert collect_single_row(land_months(store, january_df))["status"] == "landed"
    assert collect_single_row(store.read(CELLS))["ssrd"] == 100


def test_weather_ingest_commits_series_and_reports_missing_data(store, dataset_of):
    with pytest.raises(MissingInputError, match="weather_series"):
        weather_ingest.read_series(store)
    dataset = dataset_of(
        grid_archives=[
            b.archive(1, COMPLETE_GRIDS),
            b.archive(2, WIND_ONLY_GRIDS, month_start=date(2024, 2, 1)),
        ],
        region_boxes=[b.box("Here"), b.box("Elsewhere", (60, 10, 59, 11))],
    )
    weather_ingest.ingest_weather(store, dataset.raw("grid_archives"), dataset.boxes)
    committed_store = store.committed()
    series_row = collect_single_row(weather_ingest.read_series(committed_store))
    assert series_row["region"] == "Here"
    assert (series_row["wind_speed"], series_row["ssrd"]) == pytest.approx((5, 100))
    assert (
        collect_single_row(committed_store.read(weather_ingest.EMPTY_BOXES))["region"]
        == "Elsewhere"
    )
    assert (
        collect_single_row(committed_store.read(weather_ingest.INCOMPLETE_MONTHS))[
            "n_variables"
        ]
        == 2
    )


def test_malformed_lines_and_files_are_rejected_with_reason(store, downloads):
    # The malformed lines and the HTML error page are synthetic.
    lines = [
        "\N{BOM}extra,totalload,datetime",
        "x,NA,2024-01-01T00:00:00Z",
        "",
        'x,"cut',
        "x,1",
        "x,1,yesterday",
        '"a,b",2.5,2024-01-01T00:15:00Z',
    ]
    files_df = downloads(
        b.series_file(1, "\r\n".join(lines)),
        b.series_file(2, "<html>"),
        b.series_file(3, ""),
    )
    series_ingest.parse_new_files(store, files_df)
    assert collect_as_map(
        store.read(series_ingest.LINES), "line_no", "measured_mw"
    ) == {2: None, 7: 2.5}
    rejected_rows = collect_records(store.read(series_ingest.REJECTED_LINES), "line_no")
    assert [
        (row["line_no"], row["reason"], row["raw_line"]) for row in rejected_rows
    ] == [
        (4, "bad_quoting", lines[3]),
        (5, "wrong_field_count", lines[4]),
        (6, "bad_datetime", lines[5]),
    ]
    statuses = collect_as_map(
        store.read(series_ingest.FILE_QUALITY), "file_id", "status"
    )
    assert statuses == {1: "ok", 2: "no_datetime", 3: "empty"}


def test_variables_are_aligned_by_coordinate_regardless_of_axis_direction(archives):
    grids = [
        b.grid("10m_u_component_of_wind", [9.0], file_path="a.nc"),
        b.grid("u10", [8.0], file_path=None),
        b.grid("u10", [3.0, 1.0], latitudes=[50.0, 50.25], file_path="z.nc"),
        b.grid("v10", [2.0, 4.0], latitudes=[50.25, 50.0]),
        b.grid("ssrd", [7.0], longitudes=[5.0]),
    ]
    cells_df = merge_variables(archives(b.archive(1, grids)))
    rows = collect_records(
        cells_df.select("latitude", "longitude", "u10", "v10", "ssrd"),
        "latitude",
        "longitude",
    )
    assert [tuple(row.values()) for row in rows] == [
        (50.0, 4.0, 3.0, 4.0, None),
        (50.0, 5.0, None, None, 7.0),
        (50.25, 4.0, 1.0, 2.0, None),
    ]


@pytest.mark.parametrize("slice_cells", [1, 7])
def test_merged_cells_are_independent_of_slice_size(spark, odd_dir, slice_cells):
    archives_df = Feeds(spark, odd_dir).read("grid_archives")
    assert_same_rows(
        merge_variables(archives_df, slice_cells), merge_variables(archives_df)
    )


def test_large_archive_is_exploded_across_multiple_partitions(archives):
    times = [utc("2024-01-01T00:00:00") + hour * HOUR for hour in range(744)]
    axes = {
        "latitudes": [*map(float, range(40))],
        "longitudes": [*map(float, range(50))],
    }
    samples = [*map(float, range(744 * 2000))]
    archive_df = archives(b.archive(1, [b.grid("ssrd", samples, times, **axes)]))
    sizes = collect_as_map(
        split_into_time_slices(archive_df).withColumn("n_hours", size("steps")),
        "slice",
        "n_hours",
    )
    assert sizes == {0: 125, 1: 125, 2: 125, 3: 125, 4: 125, 5: 119}
    hour = (unix_seconds("valid_time") - int(times[0].timestamp())) / 3600
    matches_expected = col("ssrd") == 2000 * hour + 50 * col("latitude") + col(
        "longitude"
    )
    counts_df = (
        merge_variables(archive_df)
        .groupBy(spark_partition_id())
        .agg(count_if(matches_expected))
    )
    partition_counts = [count for _, count in counts_df.collect()]
    assert len(partition_counts) > 1 and sum(partition_counts) == 744 * 2000


def test_invalid_entries_and_missing_variables_are_reported(archives):
    grids = [
        *WIND_ONLY_GRIDS,
        b.grid("ssrd", [1.0, 2.0]),
        b.grid("u10", [1.0, 2.0], latitudes=[1.0, 1.0]),
    ]
    problems_df = find_archive_problems(
        archives(b.archive(1, grids), b.archive(2, None), b.archive(3, COMPLETE_GRIDS))
    )
    assert {
        (row["archive_id"], row["var_name"], row["problem"])
        for row in collect_records(problems_df)
    } == {
        (1, "ssrd", "wrong_sample_count"),
        (1, "u10", "bad_axis"),
        (1, "ssrd", "variable_missing"),
        *((2, name, "variable_missing") for name in ("u10", "v10", "ssrd")),
    }
