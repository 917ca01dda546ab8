"""Tests that streaming job output is independent of arrival order, batching and restarts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import builders as b
from tests.helpers import collect_as_map, collect_records, utc
from tests.odd_feeds import odd_tables
from wattshed.jobs import series_ingest
from wattshed.jobs.incremental import VersionedTable
from wattshed.sources.feeds import Feeds
from wattshed.sources.store import Store, Table
from wattshed.streaming import electricity, sessions, weather

HISTORY_END = utc("2025-08-31T22:00:00")
NOON = "2026-01-06T10:00:00"
N_BATCHES = 3


def make_table_reader(table):
    return lambda store: store.read(table)


JOBS = {
    "stream_series_files": (
        electricity.series_file_job,
        make_table_reader(series_ingest.FILE_QUALITY),
    ),
    "scan_series_csv": (
        electricity.series_file_job,
        make_table_reader(series_ingest.LINES),
    ),
    "stream_load_upsert": (electricity.load_job, electricity.LOAD.read),
    "stream_hourly_generation": (
        electricity.hourly_generation_job,
        electricity.HOURLY_GENERATION.read,
    ),
    "stream_coverage": (electricity.coverage_job, electricity.COVERAGE.read),
    "stream_regional_weather": (
        weather.regional_weather_job,
        weather.REGIONAL_WEATHER.read,
    ),
    "stream_feed_sessions": (sessions.session_job, sessions.read_sessions),
}


@pytest.fixture(scope="module")
def caught_up(spark, tmp_path_factory) -> dict[str, Store]:
    """Run every job on the shuffled edge-case feeds: one batch, a restart, then two more."""
    tables = dict(odd_tables())
    input_dir = tmp_path_factory.mktemp("arrivals")
    output_dir = tmp_path_factory.mktemp("live")
    for name in ("areas", "region_boxes"):
        b.append_table_file(input_dir, name, tables.pop(name))
    feeds = Feeds(spark, str(input_dir), max_files_per_batch=1)

    def run_batches(*batch_indices: int) -> dict[str, Store]:
        for name, rows in tables.items():
            for batch_index in batch_indices:
                b.append_table_file(input_dir, name, rows[batch_index::N_BATCHES])
        with ThreadPoolExecutor(len(JOBS)) as pool:
            stores = pool.map(
                lambda name: JOBS[name][0](feeds).catch_up(str(output_dir / name)), JOBS
            )
            return dict(zip(JOBS, stores))

    run_batches(0)
    return run_batches(1, 2)


def test_batch_is_applied_exactly_once_across_failures(
    spark, tmp_path, monkeypatch, stopped_before_commit
):
    body = "datetime,totalload\n2024-01-01T00:00:00Z,1\n"
    feeds = Feeds(
        spark,
        b.write_raw_tables(tmp_path / "feeds", series_files=[b.series_file(1, body)]),
    )
    job = electricity.series_file_job(feeds)
    root = str(tmp_path / "live")
    with stopped_before_commit():
        job.catch_up(root)

    original_commit = Store.commit

    def fail_after_commit(store, **metadata):
        original_commit(store, **metadata)
        raise InterruptedError("stopped after the commit")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after"
    ):
        patch.setattr(Store, "commit", fail_after_commit)
        job.catch_up(root)

    resumed_query = job.start(root)
    resumed_query.awaitTermination()
    store = Store(spark, root)
    assert (store.version, store.read(series_ingest.LINES).count()) == (1, 1)
    assert store.notes["last_batch"] == f"{resumed_query.id}/0"


def test_job_without_input_files_creates_empty_table(spark, tmp_path):
    b.append_table_file(tmp_path, "areas", [b.area()])
    Path(tmp_path, "load_readings.parquet").mkdir()
    store = electricity.load_job(Feeds(spark, str(tmp_path))).catch_up(
        str(tmp_path / "live")
    )
    assert collect_records(electricity.LOAD.read(store)) == []


def test_late_wind_series_retracts_alert_without_changing_limits(spark, tmp_path):
    history_ts = "2024-01-06T10:00:00"
    root = str(tmp_path / "live")
    folder = b.write_raw_tables(
        tmp_path / "feeds",
        load_readings=[b.load(history_ts, 100), b.load(NOON, 100)],
        solar_readings=[b.solar(history_ts, 5), b.solar(NOON, 0)],
        wind_readings=[b.wind(history_ts, 5), b.wind(NOON, 10)],
    )

    def compute_active_alerts() -> dict:
        store = electricity.build_alert_job(
            Feeds(spark, folder), root, HISTORY_END
        ).catch_up(root)
        return collect_as_map(
            electricity.ALERTS.read(store), "datetime_utc", "renewable_limit_mw"
        )

    assert compute_active_alerts() == {utc(NOON): 10}
    b.append_table_file(
        folder,
        "wind_readings",
        [b.wind(NOON, 1, b.OTHER), b.wind(history_ts, 500, b.OTHER)],
    )
    assert compute_active_alerts() == {}


def test_late_reading_merges_sessions_across_midnight(spark, tmp_path):
    initial_readings = [
        b.load("2024-01-31T23:00:00", 1),
        b.load("2024-02-01T01:00:00", 1),
    ]
    folder = b.write_raw_tables(tmp_path / "feeds", load_readings=initial_readings)

    def compute_session_sizes() -> list[int]:
        store = sessions.session_job(Feeds(spark, folder)).catch_up(
            str(tmp_path / "live")
        )
        return [
            row["n_instants"] for row in collect_records(sessions.read_sessions(store))
        ]

    assert compute_session_sizes() == [1, 1]
    b.append_table_file(
        folder, "load_readings", [b.load("2024-02-01T00:00:00", 1), initial_readings[0]]
    )
    assert compute_session_sizes() == [3]


def count_stored_rows(files) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


@pytest.mark.parametrize("month_size", [200, 2000])
def test_single_correction_writes_three_rows_regardless_of_month_size(
    spark, tmp_path, month_size
):
    timestamps = b.quarter_hour_timestamps("2024-07-01T00:00:00", month_size)
    root = tmp_path / "live"
    folder = b.write_raw_tables(
        tmp_path / "feeds", load_readings=[b.load(ts, 1) for ts in timestamps]
    )
    job = electricity.coverage_job(Feeds(spark, folder))
    job.catch_up(str(root))
    existing_files = set(root.rglob("*.parquet"))
    b.append_table_file(folder, "load_readings", [b.load(timestamps[0], 2)])
    loads = collect_as_map(
        electricity.COVERAGE.read(job.catch_up(str(root))), "datetime_utc", "load_mw"
    )
    assert loads == {utc(ts): 2 if ts == timestamps[0] else 1 for ts in timestamps}
    assert count_stored_rows(set(root.rglob("*.parquet")) - existing_files) == 3


def test_compaction_drops_superseded_rows_and_keeps_tombstones(
    spark, store, monkeypatch
):
    monkeypatch.setattr("wattshed.sources.store.FOLDERS_PER_TIER", 2)
    table, expected = VersionedTable("live", ("key", "at")), {}
    for changes in [{"a": 1, "b": 1, "c": 1}, {"a": 2}, {"b": None}, {"a": 3}]:
        rows = [(key, utc(NOON), value) for key, value in changes.items()]
        batch_df = spark.createDataFrame(rows, "key string, at timestamp, value int")
        table.revise(store, batch_df.drop("value"), batch_df.dropna())
        store.commit()
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert collect_as_map(table.read(store.committed()), "key", "value") == expected
    assert collect_as_map(
        store.read(Table("live")).filter("key = 'a'"), "batch", "value"
    ) == {2: 2, 4: 3}
