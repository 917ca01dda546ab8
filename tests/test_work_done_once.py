"""Tests that builds, merges and publications avoid recomputation and bound the data per task."""

from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql.functions import lit, udf

from tests import builders as b
from tests.helpers import assert_same_rows, count_shuffles, get_physical_plan, utc
from wattshed import Dataset
from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY
from wattshed.cleaning.regions import RegionLookup
from wattshed.errors import DataQualityError
from wattshed.jobs import analysis, corrections, publication
from wattshed.jobs.corrections import (
    HISTORY_TABLES,
    build_with_history,
    merge_into_warehouse,
)
from wattshed.jobs.warehouse import (
    TABLES,
    Warehouse,
    build_from_dataset,
    stage_dimensions,
)
from wattshed.quality import keys
from wattshed.schemas import FACTS, RAW_TABLES
from wattshed.sources.store import Store

NOON_TIMESTAMPS = [
    f"2024-{month:02d}-{day:02d}T10:00:00" for month in (6, 7, 8) for day in (5, 6)
]
SPRING = utc("2026-03-01T00:00:00")


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    """Two noon readings per summer month in each feed, plus a late correction to the first."""

    def build_feed(make_row) -> list:
        initial_rows = [make_row(ts, 10.0 + i) for i, ts in enumerate(NOON_TIMESTAMPS)]
        return [*initial_rows, make_row(NOON_TIMESTAMPS[0], 50.0, fetched_at=SPRING)]

    raw_dir = b.write_raw_tables(
        tmp_path_factory.mktemp("summer"),
        load_readings=build_feed(b.load),
        solar_readings=build_feed(b.solar),
        wind_readings=build_feed(b.wind),
        weather_cells=build_feed(
            lambda ts, ssrd, **kwargs: b.cell(ts, ssrd=ssrd, **kwargs)
        ),
    )
    return Dataset(spark, raw_dir)


@pytest.fixture(scope="module")
def built_root(data, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("warehouse"))
    build_from_dataset(root, data)
    return root


@pytest.fixture
def two_buckets(monkeypatch):
    monkeypatch.setattr(corrections, "buckets_of", lambda *args: 2)


@pytest.fixture
def monthly_slices(monkeypatch):
    monkeypatch.setattr("wattshed.sources.store.SLICE_BYTES_PER_BUCKET", 1)


def test_merge_cleans_bucketed_history_without_shuffle(
    data, tmp_path, monkeypatch, two_buckets
):
    shuffle_counts = {}
    original_upsert = Store.upsert
    root = str(tmp_path)

    def spy_upsert(store, table, df, *args):
        shuffle_counts[table.name] = count_shuffles(df)
        original_upsert(store, table, df, *args)

    build_with_history(root, replace(data, fetched_before=SPRING))
    monkeypatch.setattr(Store, "upsert", spy_upsert)
    merged_store = merge_into_warehouse(root, data).after
    assert shuffle_counts == dict.fromkeys(FACTS, 0)
    for fact in FACTS:
        assert merged_store.has_buckets(HISTORY_TABLES[fact])
        assert_same_rows(Warehouse(data.spark, root).table(fact), data.fact(fact))


@pytest.mark.parametrize("fact", FACTS)
def test_cleaned_rows_are_clustered_by_area_and_sorted_by_timestamp(dataset_of, fact):
    hours = b.quarter_hour_timestamps(NOON_TIMESTAMPS[0], 20)[::4]
    input_keys = [(ts, area_id) for ts in reversed(hours) for area_id in (1, 2, 3)]
    dataset = dataset_of(
        areas=[b.area(area_id) for area_id in (1, 2, 3)],
        region_boxes=[b.box("Here", area_id=area_id) for area_id in (1, 2, 3)],
        load_readings=[b.load(ts, 9, area_id=area_id) for ts, area_id in input_keys],
        solar_readings=[b.solar(ts, 5, area_id=area_id) for ts, area_id in input_keys],
        weather_cells=[b.cell(ts[:19], area_id=area_id) for ts, area_id in input_keys],
    )
    cleaned_keys = map(
        itemgetter(*AREA_TIMESTAMP_KEY), dataset.fact(fact, n_buckets=1).collect()
    )
    groups = [list(group) for _, group in groupby(cleaned_keys, key=itemgetter(0))]
    assert list(map(len, groups)) == [5, 5, 5] and all(
        group == sorted(group) for group in groups
    )


def test_publication_computes_each_report_once(spark, built_root, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(area_id):
        call_count.add(1)
        return area_id

    lazy_result = analysis.analyze(Warehouse(spark, built_root))
    assert lazy_result.headlines.sameSemantics(
        publication.headlines(lazy_result.reports)
    )
    area_id = udf(count_calls, "long").asNondeterministic()("area_id")
    stress_df = lazy_result.reports["stress_overall"].withColumn("area_id", area_id)
    instrumented = replace(
        lazy_result, reports=lazy_result.reports | {"stress_overall": stress_df}
    )
    publication.publish(instrumented, str(tmp_path))
    assert call_count.value == 1
    assert_same_rows(
        publication.load_publication(spark, str(tmp_path)).headlines,
        lazy_result.headlines,
    )


def test_large_history_is_cleaned_in_slices_and_grid_is_indexed_once(
    data, tmp_path, monkeypatch, two_buckets, monthly_slices
):
    staged = {}
    stage_fn = corrections.stage_warehouse
    index_calls = []
    index_fn = RegionLookup.indexed
    monkeypatch.setattr(
        RegionLookup, "indexed", lambda *args: index_calls.append(1) or index_fn(*args)
    )
    monkeypatch.setattr(
        corrections,
        "stage_warehouse",
        lambda *args: staged.update(args[1]) or stage_fn(*args),
    )
    warehouse = build_with_history(str(tmp_path), data)
    assert len(index_calls) == 1
    for fact, feeds in RAW_TABLES.items():
        df = FACTS[fact].conform(staged[fact]).repartition(2, *AREA_TIMESTAMP_KEY)
        assert (
            get_physical_plan(df).count("Bucketed: true") == 3 * len(feeds)
            and count_shuffles(df) == 0
        )
        assert_same_rows(warehouse.table(fact), data.fact(fact))


def test_load_analysis_without_export_reuses_computed_hourly_weather(
    spark, built_root, tmp_path
):
    hourly_df = analysis.load_analysis(spark, str(tmp_path), built_root).weather_hourly
    assert count_shuffles(hourly_df) == 0
    assert_same_rows(hourly_df, Warehouse(spark, built_root).weather_hourly())


def test_large_fact_keys_are_validated_in_slices(
    data, built_root, monkeypatch, monthly_slices
):
    store = Store(data.spark, built_root)
    load_table = TABLES["fact_load"]
    duplicates_df = store.read(load_table, ["2024-08-01"])
    null_key_df = duplicates_df.limit(1).withColumn(
        "datetime_utc", lit(None).cast("timestamp")
    )
    store.append(load_table, duplicates_df.union(null_key_df))
    scan_counts = []
    original_fail_on_any = keys.fail_on_any

    def spy_fail_on_any(violations_df, message):
        scan_counts.append(get_physical_plan(violations_df, "simple").count("FileScan"))
        original_fail_on_any(violations_df, message)

    monkeypatch.setattr(keys, "fail_on_any", spy_fail_on_any)
    with pytest.raises(DataQualityError, match="required columns: 3 in all"):
        stage_dimensions(store, data.settings.time_zone)
    assert max(scan_counts) == 3 * len(FACTS) + 1
