import json
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor

from tests.helpers import assert_same_rows, collect_as_map, collect_records, utc
from tests.odd_feeds import EDGE_CASE_NAMES
from wattshed.errors import ConcurrentWriteError, MissingInputError, SettingsError
from wattshed.functions.instants import HOUR
from wattshed.sources.folders import (
    checkpoint,
    list_scratch_folders,
    checkpoint_to_parquet,
    get_shared_folder,
)
from wattshed.sources.formats import read_csv_by_name
from wattshed.sources.store import Store, Table

PARTITIONED_TABLE = Table("numbers", partition=lambda: floor(col("key") / 10))


@pytest.fixture
def numbers(spark):
    return lambda values: spark.createDataFrame(
        list(values.items()), "key int, value string"
    )


def read_key_values(store: Store) -> dict:
    return collect_as_map(store.read(PARTITIONED_TABLE), "key", "value")


def test_changes_are_invisible_until_committed(store, numbers):
    store.publish(PARTITIONED_TABLE, numbers({1: "old", 11: "old"}))
    old_snapshot = store.committed()
    store.overwrite(PARTITIONED_TABLE, numbers({2: "new"}))
    assert read_key_values(store.committed()) == {1: "old", 11: "old"}
    store.commit()
    assert read_key_values(store.committed()) == {2: "new"}
    assert read_key_values(old_snapshot) == {1: "old", 11: "old"}


def test_upsert_rewrites_only_partitions_with_matching_keys(store, numbers):
    store.publish(PARTITIONED_TABLE, numbers({1: "old", 2: "old", 3: "old", 11: "old"}))
    matched_partition, unmatched_partition = store.locations(PARTITIONED_TABLE)
    keys_df = numbers(dict.fromkeys([1, 2, 12])).select("key")
    store.upsert(PARTITIONED_TABLE, numbers({1: "new", 12: "new"}), keys_df)
    assert read_key_values(store) == {1: "new", 3: "old", 11: "old", 12: "new"}
    assert matched_partition not in store.locations(PARTITIONED_TABLE)
    assert unmatched_partition in store.locations(PARTITIONED_TABLE)


def test_tiered_compaction_does_not_rewrite_older_tiers(store, numbers, monkeypatch):
    monkeypatch.setattr("wattshed.sources.store.FOLDERS_PER_TIER", 2)
    folders_by_commit = []
    for key in range(6):
        store.append(PARTITIONED_TABLE, numbers({key: "x"}))
        store.commit()
        folders_by_commit.append(set(store.locations(PARTITIONED_TABLE)))
    assert read_key_values(store.committed()) == dict.fromkeys(range(6), "x")
    assert [len(folders) for folders in folders_by_commit] == [1, 1, 2, 1, 2, 2]
    assert folders_by_commit[3] < folders_by_commit[5]


def test_only_superseded_folders_are_listed_for_expiry(store, numbers):
    store.publish(PARTITIONED_TABLE, numbers({1: "old"}))
    (old_path,) = store.locations(PARTITIONED_TABLE)
    store.publish(PARTITIONED_TABLE, numbers({1: "current"}))
    store.overwrite(PARTITIONED_TABLE, numbers({1: "not yet committed"}))
    assert store.committed().superseded() == [str(Path(old_path).parent)]


def test_superseded_partition_is_listed_while_sibling_is_in_use(store, numbers):
    store.publish(PARTITIONED_TABLE, numbers({1: "old", 11: "old"}))
    superseded_partition, _ = store.locations(PARTITIONED_TABLE)
    store.upsert(
        PARTITIONED_TABLE, numbers({1: "new"}), numbers({1: None}).select("key")
    )
    store.commit()
    assert store.superseded() == [superseded_partition]
    assert Path(superseded_partition).is_dir()


def test_table_with_missing_file_is_not_intact(spark, store):
    table = Table("report", "csv")
    store.publish(table, spark.range(100, numPartitions=4))
    next(Path(*store.locations(table)).glob("part-*")).unlink()
    assert not store.committed().is_intact(table)


@pytest.mark.parametrize(
    "text", ["id\n0\n", "id\n0\n1\n2\n"], ids=["shortened", "lengthened"]
)
def test_table_with_resized_file_is_not_intact(spark, store, text):
    table = Table("report", "csv")
    store.publish(table, spark.range(2, numPartitions=1))
    assert store.committed().damaged() == [] and store.n_bytes(table) == len(
        "id\n0\n1\n"
    )
    next(Path(*store.locations(table)).glob("part-*")).write_text(text)
    assert not store.committed().is_intact(table)
    assert store.committed().damaged() == store.locations(table)


def test_reads_legacy_commit_without_sizes_or_buckets(spark, numbers, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish(PARTITIONED_TABLE, numbers({1: "a", 11: "b"}))
    manifest = json.loads((tmp_path / "_commits" / "0000000001.json").read_text())
    del manifest["n_buckets"]
    manifest["parts"] = {"numbers": [part[:4] for part in manifest["parts"]["numbers"]]}
    (tmp_path / "_commits" / "0000000002.json").write_text(json.dumps(manifest))
    legacy_store = store.committed()
    assert legacy_store.is_intact(PARTITIONED_TABLE) and legacy_store.n_bytes(
        PARTITIONED_TABLE
    ) == store.n_bytes(PARTITIONED_TABLE)
    assert collect_as_map(legacy_store.scan(PARTITIONED_TABLE), "key", "part") == {
        1: "0",
        11: "1",
    }


def test_scratch_tables_are_listed_for_expiry_by_age(spark):
    (file,) = checkpoint_to_parquet(
        spark.range(1, numPartitions=1), "listed"
    ).inputFiles()
    name = Path(file).parent.name
    now = datetime.now(UTC)
    assert name in [Path(path).name for path in list_scratch_folders(spark, now + HOUR)]
    assert name not in [
        Path(path).name for path in list_scratch_folders(spark, now - HOUR)
    ]


def test_finds_latest_of_many_commits(store):
    for number in range(25):
        store.commit(number=number)
        assert store.committed().notes == {"number": number}


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_empty_table_is_intact_unless_files_are_missing(store, numbers, file_format):
    table = Table("report", file_format)
    store.publish(table, numbers({}))
    assert store.is_intact(table)
    for file in Path(*store.locations(table)).glob("part-*"):
        file.unlink()
    assert not store.is_intact(table)


def test_stale_writer_raises_concurrent_write_error(store, numbers):
    stale_writer = store.committed()
    store.publish(PARTITIONED_TABLE, numbers({1: "first"}))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.publish(PARTITIONED_TABLE, numbers({1: "second"}))
    assert read_key_values(store.committed()) == {1: "first"}


def test_read_raises_for_missing_table_but_not_for_empty_table(store, numbers):
    with pytest.raises(MissingInputError, match="numbers"):
        store.read(PARTITIONED_TABLE)
    store.publish(PARTITIONED_TABLE, numbers({}))
    assert read_key_values(store.committed()) == {}


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_edge_case_values_round_trip(spark, store, file_format):
    rows = [
        (name, utc("2023-10-29T01:00:00"), 0.1 + 0.2)
        for name in [*EDGE_CASE_NAMES, "#NA", "a\rb"]
    ]
    df = spark.createDataFrame(
        [*rows, (None, None, -1e-300)], "name string, at timestamp, x double"
    )
    stored_df = store.publish(Table("awkward", file_format), df)
    assert_same_rows(stored_df, df)
    assert {row["x"] for row in collect_records(stored_df)} == {0.1 + 0.2, -1e-300}


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "series.csv"
    path.write_text(
        "extra,x,at\n9,1.5,2024-01-01 01:00:00+01:00\n9,NaN,2024-01-02T00:00:00Z\n"
    )
    column_types = {"at": "timestamp", "x": "double"}
    assert collect_as_map(
        read_csv_by_name(spark, [str(path)], column_types), "at", "x"
    ) == {
        utc("2024-01-01T00:00:00"): 1.5,
        utc("2024-01-02T00:00:00"): None,
    }
    with pytest.raises(MissingInputError, match="lacks y"):
        read_csv_by_name(spark, [str(path)], {"y": "double"})
    with pytest.raises(MissingInputError, match="no CSV"):
        read_csv_by_name(spark, [str(tmp_path / "absent")], column_types)


def test_checkpoint_uses_session_checkpoint_dir(spark, tmp_path_factory):
    session = spark.newSession()
    checkpoint_dir = tmp_path_factory.mktemp("shared")
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(checkpoint_dir))
    assert checkpoint(session.range(3)).count() == 3
    assert list(checkpoint_dir.rglob("part-*"))


def test_cluster_requires_checkpoint_dir():
    def mock_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))
