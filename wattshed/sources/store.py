"""A versioned table store with atomic multi-table commits.

Spark's overwrite mode deletes before it writes, so an interrupted job would corrupt a table. Here
every write goes to a new subfolder, and a small commit file then lists the subfolders that make
up each table. Readers use the latest commit, and nothing is ever deleted.

    <root>/_commits/0000000002.json
    <root>/<table>/v2-<token>/[part=<value>/]part-*.parquet

A store supports only one writer at a time.
"""

from __future__ import annotations

import itertools
import json
import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from wattshed.errors import ConcurrentWriteError, MissingInputError
from wattshed.session import run_concurrently
from wattshed.sources.buckets import BucketSpec
from wattshed.sources.folders import DATA_FILE_GLOB, Folder
from wattshed.sources.formats import READ_OPTIONS, WRITE_OPTIONS
from wattshed.sources.scrub import find_corrupt_folders

PARTITION_COLUMN = "part"

_COMMITS_DIR = "_commits"
_UNPARTITIONED = ""

# Tiered compaction: once a partition has this many folders in a tier, they are merged into the
# next tier. Each row is rewritten only once per tier, and the folder count per partition stays low.
FOLDERS_PER_TIER = 32

# Target size of one bucket within a table slice, roughly half a million narrow rows.
SLICE_BYTES_PER_BUCKET = 8 << 20


@dataclass(frozen=True)
class Table:
    """A table's name and physical layout.

    Attributes:
        partition: Returns a low-cardinality partition expression, such as the month. Each
            partition can be read or overwritten independently.
        order: Columns to sort each file by.
        across_files: Whether `order` must also hold across files, which requires a global sort.
        thin_out: Applied during compaction to drop rows superseded by other compacted rows.
        bucket_by: Columns to bucket by, if the store has bucketing enabled.
        whole_buckets: Whether to write one whole bucket per task, which avoids the shuffle when
            the input comes from a table with the same bucketing.
        n_tasks: Number of input tasks, if the rows are already grouped by output file. Setting it
            avoids the shuffle.
    """

    name: str
    format: str = "parquet"
    partition: Callable[[], Column] | None = None
    order: tuple[str, ...] = ()
    across_files: bool = False
    thin_out: Callable[[DataFrame], DataFrame] | None = None
    bucket_by: tuple[str, ...] = ()
    whole_buckets: bool = False
    n_tasks: int | None = None

    def fully_sorted(self) -> Table:
        """Return a copy of this table definition that is globally sorted and not bucketed."""
        return replace(self, across_files=True, bucket_by=())

    def label(self) -> Column:
        """Return the expression for a row's partition value."""
        return self.partition() if self.partition else lit(_UNPARTITIONED)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`."""
        partitions_df = df.select(self.label().alias("label")).distinct()
        return [
            value
            for (value,) in partitions_df.select(col("label").cast("string")).collect()
        ]


@dataclass(frozen=True)
class WriteResult:
    """The rows of one write, read back from storage, and the partitions they were written to."""

    rows: DataFrame
    partitions: list[str]


class _PartitionMetadata(NamedTuple):
    partition: str
    subfolder: str
    tier: int
    n_files: int = 1
    # Older commits do not record these two fields.
    n_bytes: int | None = None
    n_buckets: int = 0


class Store:
    """The latest committed snapshot of a store, plus the changes made through this instance.

    Other readers see those changes only after `commit`. `n_buckets` applies to all subsequent
    writes, so that tables can use bucketed joins; 0 disables bucketing.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        latest_commit = self._folder.last_match(f"{_COMMITS_DIR}/*.json")
        state = (
            json.loads(self._folder.read_text(f"{_COMMITS_DIR}/{latest_commit}"))
            if latest_commit
            else {}
        )
        self.version: int = state.get("version", 0)
        self.notes: dict = state.get("notes", {})
        self.n_buckets: int = state.get("n_buckets", 0)
        self._schemas: dict[str, dict] = state.get("schemas", {})
        self._parts = {
            name: [_PartitionMetadata(*part) for part in parts]
            for name, parts in state.get("parts", {}).items()
        }
        self._changed: set[Table] = set()

    def committed(self) -> Store:
        """Return the latest committed snapshot, without this instance's uncommitted changes."""
        return Store(self.spark, self._folder.path)

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self._parts

    def has_buckets(self, table: Table) -> bool:
        """Return whether the table has files and all are bucketed with the store's bucket count."""
        bucket_counts = {part.n_buckets for part in self._parts_of(table)}
        return self.n_buckets > 0 and bucket_counts == {self.n_buckets}

    def is_intact(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> bool:
        """Return whether the table exists and its file counts and sizes match the metadata."""
        return self.has(table) and all(
            map(self._is_as_written, self._parts_of(table, partitions))
        )

    def damaged(self, deep: bool = False) -> list[str]:
        """Return the active folders of all tables whose file count or size has changed.

        With `deep`, also read all Parquet files and include folders that contain a corrupt one.
        """
        parts = itertools.chain(*self._parts.values())
        modified_paths = {
            self._path_of(part) for part in parts if not self._is_as_written(part)
        }

        def find_corrupt_paths(table: Table) -> list[str]:
            unmodified_paths = [
                path for path in self.locations(table) if path not in modified_paths
            ]
            return find_corrupt_folders(
                self.spark, unmodified_paths, self._schema_of(table)
            )

        checks = {
            name: partial(find_corrupt_paths, Table(name))
            for name in self._parts
            if deep
        }
        return sorted(
            modified_paths.union(*run_concurrently(self.spark, checks).values())
        )

    def n_bytes(self, table: Table) -> int:
        """Return the total size in bytes of the table's active files."""
        return sum(
            (
                self._folder.total_bytes(part.subfolder)
                if part.n_bytes is None
                else part.n_bytes
            )
            for part in self._parts_of(table)
        )

    def partitions(self, table: Table) -> list[str]:
        """Return the sorted values of the table's non-empty partitions."""
        return sorted({part.partition for part in self._parts_of(table)})

    def locations(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the paths of the folders that contain the table's active files."""
        return list(map(self._path_of, self._parts_of(table, partitions)))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        return self._load(table, self._parts_of(table, partitions))

    def scan(
        self, *tables: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read partitioned Parquet tables, exposing their partitioning and bucketing to Spark.

        The partition column comes last, and filters or joins on it allow partition pruning.
        Bucketing avoids shuffles on the bucket key. Tables with the same layout can be scanned
        together, with missing columns read as null; unlike a union, this preserves bucketing.
        Raises `MissingInputError` if a data file is missing.
        """
        parts = [part for table in tables for part in self._parts_of(table, partitions)]
        column_types = {
            field.name: field.dataType
            for table in tables
            for field in self._schema_of(table)
        }
        column_types[PARTITION_COLUMN] = StringType()
        schema = StructType([StructField(*field) for field in column_types.items()])
        if not parts:
            return self._no_rows(schema)
        root = self._folder.full_path
        folder_glob = f"{{{','.join(part.subfolder for part in parts)}}}"
        if self._folder.count(f"{folder_glob}/{DATA_FILE_GLOB}") < sum(
            part.n_files for part in parts
        ):
            raise MissingInputError(f"files were lost from {', '.join(self.damaged())}")
        # Partitions are nested under different write folders, which Spark rejects by default.
        options = {"basePath": root, "ignoreInvalidPartitionPaths": "true"}
        n_buckets, *other_bucket_counts = {part.n_buckets for part in parts}
        if other_bucket_counts or not n_buckets or not tables[0].bucket_by:
            return self.spark.read.load(
                f"{root}/{folder_glob}", "parquet", schema, **options
            )
        bucket_spec = BucketSpec(tables[0].bucket_by, n_buckets)
        return bucket_spec.read(self.spark, f"{root}/{folder_glob}", schema, options)

    def read_by_bucket(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like `read`, but preserve bucketing so that joins on the bucket key avoid a shuffle."""
        if not (table.partition and table.bucket_by):
            return self.read(table, partitions)
        return self.scan(table, partitions=partitions).drop(PARTITION_COLUMN)

    def slices(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[DataFrame]:
        """Scan the table as one or more slices of whole partitions, without the partition column.

        One task reads a whole bucket, and buckets grow with the table. Operations that never
        combine partitions can run slice by slice to avoid spilling.
        """
        bytes_per_bucket = Counter()
        for part in self._parts_of(table, partitions):
            bytes_per_bucket[part.partition] += (
                part.n_bytes / part.n_buckets if part.n_buckets else 0
            )
        groups, group_bytes = [[]], 0
        for partition, size in bytes_per_bucket.items():
            if group_bytes and group_bytes + size > SLICE_BYTES_PER_BUCKET:
                groups.append([])
                group_bytes = 0
            groups[-1].append(partition)
            group_bytes += size
        return [
            self.scan(table, partitions=group).drop(PARTITION_COLUMN)
            for group in groups
        ]

    def partition_groups(self, *tables: Table) -> list[list[str]]:
        """Split the partitions of jointly scanned tables into one or more slice-sized groups."""
        partition_values = sorted(
            {value for table in tables for value in self.partitions(table)}
        )
        bytes_per_bucket = (
            sum(map(self.n_bytes, tables)) / self.n_buckets if self.n_buckets else 0
        )
        n_groups = (
            min(
                math.ceil(bytes_per_bucket / SLICE_BYTES_PER_BUCKET),
                len(partition_values),
            )
            or 1
        )
        return [partition_values[start::n_groups] for start in range(n_groups)]

    def overwrite(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite the table or the given partitions, and return the new rows as stored."""
        replaced = self._parts_of(table, partitions) if self.has(table) else ()
        return self._write(table, df, replaced).rows

    def overwrite_all(self, tables: Mapping[Table, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently, and return them as stored, keyed by name."""
        writes = {
            table.name: partial(self.overwrite, table, df)
            for table, df in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def publish(self, table: Table, df: DataFrame, **notes: object) -> DataFrame:
        """Overwrite the whole table, commit, and return it as stored."""
        stored_df = self.overwrite(table, df)
        self.commit(**notes)
        return stored_df

    def append(self, table: Table, df: DataFrame) -> WriteResult:
        """Append rows without rewriting existing files."""
        return self._write(table, df, replaced=())

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        keys_df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Delete the stored rows that match `keys_df` and insert `df`.

        Only partitions that contain a match are rewritten. `partitions` limits which are searched.
        """

        def read_existing(partition_values: Collection[str] | None) -> DataFrame:
            # A scan fails on a partition with a missing file, which this upsert may be repairing.
            read = (
                self.read_by_bucket
                if self.is_intact(table, partition_values)
                else self.read
            )
            return read(table, partition_values)

        affected_partitions = []
        if self.has(table) and self._parts_of(table, partitions):
            matched_df = read_existing(partitions).join(
                keys_df, keys_df.columns, "left_semi"
            )
            affected_partitions = table.partitions_of(matched_df)
        if affected_partitions:
            df = df.unionByName(
                read_existing(affected_partitions).join(
                    keys_df, keys_df.columns, "left_anti"
                )
            )
        self._write(
            table,
            df,
            replaced=(
                self._parts_of(table, affected_partitions)
                if affected_partitions
                else ()
            ),
        )

    def commit(self, **notes: object) -> None:
        """Commit all changes atomically, with small metadata `notes` such as a stream's batch ID."""
        while self._changed:
            self._compact(self._changed.pop())
        state = {
            "version": self.version + 1,
            "notes": {**self.notes, **notes},
            "n_buckets": self.n_buckets,
            "parts": self._parts,
            "schemas": self._schemas,
        }
        commit_file = f"{_COMMITS_DIR}/{state['version']:010d}.json"
        if not self._folder.publish_text(commit_file, json.dumps(state)):
            raise ConcurrentWriteError(
                f"another writer changed {self._folder.path}; run again"
            )
        self.version, self.notes = state["version"], state["notes"]

    def superseded(self) -> list[str]:
        """Return the folders that no table references, for a retention job to delete.

        Folders of in-progress writes are excluded.
        """
        in_use = {part.subfolder for parts in self._parts.values() for part in parts}
        partly_in_use = {subfolder.rpartition("/")[0] for subfolder in in_use}
        candidates = []
        for name in self._parts:
            for write_dir in self._folder.matches(f"{name}/v[0-9]*-*"):
                if write_dir in partly_in_use:
                    candidates += self._folder.matches(
                        f"{write_dir}/{PARTITION_COLUMN}=*"
                    )
                elif (
                    int(write_dir.removeprefix(f"{name}/v").partition("-")[0])
                    <= self.version
                ):
                    candidates.append(write_dir)
        return [self._folder.path_of(name) for name in sorted(set(candidates) - in_use)]

    def _parts_of(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[_PartitionMetadata]:
        if not self.has(table):
            raise MissingInputError(
                f"{table.name} was never written to {self._folder.path}"
            )
        parts = self._parts[table.name]
        return sorted(
            part for part in parts if partitions is None or part.partition in partitions
        )

    def _path_of(self, part: _PartitionMetadata) -> str:
        return self._folder.path_of(part.subfolder)

    def _is_as_written(self, part: _PartitionMetadata) -> bool:
        sizes = self._folder.sizes(f"{part.subfolder}/{DATA_FILE_GLOB}").values()
        if part.n_bytes is None:
            return len(sizes) >= part.n_files
        return (len(sizes), sum(sizes)) == (part.n_files, part.n_bytes)

    def _schema_of(self, table: Table) -> StructType:
        return StructType.fromJson(self._schemas[table.name])

    def _no_rows(self, schema: StructType) -> DataFrame:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins on it.
        return self.spark.createDataFrame([], schema).limit(0)

    def _load(self, table: Table, parts: Collection[_PartitionMetadata]) -> DataFrame:
        schema = self._schema_of(table)
        if not parts:
            return self._no_rows(schema)
        paths = list(map(self._path_of, parts))
        return self.spark.read.load(
            paths, table.format, schema, **READ_OPTIONS[table.format]
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        replaced: Collection[_PartitionMetadata],
        tier: int = 0,
    ) -> WriteResult:
        subfolder = f"{table.name}/v{self.version + 1}-{uuid.uuid4().hex[:8]}"
        n_buckets = self.n_buckets if table.bucket_by else 0
        _write_table(table, df, f"{self._folder.full_path}/{subfolder}", n_buckets)
        folder_glob = f"{subfolder}/*" if table.partition else subfolder
        sizes_by_folder = defaultdict(list)
        for file, size in self._folder.sizes(f"{folder_glob}/{DATA_FILE_GLOB}").items():
            sizes_by_folder[file.rpartition("/")[0]].append(size)
        new_parts = [
            _PartitionMetadata(
                _parse_partition_value(folder),
                folder,
                tier,
                len(sizes),
                sum(sizes),
                n_buckets,
            )
            for folder, sizes in sorted(sizes_by_folder.items())
        ]
        retained_parts = set(self._parts.get(table.name, ())) - set(replaced)
        self._parts[table.name] = sorted([*retained_parts, *new_parts])
        self._schemas[table.name] = df.schema.jsonValue()
        self._changed.add(table)
        return WriteResult(
            self._load(table, new_parts), [part.partition for part in new_parts]
        )

    def _compact(self, table: Table) -> None:
        for tier in itertools.count():
            parts = [part for part in self._parts_of(table) if part.tier == tier]
            folder_counts = Counter(part.partition for part in parts)
            parts_to_compact = [
                part
                for part in parts
                if folder_counts[part.partition] >= FOLDERS_PER_TIER
            ]
            if not parts_to_compact:
                return
            df = self._load(table, parts_to_compact)
            self._write(
                table,
                table.thin_out(df) if table.thin_out else df,
                parts_to_compact,
                tier + 1,
            )


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{PARTITION_COLUMN}=")[2]


def _write_table(table: Table, df: DataFrame, path: str, n_buckets: int) -> None:
    """Write evenly sized files: a range sort and a rebalance both split oversized partitions."""
    partition_cols = {PARTITION_COLUMN: table.label()} if table.partition else {}
    if n_buckets:
        bucket_spec = BucketSpec(
            table.bucket_by, n_buckets, table.whole_buckets, table.n_tasks
        )
        bucket_spec.write(df, path, partition_cols, table.order)
        return
    if partition_cols:
        df = df.withColumns(partition_cols)
    if table.across_files:
        df = df.orderBy(*partition_cols, *table.order)
    else:
        # Without the rebalance, every task would write a small file to every partition.
        df = df.hint("rebalance", *partition_cols) if partition_cols else df
        df = (
            df.sortWithinPartitions(*partition_cols, *table.order)
            if table.order
            else df
        )
    df.write.save(
        path,
        table.format,
        partitionBy=[*partition_cols] or None,
        **WRITE_OPTIONS[table.format],
    )
