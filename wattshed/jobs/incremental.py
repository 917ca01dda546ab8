"""Incrementally maintain a derived table as late, duplicate and corrected rows arrive.

A correction must replace its earlier version in aggregates, so incoming rows are kept in an
append-only *log*. A *scope* is a grouping key, such as area and hour. The derived table never
combines rows from different scopes, so new rows affect only their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wattshed.functions.instants import utc_date, utc_month
from wattshed.operators.joins import materialize_lookup
from wattshed.settings import Bounds
from wattshed.sources.folders import checkpoint_to_parquet
from wattshed.sources.store import Store, Table


def monthly_partitioned_table(
    name: str,
    timestamp_column: str,
    sort_by: tuple[str, ...] = (),
    bucket_by: tuple[str, ...] = (),
) -> Table:
    """Define a table partitioned by UTC month, so each month can be read or overwritten alone."""
    return Table(
        name,
        partition=lambda: utc_month(timestamp_column),
        order=sort_by,
        bucket_by=bucket_by,
    )


def month_partition_range(bounds: Bounds) -> tuple[str, str]:
    """Return an inclusive string range covering the month partition values within `bounds`."""
    start, end = bounds
    return str(start.date().replace(day=1)), str((end - timedelta.resolution).date())


@dataclass(frozen=True)
class AffectedScopes:
    """The scopes that received new rows, all their logged rows, and the affected log partitions."""

    scopes: DataFrame
    rows: DataFrame
    partitions: list[str]


def filter_new_rows(
    store: Store,
    log: Table,
    scope_columns: Sequence[str],
    id_columns: Sequence[str],
    df: DataFrame,
) -> DataFrame:
    """Deduplicate rows by scope and ID columns, and drop those already in the log.

    Only the log partitions matching the input are read. If the log is bucketed or there are few
    scopes, only the rows in those scopes are shuffled.
    """
    key = [*scope_columns, *id_columns]
    df = checkpoint_to_parquet(df.dropDuplicates(key), "arrivals")
    scopes = materialize_lookup(df.select(*scope_columns).distinct())
    logged_df = store.read_by_bucket(log, log.partitions_of(scopes))
    logged_df = logged_df.join(scopes, list(scope_columns), "left_semi")
    return df.join(logged_df.select(key).distinct(), key, "left_anti").select(
        df.columns
    )


def append_to_log(
    store: Store, log: Table, scope_columns: Sequence[str], df: DataFrame
) -> AffectedScopes:
    """Append rows to a log. Partitions without new rows are neither read nor written."""
    is_first_write = not store.has(log)
    appended = store.append(log, df)
    scopes = appended.rows.select(*scope_columns).distinct()
    if is_first_write or not appended.partitions:
        return AffectedScopes(scopes, appended.rows, appended.partitions)
    scopes = materialize_lookup(scopes)
    history = store.read_by_bucket(log, appended.partitions)
    return AffectedScopes(
        scopes,
        history.join(scopes, list(scope_columns), "left_semi"),
        appended.partitions,
    )


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table that replaces scopes by appending, so only changes are written.

    Each row carries its batch number, and each batch records the scopes it revised, including
    those it left empty. Rows superseded by a later batch are filtered out on read and dropped when
    small appends are compacted. The last column of `scope` must be a timestamp.
    """

    name: str
    scope: tuple[str, ...]

    @cached_property
    def _rows(self) -> Table:
        return replace(
            monthly_partitioned_table(self.name, self.scope[-1]),
            thin_out=self._last_batch,
        )

    @cached_property
    def _revisions(self) -> Table:
        return replace(self._rows, name=f"{self.name}_revisions")

    def revise(self, store: Store, scopes: DataFrame, df: DataFrame) -> None:
        """Replace the contents of the given scopes with `df`. The caller must commit."""
        batch = lit(store.version + 1).cast("long")
        if store.has(self._rows):
            store.append(self._revisions, scopes.withColumn("batch", batch))
        store.append(self._rows, df.withColumn("batch", batch))

    def read(self, store: Store, months: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to UTC months such as '2024-07-01'."""
        df = store.read(self._rows, months)
        if store.has(self._revisions):
            revisions = store.read(self._revisions, months)
            same_scope = [df[name] == revisions[name] for name in self.scope]
            df = df.join(
                revisions, [*same_scope, df["batch"] < revisions["batch"]], "left_anti"
            )
        return df.drop("batch")

    def _last_batch(self, df: DataFrame) -> DataFrame:
        latest_batch = F.max("batch").over(Window.partitionBy(*self.scope))
        return (
            df.withColumn("last", latest_batch)
            .filter(col("batch") == col("last"))
            .drop("last")
        )


@dataclass(frozen=True)
class IncrementalView:
    """A materialized `view` that always equals `derive` applied to all rows received so far."""

    view: VersionedTable
    derive: Callable[[DataFrame], DataFrame]

    @cached_property
    def _log(self) -> Table:
        return Table(
            f"{self.view.name}_log", partition=lambda: utc_date(self.view.scope[-1])
        )

    def absorb(self, store: Store, df: DataFrame) -> None:
        """Append new rows to the log and recompute the affected scopes. The caller must commit.

        Reads the affected daily log partitions, and writes only the new rows and their scopes.
        """
        affected = append_to_log(store, self._log, self.view.scope, df)
        self.view.revise(store, affected.scopes, self.derive(affected.rows))
