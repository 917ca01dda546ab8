"""Landing rules shared by series and weather ingestion, and the ledger that makes them idempotent.

Downloads for each *target* are processed in fetch order. A download is skipped if its target is
already complete and it is not forced. Otherwise it fails if it has no usable data, or lands and
replaces the target's contents. This module handles only metadata, never download payloads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by, struct, when

from wattshed.functions.instants import HOUR, time_bucket_index
from wattshed.operators.sequences import forward_fill
from wattshed.sources.folders import checkpoint
from wattshed.sources.store import Store, Table


@dataclass(frozen=True)
class DownloadLedger:
    """A persisted table that tracks the status of every download, one row each."""

    table: Table
    download_id: str
    target: tuple[str, ...]

    def record(
        self, store: Store, downloads: DataFrame, force: bool
    ) -> DataFrame | None:
        """Assign a status to new downloads (or all, with `force`) and upsert them into the ledger.

        `downloads` may contain duplicates and must have the ID and target columns, `fetched_at`,
        `forced`, `is_wanted`, `is_usable` and `is_complete`. Returns the latest newly landed entry
        for each target, or None if there was nothing to process.
        """
        pending = downloads.distinct()
        if force:
            pending = pending.withColumn("forced", lit(True))
        elif store.has(self.table):
            # Join on `is_wanted` too, so a download is reprocessed if a new period includes it.
            join_keys = [self.download_id, "is_wanted"]
            pending = pending.join(store.read(self.table), join_keys, "left_anti")
        pending = checkpoint(pending)
        if store.has(self.table) and pending.isEmpty():
            return None
        entries = checkpoint(
            self._decide(store, pending).withColumn("run", lit(store.version))
        )
        store.upsert(self.table, entries, entries.select(self.download_id))
        return self._last_landed(entries)

    def current(self, store: Store) -> DataFrame:
        """Return the latest landed entry for each target."""
        return self._last_landed(store.read(self.table))

    def report(self, store: Store) -> DataFrame:
        """Return all ledger entries with an `is_current` flag."""
        current = self.current(store).select(
            self.download_id, lit(True).alias("is_current")
        )
        entries = store.read(self.table).join(current, self.download_id, "left")
        return entries.fillna({"is_current": False})

    def unsettled(self, store: Store) -> DataFrame:
        """Return the wanted targets that are missing or incomplete, with the latest download ID."""
        latest_id = F.max(struct("fetched_at", self.download_id))[self.download_id]
        is_settled = bool_or(col("is_current") & col("is_complete")).alias("is_settled")
        by_target = self.report(store).filter("is_wanted").groupBy(*self.target)
        summary = by_target.agg(latest_id.alias(self.download_id), is_settled)
        return summary.filter(~col("is_settled")).drop("is_settled")

    def _decide(self, store: Store, pending: DataFrame) -> DataFrame:
        """Assign each download a status without sequentially replaying its target's history.

        Regardless of prior state, a complete download leaves its target complete and a forced
        partial download leaves it incomplete. No other download changes that state.
        """
        sets_state = (
            col("is_wanted") & col("is_usable") & (col("is_complete") | col("forced"))
        )
        history = forward_fill(
            pending.withColumn("leaves_complete", when(sets_state, col("is_complete"))),
            self.target,
            order=["fetched_at", self.download_id],
            slice_by=time_bucket_index("fetched_at", HOUR),
            value="leaves_complete",
            into="was_complete",
        )
        if store.has(self.table):
            stored_state = self.current(store).select(
                *self.target, col("is_complete").alias("stored")
            )
            history = history.join(stored_state, list(self.target), "left").withColumn(
                "was_complete", coalesce("was_complete", "stored")
            )
        return history.select(*pending.columns, _download_status().alias("status"))

    def _last_landed(self, entries: DataFrame) -> DataFrame:
        latest_entry = max_by(
            struct("*"), struct("run", "fetched_at", self.download_id)
        )
        landed = entries.filter(col("status") == "landed")
        return (
            landed.groupBy(*self.target)
            .agg(latest_entry.alias("entry"))
            .select("entry.*")
        )


def _download_status() -> Column:
    return (
        when(~col("is_wanted"), "outside")
        .when(col("was_complete") & ~col("forced"), "skipped")
        .when(~col("is_usable"), "failed")
        .otherwise("landed")
    )
