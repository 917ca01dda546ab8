"""Exactly-once processing of a stream's micro-batches into a store.

Late rows must never be dropped, so there is no watermark, and Spark's own state store would grow
without bound. The jobs keep their state in partitioned tables instead, where partitions that a
batch does not touch add no processing cost.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattshed.sources.store import Store

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to the store."""

    stream: DataFrame
    update: Callable[[Store, DataFrame], object]

    def start(self, root: str, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the job under `root`, with a trigger interval such as '5 minutes'.

        Without an interval, the query processes all available files and then stops.
        """
        spark = self.stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            store = Store(spark, root)
            # Spark replays the last batch if it stopped between the store's commit and its own.
            batch_key = (
                f"{spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}/{batch_id}"
            )
            if store.notes.get("last_batch") == batch_key:
                return
            self.update(store, batch_df)
            store.commit(last_batch=batch_key)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{root}/_stream")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, root: str) -> Store:
        """Process all available data, stop, and return the store."""
        spark = self.stream.sparkSession
        self.start(root).awaitTermination()
        store = Store(spark, root)
        if store.version == 0:
            # No files have arrived yet; create empty tables so that reads do not fail.
            self.update(store, spark.createDataFrame([], self.stream.schema))
            store.commit()
        return store
