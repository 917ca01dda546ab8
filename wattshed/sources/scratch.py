"""Helpers for releasing scratch storage during long-running jobs."""

from __future__ import annotations

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattshed.sources.buckets import BucketSpec
from wattshed.sources.folders import DATA_FILE_GLOB, ScratchFolder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # With isolation enabled, each new session would start its own Python workers and leave them idle.
    "spark.sql.artifact.isolation.enabled": "false",
    # The source session may set its own `spark.checkpoint.dir`, which must be copied over.
    "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
}


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return the DataFrame in a new session that deletes shuffle files after each action.

    By default, shuffle files remain until the driver runs garbage collection. The new session
    copies the original session's configuration, and jobs in the original session are unaffected.
    """
    spark = df.sparkSession
    view_name = f"wattshed_{uuid.uuid4().hex}"
    cleanup_session = spark.newSession()
    for key, value in _SHUFFLE_CLEANUP_CONF.items():
        cleanup_session.conf.set(key, value)
    for key, value in spark.conf.getAll.items():
        if (
            key not in _SHUFFLE_CLEANUP_CONF
            and cleanup_session.conf.get(key, None) != value
        ):
            cleanup_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return cleanup_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


class ScratchBucketedTable:
    """A temporary bucketed table in the shared folder, deleted when its `with` block exits.

    Intended for rows of already packed arrays, so data is written without compression.
    """

    def __init__(
        self, spark: SparkSession, purpose: str, bucket_spec: BucketSpec
    ) -> None:
        self._folder = ScratchFolder(spark, purpose)
        self._buckets = bucket_spec
        self._spark = spark
        self._schema = StructType()
        self._n_appends = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.discard()

    def append(self, df: DataFrame) -> None:
        """Append a DataFrame without a shuffle. All appends must have the same schema."""
        self._spark, self._schema = df.sparkSession, df.schema
        path = f"{self._folder.full_path}/{self._n_appends}"
        self._buckets.write_in_place(df, path, compression="none")
        self._n_appends += 1

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        """Read all rows appended so far, by default in the session of the latest append."""
        pattern = f"{self._folder.full_path}/*"
        options = {"pathGlobFilter": DATA_FILE_GLOB}
        return self._buckets.read(spark or self._spark, pattern, self._schema, options)

    def discard(self) -> None:
        """Delete the table's data, invalidating any DataFrames returned by `read`."""
        self._folder.remove()
