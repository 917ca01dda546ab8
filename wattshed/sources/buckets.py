"""Read and write bucketed Parquet, so that grouping or joining on the bucket key avoids a shuffle.

Spark only supports bucketing through its catalog, so reads and writes register a temporary external
table for query planning. Nothing remains in the metastore, and dropping the table deletes no files.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

_INPUT_MB_PER_TASK = 16
# Additional tasks would be empty, because a bucket is only split by table partition.
_MAX_TASKS_PER_BUCKET = 32


def estimate_bucket_count(n_bytes: int) -> int:
    """Estimate the bucket count for tables built from an input: 32 for 1 GB, 8192 for 100 TB.

    Each bucket is read by one task but has a file in every partition. Scaling with the square root
    of the input size preserves parallelism while avoiding small files.
    """
    return 2 ** round(math.log2(max(n_bytes / 2**20, 1)) / 2)


def estimate_task_count(n_buckets: int, requested_tasks: int = 0) -> int:
    """Estimate the write task count, proportional to input size, from `estimate_bucket_count`.

    Inputs with the same bucket count vary up to 4x in bytes, and more in rows, so a caller that
    knows the row count can ask for more tasks with `requested_tasks`.
    """
    tasks_per_bucket = math.ceil(
        max(n_buckets / _INPUT_MB_PER_TASK, requested_tasks / n_buckets)
    )
    return n_buckets * min(tasks_per_bucket, _MAX_TASKS_PER_BUCKET)


def bucket_id(key: Sequence[str], n_buckets: int) -> Column:
    """Return the bucket ID that Spark's writer assigns to a row."""
    return pmod(F.hash(*key), lit(n_buckets))


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on `key` into `count` buckets. If `whole` is set, one task writes each bucket.

    Otherwise files are distributed across `n_tasks` tasks, which defaults to `estimate_task_count`.
    """

    key: tuple[str, ...]
    count: int
    whole: bool = False
    n_tasks: int | None = None

    def write(
        self,
        df: DataFrame,
        path: str,
        partition_columns: Mapping[str, Column],
        sort_columns: Sequence[str],
    ) -> None:
        """Write one sorted file per bucket and partition to a new directory."""
        n_tasks = self.n_tasks or estimate_task_count(self.count)
        shuffle_keys = [*partition_columns.values(), bucket_id(self.key, self.count)]
        if self.whole:
            n_tasks, shuffle_keys = self.count, self.key
        # Spark skips this shuffle if the data already has this partitioning.
        repartitioned_df = df.repartition(n_tasks, *shuffle_keys).withColumns(
            dict(partition_columns)
        )
        writer = repartitioned_df.write.bucketBy(self.count, *self.key).sortBy(
            *sort_columns or self.key
        )
        with _temporary_table(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", partitionBy=list(partition_columns), path=path
            )

    def write_in_place(self, df: DataFrame, path: str, **options: str) -> None:
        """Write to a new directory without a shuffle: one file per task and bucket it contains."""
        writer = df.write.bucketBy(self.count, *self.key)
        with _temporary_table(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=path, **options)

    def read(
        self,
        spark: SparkSession,
        path_glob: str,
        schema: StructType,
        options: Mapping[str, str],
    ) -> DataFrame:
        """Read all directories that match the absolute `path_glob` as one bucketed table."""
        options_sql = ", ".join(
            f"{name} {_quote_sql_string(value)}" for name, value in options.items()
        )
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({', '.join(self.key)}) INTO {self.count} BUCKETS "
                f"OPTIONS ({options_sql}) LOCATION {_quote_sql_string(path_glob)}"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"wattshed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
