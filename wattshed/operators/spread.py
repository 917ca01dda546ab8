"""Repartitioning by key, such as area and timestamp, so that downstream steps need no shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from wattshed.functions.instants import utc_month
from wattshed.sources.buckets import bucket_id, estimate_task_count

ROWS_PER_TASK = 500_000
_NUM_COUNTERS = 4096


@dataclass(frozen=True)
class PartitionPlan:
    """Task count and skew estimate for a repartition. Affects query plans, never results.

    `is_even` is true if no key has more than one task's share of the rows. Otherwise the data is
    skewed and must be deduplicated before repartitioning, which costs an extra shuffle.
    With `n_buckets`, each task gets whole files of a table stored by month and bucket.
    """

    n_tasks: int
    is_even: bool
    n_buckets: int = 0

    @classmethod
    def of(cls, keys_df: DataFrame, n_buckets: int = 0) -> PartitionPlan:
        """Build a plan by eagerly counting rows; the task count scales with the row count.

        `keys_df` must contain only the partition key columns.
        """
        counts_df = keys_df.groupBy(
            pmod(F.hash(*keys_df.columns), lit(_NUM_COUNTERS))
        ).count()
        total_rows, max_count = (
            n or 0 for n in counts_df.agg(F.sum("count"), F.max("count")).first()
        )
        target_tasks = math.ceil(total_rows / ROWS_PER_TASK)
        if n_buckets:
            n_tasks = estimate_task_count(n_buckets, target_tasks)
        else:
            n_tasks = max(
                target_tasks, keys_df.sparkSession.sparkContext.defaultParallelism
            )
        is_even = max_count - total_rows / _NUM_COUNTERS <= max(
            total_rows / n_tasks, ROWS_PER_TASK
        )
        return cls(n_tasks, is_even, n_buckets)

    def gather(self, df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        """Repartition so that rows with the same partition keys are colocated."""
        return df.repartition(
            self.n_tasks, *file_partition_keys(self, partition_keys) or partition_keys
        )


def file_partition_keys(
    partition_plan: PartitionPlan | None, partition_keys: Sequence[str]
) -> list[Column]:
    """Return the month and bucket expressions for a bucketed plan, otherwise an empty list.

    The last partition key must be a timestamp. These expressions never split a group, but Spark
    only recognises that a group is colocated if they are among its grouping keys.
    """
    if partition_plan is None or not partition_plan.n_buckets:
        return []
    return [
        utc_month(partition_keys[-1]),
        bucket_id(partition_keys, partition_plan.n_buckets),
    ]
