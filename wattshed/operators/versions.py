"""Deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftleft, struct, unix_seconds

from wattshed.operators.spread import PartitionPlan, file_partition_keys

# The latest fetch time takes precedence; ties are broken by the highest reading ID.
VERSION_COLUMNS = ("fetched_at", "reading_id")


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    derived_keys: Sequence[Column] = (),
    sort_keys: Sequence[Column] = (),
) -> DataFrame:
    """Return the version columns and values of the latest row per key, even if the values are null.

    Partial aggregation deduplicates before the shuffle, so a record repeated a billion times emits
    one row per input task. `derived_keys` and `sort_keys` are extra grouping keys that must be
    functionally dependent on `keys`. `sort_keys` come first in the aggregate's sort order.
    """
    latest_record = F.max(struct(*VERSION_COLUMNS, *values))
    grouped = df.groupBy(*sort_keys, *keys, *derived_keys)
    return grouped.agg(latest_record.alias("latest")).select(*keys, "latest.*")


def get_latest_records_partitioned(
    df: DataFrame,
    partition_keys: Sequence[str],
    extra_keys: Sequence[str],
    values: Sequence[str],
    partition_plan: PartitionPlan | None,
) -> DataFrame:
    """Return the latest record for each combination of `partition_keys` and `extra_keys`.

    With a `partition_plan`, rows with the same partition keys end up colocated, in a single
    shuffle unless the data is skewed. The last partition key must be a timestamp.
    """
    if partition_plan and partition_plan.is_even:
        partitioned_df = partition_plan.gather(df, partition_keys)
        file_keys = file_partition_keys(partition_plan, partition_keys)
        # Sorts compare the first key much faster than the rest, so lead with high cardinality.
        if file_keys:
            return get_latest_records(
                partitioned_df,
                [*extra_keys, *partition_keys],
                values,
                file_keys,
                [_scope_sort_key(file_keys, partition_keys)],
            )
        return get_latest_records(
            partitioned_df, [*reversed(partition_keys), *extra_keys], values
        )
    latest_df = get_latest_records(df, [*partition_keys, *extra_keys], values)
    return (
        partition_plan.gather(latest_df, partition_keys)
        if partition_plan
        else latest_df
    )


def _scope_sort_key(
    file_keys: Sequence[Column], partition_keys: Sequence[str]
) -> Column:
    """Build a single numeric sort key that clusters rows by file and area, in timestamp order.

    This matches the order within stored files, so the writer only has to arrange presorted runs.
    """
    *entity_keys, timestamp_col = partition_keys
    hash_prefix = shiftleft(F.hash(*file_keys, *entity_keys).cast("long"), 32)
    return hash_prefix.bitwiseXOR(unix_seconds(timestamp_col))
