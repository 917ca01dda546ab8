"""Broadcast join helpers guarded by a row count check.

A DataFrame above the limit uses a shuffle join, where adaptive query execution splits skewed keys.
Tables read from files need no hint: Spark checks their size against its own broadcast threshold.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from wattshed.sources.folders import checkpoint

MAX_BROADCAST_ROWS = 500_000
MAX_KEYS_IN_FILTER = 200


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the limit. Assumes the rows are narrow."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup and broadcast it if small, to avoid shuffling the detail rows."""
    checkpointed_df = checkpoint(lookup_df)
    return broadcast_if_small(checkpointed_df, checkpointed_df.count())


def make_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps the rows whose key is in the single-column `keys_df`.

    A small key set becomes an `isin` filter, which lets Parquet skip row groups. A larger one uses
    a left semi join.
    """
    (key_col,), keys_df = keys_df.columns, materialize_lookup(keys_df.distinct())
    key_values = [key for (key,) in keys_df.take(MAX_KEYS_IN_FILTER + 1)]
    if len(key_values) <= MAX_KEYS_IN_FILTER:
        return lambda df: df.filter(col(key_col).isin(key_values))
    return lambda df: df.join(keys_df, key_col, "left_semi").select(df.columns)
