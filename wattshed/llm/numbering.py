"""Global row numbering for tables of any size, using only the DataFrame API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from wattshed.operators.joins import broadcast_if_small
from wattshed.sources.folders import checkpoint

# `monotonically_increasing_id` stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(
        *(col("`" + name.replace("`", "``") + "`") for name in hashable_columns)
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column]
) -> tuple[DataFrame, int]:
    """Return each `row` as a struct with its 0-based `number` in sort order, and the row count.

    Range partitions are sorted in parallel, and each is offset by the row count of those before it.
    Nulls sort first. The sort key is salted with the input partition id, so tied rows can go to
    different ranges and a skewed key does not end up in a single task.
    """
    sort_keys = [f"key_{i}" for i in range(len(order_by))]
    keyed_df = df.select(struct("*"), spark_partition_id(), *order_by).toDF(
        "row", "salt", *sort_keys
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys, "salt").sortWithinPartitions(
        *sort_keys
    )
    # Range boundaries are sampled, so checkpoint the sorted rows before reading them twice.
    checkpointed_df = checkpoint(
        sorted_df.select("row", monotonically_increasing_id().alias("id"))
    )
    positions_df = checkpointed_df.select(
        "row",
        shiftright("id", _POSITION_BITS).alias("range"),
        (col("id") % (1 << _POSITION_BITS)).alias("place"),
    )
    range_offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets_df = checkpoint(
        positions_df.groupBy("range").count().withColumn("before", range_offset)
    )
    n_ranges, n_rows = offsets_df.agg(count("*"), F.sum("count")).first()
    joined_df = positions_df.join(broadcast_if_small(offsets_df, n_ranges), "range")
    return (
        joined_df.select("row", (col("before") + col("place")).alias("number")),
        n_rows or 0,
    )


def unpack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the `row` struct and append `extra_columns`, replacing fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    row_columns = (col("row")[name].alias(name) for name in field_names)
    return df.select(
        *row_columns, *(value.alias(name) for name, value in extra_columns.items())
    )
