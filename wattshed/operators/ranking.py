"""Exact ranking without a single-partition sort, and top-N rows per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from wattshed.operators.columns import explode_variants
from wattshed.sources.folders import checkpoint

_NUM_SALTS = 64


@dataclass(frozen=True)
class RankSpec:
    """A numeric value to rank in ascending order, partitioned by the non-null `within` columns."""

    value: Column
    within: tuple[str, ...] = ()


def compute_ranks(
    df: DataFrame, key_cols: Sequence[str], specs: Mapping[str, RankSpec]
) -> DataFrame:
    """Return `key_cols` and one rank per spec: 1 plus the number of rows with a smaller value.

    Nulls tie with each other and rank last. `key_cols` must uniquely identify each row. `df` is
    scanned more than once, so pass a stored or checkpointed table.
    """
    return _rank_by_buckets(df, key_cols, specs, col("smaller") + 1)


def compute_percent_ranks(
    df: DataFrame, key_cols: Sequence[str], specs: Mapping[str, RankSpec]
) -> DataFrame:
    """Like `compute_ranks`, but scaled from 0 to 1; a single-row group gets 0."""
    denominator = greatest(col("population") - 1, lit(1))
    return _rank_by_buckets(df, key_cols, specs, col("smaller") / denominator)


def _rank_by_buckets(
    df: DataFrame,
    key_cols: Sequence[str],
    specs: Mapping[str, RankSpec],
    rank_expr: Column,
) -> DataFrame:
    """Rank values by cumulative count within range buckets, add bucket offsets, and join back.

    Salting prevents skew in the final join by spreading a very common value, such as solar output
    at night, over many tasks.
    """
    stacked_df = _stack_rankings(df, key_cols, specs)
    # The highest-cardinality key comes first throughout, because Spark sorts fastest on the first.
    salted_keys = ["value", "salt", "scope"]
    bucket_keys = ["bucket", "scope"]
    counts_df = with_range_buckets(
        stacked_df.groupBy(*salted_keys).count(), ["scope", "value"]
    )

    value_window = Window.partitionBy(*bucket_keys).orderBy("value")
    cumulative_count = F.sum("count").over(value_window)
    tie_count = F.sum("count").over(
        value_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    ranked_values_df = (
        counts_df.withColumn("smaller", cumulative_count - tie_count)
        .join(_bucket_offsets(counts_df), bucket_keys)
        .withColumn("smaller", col("smaller") + col("offset"))
        .select(*salted_keys, rank_expr.alias("rank"))
    )
    rank_cols = (
        F.max(when(col("ranking") == index, col("rank"))).alias(name)
        for index, name in enumerate(specs)
    )
    return (
        stacked_df.join(ranked_values_df, salted_keys)
        .groupBy(*key_cols)
        .agg(*rank_cols)
    )


def _stack_rankings(
    df: DataFrame, key_cols: Sequence[str], specs: Mapping[str, RankSpec]
) -> DataFrame:
    """Unpivot to one row per input row and spec, so that extra rankings add no shuffles."""
    variants = (
        {
            "ranking": lit(index),
            "scope": concat_ws("\N{UNIT SEPARATOR}", lit(index), *spec.within),
            # Replace null with NaN, which in Spark equals itself and sorts last, so nulls tie last.
            "value": coalesce(spec.value.cast("double"), lit(float("nan"))),
        }
        for index, spec in enumerate(specs.values())
    )
    return df.select(
        *key_cols,
        pmod(F.hash(*key_cols), _NUM_SALTS).alias("salt"),
        explode_variants(variants),
    )


def with_range_buckets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by` and add the partition ID as `bucket`; equal keys share a bucket.

    The boundaries are sampled quantiles, so each bucket is about one shuffle partition in size
    however tightly the values cluster. The result is checkpointed, because resampling would give
    different boundaries.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("bucket", spark_partition_id())
    )


def _bucket_offsets(counts_df: DataFrame) -> DataFrame:
    """Return the number of rows before each bucket in its scope, and the scope's total row count."""
    scope_window = Window.partitionBy("scope")
    return (
        counts_df.groupBy("scope", "bucket")
        .agg(F.sum("count").alias("size"))
        .select(
            "scope",
            "bucket",
            (F.sum("size").over(scope_window.orderBy("bucket")) - col("size")).alias(
                "offset"
            ),
            F.sum("size").over(scope_window).alias("population"),
        )
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the per-group limit before the shuffle, so a large group does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
