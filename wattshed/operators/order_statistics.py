"""Exact quantiles and percent-rank thresholds for groups of any size.

Spark's `percentile` holds a whole group in one task. Here group sizes are checked first, and no
task ever sorts more than `max_sorted` values of a group: in larger groups, histograms narrow the
search to the few value ranges that contain the target positions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lit,
    map_from_entries,
    rint,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    width_bucket,
)

from wattshed.operators.columns import explode_variants
from wattshed.operators.joins import broadcast_if_small
from wattshed.sources.folders import checkpoint

MAX_SORTED_VALUES = 250_000
_HISTOGRAM_BINS = 1024


@dataclass(frozen=True)
class OrderStatistics:
    """Specifies the order statistics to compute from a column's sorted, non-null values.

    `positions` maps the value count to an array of zero-based positions. A fractional position
    is linearly interpolated between the adjacent values.
    """

    column: str
    positions: Callable[[Column], Column]


def quantiles(column: str, *levels: float) -> OrderStatistics:
    """Return a spec for the interpolated quantiles at the given levels."""
    float_levels = [float(level) for level in levels]
    return OrderStatistics(
        column, lambda n: transform(lit(float_levels), lambda level: level * (n - 1))
    )


def lower_tail_limit(column: str, level: float) -> OrderStatistics:
    """Return a spec for the limit where `value <= limit` iff `percent_rank(value) <= level`."""
    return OrderStatistics(
        column, lambda n: _last_accepted_position(n, level, lambda rank: rank <= level)
    )


def upper_tail_limit(column: str, level: float) -> OrderStatistics:
    """Return a spec for the limit where `value > limit` iff `percent_rank(value) >= level`."""
    return OrderStatistics(
        column, lambda n: _last_accepted_position(n, level, lambda rank: rank < level)
    )


def _last_accepted_position(
    n: Column, level: float, predicate: Callable[[Column], Column]
) -> Column:
    """Return the last position whose percent rank satisfies `predicate`, for 0 < level < 1.

    Floating-point error can put level * (n - 1) on the wrong side of an integer, so the nearest
    position is tested with the same division that defines a percent rank.
    """
    nearest = rint((n - 1) * level)
    rank = nearest / greatest(n - 1, lit(1))
    return array(when(predicate(rank), nearest).otherwise(nearest - 1))


def get_max_group_sizes(df: DataFrame, *groupings: Sequence[str]) -> list[int]:
    """Return the largest group's row count for each of several distinct groupings, in one pass."""
    keys = sorted(set().union(*groupings))
    key_mask = array(*(F.grouping(key) == 0 for key in keys))
    sizes_df = df.groupingSets(groupings, *keys).agg(
        count("*").alias("size"), key_mask.alias("uses")
    )
    conditions = (
        col("uses") == lit([key in grouping for key in keys]) for grouping in groupings
    )
    max_sizes = sizes_df.agg(
        *(F.max(when(condition, col("size"))) for condition in conditions)
    ).first()
    return [size or 0 for size in max_sizes]


def aggregate_with_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    specs: Mapping[str, OrderStatistics],
    *aggregates: Column,
    max_sorted: int = MAX_SORTED_VALUES,
    largest_group: int | None = None,
) -> DataFrame:
    """Run `groupBy(keys).agg(*aggregates)` and add an array of order statistics for each spec.

    Keys must not be null. `df` is scanned more than once, so pass a stored or checkpointed table.
    Pass an upper bound on group size as `largest_group` to skip the pass that counts rows.
    """
    grouped = df.groupBy(*keys)
    counts = [count(spec.column).alias(f"{name}_count") for name, spec in specs.items()]
    if largest_group is None:
        largest_group = grouped.count().agg(F.max("count")).first()[0] or 0
    if largest_group <= max_sorted:
        sorted_arrays = [
            sort_array(collect_list(s.column)).alias(name) for name, s in specs.items()
        ]
        summary_df, index_type = (
            grouped.agg(*aggregates, *counts, *sorted_arrays),
            "int",
        )
    else:
        selected_df = _select_by_histogram(df, list(keys), specs, max_sorted)
        summary_df = grouped.agg(*aggregates, *counts).join(
            selected_df, list(keys), "left"
        )
        index_type = "bigint"
    stat_cols = {
        name: _interpolate(name, spec, index_type) for name, spec in specs.items()
    }
    return summary_df.withColumns(stat_cols).drop(*(f"{name}_count" for name in specs))


def _interpolate(name: str, spec: OrderStatistics, index_type: str) -> Column:
    """Interpolate the spec's positions from a sorted array or a map of one-based index to value."""

    def value_at(position: Column) -> Column:
        lower = try_element_at(name, (floor(position) + 1).cast(index_type))
        upper = try_element_at(name, (ceil(position) + 1).cast(index_type))
        return lower + (upper - lower) * (position - floor(position))

    return transform(spec.positions(greatest(f"{name}_count", lit(1))), value_at)


def _select_by_histogram(
    df: DataFrame,
    keys: list[str],
    specs: Mapping[str, OrderStatistics],
    max_sorted: int,
) -> DataFrame:
    """Per group and spec, map each one-based index needed for interpolation to its value.

    A range covers the `size` values from `low` to `high`, has `offset` values below it, and lists
    its target indices in `places`. Each iteration splits the ranges still too large to sort.
    """
    values_df = df.select(
        *keys,
        explode_variants(
            {"pick": lit(name), "value": col(spec.column).cast("double")}
            for name, spec in specs.items()
        ),
    ).filter(col("value").isNotNull())
    group_cols = [*keys, "pick"]
    has_multiple_values = col("low") < col("high")
    needs_split = has_multiple_values & (col("size") > max_sorted)

    ranges_df = checkpoint(_initial_ranges(values_df, group_cols, specs))
    while not ranges_df.filter(needs_split).isEmpty():
        subranges_df = _split_ranges(
            values_df, group_cols, ranges_df.filter(needs_split)
        )
        ranges_df = checkpoint(ranges_df.filter(~needs_split).unionByName(subranges_df))

    sorted_values_df = (
        _filter_to_ranges(values_df, group_cols, ranges_df.filter(has_multiple_values))
        .groupBy(*group_cols, "offset")
        .agg(sort_array(collect_list("value")).alias("in_order"))
    )

    def build_entry(index: Column) -> Column:
        value = get("in_order", (index - col("offset") - 1).cast("int"))
        return struct(index.alias("place"), coalesce(value, "low").alias("value"))

    entries_df = ranges_df.join(
        sorted_values_df, [*group_cols, "offset"], "left"
    ).select(*group_cols, explode(transform("places", build_entry)).alias("entry"))
    return entries_df.groupBy(*keys).agg(
        *(
            map_from_entries(
                collect_list(when(entries_df.pick == name, entries_df.entry))
            ).alias(name)
            for name in specs
        )
    )


def _initial_ranges(
    values_df: DataFrame, group_cols: list[str], specs: Mapping[str, OrderStatistics]
) -> DataFrame:
    positions = coalesce(
        *(
            when(col("pick") == name, s.positions(col("size")))
            for name, s in specs.items()
        )
    )
    adjacent_indices = transform(
        positions, lambda pos: array(floor(pos) + 1, ceil(pos) + 1)
    )
    return (
        values_df.groupBy(*group_cols)
        .agg(*_range_aggregates())
        .withColumn("offset", lit(0).cast("long"))
        .withColumn("places", array_distinct(flatten(adjacent_indices)))
    )


def _split_ranges(
    values_df: DataFrame, group_cols: list[str], ranges_df: DataFrame
) -> DataFrame:
    # Separate bins for the minimum and maximum guarantee progress for any distribution.
    bin_number = (
        when(col("value") == col("low"), -1)
        .when(col("value") == col("high"), -2)
        .otherwise(width_bucket("value", "low", "high", lit(_HISTOGRAM_BINS)))
    )
    histogram_df = (
        _filter_to_ranges(values_df, group_cols, ranges_df)
        .groupBy(*group_cols, "offset", bin_number.alias("bin"))
        .agg(*_range_aggregates())
        .join(
            ranges_df.select(*group_cols, "offset", "places"), [*group_cols, "offset"]
        )
    )
    offset, size = col("offset"), col("size")
    cumulative_size = F.sum(size).over(
        Window.partitionBy(*group_cols, "offset").orderBy("low")
    )
    return (
        histogram_df.withColumn("offset", offset + cumulative_size - size)
        .withColumn(
            "places",
            F.filter("places", lambda index: index.between(offset + 1, offset + size)),
        )
        .filter(F.size("places") > 0)
        .drop("bin")
    )


def _filter_to_ranges(
    values_df: DataFrame, group_cols: list[str], ranges_df: DataFrame
) -> DataFrame:
    bounds_df = broadcast_if_small(
        ranges_df.select(*group_cols, "offset", "low", "high"), ranges_df.count()
    )
    return values_df.join(bounds_df, group_cols).filter(
        col("value").between(col("low"), col("high"))
    )


def _range_aggregates() -> list[Column]:
    return [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
    ]
