"""Time series operators that avoid processing an entire series in a single task.

Each operator partitions the series into time slices and processes them in parallel. Slice
boundaries are handled with a few summary rows per slice or by replicating rows to adjacent slices.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    unix_seconds,
    when,
)

from wattshed.functions.instants import (
    WEEK,
    to_seconds,
    seconds_between,
    time_bucket_index,
)

ColumnAggregator = Callable[[str], Column]
# Returns the named column of a run.
RunAccessor = Callable[[str], Column]
# Predicate on two consecutive runs: true if the second continues the first.
ContinuationRule = Callable[[RunAccessor, RunAccessor], Column]


def seconds_between_runs(prev_run: RunAccessor, next_run: RunAccessor) -> Column:
    """Return the seconds between the last row of one run and the first row of the next."""
    return seconds_between(prev_run("last_utc"), next_run("first_utc"))


def max_gap_rule(max_gap: timedelta) -> ContinuationRule:
    """Return a rule that links consecutive runs at most `max_gap` apart."""
    return lambda prev_run, next_run: seconds_between_runs(
        prev_run, next_run
    ) <= to_seconds(max_gap)


def to_single_row_runs(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Convert each row to a single-row run by adding `first_utc`, `last_utc` and `n_rows`."""
    return df.withColumns(
        {
            "first_utc": col(timestamp_col),
            "last_utc": col(timestamp_col),
            "n_rows": lit(1),
        }
    )


def _time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("first_utc")


def _adjacent_run(
    keys: Sequence[str], offset_fn: Callable[[str], Column]
) -> RunAccessor:
    return lambda name: offset_fn(name).over(_time_ordered_window(keys))


def _merge_linked_runs(
    runs_df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, ColumnAggregator],
) -> DataFrame:
    """Merge each run into the previous one where `is_linked` is true."""
    cumulative_window = _time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    all_aggregations = {
        "first_utc": F.min,
        "last_utc": F.max,
        "n_rows": F.sum,
        **aggregations,
    }
    return (
        runs_df.withColumn(
            "run", count_if(~col("is_linked").eqNullSafe(True)).over(cumulative_window)
        )
        .groupBy(*keys, "run")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in all_aggregations.items()))
        .drop("run")
    )


def merge_adjacent_runs(
    runs_df: DataFrame,
    keys: Sequence[str],
    continuation_rule: ContinuationRule,
    aggregations: Mapping[str, ColumnAggregator] | None = None,
) -> DataFrame:
    """Merge each run into the previous one where `continuation_rule` is true.

    Each key is sorted in a single task. `aggregations` maps additional columns to their aggregate
    functions, such as `F.min` or `F.sum`.
    """
    linked_df = runs_df.withColumn(
        "is_linked", continuation_rule(_adjacent_run(keys, lag), col)
    )
    return _merge_linked_runs(linked_df, keys, aggregations or {})


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    continuation_rule: ContinuationRule,
    aggregations: Mapping[str, ColumnAggregator],
    min_rows: int = 1,
    slice_length: timedelta = WEEK,
) -> DataFrame:
    """Find maximal runs of at least `min_rows` consecutive rows; see `merge_adjacent_runs`.

    Only the first and last run of a slice can cross a boundary, so only those share one window
    partition per series. Interior runs stay partitioned by slice through the `lane` column.
    """
    slice_keys = ["slice", *keys]
    prev_row = _adjacent_run(slice_keys, lag)
    next_row = _adjacent_run(slice_keys, lead)
    is_boundary = prev_row("slice").isNull() | next_row("slice").isNull()
    flagged_df = (
        to_single_row_runs(df, timestamp_col)
        .withColumn("slice", time_bucket_index(timestamp_col, slice_length))
        .withColumns(
            {
                "is_linked": continuation_rule(prev_row, col),
                "goes_on": continuation_rule(col, next_row),
                "at_cut": is_boundary,
            }
        )
    )
    if min_rows > 1:
        flagged_df = flagged_df.filter("is_linked OR goes_on OR at_cut")
    has_min_rows = col("n_rows") >= min_rows
    partial_runs_df = (
        _merge_linked_runs(flagged_df, slice_keys, {**aggregations, "at_cut": bool_or})
        .filter(col("at_cut") | has_min_rows)
        .withColumn("lane", when(~col("at_cut"), col("slice")))
    )

    def continues_across_boundary(
        prev_run: RunAccessor, next_run: RunAccessor
    ) -> Column:
        return (prev_run("slice") != next_run("slice")) & continuation_rule(
            prev_run, next_run
        )

    merged_df = merge_adjacent_runs(
        partial_runs_df, [*keys, "lane"], continues_across_boundary, aggregations
    )
    return merged_df.filter(has_min_rows).drop("lane")


def find_gaps(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    value: str,
    step: timedelta,
    slice_length: timedelta = WEEK,
) -> DataFrame:
    """Find gaps longer than `step` between consecutive non-null values.

    Returns the keys with `last_seen`, `next_seen` and `n_null_rows`. A gap that crosses a slice
    boundary is assembled from fragments: the end of one slice, any all-null slices, and the start
    of a later slice.
    """
    sliced_df = df.select(
        *keys,
        timestamp_col,
        time_bucket_index(timestamp_col, slice_length).alias("slice"),
        when(col(value).isNotNull(), col(timestamp_col)).alias("next_seen"),
    )
    slice_window = Window.partitionBy("slice", *keys).orderBy(timestamp_col)
    preceding_frame = (Window.unboundedPreceding, -1)
    fragments_df = (
        sliced_df.withColumns(
            {
                "last_seen": F.max("next_seen").over(
                    slice_window.rowsBetween(*preceding_frame)
                ),
                "ends_slice": lead(timestamp_col).over(slice_window).isNull(),
            }
        )
        .filter(~_is_regular_interior_step(step))
        .groupBy(*keys, "slice", "last_seen")
        .agg(
            F.max("next_seen").alias("next_seen"),
            count_if(col("next_seen").isNull()).alias("n_null_rows"),
            F.max("ends_slice").alias("ends_slice"),
        )
    )
    is_interior = col("last_seen").isNotNull() & ~col("ends_slice")
    merge_window = Window.partitionBy(*keys, "lane").orderBy("slice", "last_seen")
    prev_seen = F.max(coalesce("next_seen", "last_seen")).over(
        merge_window.rowsBetween(*preceding_frame)
    )
    return (
        fragments_df.withColumn("lane", when(is_interior, col("slice")))
        .withColumn("last_seen", coalesce("last_seen", prev_seen))
        .groupBy(*keys, "lane", "last_seen")
        .agg(
            F.max("next_seen").alias("next_seen"),
            F.sum("n_null_rows").alias("n_null_rows"),
        )
        .filter(seconds_between("last_seen", "next_seen") > to_seconds(step))
        .drop("lane")
    )


def _is_regular_interior_step(step: timedelta) -> Column:
    """Check that a value is within `step` of the previous one and does not end its slice.

    The last row of a slice is excluded because later slices depend on it.
    """
    is_within_step = seconds_between("last_seen", "next_seen") <= to_seconds(step)
    return coalesce(is_within_step, lit(False)) & ~col("ends_slice")


def with_time_range_window(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    max_offset: timedelta,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns whose frames extend at most `max_offset` in either direction.

    `build_columns` receives a window ordered by epoch seconds, to be framed with `rangeBetween`.
    Slices are sized so that replicating rows to adjacent slices adds about 6% to the shuffle.
    """
    slice_seconds = 32 * to_seconds(max_offset)
    epoch_seconds = unix_seconds(timestamp_col)
    target_slices = sequence(
        floor((epoch_seconds - to_seconds(max_offset)) / slice_seconds),
        floor((epoch_seconds + to_seconds(max_offset)) / slice_seconds),
    )
    return (
        df.select(
            "*", epoch_seconds.alias("second"), explode(target_slices).alias("slice")
        )
        .withColumns(
            dict(build_columns(Window.partitionBy("slice", *keys).orderBy("second")))
        )
        .filter(col("slice") == floor(col("second") / slice_seconds))
        .drop("slice", "second")
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    value: str,
    into: str,
) -> DataFrame:
    """Add the column `into` with the last non-null `value` from the key's preceding rows.

    `slice_by` must be non-decreasing with respect to `order`. The input is scanned twice.
    """
    sliced_df = df.withColumn("slice", slice_by)
    preceding_frame = (Window.unboundedPreceding, -1)
    last_non_null = max_by(value, when(col(value).isNotNull(), struct(*order)))
    prev_slices_window = (
        Window.partitionBy(*keys).orderBy("slice").rowsBetween(*preceding_frame)
    )
    initial_values_df = (
        sliced_df.groupBy(*keys, "slice")
        .agg(last_non_null.alias("closing"))
        .select(
            *keys,
            "slice",
            last("closing", True).over(prev_slices_window).alias("opening"),
        )
    )
    prev_rows_window = (
        Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(*preceding_frame)
    )
    return (
        sliced_df.join(initial_values_df, [*keys, "slice"])
        .withColumn(into, coalesce(last(value, True).over(prev_rows_window), "opening"))
        .drop("slice", "opening")
    )
