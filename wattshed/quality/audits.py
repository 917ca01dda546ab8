"""Electricity feed audits: dropped readings, revisions, gaps and stuck values."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    struct,
    unix_micros,
    when,
)

from wattshed.cleaning.readings import (
    MEASUREMENT_KEY,
    SERIES_KEY,
    has_valid_region,
    has_complete_key,
    with_parse_barrier,
    standardise,
    with_area_regions,
)
from wattshed.functions.instants import (
    QUARTER_HOUR,
    to_seconds,
    seconds_between,
    within,
)
from wattshed.functions.measures import round_for_comparison
from wattshed.operators.columns import union_all
from wattshed.operators.sequences import (
    RunAccessor,
    find_gaps,
    find_runs,
    seconds_between_runs,
)
from wattshed.operators.spread import PartitionPlan
from wattshed.operators.versions import VERSION_COLUMNS, get_latest_records
from wattshed.settings import Bounds
from wattshed.sources.folders import checkpoint
from wattshed.sources.store import Table

QUARANTINE = Table("quarantined_readings")

LATE_ARRIVAL_THRESHOLD = timedelta(hours=48)
MIN_STUCK_ROWS = 8


def find_unused_readings(
    raw_feeds: Mapping[str, DataFrame], areas_df: DataFrame, bounds: Bounds
) -> DataFrame:
    """Return readings dropped during cleaning, with `kind`, raw columns, `reason` and `n_copies`."""
    readings_df = union_all(
        standardise(raw_df, kind, keep_raw=True) for kind, raw_df in raw_feeds.items()
    )
    rejection_reason = (
        when(col("coverage_region").isNull(), "unknown_area")
        .when(col("datetime_utc").isNull(), "bad_datetime")
        .when(~within("datetime_utc", bounds), "outside_period")
        .when(~has_valid_region(), "bad_region")
    )
    raw_columns = dict.fromkeys(
        name for raw_df in raw_feeds.values() for name in raw_df.columns
    )
    flagged_df = with_area_regions(
        with_parse_barrier(readings_df), areas_df, "left"
    ).select(
        *dict.fromkeys([*MEASUREMENT_KEY, *raw_columns]),
        rejection_reason.alias("reason")
    )
    partition_plan = PartitionPlan.of(readings_df.select("area_id", "datetime"))
    # Skip the window-based prefilter on skewed data, as it would send a hot timestamp to one task.
    # The aggregations below reduce those rows before the shuffle.
    candidates_df = (
        checkpoint(_find_rejected_or_duplicated(flagged_df, partition_plan))
        if partition_plan.is_even
        else flagged_df
    )
    latest_df = get_latest_records(
        candidates_df.filter(col("reason").isNull()), MEASUREMENT_KEY, values=[]
    )
    return (
        candidates_df.fillna({"reason": "superseded"})
        .groupBy("kind", *raw_columns, "reason")
        .agg(count("*").alias("n_copies"))
        .join(latest_df, ["reading_id", "kind"], "left_anti")
    )


def _find_rejected_or_duplicated(
    flagged_df: DataFrame, partition_plan: PartitionPlan
) -> DataFrame:
    """Return readings that have a `reason` or share a measurement key with another reading ID.

    Uses one shuffle regardless of how many rows match. Rows with the same timestamp are
    co-located, so the shuffle data compresses well.
    """
    # Salt unparseable (null) timestamps with the reading ID so they do not land in one partition.
    null_timestamp_salt = when(col("datetime_utc").isNull(), col("reading_id"))
    partition_columns = ["datetime_utc", "area_id", "undated_id"]
    measurement_window = Window.partitionBy(
        *dict.fromkeys([*partition_columns, *MEASUREMENT_KEY])
    )
    has_multiple_versions = F.min("reading_id").over(measurement_window) < F.max(
        "reading_id"
    ).over(measurement_window)
    return (
        partition_plan.gather(
            flagged_df.withColumn("undated_id", null_timestamp_salt), partition_columns
        )
        .withColumn("is_contested", has_multiple_versions)
        .filter(col("reason").isNotNull() | col("is_contested"))
        .select(flagged_df.columns)
    )


def audit_revisions(
    readings_df: DataFrame, late_threshold: timedelta = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Count late, revised and withdrawn measurements per feed and area."""
    version = struct(*VERSION_COLUMNS, "measured_mw")
    first, last = col("first"), col("last")
    is_revised = first["reading_id"] != last["reading_id"]
    is_withdrawn = first["measured_mw"].isNotNull() & last["measured_mw"].isNull()
    delay_micros = unix_micros(first["fetched_at"]) - unix_micros("datetime_utc")
    abs_change = when(is_revised, F.abs(last["measured_mw"] - first["measured_mw"]))
    return (
        readings_df.filter(has_complete_key())
        .groupBy(*MEASUREMENT_KEY)
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .groupBy("kind", "area_id")
        .agg(
            count("*").alias("n_measurements"),
            count_if(is_revised).alias("n_revised"),
            count_if(is_withdrawn).alias("n_withdrawn"),
            count_if(delay_micros > late_threshold // timedelta(microseconds=1)).alias(
                "n_late"
            ),
            avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
        )
    )


def find_series_gaps(series_df: DataFrame) -> DataFrame:
    """Find gaps of missing or null quarter-hours between non-null values in each series."""
    n_intervals = ceil(
        seconds_between("last_seen", "next_seen") / to_seconds(QUARTER_HOUR)
    )
    return find_gaps(
        series_df, SERIES_KEY, "datetime_utc", "measured_mw", QUARTER_HOUR
    ).select(
        *SERIES_KEY,
        "last_seen",
        "next_seen",
        (n_intervals - 1).alias("n_missing"),
        "n_null_rows"
    )


def find_stuck_readings(
    series_df: DataFrame, min_rows: int = MIN_STUCK_ROWS
) -> DataFrame:
    """Find runs of consecutive quarter-hours with one positive value, indicating a stuck meter."""

    def continues_run(earlier: RunAccessor, later: RunAccessor) -> Column:
        is_consecutive = seconds_between_runs(earlier, later) == to_seconds(
            QUARTER_HOUR
        )
        return is_consecutive & (earlier("stuck_mw") == later("stuck_mw"))

    rounded_df = series_df.select(
        *SERIES_KEY,
        "datetime_utc",
        round_for_comparison("measured_mw").alias("stuck_mw")
    )
    runs_df = find_runs(
        rounded_df,
        SERIES_KEY,
        "datetime_utc",
        continues_run,
        {"stuck_mw": F.min},
        min_rows,
    )
    return runs_df.filter(col("stuck_mw") > 0).withColumnRenamed("n_rows", "n_qh")
