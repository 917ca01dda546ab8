"""Detailed analyses of how output responds to weather. Every function takes the hourly weather view."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    unix_seconds,
    when,
    xxhash64,
)

from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY
from wattshed.functions.instants import HOUR, to_seconds
from wattshed.functions.measures import all_not_null, round_for_comparison
from wattshed.functions.statistics import pearson
from wattshed.operators.columns import evaluate_once
from wattshed.operators.order_statistics import (
    quantiles,
    aggregate_with_order_statistics,
)
from wattshed.operators.ranking import top_n_per_group
from wattshed.operators.sequences import with_time_range_window
from wattshed.reports.sensitivity import unpivot_by_source

MAX_LAG_HOURS = 6
SAMPLE_SIZE = 100

_VALUE_COLUMNS = ("solar_mw", "wind_mw", "ssrd_w_m2", "wind_speed_ms")


def compute_observed_power_curve(hourly_df: DataFrame) -> DataFrame:
    """Aggregate wind output per area and 1 m/s speed bin, showing ramp-up, plateau and storm cut-out."""
    binned_df = hourly_df.filter(all_not_null("wind_mw", "wind_speed_ms")).withColumn(
        "speed_bin", floor(round_for_comparison("wind_speed_ms"))
    )
    curve_df = aggregate_with_order_statistics(
        binned_df,
        ["area_id", "speed_bin"],
        {"spread": quantiles("wind_mw", 0.1, 0.9)},
        count("*").alias("n_hours"),
        avg("wind_mw").alias("mean_mw"),
    )
    max_mean_mw = F.max("mean_mw").over(Window.partitionBy("area_id"))
    return curve_df.withColumns(
        {
            "p10_mw": col("spread")[0],
            "p90_mw": col("spread")[1],
            "share_of_best": when(max_mean_mw > 0, col("mean_mw") / max_mean_mw),
        }
    ).drop("spread")


def compute_lag_correlation(
    hourly_df: DataFrame, max_lag_hours: int = MAX_LAG_HOURS
) -> DataFrame:
    """Correlate weather with the output `lag_hours` later, per area, source and lag.

    A peak at a non-zero lag indicates a time offset between the feeds.
    """
    max_lag = HOUR * max_lag_hours

    def collect_nearby_output(time_window: WindowSpec) -> dict[str, Column]:
        entry = struct(unix_seconds("datetime_utc"), struct("solar_mw", "wind_mw"))
        frame = time_window.rangeBetween(-to_seconds(max_lag), to_seconds(max_lag))
        return {"nearby": collect_list(entry).over(frame)}

    lagged_epoch_seconds = unix_seconds("datetime_utc") + col("lag_hours") * to_seconds(
        HOUR
    )
    lagged_output = try_element_at("output_at", lagged_epoch_seconds)
    lagged_df = (
        with_time_range_window(
            hourly_df.select(*AREA_TIMESTAMP_KEY, *_VALUE_COLUMNS),
            ["area_id"],
            "datetime_utc",
            max_lag,
            collect_nearby_output,
        )
        .withColumn("output_at", evaluate_once(map_from_entries("nearby")))
        .withColumn(
            "lag_hours", explode(lit(list(range(-max_lag_hours, max_lag_hours + 1))))
        )
        .withColumns({name: lagged_output[name] for name in ("solar_mw", "wind_mw")})
    )
    return (
        unpivot_by_source(lagged_df)
        .groupBy("area_id", "source", "lag_hours")
        .agg(
            count_if(all_not_null("weather", "output")).alias("n_pairs"),
            pearson("weather", "output").alias("correlation"),
        )
    )


def draw_scatter_sample(
    hourly_df: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to `size` complete hours per area and season.

    `weight` is the number of hours each sampled row represents. Rows are ranked by a hash of their
    key, so the sample is uniform and depends only on the seed, not on row order or partitioning.
    """
    stratum_key = ["area_id", "season"]
    eligible_df = hourly_df.filter(all_not_null(*_VALUE_COLUMNS))
    hash_order = [xxhash64(lit(seed), *AREA_TIMESTAMP_KEY), col("datetime_utc")]
    weight = col("count") / least("count", lit(size))
    return (
        top_n_per_group(eligible_df, stratum_key, hash_order, size, "draw")
        .join(eligible_df.groupBy(*stratum_key).count(), stratum_key)
        .select(
            *stratum_key,
            "draw",
            weight.alias("weight"),
            "datetime_utc",
            *_VALUE_COLUMNS
        )
    )
