"""Resource adequacy: the firm and flexible supply needed in addition to solar and wind."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    percentile,
    posexplode,
    try_divide,
    when,
    year,
)

from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY
from wattshed.cleaning.views import covered
from wattshed.functions.instants import HOUR, QUARTER_HOUR, to_seconds
from wattshed.functions.local_time import is_evening_peak
from wattshed.functions.measures import (
    clamp,
    round_for_comparison,
    energy_mwh,
    residual_load,
)
from wattshed.operators.columns import explode_variants, union_all
from wattshed.operators.order_statistics import (
    quantiles,
    aggregate_with_order_statistics,
)
from wattshed.operators.ranking import RankSpec, compute_percent_ranks, top_n_per_group
from wattshed.operators.sequences import max_gap_rule, find_runs, with_time_range_window
from wattshed.sources.feeds import KINDS
from wattshed.sources.folders import checkpoint

RAMP_HORIZONS_MINUTES = (15, 60, 180)
TOP_N_RAMPS = 10
DEFAULT_TARGET_COVERAGE = 0.5

# The ramp score saturates when residual load rises by this share of the load within one hour.
FULL_RAMP_SHARE = 0.1
RAMP_WEIGHT = 0.2
# Minimum risk index for each level, in descending order.
RISK_LEVELS = {"critical": 75, "high": 60, "elevated": 40, "low": 0}


def compute_duration_curves(coverage_df: DataFrame) -> DataFrame:
    """Return each area's load and residual load exceeded 0%, 1%, ... 100% of the time."""
    probabilities = [(100 - percent) / 100 for percent in range(101)]
    residual_df = covered(coverage_df).withColumn("residual_mw", residual_load())
    quantile_specs = {
        name: quantiles(name, *probabilities) for name in ("load_mw", "residual_mw")
    }
    return (
        aggregate_with_order_statistics(residual_df, ["area_id"], quantile_specs)
        .select(
            "area_id",
            posexplode(arrays_zip(*quantile_specs)).alias("exceeded_pct", "point"),
        )
        .select("area_id", "exceeded_pct", "point.*")
    )


def _select_residual_load(coverage_df: DataFrame, *columns: str) -> DataFrame:
    return covered(coverage_df).select(
        *AREA_TIMESTAMP_KEY, *columns, residual_load().alias("residual_mw")
    )


def _residual_load_at_offset(offset: timedelta, time_window: WindowSpec) -> Column:
    """Return the residual load exactly `offset` after the current row, or null if there is none."""
    return F.max("residual_mw").over(
        time_window.rangeBetween(to_seconds(offset), to_seconds(offset))
    )


def find_steepest_ramps(coverage_df: DataFrame, top_n: int = TOP_N_RAMPS) -> DataFrame:
    """Return the `top_n` largest increases in residual load per area, season and horizon."""

    def build_ramp_columns(time_window: WindowSpec) -> dict[str, Column]:
        return {
            f"rise_{minutes}": _residual_load_at_offset(
                timedelta(minutes=minutes), time_window
            )
            - col("residual_mw")
            for minutes in RAMP_HORIZONS_MINUTES
        }

    max_horizon = timedelta(minutes=max(RAMP_HORIZONS_MINUTES))
    ramps_df = (
        with_time_range_window(
            _select_residual_load(coverage_df, "season"),
            ["area_id"],
            "datetime_utc",
            max_horizon,
            build_ramp_columns,
        )
        .select(
            "area_id",
            "season",
            col("datetime_utc").alias("start_utc"),
            explode_variants(
                {
                    "horizon_minutes": lit(minutes),
                    "ramp_mw": round_for_comparison(f"rise_{minutes}"),
                }
                for minutes in RAMP_HORIZONS_MINUTES
            ),
        )
        .filter(col("ramp_mw") > 0)
    )
    group_keys = ["area_id", "season", "horizon_minutes"]
    steepest_df = top_n_per_group(
        ramps_df, group_keys, [desc("ramp_mw"), asc("start_utc")], top_n, "place"
    )
    return steepest_df.select(*group_keys, "place", "start_utc", "ramp_mw")


def stress_episodes(flagged_df: DataFrame) -> DataFrame:
    """Return contiguous stress periods with their duration, severity and residual energy."""
    stressed_df = flagged_df.filter("is_stress").select(
        *AREA_TIMESTAMP_KEY,
        col("coverage_ratio").alias("min_coverage"),
        residual_load().alias("peak_residual_mw"),
        (residual_load() * (QUARTER_HOUR / HOUR)).alias("residual_mwh"),
    )
    aggregations = {
        "min_coverage": F.min,
        "peak_residual_mw": F.max,
        "residual_mwh": F.sum,
    }
    episodes_df = find_runs(
        stressed_df,
        ["area_id"],
        "datetime_utc",
        max_gap_rule(QUARTER_HOUR),
        aggregations,
    )
    return episodes_df.withColumnRenamed("n_rows", "n_qh")


def compute_winter_evening_flex_need(
    coverage_df: DataFrame, target_coverage: float = DEFAULT_TARGET_COVERAGE
) -> DataFrame:
    """Return the evening energy and power needed to reach `target_coverage`, per area and winter."""
    shortfall = greatest(
        col("load_mw") * target_coverage - col("renewable_mw"), lit(0.0)
    )
    evenings_df = (
        covered(coverage_df)
        .filter((col("season") == "winter") & is_evening_peak())
        .groupBy("area_id", "date_local")
        .agg(energy_mwh(shortfall).alias("mwh"), F.max(shortfall).alias("mw"))
    )
    winter_year = year(add_months("date_local", 1))
    return evenings_df.groupBy("area_id", winter_year.alias("winter_year")).agg(
        count("*").alias("n_evenings"),
        avg("mwh").alias("mean_mwh"),
        # A winter has at most 91 evenings, so the built-in percentile is safe.
        percentile("mwh", 0.9).alias("p90_mwh"),
        F.max("mwh").alias("max_mwh"),
        F.max("mw").alias("max_mw"),
    )


def compute_risk_index(coverage_df: DataFrame) -> DataFrame:
    """Compute a risk index from 0 to 100 for every row of the coverage view.

    The index is the uncovered share of load multiplied by a stress factor. That factor is a
    weighted average of the residual load's percent rank within its area (the dominant term) and
    its ramp over the past hour. The index is therefore comparable across areas of any size, robust
    to outliers, and 0 whenever solar and wind cover the load or there is no load.

    If the ramp is unknown, the stress factor is the percent rank alone. If load, solar or wind is
    missing, the index is null and `unscored_because` names the first missing input.
    """

    def build_ramp_columns(time_window: WindowSpec) -> dict[str, Column]:
        return {
            "ramp_mw": col("residual_mw") - _residual_load_at_offset(-HOUR, time_window)
        }

    missing_reasons = (
        when(col(f"{kind}_mw").isNull(), f"missing_{kind}") for kind in KINDS
    )
    unscored_reason = coalesce(*missing_reasons).alias("unscored_because")
    load = col("load_mw")
    residual_df = coverage_df.select(
        *AREA_TIMESTAMP_KEY, load, residual_load().alias("residual_mw"), unscored_reason
    )
    ramps_df = checkpoint(
        with_time_range_window(
            residual_df, ["area_id"], "datetime_utc", HOUR, build_ramp_columns
        )
    )
    is_scored = col("unscored_because").isNull()
    complete_df = ramps_df.filter(is_scored).drop("unscored_because")

    rank_specs = {
        "residual_pct": RankSpec(
            round_for_comparison("residual_mw"), within=("area_id",)
        )
    }
    uncovered_share = when(load > 0, clamp(col("residual_mw") / load, 0, 1)).otherwise(
        0.0
    )
    ramp_score = coalesce(
        clamp(try_divide("ramp_mw", load) / FULL_RAMP_SHARE, 0, 1), "residual_pct"
    )
    stress_factor = col("residual_pct") * (1 - RAMP_WEIGHT) + ramp_score * RAMP_WEIGHT
    risk_level = coalesce(
        *(
            when(round_for_comparison("risk_index") >= threshold, name)
            for name, threshold in RISK_LEVELS.items()
        )
    )
    scored_df = (
        compute_percent_ranks(complete_df, complete_df.columns, rank_specs)
        .withColumns(
            {
                "uncovered_share": uncovered_share,
                "risk_index": 100 * uncovered_share * stress_factor,
            }
        )
        .withColumn("risk_level", risk_level)
    )
    return union_all([scored_df, ramps_df.filter(~is_scored)])
