"""Stress reports (high load with low solar and wind), from the coverage view or flagged rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY
from wattshed.cleaning.views import covered
from wattshed.functions.local_time import is_evening_peak
from wattshed.functions.measures import round_for_comparison
from wattshed.functions.statistics import mean_where, fraction_true
from wattshed.operators.joins import materialize_lookup
from wattshed.operators.order_statistics import (
    lower_tail_limit,
    quantiles,
    aggregate_with_order_statistics,
    upper_tail_limit,
)
from wattshed.operators.ranking import RankSpec, compute_percent_ranks
from wattshed.settings import Thresholds


def flag_stress(
    coverage_df: DataFrame,
    thresholds: Thresholds = Thresholds(),
    within: Sequence[str] = ("area_id",),
    largest_group: int | None = None,
) -> DataFrame:
    """Return rows that have a coverage value, adding `is_stress` based on per-group percent ranks.

    A percent-rank condition is equivalent to comparing with one cutoff per group, so rows never
    need to be ranked. If given, `largest_group` must be an upper bound on the rows per group.
    """
    valid_df = covered(coverage_df).withColumn(
        "renewable", round_for_comparison("renewable_mw")
    )
    order_stats = {
        "high_load": upper_tail_limit("load_mw", thresholds.stress_load_quantile),
        "low_output": lower_tail_limit(
            "renewable", thresholds.stress_renewable_quantile
        ),
    }
    is_high_load = col("load_mw") > col("high_load")[0]
    is_low_output = col("renewable") <= col("low_output")[0]
    limits_df = materialize_lookup(
        aggregate_with_order_statistics(
            valid_df, within, order_stats, largest_group=largest_group
        )
    )
    return valid_df.join(limits_df, list(within)).select(
        *coverage_df.columns, (is_high_load & is_low_output).alias("is_stress")
    )


def _mean_coverage_under_stress() -> Column:
    return mean_where("is_stress", "coverage_ratio").alias("mean_coverage_stress")


def overall(flagged_df: DataFrame) -> DataFrame:
    """Compute stress frequency and the mean coverage and hour during stress, per area."""
    return flagged_df.groupBy("area_id").agg(
        count("*").alias("n_qh"),
        count_if("is_stress").alias("n_stress"),
        fraction_true("is_stress").alias("share_stress"),
        _mean_coverage_under_stress(),
        mean_where("is_stress", "hour").alias("mean_hour_stress"),
    )


def by_hour(flagged_df: DataFrame) -> DataFrame:
    """Count stress rows and average their coverage per area and local hour; flag evening peaks."""
    return (
        flagged_df.groupBy("area_id", "hour")
        .agg(count_if("is_stress").alias("n_stress"), _mean_coverage_under_stress())
        .withColumn("is_evening", is_evening_peak())
    )


def by_season(
    coverage_df: DataFrame,
    thresholds: Thresholds = Thresholds(),
    largest_group: int | None = None,
) -> DataFrame:
    """Compute stress per area and season. Cutoffs are seasonal, so totals differ from `overall`."""
    keys = ("area_id", "season")
    return (
        flag_stress(coverage_df, thresholds, within=keys, largest_group=largest_group)
        .groupBy(*keys)
        .agg(
            fraction_true("is_stress").alias("share_stress"),
            _mean_coverage_under_stress(),
        )
    )


def compute_historical_limits(
    history_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute historical load and output quantiles per area, to use as limits for later rows."""
    order_stats = {
        "load": quantiles("load_mw", thresholds.stress_load_quantile),
        "renewable": quantiles("renewable_mw", thresholds.stress_renewable_quantile),
    }
    return aggregate_with_order_statistics(
        covered(history_df), ["area_id"], order_stats
    ).select(
        "area_id", *(col(name)[0].alias(f"{name}_limit_mw") for name in order_stats)
    )


def breaches_limits() -> Column:
    """Return whether load >= `load_limit_mw` and renewable output <= `renewable_limit_mw`."""
    return (
        round_for_comparison("load_mw") >= round_for_comparison("load_limit_mw")
    ) & (
        round_for_comparison("renewable_mw")
        <= round_for_comparison("renewable_limit_mw")
    )


def load_and_output_percent_ranks(
    coverage_df: DataFrame, scopes: dict[str, tuple[str, ...]]
) -> DataFrame:
    """Compute `<prefix>load_pct` and `<prefix>renewable_pct` for rows that have a coverage value.

    `scopes` maps each prefix to its partition columns; an empty tuple ranks across all rows.
    """
    sort_columns = {
        "load_pct": col("load_mw"),
        "renewable_pct": round_for_comparison("renewable_mw"),
    }
    rank_specs = {
        prefix + name: RankSpec(column, within)
        for prefix, within in scopes.items()
        for name, column in sort_columns.items()
    }
    return compute_percent_ranks(
        covered(coverage_df), [*AREA_TIMESTAMP_KEY, "season"], rank_specs
    )
