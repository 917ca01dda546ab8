"""Simulate storage, demand shifting, imports and capacity buildout on the coverage view.

Each task processes at most one day of an area's rows at a time, or one summary per day of its
history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    arrays_zip,
    avg,
    col,
    collect_list,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY
from wattshed.cleaning.views import covered
from wattshed.functions.instants import DAY, time_bucket_index
from wattshed.functions.local_time import EVENING_PEAK_HOURS
from wattshed.functions.measures import (
    HOURS_PER_READING,
    round_for_comparison,
    energy_mwh,
)
from wattshed.functions.statistics import mean_where
from wattshed.operators.columns import explode_variants
from wattshed.operators.joins import materialize_lookup
from wattshed.reports.headlines import HEADLINE_HOURS
from wattshed.sources.folders import checkpoint
from wattshed.studies.adequacy import DEFAULT_TARGET_COVERAGE

BUILDOUT_PERCENTS = (100, 150, 200, 300)


def _filter_positive_load(coverage_df: DataFrame) -> DataFrame:
    return covered(coverage_df).filter(col("load_mw") > 0)


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return least(greatest(value, low), high)


def _make_charge_transition(delta: Column, low: Column, high: Column) -> Column:
    """Build a state-of-charge transition that adds `delta` and clamps the result to [low, high]."""
    return struct(delta.alias("shift"), low.alias("low"), high.alias("high"))


def _apply_transition(charge: Column, transition: Column) -> Column:
    return _clamp(charge + transition["shift"], transition["low"], transition["high"])


def _compose_transitions(first: Column, second: Column) -> Column:
    """Compose two consecutive transitions into a single equivalent transition."""
    bounds = (_apply_transition(first[bound], second) for bound in ("low", "high"))
    return _make_charge_transition(first["shift"] + second["shift"], *bounds)


def _scan_state_of_charge(initial_charge: Column, transitions: Column) -> Column:
    """Return an array of the state of charge before each transition and after the last one."""

    def append_next_state(states: Column, transition: Column) -> Column:
        return array_append(
            states, _apply_transition(element_at(states, -1), transition)
        )

    return aggregate(transitions, array(initial_charge), append_next_state)


def simulate_storage_dispatch(
    coverage_df: DataFrame,
    power_share: float = 0.1,
    duration_hours: float = 4.0,
    target_coverage: float = DEFAULT_TARGET_COVERAGE,
) -> DataFrame:
    """Simulate one lossless battery per area, dispatched to hold coverage at the target.

    The battery starts empty. Its power rating is `power_share` of the area's mean load, and its
    capacity is `duration_hours` at that power. `flow_mw` is the discharge (negative when charging)
    and `unmet_mw` is the remaining shortfall.

    Each state of charge depends on all earlier ones, but a whole day reduces to one transition. Days
    are therefore reduced in parallel, scanned per area for their initial charge, and then replayed
    in parallel.
    """
    surplus = (col("renewable_mw") - target_coverage * col("load_mw")).alias(
        "surplus_mw"
    )
    daily_df = checkpoint(
        _filter_positive_load(coverage_df)
        .groupBy("area_id", time_bucket_index("datetime_utc", DAY).alias("day"))
        .agg(
            sort_array(collect_list(struct("datetime_utc", surplus))).alias("rows"),
            F.sum("load_mw").alias("load_sum"),
        )
    )
    power, zero = col("power_mw"), lit(0.0)
    mean_load = F.sum("load_sum") / F.sum(size("rows"))
    power_ratings_df = materialize_lookup(
        daily_df.groupBy("area_id").agg((power_share * mean_load).alias("power_mw"))
    )

    def to_transition(row: Column) -> Column:
        delta_mwh = _clamp(row["surplus_mw"], -power, power) * HOURS_PER_READING
        return _make_charge_transition(delta_mwh, zero, duration_hours * power)

    daily_df = daily_df.join(power_ratings_df, "area_id")
    transitions = transform("rows", to_transition)
    identity = _make_charge_transition(zero, zero, duration_hours * power)
    daily_transition = struct(
        "day", aggregate(transitions, identity, _compose_transitions).alias("move")
    )
    initial_charge_df = (
        daily_df.groupBy("area_id")
        .agg(sort_array(collect_list(daily_transition)).alias("days"))
        .select(
            "area_id",
            "days.day",
            _scan_state_of_charge(zero, col("days.move")).alias("start"),
        )
        .select("area_id", inline(arrays_zip("day", "start")))
    )
    charge_before = col("contents")[col("pos")]
    charge_after = col("contents")[col("pos") + 1]
    surplus = col("col.surplus_mw")
    flow = (charge_before - charge_after) / HOURS_PER_READING
    return (
        daily_df.join(initial_charge_df, ["area_id", "day"])
        .withColumn("contents", _scan_state_of_charge(col("start"), transitions))
        .select("area_id", "contents", posexplode("rows"))
        .select(
            "area_id",
            "col.datetime_utc",
            round_for_comparison(surplus).alias("surplus_mw"),
            round_for_comparison(flow).alias("flow_mw"),
            round_for_comparison(charge_after).alias("stored_mwh"),
            round_for_comparison(greatest(-surplus - flow, zero)).alias("unmet_mw"),
        )
    )


def compute_demand_shift_schedule(
    coverage_df: DataFrame, flexible_share: float = 0.1
) -> DataFrame:
    """Shift up to `flexible_share` of each row's load within its local date to flatten residual load.

    The sum of squared residuals is minimal when they all equal a common level, subject to each row's
    bounds. That level is found by water-filling from the minimum loads: each row starts taking load
    at one breakpoint and saturates at another, so the allocated total is linear between breakpoints.
    """
    load = col("load_mw")
    output = col("renewable_mw")
    min_load = (1 - flexible_share) * load
    max_load = (1 + flexible_share) * load
    breakpoints = [
        {"mark": min_load - output, "change": lit(1)},
        {"mark": max_load - output, "change": lit(-1)},
    ]
    date_window = Window.partitionBy("area_id", "date_local")
    breakpoint_mw = col("mark")
    n_active = F.sum("change").over(date_window.orderBy(breakpoint_mw))
    allocated_load = n_active * breakpoint_mw - F.sum(
        col("change") * breakpoint_mw
    ).over(date_window.orderBy(breakpoint_mw))
    load_to_allocate = F.sum(when(col("change") == 1, load - min_load)).over(
        date_window
    )
    remaining_load = col("left")
    has_active_rows = col("n_taking") > 0
    candidate = struct(
        breakpoint_mw,
        (breakpoint_mw + try_divide(remaining_load, "n_taking")).alias("level"),
    )
    level = F.max(when(has_active_rows & (remaining_load >= 0), candidate)).over(
        date_window
    )["level"]
    columns = (*AREA_TIMESTAMP_KEY, "date_local", "load_mw", "renewable_mw")
    return (
        _filter_positive_load(coverage_df)
        .select(*columns, explode_variants(breakpoints))
        .withColumns({"n_taking": n_active, "left": load_to_allocate - allocated_load})
        .withColumn("shifted_load_mw", _clamp(level + output, min_load, max_load))
        .filter(col("change") == 1)
        .select(*columns, "shifted_load_mw")
        .withColumn("shifted_coverage", try_divide(output, "shifted_load_mw"))
    )


def import_sharing(
    coverage_df: DataFrame,
    limit_share: float = 0.1,
    target_coverage: float = DEFAULT_TARGET_COVERAGE,
) -> DataFrame:
    """Simulate all areas trading output above the target coverage through one lossless pool.

    Each row offers its surplus or requests its shortfall, capped at `limit_share` of its area's mean
    load. At each timestamp, the smaller of the two totals is traded and allocated pro rata on each
    side. `flow_mw` is the import (negative when exporting) and `unmet_mw` is the remaining shortfall.

    Limits and totals are aggregated and joined back, so no single task has to hold all rows of an
    area or timestamp.
    """
    surplus = col("surplus_mw")
    limit = col("limit_mw")
    zero = lit(0.0)
    above_target = (col("renewable_mw") - target_coverage * col("load_mw")).alias(
        "surplus_mw"
    )
    surplus_df = checkpoint(
        _filter_positive_load(coverage_df).select(
            *AREA_TIMESTAMP_KEY, "load_mw", above_target
        )
    )
    limits_df = surplus_df.groupBy("area_id").agg(
        (limit_share * avg("load_mw")).alias("limit_mw")
    )
    bids_df = surplus_df.join(materialize_lookup(limits_df), "area_id")
    offer = _clamp(surplus, zero, limit)
    request = _clamp(-surplus, zero, limit)
    pool_totals_df = bids_df.groupBy("datetime_utc").agg(
        F.sum(offer).alias("offered"), F.sum(request).alias("requested")
    )

    def allocate_pro_rata(bid: Column, total_col: str) -> Column:
        return bid * zeroifnull(try_divide(least("offered", "requested"), total_col))

    flow = allocate_pro_rata(request, "requested") - allocate_pro_rata(offer, "offered")
    return bids_df.join(materialize_lookup(pool_totals_df), "datetime_utc").select(
        *AREA_TIMESTAMP_KEY,
        round_for_comparison(surplus).alias("surplus_mw"),
        round_for_comparison(flow).alias("flow_mw"),
        round_for_comparison(greatest(-surplus - flow, zero)).alias("unmet_mw"),
    )


def simulate_buildout_scenarios(
    coverage_df: DataFrame, percents: Sequence[int] = BUILDOUT_PERCENTS
) -> DataFrame:
    """Compute coverage metrics per area with solar and wind scaled to every pair of percentages."""
    scaled_output = sum(
        col(f"{source}_mw") * (col(f"{source}_pct") / 100)
        for source in ("solar", "wind")
    )
    residual = col("load_mw") - scaled_output
    zero = lit(0.0)

    def mean_coverage_at(season: str, hour: int) -> Column:
        return mean_where((col("hour") == hour) & (col("season") == season), "coverage")

    first_hour, last_hour = EVENING_PEAK_HOURS
    evening_means = array_compact(
        array(
            *(mean_coverage_at("winter", h) for h in range(first_hour, last_hour + 1))
        )
    )
    evening_sum = aggregate(evening_means, zero, lambda acc, coverage: acc + coverage)
    return (
        covered(coverage_df)
        .withColumn("solar_pct", explode(lit(list(percents))))
        .withColumn("wind_pct", explode(lit(list(percents))))
        .withColumn("coverage", try_divide(scaled_output, "load_mw"))
        .groupBy("area_id", "solar_pct", "wind_pct")
        .agg(
            avg("coverage").alias("mean_coverage"),
            try_divide(evening_sum, size(evening_means)).alias(
                "winter_evening_coverage"
            ),
            mean_coverage_at("summer", HEADLINE_HOURS["summer"]).alias(
                "summer_midday_coverage"
            ),
            round_for_comparison(energy_mwh(greatest(residual, zero))).alias(
                "uncovered_mwh"
            ),
            round_for_comparison(energy_mwh(greatest(-residual, zero))).alias(
                "surplus_mwh"
            ),
            F.max(residual).alias("peak_residual_mw"),
        )
    )
