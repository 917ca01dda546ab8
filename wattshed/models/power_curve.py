"""Power curve model that predicts the wind fleet's load factor from regional wind speed.

A common curve is fitted to all areas by kernel smoothing. Per-area corrections are fitted to its
residuals and shrunk toward zero, so new areas and rare storm speeds fall back on the common curve.
"""

import math
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    lit,
    rint,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY
from wattshed.errors import ModelWarning
from wattshed.functions.instants import HOUR, time_bucket_start
from wattshed.functions.measures import all_not_null, clamp
from wattshed.sources.folders import checkpoint
from wattshed.sources.store import Store, Table

COMMON_CURVE = Table("common_power_curve")
AREA_CORRECTIONS = Table("area_power_curve_corrections")

# A curve is stored as an array of values at evenly spaced knots from 0 to the maximum speed.
KNOT_SPACING_MS = 0.25
MAX_SPEED_MS = 40.0
_SMOOTHING_KNOTS = 1.4
# Shrinkage prior: with this many hours near a speed, an area's correction gets half weight.
_PRIOR_HOURS = 5.0


def build_training_examples(hourly_df: DataFrame, wind_fact_df: DataFrame) -> DataFrame:
    """Join hourly wind speeds to the same region's hourly mean load factor, dropping nulls."""
    hour = time_bucket_start("datetime_utc", HOUR).alias("datetime_utc")
    load_factors_df = wind_fact_df.groupBy("area_id", hour).agg(
        avg("load_factor").alias("actual_factor")
    )
    return (
        hourly_df.join(load_factors_df, list(AREA_TIMESTAMP_KEY))
        .filter(all_not_null("wind_speed_ms", "actual_factor"))
        .select(*AREA_TIMESTAMP_KEY, "wind_speed_ms", "actual_factor")
    )


def _knot_position(last_knot: int) -> Column:
    return clamp(col("wind_speed_ms") / KNOT_SPACING_MS, 0, last_knot)


def _smooth_curve(
    bins_df: DataFrame, keys: list[str], last_knot: int, prior_hours: float
) -> DataFrame:
    """Return a `curve` of kernel-weighted means per key. The kernel's tails cover empty bins."""
    kernel = (1 + ((col("knot") - col("bin")) / _SMOOTHING_KNOTS) ** 2) ** -4
    weighted_mean = F.sum(kernel * col("total")) / (
        F.sum(kernel * col("n_hours")) + prior_hours
    )
    return (
        bins_df.withColumn("knot", explode(sequence(lit(0), lit(last_knot))))
        .groupBy(*keys, "knot")
        .agg(weighted_mean.alias("value"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("knot", "value")))["value"].alias("curve"))
    )


def _read_common_curve(store: Store) -> Column:
    return lit(store.read(COMMON_CURVE).first()["curve"]).cast("array<double>")


def train(
    store: Store, training_df: DataFrame, max_speed_ms: float = MAX_SPEED_MS
) -> None:
    """Fit and store the curves, pre-aggregating the training data by area and speed bin.

    The curves are flat above `max_speed_ms`. If any training hours exceed that speed, a warning
    reports how many.
    """
    last_knot = math.ceil(max_speed_ms / KNOT_SPACING_MS)
    bins_df = checkpoint(
        training_df.groupBy(
            "area_id", rint(_knot_position(last_knot)).cast("int").alias("bin")
        ).agg(
            count("*").alias("n_hours"),
            F.sum(clamp(col("actual_factor"), 0, 1)).alias("total"),
            count_if(col("wind_speed_ms") > max_speed_ms).alias("n_faster"),
        )
    )
    if n_clamped := bins_df.agg(F.sum("n_faster")).first()[0]:
        message = f"{n_clamped} training hours are faster than {max_speed_ms} m/s and count as that"
        warnings.warn(message, ModelWarning, stacklevel=2)
    store.overwrite(
        COMMON_CURVE, _smooth_curve(bins_df, [], last_knot, prior_hours=0.0)
    )
    expected_total = get(_read_common_curve(store), col("bin")) * col("n_hours")
    residuals_df = bins_df.withColumn("total", col("total") - expected_total)
    corrections_df = _smooth_curve(residuals_df, ["area_id"], last_knot, _PRIOR_HOURS)
    store.publish(AREA_CORRECTIONS, corrections_df, last_knot=last_knot)


def predict(store: Store, hourly_df: DataFrame) -> DataFrame:
    """Add `predicted_factor` from the stored curves; null only if the training set was empty."""
    position = _knot_position(store.notes["last_knot"])

    def interpolate(curve: Column) -> Column:
        lower, upper = (
            get(curve, round_fn(position).cast("int")) for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (position - floor(position))

    load_factor = interpolate(_read_common_curve(store)) + zeroifnull(
        interpolate(col("curve"))
    )
    return hourly_df.join(store.read(AREA_CORRECTIONS), "area_id", "left").select(
        *hourly_df.columns, clamp(load_factor, 0, 1).alias("predicted_factor")
    )
