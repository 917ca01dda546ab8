"""Fit a Weibull wind speed distribution per grid cell, the standard basis for site assessment.

Let z = ln(speed / max speed), and weight each hour by exp(k z), which cannot overflow. The
maximum-likelihood shape k is the root of

    error = ln(k * (weighted mean of z - unweighted mean of z)).

This is nearly linear in ln k, so Halley's method converges in three or four iterations.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from wattshed.cleaning.regions import CELL_KEY
from wattshed.operators.iteration import iterate_until_converged
from wattshed.sources.folders import checkpoint

MIN_HOURS = 24
MIN_SPEED_RANGE_MS = 0.1

# Convergence is cubic, so the final step from this tolerance leaves an error of about 1e-12.
_CONVERGENCE_TOLERANCE = 1e-4
_STATE_COLUMNS = (*CELL_KEY, "n_hours", "log_max", "log_mean", "shape", "low", "high")


def fit_weibull(cells_df: DataFrame) -> DataFrame:
    """Estimate `shape` and `scale_ms` per cell by MLE; null for too few or near-constant speeds."""
    speed = col("wind_speed")
    speeds_df = checkpoint(cells_df.filter(speed > 0).select(*CELL_KEY, speed))
    can_fit = (count("*") >= MIN_HOURS) & (
        F.max(speed) - F.min(speed) >= MIN_SPEED_RANGE_MS
    )
    moment_estimate = try_divide(lit(math.pi / math.sqrt(6)), stddev_pop(log(speed)))
    initial_df = speeds_df.groupBy(*CELL_KEY).agg(
        count("*").alias("n_hours"),
        log(F.max(speed)).alias("log_max"),
        avg(log(speed)).alias("log_mean"),
        when(can_fit, moment_estimate).alias("shape"),
        lit(0.0).alias("low"),
        lit(math.inf).alias("high"),
        lit(None).cast("double").alias("scale_ms"),
        (~can_fit).alias("is_done"),
    )
    fits_df = iterate_until_converged(
        initial_df, lambda df: _halley_step(_weighted_moments(speeds_df, df))
    )
    return fits_df.select(*CELL_KEY, "n_hours", "shape", "scale_ms")


def _weighted_moments(speeds_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Compute each cell's mean weight and first three cumulants of z at its current shape."""
    z, weight = col("z"), col("weight")
    m1, m2, m3 = (avg(weight * term) / avg(weight) for term in (z, z * z, z * z * z))
    return (
        speeds_df.join(state_df, list(CELL_KEY))
        .withColumn("z", log("wind_speed") - col("log_max"))
        .withColumn("weight", exp(col("shape") * z))
        .groupBy(*_STATE_COLUMNS)
        .agg(
            avg(weight).alias("mean_weight"),
            m1.alias("mean"),
            (m2 - m1**2).alias("variance"),
            (m3 - 3 * m1 * m2 + 2 * m1**3).alias("skew"),
        )
    )


def _halley_step(moments_df: DataFrame) -> DataFrame:
    """Update the shape with one Halley step and narrow the root bracket [`low`, `high`].

    The error's slope is at least 1, so |error| bounds the distance to the root in ln k. A step
    that leaves the bracket falls back to bisection.
    """
    shape, mean, variance, skew = map(col, ("shape", "mean", "variance", "skew"))
    error, slope, proposal, low, high = map(
        col, ("error", "slope", "proposal", "low", "high")
    )

    mean_diff = mean + col("log_max") - col("log_mean")
    second_derivative = (slope - 1) * (2 - slope) + shape**2 * skew / mean_diff
    step = try_divide(-2 * error * slope, 2 * slope**2 - error * second_derivative)
    root_bound = shape * exp(-error)
    proposed_df = moments_df.withColumns(
        {"error": log(shape * mean_diff), "slope": 1 + shape * variance / mean_diff}
    ).withColumns(
        {
            "proposal": shape * exp(step),
            "low": greatest(low, least(shape, root_bound)),
            "high": least(high, greatest(shape, root_bound)),
        }
    )

    is_converged = F.abs(error) < _CONVERGENCE_TOLERANCE
    is_valid_step = is_converged | proposal.between(low, high)
    # The scale needs the mean weight at the new shape; extrapolating it avoids an extra pass.
    shape_delta = proposal - shape
    log_mean_weight = (
        log("mean_weight") + shape_delta * mean + shape_delta**2 * variance / 2
    )
    return proposed_df.withColumns(
        {
            "shape": when(is_valid_step, proposal).otherwise(sqrt(low * high)),
            "scale_ms": exp(col("log_max") + try_divide(log_mean_weight, proposal)),
            "is_done": is_converged,
        }
    ).select(*_STATE_COLUMNS, "scale_ms", "is_done")
