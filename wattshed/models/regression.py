"""Linear regressions of output on weather. Both models take the hourly weather view as input."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    inline,
    least,
    lit,
    signum,
    stddev_pop,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from wattshed.functions.measures import all_not_null
from wattshed.functions.statistics import pearson, is_non_constant
from wattshed.operators.iteration import iterate_until_converged
from wattshed.reports.sensitivity import unpivot_by_source
from wattshed.settings import Thresholds
from wattshed.sources.folders import checkpoint

MIN_REGRESSION_HOURS = 24
MAX_WEATHER_CORRELATION = 0.9999

MIN_ROBUST_HOURS = 8
# Residuals beyond this fraction of the mean output are penalised linearly, not quadratically.
HUBER_DELTA_FRACTION = 0.1

# Scale factors for the outlier weights in the Hessian. A factor of 1 gives an IRLS step, which
# always lowers the loss but converges slowly; near 0 gives a Newton step, which reaches the optimum.
_DAMPING_FACTORS = (1e-7, 1e-3, 0.02, 0.2, 1.0)
_RELATIVE_TOLERANCE = 1e-12
_FIT_CONTEXT_COLUMNS = ("area_id", "n_hours", "delta_mw", "centre", "unit")


def fit_least_squares(hourly_df: DataFrame) -> DataFrame:
    """Regress output on radiation and wind speed per area and source, and report R-squared.

    The normal equations need only means and covariances, so one aggregation fits all areas.
    """
    ssrd = "ssrd_w_m2"
    speed = "wind_speed_ms"
    output = "output"
    cov = covar_pop
    can_fit = is_non_constant(output) & (
        F.abs(pearson(ssrd, speed)) <= MAX_WEATHER_CORRELATION
    )
    determinant = when(can_fit, var_pop(ssrd) * var_pop(speed) - cov(ssrd, speed) ** 2)

    def coefficient(feature: str, other_feature: str) -> Column:
        cross_term = cov(other_feature, output) * cov(ssrd, speed)
        return (
            cov(feature, output) * var_pop(other_feature) - cross_term
        ) / determinant

    coef_ssrd = coefficient(ssrd, speed)
    coef_speed = coefficient(speed, ssrd)
    intercept = avg(output) - coef_ssrd * avg(ssrd) - coef_speed * avg(speed)
    explained_variance = coef_ssrd * cov(ssrd, output) + coef_speed * cov(speed, output)
    return (
        unpivot_by_source(hourly_df)
        .filter(all_not_null(ssrd, speed, output))
        .groupBy("area_id", "source")
        .agg(
            count("*").alias("n_hours"),
            intercept.alias("intercept_mw"),
            coef_ssrd.alias("coef_ssrd"),
            coef_speed.alias("coef_speed"),
            try_divide(explained_variance, var_pop(output)).alias("r2"),
        )
        .filter(col("n_hours") >= MIN_REGRESSION_HOURS)
    )


def fit_robust_solar(
    hourly_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Fit a Huber regression of daytime solar output on radiation for each area.

    This is far less sensitive to spikes and stuck meters than least squares. Each iteration scores
    a few candidate lines per area in one aggregation and keeps the best, so the loss never rises.
    """
    is_usable = (col("ssrd_w_m2") > thresholds.daytime_ssrd_w_m2) & col(
        "solar_mw"
    ).isNotNull()
    points_df = checkpoint(
        hourly_df.filter(is_usable).select("area_id", "ssrd_w_m2", "solar_mw")
    )

    # Fit the intercept (`level`) and slope (`tilt`) on standardised radiation for good conditioning.
    scale = when(is_non_constant("ssrd_w_m2"), stddev_pop("ssrd_w_m2")).otherwise(
        math.inf
    )
    initial_df = (
        points_df.groupBy("area_id")
        .agg(
            count("*").alias("n_hours"),
            (avg(F.abs("solar_mw")) * HUBER_DELTA_FRACTION).alias("delta_mw"),
            avg("ssrd_w_m2").alias("centre"),
            scale.alias("unit"),
            lit(math.inf).alias("mean_loss"),
            _line_struct(
                avg("solar_mw"), covar_pop("ssrd_w_m2", "solar_mw") / scale
            ).alias("line"),
        )
        .filter(col("n_hours") >= MIN_ROBUST_HOURS)
        .withColumns({"candidates": array("line"), "is_done": lit(False)})
    )
    fits_df = iterate_until_converged(
        initial_df,
        lambda df: _propose_candidates(_select_best_candidate(points_df, df)),
    )
    slope = col("line.tilt") / col("unit")
    return fits_df.select(
        "area_id",
        "n_hours",
        "delta_mw",
        "mean_loss",
        slope.alias("slope"),
        (col("line.level") - slope * col("centre")).alias("intercept_mw"),
    )


def _line_struct(intercept: Column, slope: Column) -> Column:
    return struct(intercept.alias("level"), slope.alias("tilt"))


def _select_best_candidate(points_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return each area's lowest-loss candidate line, with its gradient and Hessian terms.

    Each output, such as `pull1`, sums a term times x to the power 0, 1 or 2. The terms are the
    clipped residual (`pull`), the inlier weight (`near`) and the outlier weight (`far`).
    """
    x = col("x")
    residual = col("miss")
    delta = col("delta_mw")
    is_inlier = F.abs(residual) <= delta
    loss = when(is_inlier, residual * residual / 2).otherwise(
        delta * (F.abs(residual) - delta / 2)
    )
    terms = {
        "pull": when(is_inlier, residual).otherwise(delta * signum(residual)),
        "near": is_inlier.cast("double"),
        "far": when(is_inlier, 0.0).otherwise(delta / F.abs(residual)),
    }
    sums = {
        f"{name}{power}": F.sum(term * factor)
        for name, term in terms.items()
        for power, factor in enumerate([lit(1.0), x, x * x])
    }
    return (
        points_df.join(state_df, "area_id")
        .withColumn("x", (col("ssrd_w_m2") - col("centre")) / col("unit"))
        .select("*", inline("candidates"))
        .withColumn("miss", col("solar_mw") - col("level") - col("tilt") * x)
        .groupBy(*_FIT_CONTEXT_COLUMNS, "mean_loss", "level", "tilt")
        .agg(
            avg(loss).alias("loss"),
            *(total.alias(name) for name, total in sums.items()),
        )
        .groupBy(*_FIT_CONTEXT_COLUMNS, "mean_loss")
        .agg(F.min(struct("loss", "level", "tilt", *sums)).alias("best"))
        .select(*_FIT_CONTEXT_COLUMNS, "mean_loss", "best.*")
    )


def _propose_candidates(best_df: DataFrame) -> DataFrame:
    """Generate the next candidate lines and flag the areas whose loss has converged."""
    neg_grad0 = col("pull0")
    neg_grad1 = col("pull1")
    loss = col("loss")

    def compute_step(damping: Column) -> Column:
        a, b, c = (
            col(f"near{power}") + damping * col(f"far{power}") for power in range(3)
        )
        # With constant radiation, only the intercept can be updated.
        c = when(c > 0, c).otherwise(1.0)
        numerators = (c * neg_grad0 - b * neg_grad1, a * neg_grad1 - b * neg_grad0)
        return _line_struct(
            *(coalesce(try_divide(num, a * c - b * b), lit(0.0)) for num in numerators)
        )

    def apply_step(step: Column) -> Column:
        return _line_struct(col("level") + step["level"], col("tilt") + step["tilt"])

    newton_step = col("steps")[0]
    predicted_decrease = (
        newton_step["level"] * neg_grad0 + newton_step["tilt"] * neg_grad1
    ) / col("n_hours")
    improvement = least(F.abs(predicted_decrease), col("mean_loss") - loss)
    return best_df.withColumn(
        "steps", transform(lit(list(_DAMPING_FACTORS)), compute_step)
    ).select(
        *_FIT_CONTEXT_COLUMNS,
        loss.alias("mean_loss"),
        _line_struct(col("level"), col("tilt")).alias("line"),
        transform("steps", apply_step).alias("candidates"),
        (improvement <= loss * _RELATIVE_TOLERANCE).alias("is_done"),
    )
