"""Aggregate functions that return null when undefined, instead of NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, stddev_pop, try_divide, when

# Relative differences below this tolerance are treated as floating-point noise.
NOISE_TOLERANCE = 1e-13


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_non_constant(value: Column | str) -> Column:
    """Check whether the values in a group vary by more than floating-point noise.

    Variance is unreliable here: merging partial aggregates leaves it just above 0 for a constant.
    """
    min_value, max_value = F.min(value), F.max(value)
    return max_value - min_value > F.abs(max_value) * NOISE_TOLERANCE


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant."""
    x, y = _to_column(x), _to_column(y)
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    stddev_product = stddev_pop(paired_x) * stddev_pop(paired_y)
    return when(
        is_non_constant(paired_x) & is_non_constant(paired_y),
        try_divide(covar_pop(x, y), stddev_product),
    )


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Return the weighted mean, excluding null values and their weights."""
    value = _to_column(value)
    weight = _to_column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def fraction_true(condition: Column | str) -> Column:
    """Return the fraction of rows where the condition is true, ignoring nulls."""
    return avg(_to_column(condition).cast("int"))


def mean_where(condition: Column | str, value: Column | str) -> Column:
    """Return the mean of a value over the rows that meet a condition."""
    return avg(when(_to_column(condition), _to_column(value)))
