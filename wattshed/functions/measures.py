"""Column expressions for computing and comparing physical quantities."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, cos, radians, sqrt, when

HOURS_PER_READING = 0.25
SECONDS_PER_HOUR = 3600
COMPARISON_DECIMALS = 6


def finite(value: Column) -> Column:
    """Replace NaN and infinity with null, so that null is the only missing value downstream."""
    return when(F.abs(value) < float("inf"), value)


def round_for_comparison(value: Column | str) -> Column:
    """Round a value so that floating-point sums compare equal regardless of summation order."""
    return F.round(value, COMPARISON_DECIMALS)


def has_changed(old_col: str, new_col: str) -> Column:
    """Check whether two values differ beyond the rounding tolerance, or exactly one is null."""
    exceeds_tolerance = F.abs(col(new_col) - col(old_col)) > 10**-COMPARISON_DECIMALS
    return coalesce(exceeds_tolerance, col(old_col).isNull() != col(new_col).isNull())


def all_not_null(*columns: str) -> Column:
    """Check whether all of the columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def wind_speed(eastward: Column, northward: Column) -> Column:
    """Return the magnitude of the wind vector."""
    return sqrt(eastward * eastward + northward * northward)


def hourly_joules_to_watts(hourly_joules: Column) -> Column:
    """Convert energy accumulated over one hour to mean power."""
    return hourly_joules / SECONDS_PER_HOUR


def energy_mwh(power_mw: Column | str) -> Column:
    """Aggregate quarter-hourly power readings in MW into total energy in MWh."""
    return F.sum(power_mw) * HOURS_PER_READING


def residual_load() -> Column:
    """Return load minus solar and wind generation, which is negative when they exceed the load."""
    return col("load_mw") - col("renewable_mw")


def cell_weight() -> Column:
    """Return the relative surface area of a grid cell, which decreases toward the poles."""
    return cos(radians("latitude"))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to a range, preserving nulls."""
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
