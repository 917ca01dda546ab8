"""Complementarity reports: whether solar and wind output offset each other."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, when

from wattshed.functions.measures import all_not_null, round_for_comparison
from wattshed.functions.statistics import pearson


def _mix(df: DataFrame, keys: list[str]) -> DataFrame:
    # Dividing by a total that is only floating-point noise would give a huge, meaningless share.
    nonzero_total = when(round_for_comparison("renewable_mw") != 0, col("renewable_mw"))
    return (
        df.filter(all_not_null("solar_mw", "wind_mw"))
        .groupBy(*keys)
        .agg(
            pearson("solar_mw", "wind_mw").alias("corr_solar_wind"),
            avg(col("solar_mw") / nonzero_total).alias("solar_share_of_renewable"),
            avg(col("wind_mw") / nonzero_total).alias("wind_share_of_renewable"),
        )
    )


def overall(df: DataFrame) -> DataFrame:
    """Compute the solar-wind correlation and each source's mean share of their sum, per area."""
    return _mix(df, ["area_id"])


def by_season(df: DataFrame) -> DataFrame:
    """Compute the solar-wind correlation and each source's mean share, per area and season."""
    return _mix(df, ["area_id", "season"])


def regional(pairs_df: DataFrame) -> DataFrame:
    """Compute the correlation of one region's paired solar and wind readings, per area."""
    return pairs_df.groupBy("area_id").agg(
        count_if(all_not_null("solar_mw", "wind_mw")).alias("n_pairs"),
        pearson("solar_mw", "wind_mw").alias("corr_solar_wind"),
    )
