"""Peak reports: whether solar output coincides with peak load. All take the coverage view."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
    max_by,
    median,
    struct,
    try_divide,
    unix_micros,
    when,
)

from wattshed.functions.measures import all_not_null
from wattshed.functions.statistics import mean_where, pearson, fraction_true
from wattshed.operators.joins import materialize_lookup
from wattshed.operators.order_statistics import (
    aggregate_with_order_statistics,
    upper_tail_limit,
)
from wattshed.reports.coverage import (
    POWER_COLUMNS,
    mean_coverage,
    mean_power_aggregates,
)
from wattshed.settings import Thresholds

# Summer hour bands in display order, as inclusive ranges of local hours. Each hour is assigned to
# the first matching band.
HOUR_BANDS = {"midday": (11, 15), "evening": (17, 20), "other": (0, 23)}


def _filter_summer(coverage_df: DataFrame) -> DataFrame:
    return coverage_df.filter(col("season") == "summer")


def filter_complete_summer_rows(coverage_df: DataFrame) -> DataFrame:
    """Keep summer rows with non-null load, solar and wind, the only rows `summer_peaks` reads."""
    return _filter_summer(coverage_df).filter(all_not_null(*POWER_COLUMNS))


def _load_correlations() -> list[Column]:
    return [
        pearson("solar_mw", "load_mw").alias("corr_solar_load"),
        pearson("wind_mw", "load_mw").alias("corr_wind_load"),
    ]


def summer_peaks(
    coverage_df: DataFrame,
    thresholds: Thresholds = Thresholds(),
    largest_group: int | None = None,
) -> DataFrame:
    """Compare output and coverage between peak and off-peak summer quarter-hours, per area.

    Peaks are defined by percent rank, so ties get the same class and a constant load has no peak.
    If given, `largest_group` must be an upper bound on the number of summer rows per area.
    """
    summer_df = filter_complete_summer_rows(coverage_df)
    order_stats = {"limit": upper_tail_limit("load_mw", thresholds.peak_load_quantile)}
    limits_df = materialize_lookup(
        aggregate_with_order_statistics(
            summer_df, ["area_id"], order_stats, largest_group=largest_group
        )
    )
    is_peak = col("load_mw") > col("limit")[0]
    measures = {
        "solar_mw": col("solar_mw"),
        "wind_mw": col("wind_mw"),
        "load_mw": col("load_mw"),
        "solar_load_share": try_divide("solar_mw", "load_mw"),
        "coverage": col("coverage_ratio"),
    }
    means = [
        mean_where(condition, measure).alias(f"{name}_{load_class}")
        for name, measure in measures.items()
        for load_class, condition in (("peak", is_peak), ("offpeak", ~is_peak))
    ]
    return (
        summer_df.join(limits_df, "area_id")
        .groupBy("area_id")
        .agg(*means, *_load_correlations())
    )


def load_correlation_by_season(coverage_df: DataFrame) -> DataFrame:
    """Compute the correlations of solar and wind with load, per area and season."""
    complete_df = coverage_df.filter(all_not_null(*POWER_COLUMNS))
    return complete_df.groupBy("area_id", "season").agg(*_load_correlations())


def daily_peak_hours(coverage_df: DataFrame) -> DataFrame:
    """Find the peak load and solar hours per area and summer day, taking the earliest on ties."""

    def get_peak_hour(column: str) -> Column:
        return max_by("hour", struct(column, -unix_micros("datetime_utc")))

    return (
        _filter_summer(coverage_df)
        .filter(all_not_null("load_mw", "solar_mw"))
        .groupBy("area_id", "date_local")
        .agg(
            get_peak_hour("load_mw").alias("hour_max_load"),
            get_peak_hour("solar_mw").alias("hour_max_solar"),
        )
    )


def daily_peak_coincidence(coverage_df: DataFrame) -> DataFrame:
    """Summarize the gap in hours between the daily load and solar peaks in summer, per area."""
    hour_gap = F.abs(col("hour_max_load") - col("hour_max_solar"))
    return (
        daily_peak_hours(coverage_df)
        .groupBy("area_id")
        .agg(
            count("*").alias("n_days"),
            fraction_true(hour_gap == 0).alias("share_same_hour"),
            avg(hour_gap).alias("mean_abs_hour_gap"),
            # The built-in median keeps one counter per distinct value, so at most 24 here.
            median(hour_gap).alias("median_abs_hour_gap"),
            avg("hour_max_load").alias("mean_hour_max_load"),
            avg("hour_max_solar").alias("mean_hour_max_solar"),
        )
    )


def summer_hour_band(coverage_df: DataFrame) -> DataFrame:
    """Compute mean summer load, output and coverage per area and hour band."""
    band = coalesce(
        *(
            when(col("hour").between(*hour_range), name)
            for name, hour_range in HOUR_BANDS.items()
        )
    )
    band_order = array_position(lit(list(HOUR_BANDS)), band).cast("int")
    return (
        _filter_summer(coverage_df)
        .groupBy("area_id", band.alias("hour_band"), band_order.alias("band_order"))
        .agg(*mean_power_aggregates(), mean_coverage())
    )
