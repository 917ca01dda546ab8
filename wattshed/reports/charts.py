"""Reshape reports into the tables plotted by the dashboard charts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    initcap,
    least,
    lit,
    row_number,
    try_divide,
    when,
)

from wattshed.functions.local_time import season_order
from wattshed.functions.measures import all_not_null
from wattshed.functions.statistics import is_non_constant
from wattshed.operators.columns import explode_variants
from wattshed.operators.joins import materialize_lookup
from wattshed.reports.headlines import HEADLINE_HOURS
from wattshed.reports.sensitivity import unpivot_by_source
from wattshed.sources.feeds import SOURCES

DENSITY_BINS = 42


def coverage_heatmap(by_hour_season_df: DataFrame) -> DataFrame:
    """Pivot coverage percentages to one row per area and season and one column per local hour."""
    percent = col("mean_coverage") * 100
    return (
        by_hour_season_df.filter(percent.isNotNull())
        .groupBy("area_id", "season", season_order().alias("season_order"))
        .agg(
            *(
                F.max(when(col("hour") == h, percent)).alias(f"h{h:02d}")
                for h in range(24)
            )
        )
    )


def hourly_profile(by_hour_season_df: DataFrame) -> DataFrame:
    """Return each season's mean hourly load and stacked solar and wind, with plot positions."""
    # Each window partition (one area) has at most 96 rows.
    position_window = Window.partitionBy("area_id").orderBy(season_order(), "hour")
    headline_hour = coalesce(
        *(
            when(col("season") == season, hour)
            for season, hour in HEADLINE_HOURS.items()
        )
    )
    return by_hour_season_df.select(
        "area_id",
        "season",
        "hour",
        season_order().alias("season_order"),
        row_number().over(position_window).alias("position"),
        "mean_coverage",
        "mean_load_mw",
        "mean_solar_mw",
        "mean_wind_mw",
        (col("mean_solar_mw") + col("mean_wind_mw")).alias("stacked_mw"),
        col("hour").eqNullSafe(headline_hour).alias("is_marked"),
    )


def _season_chart(
    report_df: DataFrame, chart_name: str, **columns_by_source: str
) -> DataFrame:
    return report_df.select(
        "area_id",
        lit(chart_name).alias("chart"),
        "season",
        season_order().alias("season_order"),
        explode_variants(
            {"source": lit(source), "chart_value": col(column)}
            for source, column in columns_by_source.items()
        ),
    )


def weather_correlation_bars(sensitivity_by_season_df: DataFrame) -> DataFrame:
    """Return the correlation between output and weather, one bar per season and source."""
    return _season_chart(
        sensitivity_by_season_df,
        "weather_corr",
        solar="corr_solar_ssrd",
        wind="corr_wind_speed",
    )


def generation_mix_bars(complementarity_by_season_df: DataFrame) -> DataFrame:
    """Return the share of renewable output, one bar per season and source."""
    return _season_chart(
        complementarity_by_season_df,
        "mix",
        solar="solar_share_of_renewable",
        wind="wind_share_of_renewable",
    )


def peak_comparison_bars(summer_peaks_df: DataFrame) -> DataFrame:
    """Return four bars per area: mean solar and wind output at summer peak and off-peak load."""
    return summer_peaks_df.select(
        "area_id",
        explode_variants(
            {
                "load_class": lit(load_class),
                "source": lit(source),
                "mean_mw": col(f"{source}_mw_{load_class}"),
            }
            for load_class in ("peak", "offpeak")
            for source in SOURCES
        ),
    )


def stress_hour_bars(stress_by_hour_df: DataFrame) -> DataFrame:
    """Return the stress count and its share of the area total, one bar per local hour."""
    area_total = F.sum("n_stress").over(Window.partitionBy("area_id"))
    return stress_by_hour_df.select(
        "area_id",
        "hour",
        "is_evening",
        "n_stress",
        try_divide("n_stress", area_total).alias("share_of_stress"),
    )


def coverage_bars(by_season_df: DataFrame, summer_hour_band_df: DataFrame) -> DataFrame:
    """Return mean coverage by season and by hour band, in display rather than alphabetical order."""

    def select_bars(report_df: DataFrame, axis: str, sort_order: Column) -> DataFrame:
        return report_df.select(
            "area_id",
            lit(axis).alias("axis"),
            col(axis).alias("category"),
            initcap(axis).alias("label"),
            sort_order.alias("category_order"),
            "mean_coverage",
        )

    return (
        select_bars(by_season_df, "season", season_order())
        .unionByName(select_bars(summer_hour_band_df, "hour_band", col("band_order")))
        .orderBy("area_id", "axis", "category_order")
    )


def weather_output_density(
    hourly_df: DataFrame, n_bins: int = DENSITY_BINS
) -> DataFrame:
    """Count hours in a 2D histogram of weather (x) against output (y), per area and source."""
    keys = ["area_id", "source"]
    axes = {"x_bin": "weather", "y_bin": "output"}
    points_df = unpivot_by_source(hourly_df).filter(all_not_null(*axes.values()))
    extents_df = points_df.groupBy(*keys).agg(
        *(F.min(axis).alias(f"{axis}_start") for axis in axes.values()),
        *(
            when(is_non_constant(axis), F.max(axis) - F.min(axis)).alias(
                f"{axis}_length"
            )
            for axis in axes.values()
        ),
    )

    def assign_bin(axis: str) -> Column:
        # Round so that floating-point error cannot move a value on a bin edge into the lower bin.
        scaled = F.round(
            n_bins * (col(axis) - col(f"{axis}_start")) / col(f"{axis}_length"), 9
        )
        return least(floor(coalesce(scaled, lit(0))) + 1, lit(n_bins)).cast("int")

    return (
        points_df.join(materialize_lookup(extents_df), keys)
        .groupBy(*keys, *(assign_bin(axis).alias(name) for name, axis in axes.items()))
        .agg(count("*").alias("n_hours"))
    )
