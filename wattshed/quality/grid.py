"""Temporal and spatial completeness checks for the weather grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from wattshed.cleaning.regions import BOX_EDGES, CELL_KEY, is_in_box
from wattshed.errors import SettingsError
from wattshed.functions.instants import utc_month
from wattshed.functions.measures import cell_weight, finite
from wattshed.quality.strict import fail_on_any
from wattshed.settings import Period
from wattshed.sources.feeds import GRID_VARIABLES
from wattshed.sources.folders import checkpoint


def month_completeness(cells_df: DataFrame, period: Period) -> DataFrame:
    """Count non-null values per area and UTC month of the period.

    A month is complete if every grid variable has at least one value.
    """
    count_columns = [f"n_{name}" for name in GRID_VARIABLES]
    month = utc_month("valid_time")
    month_in_period = when(month.between(period.first_month, period.end), month)
    totals = struct(
        count("*").alias("n_times"),
        *(F.sum(name).alias(name) for name in count_columns),
    )
    monthly_counts_df = (
        cells_df.groupBy("area_id", "valid_time")
        .agg(*(count(name).alias(f"n_{name}") for name in GRID_VARIABLES))
        .groupBy("area_id", month_in_period.alias("month"))
        .agg(totals.alias("totals"))
    )
    # The collected list is bounded: each area has at most one entry per month of the period.
    map_entries = collect_list(
        when(col("month").isNotNull(), struct("month", "totals"))
    )
    expected_months = sequence(
        lit(period.first_month), lit(period.end), expr("INTERVAL 1 MONTH")
    )
    month_totals = try_element_at("by_month", "month_start")
    return (
        monthly_counts_df.groupBy("area_id")
        .agg(map_from_entries(map_entries).alias("by_month"))
        .withColumn("month_start", explode(expected_months))
        .select(
            "area_id",
            "month_start",
            *(
                zeroifnull(month_totals[name]).alias(name)
                for name in ["n_times", *count_columns]
            ),
        )
        .withColumn("is_complete", least(*count_columns) > 0)
    )


def validate_box_bounds(boxes_df: DataFrame) -> None:
    """Raise `SettingsError` unless every bounding box has four finite edges."""
    finite_edges = array_compact(array(*(finite(col(edge)) for edge in BOX_EDGES)))
    invalid_df = boxes_df.filter(size(finite_edges) < len(BOX_EDGES))
    fail_on_any(invalid_df, "a box needs four numbers", SettingsError)


def check_boxes(
    cells_df: DataFrame, boxes_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Report the count, extent and total weight of the grid cells in each bounding box.

    Boxes in areas with no cells are omitted. If `strict`, raise when a reported box is empty.
    """
    in_box = is_in_box("box")
    extent_aggs = [
        agg_func(when(in_box, col(axis))).alias(f"{prefix}_{axis}")
        for axis in ("latitude", "longitude")
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    report_df = (
        cells_df.select(*CELL_KEY)
        .distinct()
        .join(boxes_df.alias("box"), "area_id")
        .groupBy("box_id", "area_id", "region")
        .agg(
            count_if(in_box).alias("n_cells"),
            (count_if(in_box) == 0).alias("is_empty"),
            *extent_aggs,
            F.sum(when(in_box, cell_weight())).alias("weight_sum"),
        )
    )
    if strict:
        report_df = checkpoint(report_df)
        empty_boxes_df = report_df.filter("is_empty").select(
            "box_id", "area_id", "region"
        )
        fail_on_any(empty_boxes_df, "boxes that cover no grid cell")
    return report_df
