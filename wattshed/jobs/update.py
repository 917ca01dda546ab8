"""Incremental update: merge new rows, refresh the exports and report headline metric changes."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from wattshed.dataset import Dataset
from wattshed.functions.measures import has_changed
from wattshed.jobs.analysis import HEADLINES_TABLE, load_analysis, update_export
from wattshed.jobs.corrections import (
    add_history,
    list_facts_with_history,
    merge_into_warehouse,
)
from wattshed.jobs.refresh import OutputPaths
from wattshed.jobs.warehouse import Warehouse
from wattshed.sources.store import Store

logger = logging.getLogger(__name__)


def update(paths: OutputPaths, dataset: Dataset) -> DataFrame:
    """Merge a dataset into the warehouse and recompute the export for the affected areas.

    Returns each area's old and new headline metrics, with a `status` of new, restated or same.
    The merge and the export commit separately, in that order, and both are idempotent. A warehouse
    without history tables is first backfilled from the full dataset, ignoring `fetched_since`.
    """
    spark = dataset.spark
    previous_analysis = load_analysis(
        spark, paths.reports, paths.warehouse, with_weather_hourly=False
    )
    if list_facts_with_history(Store(spark, paths.warehouse)):
        merge_into_warehouse(paths.warehouse, dataset)
    else:
        logger.info(
            "rebuilding %s once, with the history that merges need", paths.warehouse
        )
        add_history(paths.warehouse, replace(dataset, fetched_since=None))
    update_export(Warehouse(spark, paths.warehouse), paths.reports)
    return compute_restatements(
        previous_analysis.headlines, Store(spark, paths.reports).read(HEADLINES_TABLE)
    )


def compute_restatements(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per area and metric in the new headlines, with its old value and status."""
    old_metrics_df = old_df.unpivot("area_id", None, "metric", "old_value").withColumn(
        "is_known", lit(True)
    )
    status = (
        when(col("is_known").isNull(), "new")
        .when(has_changed("old_value", "new_value"), "restated")
        .otherwise("same")
    )
    return (
        new_df.unpivot("area_id", None, "metric", "new_value")
        .join(old_metrics_df, ["area_id", "metric"], "left")
        .select("area_id", "metric", "old_value", "new_value", status.alias("status"))
    )
