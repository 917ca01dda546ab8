"""Queries that build the warehouse, export reports and run the end-to-end refresh."""

from dataclasses import replace
from datetime import timedelta
from importlib.resources import files
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract

from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY
from wattshed.dataset import Dataset
from wattshed.functions.local_time import EVENING_PEAK_HOURS
from wattshed.jobs import publication, warehouse
from wattshed.jobs.analysis import (
    analyze,
    dashboard_metrics,
    load_analysis,
    update_export,
)
from wattshed.jobs.backfill import backfill, reconcile, fact_source_column
from wattshed.jobs.corrections import build_with_history, merge_into_warehouse
from wattshed.jobs.refresh import OutputPaths, RefreshPipeline
from wattshed.jobs.scenarios import compare_scenarios, read_scenarios
from wattshed.jobs.update import update
from wattshed.operators.columns import union_all
from wattshed.plans.inputs import LAST_FULL_LOAD, LAST_UPDATE, create_scratch_home
from wattshed.schemas import FACTS
from wattshed.settings import DEFAULTS, Settings
from wattshed.sources.feeds import Feeds
from wattshed.sources.folders import new_scratch_path
from wattshed.sources.scrub import scrub_files
from wattshed.sources.store import PARTITION_COLUMN, Store

STANDARD_SCENARIOS = ("standard", "top5", "two_years_utc")

MONTHLY_THRESHOLDS_REPORT = """
SELECT area_id,
       year(date_local) AS year,
       month(date_local) AS month,
       count(*) AS n_qh,
       count(coverage_ratio) AS n_coverage,
       count_if(coverage_ratio > :mid) AS n_above_mid,
       count_if(coverage_ratio > :high) AS n_above_high,
       max(coverage_ratio) AS max_coverage
FROM coverage_view
GROUP BY ALL
"""

WINTER_EVENINGS_REPORT = """
SELECT area_id,
       date_local,
       count(coverage_ratio) AS n_coverage,
       avg(coverage_ratio) AS mean_coverage,
       max(load_mw - renewable_mw) AS peak_residual_mw
FROM coverage_view
WHERE season = 'winter' AND hour BETWEEN :first_hour AND :last_hour
GROUP BY ALL
"""

SUMMER_WEATHER_REPORT = """
SELECT area_id,
       count(*) AS n_hours,
       avg(ssrd_w_m2) AS mean_ssrd_w_m2,
       avg(solar_mw) AS mean_solar_mw,
       avg(wind_speed_ms) AS mean_wind_speed_ms,
       avg(wind_mw) AS mean_wind_mw
FROM weather_hourly
WHERE season = 'summer'
GROUP BY ALL
"""


def _build_warehouse(dataset: Dataset, home: OutputPaths) -> warehouse.Warehouse:
    return warehouse.build_from_dataset(home.warehouse, dataset)


def build_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean, validate and write the star schema, and return control totals for each table."""
    return _build_warehouse(
        Dataset(spark, data_dir, settings), create_scratch_home(spark)
    ).describe()


def scrub_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the declared row count and the rows on uncorrupted pages per fact table and month."""
    home = create_scratch_home(spark)
    _build_warehouse(Dataset(spark, data_dir, settings), home)
    store = Store(spark, home.warehouse)
    partition_month = regexp_extract(
        "file", f"/{PARTITION_COLUMN}=([^/]+)/[^/]+$", 1
    ).cast("date")

    def scrub_table(table_name: str) -> DataFrame:
        table = warehouse.TABLES[table_name]
        file_stats_df = scrub_files(
            spark, store.locations(table), store.read(table).schema
        )
        return file_stats_df.withColumns(
            {"table_name": lit(table_name), "month_start": partition_month}
        )

    agg_exprs = (F.sum(name).alias(name) for name in ("n_rows", "n_sound"))
    return (
        union_all(map(scrub_table, FACTS))
        .groupBy("table_name", "month_start")
        .agg(*agg_exprs)
    )


def scan_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the warehouse and read the coverage view from its fact tables."""
    return _build_warehouse(
        Dataset(spark, data_dir, settings), create_scratch_home(spark)
    ).coverage()


def scan_warehouse_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the coverage view for the period's last local month, using partition pruning."""
    dwh = _build_warehouse(
        Dataset(spark, data_dir, settings), create_scratch_home(spark)
    )
    return dwh.between(
        settings.period.end.replace(day=1), settings.period.end
    ).coverage()


def winter_evenings_sql_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a SQL report of coverage per winter evening; the season filter prunes other months."""
    query_params = dict(zip(["first_hour", "last_hour"], EVENING_PEAK_HOURS))
    dwh = _build_warehouse(
        Dataset(spark, data_dir, settings), create_scratch_home(spark)
    )
    return dwh.run_report("winter_evenings", WINTER_EVENINGS_REPORT, query_params)


def summer_weather_sql_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a SQL report of the zoom region's summer weather and output.

    The season filter prunes the other months from both the weather and generation tables.
    """
    dwh = _build_warehouse(
        Dataset(spark, data_dir, settings), create_scratch_home(spark)
    )
    return dwh.run_report("summer_weather", SUMMER_WEATHER_REPORT)


def warehouse_sql_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a parameterised SQL report of quarter-hours above two coverage thresholds per month."""
    query_params = {
        "mid": settings.thresholds.coverage_mid_threshold,
        "high": settings.thresholds.coverage_high_threshold,
    }
    dwh = _build_warehouse(
        Dataset(spark, data_dir, settings), create_scratch_home(spark)
    )
    return dwh.run_report("monthly_thresholds", MONTHLY_THRESHOLDS_REPORT, query_params)


def merge_generation_corrections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the last full load's solar and wind, upsert later readings, and return the changes."""
    dataset = Dataset(spark, data_dir, settings)
    warehouse_path = create_scratch_home(spark).warehouse
    build_with_history(
        warehouse_path,
        replace(dataset, fetched_before=LAST_FULL_LOAD),
        ["fact_generation"],
    )
    incremental_dataset = replace(dataset, fetched_since=LAST_FULL_LOAD)
    return merge_into_warehouse(
        warehouse_path, incremental_dataset
    ).generation_changes()


def reconcile_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the values that differ between the last full load's warehouse and current feeds."""
    dataset = Dataset(spark, data_dir, settings)
    home = create_scratch_home(spark)
    _build_warehouse(replace(dataset, fetched_before=LAST_FULL_LOAD), home)
    return reconcile(home.warehouse, dataset)


def backfill_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the 365 days before the last full load; return all rows with `is_backfilled`."""
    dataset = Dataset(spark, data_dir, settings)
    home = create_scratch_home(spark)
    _build_warehouse(replace(dataset, fetched_before=LAST_FULL_LOAD), home)
    start_date, end_date = (
        LAST_FULL_LOAD.date() - timedelta(days) for days in (365, 1)
    )
    join_keys = [*AREA_TIMESTAMP_KEY, "region", "source"]
    backfilled_keys_df = (
        backfill(home.warehouse, dataset.between(start_date, end_date))
        .select(join_keys)
        .distinct()
    )
    dwh = warehouse.Warehouse(spark, home.warehouse)
    facts_df = union_all(
        dwh.table(table_name).select(
            *AREA_TIMESTAMP_KEY,
            "region",
            fact_source_column(table_name),
            col(schema.control_measure).alias("main_value"),
        )
        for table_name, schema in FACTS.items()
    )
    flagged_df = facts_df.join(
        backfilled_keys_df.withColumn("is_backfilled", lit(True)), join_keys, "left"
    )
    return flagged_df.fillna({"is_backfilled": False})


def analyze_and_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the warehouse's 17 reports as CSV and return the headline metrics written as JSON."""
    home = create_scratch_home(spark)
    return analyze(
        _build_warehouse(Dataset(spark, data_dir, settings), home), home.reports
    ).headlines


def load_dashboard_data(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all dashboard metrics, read from the exported reports."""
    home = create_scratch_home(spark)
    analyze(_build_warehouse(Dataset(spark, data_dir, settings), home), home.reports)
    return dashboard_metrics(load_analysis(spark, home.reports, home.warehouse))


def load_results(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all dashboard metrics, recomputed from the warehouse when no export exists."""
    home = create_scratch_home(spark)
    _build_warehouse(Dataset(spark, data_dir, settings), home)
    return dashboard_metrics(load_analysis(spark, home.reports, home.warehouse))


def export_results(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the reports directly from the feeds and return the row count of each CSV."""
    reports = analyze(
        Dataset(spark, data_dir, settings), create_scratch_home(spark).reports
    ).reports
    return union_all(
        df.agg(lit(name).alias("report"), count("area_id").alias("n_rows"))
        for name, df in reports.items()
    )


def export_headlines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export directly from the feeds and read the headline JSON back as a dashboard would."""
    home = create_scratch_home(spark)
    analyze(Dataset(spark, data_dir, settings), home.reports)
    return load_analysis(spark, home.reports, home.warehouse).headlines


def headlines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 34 headline metrics, one row per area and metric, without exporting them."""
    headlines_df = analyze(Dataset(spark, data_dir, settings)).headlines
    return headlines_df.unpivot("area_id", None, "metric", "metric_value")


def end_to_end_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run every stage from ingestion to report export and return a summary per area."""
    return RefreshPipeline(
        Feeds(spark, data_dir), create_scratch_home(spark), settings
    ).run()["analyze"]


def update_warehouse_and_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply two incremental updates to the warehouse and export; return the restated headlines."""
    dataset = Dataset(spark, data_dir, settings)
    home = create_scratch_home(spark)
    initial_dwh = build_with_history(
        home.warehouse, replace(dataset, fetched_before=LAST_FULL_LOAD)
    )
    analyze(initial_dwh, home.reports)
    run_dfs = []
    for run_no, (since, before) in enumerate(
        pairwise([LAST_FULL_LOAD, LAST_UPDATE, None]), 1
    ):
        restated_df = update(
            home, replace(dataset, fetched_since=since, fetched_before=before)
        )
        run_dfs.append(restated_df.select(lit(run_no).alias("run_no"), "*"))
    return union_all(run_dfs)


def update_export_by_area(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all dashboard metrics after the last update, flagging the recomputed areas."""
    dataset = Dataset(spark, data_dir, settings)
    home = create_scratch_home(spark)
    initial_dwh = build_with_history(
        home.warehouse, replace(dataset, fetched_before=LAST_UPDATE)
    )
    analyze(initial_dwh, home.reports)
    merge_into_warehouse(home.warehouse, replace(dataset, fetched_since=LAST_UPDATE))
    recomputed_areas_df = update_export(
        warehouse.Warehouse(spark, home.warehouse), home.reports
    )
    metrics_df = dashboard_metrics(
        load_analysis(spark, home.reports, home.warehouse, False)
    )
    flagged_df = metrics_df.join(
        recomputed_areas_df.withColumn("is_recomputed", lit(True)), "area_id", "left"
    )
    return flagged_df.fillna({"is_recomputed": False}).select(
        *metrics_df.columns, "is_recomputed"
    )


def publish_bi_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the last full load, replace it with all data, and return published control totals."""
    dataset = Dataset(spark, data_dir, settings)
    home = create_scratch_home(spark)
    output_path = new_scratch_path(spark, "publication")
    for snapshot in (replace(dataset, fetched_before=LAST_FULL_LOAD), dataset):
        publication.publish(analyze(_build_warehouse(snapshot, home)), output_path)
    return publication.compute_control_totals(
        publication.load_publication(spark, output_path)
    )


def compare_study_settings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare key metrics under standard settings, stricter percentiles and two UTC years."""
    scenarios_dir = files(__package__) / "scenarios"
    scenarios = read_scenarios(
        scenarios_dir / f"{name}.toml" for name in STANDARD_SCENARIOS
    )
    if settings not in scenarios.values():
        scenarios["given"] = settings
    return compare_scenarios(
        spark, data_dir, scenarios, create_scratch_home(spark).root
    )
