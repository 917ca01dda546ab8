"""Run the standard reports, export them and load them for a dashboard."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from wattshed.dataset import Dataset
from wattshed.errors import MissingInputError, failing_as_report
from wattshed.jobs.warehouse import Warehouse
from wattshed.operators.columns import union_all
from wattshed.reports.catalog import REPORTS, ReportInputs
from wattshed.reports.headlines import headlines
from wattshed.session import run_concurrently
from wattshed.settings import Settings, Thresholds
from wattshed.sources.checksums import find_modified_tables, compute_text_checksums
from wattshed.sources.store import Store, Table

logger = logging.getLogger(__name__)

REPORT_TABLES = {
    name: Table(name, "csv", order=("area_id", *report.keys))
    for name, report in REPORTS.items()
}
HEADLINES_TABLE = Table("headlines", "json")

_EXPORTED_TABLES = (*REPORT_TABLES.values(), HEADLINES_TABLE)


@dataclass(frozen=True)
class Analysis:
    """Reports keyed by name, one row of headline metrics per area, and the settings used.

    `weather_hourly` is None if it was not requested or is unavailable.
    """

    reports: dict[str, DataFrame]
    headlines: DataFrame
    settings: Settings
    weather_hourly: DataFrame | None


def analyze(
    source: Warehouse | Dataset,
    output: str | None = None,
    thresholds: Thresholds | None = None,
) -> Analysis:
    """Compute all reports and the headlines, and export them if `output` is given.

    The thresholds default to those of the source. An export contains one CSV per report, one JSON
    object per area, and its settings as metadata. It atomically replaces the previous export, so
    readers never see a mix of reports computed with different thresholds.
    """
    edition = source.edition if isinstance(source, Warehouse) else None
    return run_reports(
        build_report_inputs(source, thresholds), source.settings, output, edition
    )


def build_report_inputs(
    source: Warehouse | Dataset, thresholds: Thresholds | None = None
) -> ReportInputs:
    """Build the inputs shared by all reports, so they are computed only once."""
    thresholds = thresholds or source.settings.thresholds
    if isinstance(source, Warehouse):
        powers = source.stored_powers()
        views = (
            source.coverage(powers),
            source.weather_hourly(powers),
            source.source_pairs(powers),
        )
        return ReportInputs.prepare(*views, thresholds, view_is_stored=True)
    return ReportInputs.prepare(
        source.coverage(), source.weather_hourly(), source.source_pairs(), thresholds
    )


def run_reports(
    inputs: ReportInputs,
    settings: Settings,
    output: str | None = None,
    edition: dict | None = None,
    areas_df: DataFrame | None = None,
    beside: Analysis | None = None,
) -> Analysis:
    """Run `analyze` on prepared inputs, whose thresholds override those in `settings`.

    The export records the `edition` of the source warehouse. If the inputs cover only the areas in
    `areas_df`, the exported rows of all other areas are preserved. `beside` is an optional export
    of the same views with other thresholds; reports unaffected by the change are copied from it.
    """
    spark = inputs.view.sparkSession
    thresholds = inputs.thresholds
    settings = replace(settings, thresholds=thresholds)
    store = Store(spark, output) if output else None

    def export_table(table: Table, df: DataFrame) -> DataFrame:
        if areas_df is not None:
            df = df.unionByName(
                store.read(table).join(areas_df, "area_id", "left_anti")
            )
        return store.overwrite(table, df) if store else df

    def run_report(name: str) -> DataFrame:
        with failing_as_report(name):
            if beside and REPORTS[name].is_same_under(
                beside.settings.thresholds, thresholds
            ):
                return export_table(REPORT_TABLES[name], beside.reports[name])
            return export_table(REPORT_TABLES[name], REPORTS[name].compute(inputs))

    reports = run_concurrently(
        spark, {name: partial(run_report, name) for name in REPORTS}
    )
    headlines_df = headlines(reports)
    if areas_df is not None:
        headlines_df = headlines_df.join(areas_df, "area_id", "left_semi")
    headlines_df = export_table(HEADLINES_TABLE, headlines_df)
    if store:
        table_paths = {table.name: store.locations(table) for table in _EXPORTED_TABLES}
        checksums = compute_text_checksums(spark, table_paths)
        store.commit(**settings.to_dict(), warehouse=edition, checksums=checksums)
        for table in _EXPORTED_TABLES:
            logger.info("exported %s", *store.locations(table))
    return Analysis(reports, headlines_df, settings, inputs.hourly)


def find_checksum_mismatches(store: Store) -> list[str]:
    """Return the export folders whose file sizes are unchanged but whose checksums differ."""
    intact_tables = _get_intact_tables(store)
    modified_tables = (
        table
        for table in _EXPORTED_TABLES
        if table not in intact_tables and store.is_intact(table)
    )
    return [path for table in modified_tables for path in store.locations(table)]


def _get_intact_tables(store: Store) -> set[Table]:
    """Return the exported tables that pass both file size and checksum validation."""
    candidate_paths = {
        table.name: store.locations(table)
        for table in _EXPORTED_TABLES
        if store.is_intact(table)
    }
    intact_names = candidate_paths.keys() - find_modified_tables(
        store.spark, candidate_paths, store.notes.get("checksums", {})
    )
    return {table for table in _EXPORTED_TABLES if table.name in intact_names}


def update_export(warehouse: Warehouse, output: str) -> DataFrame:
    """Incrementally refresh an export with its stored thresholds and return the recomputed areas.

    No report aggregates across areas, so only areas changed by merges since the last export are
    read from the warehouse. Rows for other areas are carried over, and all reports are still updated
    in one commit. An export that is missing, corrupt or from another build is fully rebuilt.
    """
    store = Store(warehouse.spark, output)
    thresholds = Settings.from_notes(store.notes).thresholds if store.version else None
    stale_areas_df = warehouse.areas_changed_since(store.notes.get("warehouse"))
    if stale_areas_df is None or _get_intact_tables(store) != set(_EXPORTED_TABLES):
        logger.info("exporting all areas, as %s cannot be updated in part", output)
        analyze(warehouse, output, thresholds)
        return warehouse.table("dim_region").select("area_id").distinct()
    if not stale_areas_df.isEmpty():
        inputs = build_report_inputs(warehouse.of_areas(stale_areas_df), thresholds)
        run_reports(
            inputs, warehouse.settings, output, warehouse.edition, stale_areas_df
        )
    return stale_areas_df


def load_analysis(
    spark: SparkSession,
    output: str,
    warehouse_root: str,
    with_weather_hourly: bool = True,
) -> Analysis:
    """Load an export with its schemas and settings, plus the hourly weather if a warehouse exists.

    If a report required by the dashboard has a missing or modified file, all reports are
    recomputed from the warehouse using the export's thresholds, without writing anything. Missing
    or corrupt headlines are rebuilt from the reports.
    """
    store = Store(spark, output)
    intact_tables = _get_intact_tables(store)
    settings = Settings.from_notes(store.notes)
    has_headlines = HEADLINES_TABLE in intact_tables
    intact_reports = {
        name: table for name, table in REPORT_TABLES.items() if table in intact_tables
    }
    missing_reports = [
        name
        for name, report in REPORTS.items()
        if name not in intact_reports
        and (report.on_dashboard or (report.for_headlines and not has_headlines))
    ]
    try:
        warehouse = Warehouse(spark, warehouse_root)
    except MissingInputError as error:
        if missing_reports:
            raise MissingInputError(
                f"{output} lacks the report {missing_reports[0]}, and {error}"
            ) from error
        warehouse = None
    if missing_reports:
        logger.info(
            "recomputing from the warehouse: %s lacks %s",
            output,
            ", ".join(missing_reports),
        )
        thresholds = settings.thresholds if store.version else None
        recomputed = analyze(warehouse, thresholds=thresholds)
        return (
            recomputed
            if with_weather_hourly
            else replace(recomputed, weather_hourly=None)
        )
    hourly_weather_df = (
        warehouse.weather_hourly() if warehouse and with_weather_hourly else None
    )
    reports = {name: store.read(table) for name, table in intact_reports.items()}
    headlines_df = store.read(HEADLINES_TABLE) if has_headlines else headlines(reports)
    return Analysis(reports, headlines_df, settings, hourly_weather_df)


def dashboard_metrics(analysis: Analysis) -> DataFrame:
    """Unpivot the dashboard reports into one long-format table with a row per metric value."""

    def unpivot_report(name: str, key_cols: tuple[str, ...]) -> DataFrame:
        report_df = analysis.reports[name]
        value_dtypes = report_df.drop("area_id", *key_cols).dtypes
        metric_cols = [
            column
            for column, data_type in value_dtypes
            if data_type in ("bigint", "double")
        ]
        row_key = concat_ws("/", *key_cols) if key_cols else lit("all")
        return report_df.select(
            lit(name).alias("report"),
            "area_id",
            row_key.alias("row_key"),
            *(col(metric).cast("double") for metric in metric_cols),
        ).unpivot(
            ["report", "area_id", "row_key"], metric_cols, "metric", "metric_value"
        )

    return union_all(
        unpivot_report(name, report.keys)
        for name, report in REPORTS.items()
        if report.on_dashboard
    )
