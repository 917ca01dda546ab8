"""Streaming jobs for the load, solar and wind feeds.

Each job uses the same transformations as the batch jobs, so the final rows do not depend on
arrival order, micro-batch boundaries or restarts.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wattshed.cleaning import views
from wattshed.cleaning.readings import (
    AREA_TIMESTAMP_KEY,
    MEASUREMENT_KEY,
    filter_valid_readings,
    build_generation_fact,
    build_load_fact,
    get_latest_region_readings,
    filter_readings_by_region,
    standardise,
    standardise_with_prefilter,
)
from wattshed.dataset import Dataset
from wattshed.functions.instants import HOUR, time_bucket_start
from wattshed.jobs import series_ingest
from wattshed.jobs.incremental import IncrementalView, VersionedTable
from wattshed.operators.columns import union_all
from wattshed.operators.spread import PartitionPlan
from wattshed.operators.versions import VERSION_COLUMNS
from wattshed.reports.stress import breaches_limits, compute_historical_limits
from wattshed.settings import DEFAULTS, Bounds, Settings
from wattshed.sources.feeds import KINDS, SOURCES, Feeds
from wattshed.sources.folders import checkpoint
from wattshed.sources.store import Store, Table
from wattshed.streaming.runner import StreamJob

LOAD = VersionedTable("fact_load", AREA_TIMESTAMP_KEY)
HOURLY_GENERATION = VersionedTable("hourly_generation", ("area_id", "hour_utc"))
COVERAGE = VersionedTable("coverage", AREA_TIMESTAMP_KEY)
ALERTS = VersionedTable("stress_alerts", AREA_TIMESTAMP_KEY)
LIMITS = Table("stress_limits")

_LOGGED_COLUMNS = (*MEASUREMENT_KEY, *VERSION_COLUMNS, "measured_mw")


def read_readings_stream(feeds: Feeds, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Union the given feeds into one stream of standardised readings."""
    return union_all(
        standardise(feeds.stream(f"{kind}_readings"), kind) for kind in kinds
    )


def read_valid_readings_stream(
    feeds: Feeds, kinds: Sequence[str], bounds: Bounds
) -> DataFrame:
    """Union the given feeds into one stream and keep only the valid readings."""
    prefiltered_dfs = (
        standardise_with_prefilter(feeds.stream(f"{kind}_readings"), kind, bounds)
        for kind in kinds
    )
    return filter_valid_readings(
        union_all(prefiltered_dfs), feeds.read("areas"), bounds
    )


def series_file_job(feeds: Feeds) -> StreamJob:
    """Build the job that parses each downloaded extract once, skipping duplicate deliveries."""
    return StreamJob(feeds.stream("series_files"), series_ingest.parse_new_files)


def load_job(feeds: Feeds, settings: Settings = DEFAULTS) -> StreamJob:
    """Build the job that maintains `LOAD`. Each row records the version of its source reading."""
    valid_df = read_valid_readings_stream(feeds, ["load"], settings.local_bounds)
    load_view = IncrementalView(
        LOAD, lambda log_df: build_load_fact(log_df, with_version=True)
    )
    return StreamJob(
        valid_df.select(*_LOGGED_COLUMNS, "dayahead_mw", "coverage_region"),
        load_view.absorb,
    )


def hourly_generation_job(feeds: Feeds, settings: Settings = DEFAULTS) -> StreamJob:
    """Build the job that maintains `HOURLY_GENERATION`, recomputing each hour with new readings."""
    areas_df = feeds.read("areas")

    def compute_hourly_means(log_df: DataFrame) -> DataFrame:
        partition_plan = PartitionPlan.of(log_df.select(*AREA_TIMESTAMP_KEY))
        return views.resample_hourly(
            build_generation_fact(log_df, areas_df, ["measured_mw"], partition_plan)
        )

    valid_df = read_valid_readings_stream(feeds, SOURCES, settings.local_bounds)
    stream_df = valid_df.select(
        *_LOGGED_COLUMNS, time_bucket_start("datetime_utc", HOUR).alias("hour_utc")
    )
    hourly_view = IncrementalView(HOURLY_GENERATION, compute_hourly_means)
    return StreamJob(stream_df, hourly_view.absorb)


def _read_coverage_region_stream(feeds: Feeds, bounds: Bounds) -> DataFrame:
    valid_df = read_valid_readings_stream(feeds, KINDS, bounds)
    return filter_readings_by_region(valid_df, "coverage_region").select(
        *_LOGGED_COLUMNS
    )


def _compute_coverage_from_log(log_df: DataFrame) -> DataFrame:
    return views.coverage(get_latest_region_readings(log_df))


def coverage_job(feeds: Feeds, settings: Settings = DEFAULTS) -> StreamJob:
    """Build the job that maintains `COVERAGE`.

    The load, solar and wind readings for a timestamp may arrive arbitrarily far apart.
    """
    coverage_view = IncrementalView(COVERAGE, _compute_coverage_from_log)
    return StreamJob(
        _read_coverage_region_stream(feeds, settings.local_bounds), coverage_view.absorb
    )


def _get_or_create_limits(
    store: Store, dataset: Dataset, live_from: datetime
) -> DataFrame:
    """Return each area's stress limits, computed once from history and reused across restarts."""
    if store.has(LIMITS):
        return store.read(LIMITS)
    history_df = dataset.coverage().filter(col("datetime_utc") < lit(live_from))
    history_df = checkpoint(
        history_df.select("area_id", "load_mw", "renewable_mw", "coverage_ratio")
    )
    return store.publish(
        LIMITS, compute_historical_limits(history_df, dataset.settings.thresholds)
    )


def build_alert_job(
    feeds: Feeds, root: str, live_from: datetime, settings: Settings = DEFAULTS
) -> StreamJob:
    """Build the job that maintains `ALERTS`.

    An alert is raised when the limits are breached, and retracted if a correction clears the
    breach. The limits are computed from the history before `live_from` and stored under `root`.
    """
    dataset = Dataset(feeds.spark, feeds.folder, settings)
    limits_df = _get_or_create_limits(Store(feeds.spark, root), dataset, live_from)

    def compute_alerts(log_df: DataFrame) -> DataFrame:
        return (
            views.covered(_compute_coverage_from_log(log_df))
            .join(limits_df, "area_id")
            .filter(breaches_limits())
            .select(
                *AREA_TIMESTAMP_KEY,
                "load_mw",
                "renewable_mw",
                "load_limit_mw",
                "renewable_limit_mw",
            )
        )

    start, end = settings.local_bounds
    alerts_view = IncrementalView(ALERTS, compute_alerts)
    return StreamJob(
        _read_coverage_region_stream(feeds, (max(start, live_from), end)),
        alerts_view.absorb,
    )
