"""Build the star schema and query it through DataFrames or SQL.

Fact tables are partitioned by UTC month, bucketed by area and timestamp, and sorted by area within
each file. Queries can therefore prune partitions by month, skip the row groups of other areas, and
align load, solar and wind without a shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping
from copy import copy
from dataclasses import replace
from datetime import date, timedelta
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from wattshed.cleaning import views
from wattshed.cleaning.dimensions import DimensionKeys, get_fact_observations
from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY
from wattshed.dataset import Dataset
from wattshed.errors import MissingInputError, SettingsError, failing_as_report
from wattshed.functions.instants import DAY, HOUR, within
from wattshed.jobs.incremental import month_partition_range, monthly_partitioned_table
from wattshed.operators.columns import union_all
from wattshed.operators.joins import make_key_filter
from wattshed.quality.keys import require_foreign_keys, require_primary_keys
from wattshed.schemas import DIMENSIONS, FACTS, RAW_TABLES, STAR_SCHEMA
from wattshed.session import run_concurrently
from wattshed.settings import DEFAULTS, Bounds, Settings, local_days_to_utc_bounds
from wattshed.sources.buckets import estimate_bucket_count
from wattshed.sources.feeds import Feeds
from wattshed.sources.folders import checkpoint, checkpoint_to_parquet
from wattshed.sources.store import PARTITION_COLUMN, Store, Table

TABLES = {
    **{name: Table(name) for name in DIMENSIONS},
    **{
        name: monthly_partitioned_table(
            name, "datetime_utc", schema.key, bucket_by=AREA_TIMESTAMP_KEY
        )
        for name, schema in FACTS.items()
    },
}
# Persist each area's regions so that the views keep their build-time semantics.
AREAS = Table("area_regions")
# For each area changed since the build, the version of the latest merge or backfill to change it.
AREA_CHANGES = Table("area_changes")

# Maximum on-disk size for broadcasting the calendar: about 25 years of 15-minute intervals.
MAX_CALENDAR_BYTES = 10 << 20

# Local midnight on a given date differs by less than this between any two time zones.
_TIME_ZONE_MARGIN = 2 * DAY
_POWER_FACTS = ("fact_load", "fact_generation")
_VIEW_CALENDAR_COLUMNS = ("date_local", "hour", "is_weekend", "season")
# Temp view names are shared by all warehouses in a session, including filtered copies.
_VIEW_NAMES_LOCK = Lock()


def select_area_regions(areas: DataFrame) -> DataFrame:
    """Select the area settings that are persisted in the warehouse."""
    return areas.select("area_id", "coverage_region", "zoom_region")


def build_warehouse(
    root: str,
    facts: Mapping[str, DataFrame],
    areas: DataFrame,
    settings: Settings = DEFAULTS,
    n_buckets: int | None = None,
    n_tasks: Mapping[str, int] | None = None,
) -> Warehouse:
    """Overwrite the warehouse with cleaned facts and their dimensions; omitted facts are empty.

    The new tables are staged next to the old ones and validated as written. They are committed
    atomically, so a failed validation or interrupted build leaves the previous warehouse intact.
    `n_buckets` defaults to one bucket per core; `estimate_bucket_count` suggests a value.
    Facts cleaned with a `PartitionPlan` keep their partitioning if their `n_tasks` is provided.
    """
    store = Store(areas.sparkSession, root)
    n_buckets = n_buckets or store.spark.sparkContext.defaultParallelism
    stage_warehouse(store, facts, areas, settings, n_buckets, n_tasks=n_tasks)
    store.commit()
    return Warehouse(store.spark, root)


def build_from_dataset(root: str, dataset: Dataset) -> Warehouse:
    """Build the warehouse from all of a dataset's feeds, sizing buckets and tasks to the input."""
    n_buckets = buckets_of(dataset)
    facts = dataset.facts(n_buckets)
    n_tasks = {name: dataset.spread(name, n_buckets).n_tasks for name in facts}
    return build_warehouse(
        root, facts, dataset.areas, dataset.settings, n_buckets, n_tasks
    )


def build_from_existing(root: str, dataset: Dataset, existing: Warehouse) -> Warehouse:
    """`build_from_dataset`, given the warehouse of the same feeds for another period or time zone.

    Those settings only decide where the facts begin and end. So the days that lie well inside the
    other period are taken as they were cleaned there, and just the others are cleaned here.
    """
    period = dataset.settings.period
    existing_period = existing.settings.period
    overlap_start = max(period.start, existing_period.start + _TIME_ZONE_MARGIN)
    overlap_end = min(period.end, existing_period.end - _TIME_ZONE_MARGIN)
    if overlap_start > overlap_end:
        return build_from_dataset(root, dataset)
    n_buckets = buckets_of(dataset)
    in_overlap = within(
        "datetime_utc",
        local_days_to_utc_bounds(
            overlap_start, overlap_end, dataset.settings.time_zone
        ),
    )
    remaining_ranges = (period.start, overlap_start - DAY), (
        overlap_end + DAY,
        period.end,
    )

    def clean_date_range(name: str, start: date, end: date) -> DataFrame:
        # Bucketed cleaning counts the full feeds first, which is too costly for just the margin.
        is_margin = end - start < _TIME_ZONE_MARGIN
        return dataset.between(start, end).fact(name, 0 if is_margin else n_buckets)

    def build_fact(name: str) -> DataFrame:
        reused_df = existing._facts(name).drop(PARTITION_COLUMN).filter(in_overlap)
        if name == "fact_weather":
            reused_df = reused_df.filter(
                within("datetime_utc", dataset.settings.utc_bounds)
            )
        cleaned_dfs = (
            clean_date_range(name, start, end)
            for start, end in remaining_ranges
            if start <= end
        )
        return union_all([reused_df, *cleaned_dfs])

    facts = run_concurrently(
        dataset.spark, {name: partial(build_fact, name) for name in FACTS}
    )
    return build_warehouse(root, facts, dataset.areas, dataset.settings, n_buckets)


def buckets_of(dataset: Dataset, facts: Collection[str] = tuple(FACTS)) -> int:
    """Estimate the bucket count for the given facts from the size of their raw tables."""
    raw_tables = [table for fact in facts for table in RAW_TABLES[fact]]
    return estimate_bucket_count(
        Feeds(dataset.spark, dataset.folder).n_bytes(raw_tables)
    )


def stage_warehouse(
    store: Store,
    facts: Mapping[str, DataFrame],
    areas: DataFrame,
    settings: Settings,
    n_buckets: int,
    prebucketed_facts: Collection[str] = (),
    n_tasks: Mapping[str, int] | None = None,
) -> None:
    """Write and validate all tables of a new build. The caller commits.

    `prebucketed_facts` names the facts derived from tables that have the same bucketing.
    """
    store.n_buckets, n_tasks = n_buckets, n_tasks or {}
    store.notes = {**settings.to_dict(), "build": uuid.uuid4().hex}
    fact_tables = {
        replace(
            TABLES[name],
            whole_buckets=name in prebucketed_facts,
            n_tasks=n_tasks.get(name),
        ): (schema.conform(facts[name]) if name in facts else schema.empty(store.spark))
        for name, schema in FACTS.items()
    }
    store.overwrite_all({**fact_tables, AREAS: select_area_regions(areas)})
    stage_dimensions(store, settings.time_zone)


def stage_dimensions(
    store: Store,
    time_zone: str,
    changed_months: Mapping[str, Collection[str]] | None = None,
) -> None:
    """Write the dimensions for the stored facts and validate primary and foreign keys.

    If `changed_months` is given, read only those months of each fact and extend the existing
    dimensions.
    """

    def read_slices(name: str) -> list[DataFrame]:
        return store.slices(
            TABLES[name],
            None if changed_months is None else changed_months.get(name, ()),
        )

    fact_slices = run_concurrently(
        store.spark, {name: partial(read_slices, name) for name in FACTS}
    )

    def write_and_validate_dimensions() -> None:
        fact_keys = dimension_keys = DimensionKeys.of(
            get_fact_observations(*map(union_all, fact_slices.values()))
        )
        if changed_months is not None:
            dimension_keys = fact_keys.extending(
                {name: store.read(TABLES[name]) for name in DIMENSIONS}
            )
        dimensions = dimension_keys.dimensions(time_zone).items()
        stored_dimensions = store.overwrite_all(
            {TABLES[name]: DIMENSIONS[name].conform(df) for name, df in dimensions}
        )
        check_primary_keys = partial(require_primary_keys, stored_dimensions)
        check_foreign_keys = partial(require_foreign_keys, fact_keys, stored_dimensions)
        run_concurrently(
            store.spark, {"primary": check_primary_keys, "foreign": check_foreign_keys}
        )

    check_facts = partial(require_primary_keys, fact_slices)
    run_concurrently(
        store.spark, {"facts": check_facts, "dimensions": write_and_validate_dimensions}
    )


class Warehouse:
    """A read-only, optionally filtered snapshot of the warehouse, taken when it is opened.

    `between` and `of_areas` filter all tables and views at once. Ordinary filters also prune
    partitions: on `datetime_utc` for a fact, or on that or any calendar column for a view.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._store = Store(spark, root)
        if not all(map(self._store.has, TABLES.values())):
            raise MissingInputError(f"there is no warehouse at {root}; build it first")
        self.settings = Settings.from_notes(self._store.notes)
        # Scanning a fact lists its files, so cache the scan and share it across views.
        self._scan = cache(self._store.scan)
        self._bounds: Bounds | None = None
        self._restrictions: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    def between(self, start_date: date, end_date: date) -> Warehouse:
        """Filter to an inclusive local date range, skipping file listing for other months."""
        if start_date > end_date:
            raise SettingsError(
                f"the first day {start_date} must not be after the last, {end_date}"
            )
        start, end = local_days_to_utc_bounds(
            start_date, end_date, self.settings.time_zone
        )
        current_start, current_end = self._bounds or (start, end)
        filtered = copy(self)
        filtered._bounds = max(start, current_start), min(end, current_end)
        return filtered

    def of_areas(self, areas: DataFrame) -> Warehouse:
        """Filter to the areas in the `area_id` column of `areas`."""
        filtered = copy(self)
        filtered._restrictions = (
            *self._restrictions,
            make_key_filter(areas.select("area_id")),
        )
        return filtered

    @property
    def edition(self) -> dict | None:
        """The snapshot's build ID and version, or None if it is filtered or has no build ID."""
        if self._bounds or self._restrictions or "build" not in self._store.notes:
            return None
        return {"build": self._store.notes["build"], "version": self._store.version}

    def areas_changed_since(self, edition: Mapping | None) -> DataFrame | None:
        """Return the areas changed by merges since `edition`, or None if it is not an ancestor."""
        current_edition = self.edition
        is_same_build = (
            current_edition and edition and edition["build"] == current_edition["build"]
        )
        if not is_same_build or edition["version"] > current_edition["version"]:
            return None
        if not self._store.has(AREA_CHANGES):
            return self._store.read(AREAS).select("area_id").limit(0)
        changes_df = self._store.read(AREA_CHANGES)
        return changes_df.filter(col("version") > edition["version"]).select("area_id")

    def table(self, name: str) -> DataFrame:
        """Return a dimension, fact or view by name."""
        if name in VIEWS:
            return VIEWS[name](self)
        if name in FACTS:
            return self._through_calendar(self._facts(name))
        return self._narrowed(self._store.read(TABLES[name]), self._bounds)

    def stored_powers(self) -> DataFrame:
        """Materialize load and generation once, so the result can be passed to all three views.

        A single task pivots an entire bucket, so large facts are processed a few months at a time.
        """
        readings_df = self._power_parts(overhang=HOUR)
        areas_df = self._store.read(AREAS)
        powers = union_all(
            views.pivot_coverage_and_zoom(
                readings_df.filter(col(PARTITION_COLUMN).isin(months)), areas_df
            )
            for months in self._store.partition_groups(
                *(TABLES[name] for name in _POWER_FACTS)
            )
        )
        return checkpoint_to_parquet(
            views.with_basic_calendar(powers, self.settings.time_zone), "powers"
        )

    def coverage(self, powers: DataFrame | None = None) -> DataFrame:
        """Return the coverage view with calendar columns, from the facts or `stored_powers`."""
        if powers is not None:
            return views.coverage(
                views.select_coverage_power(self._without_overhang(powers))
            )
        keys = [*AREA_TIMESTAMP_KEY, PARTITION_COLUMN]
        readings_df = self._of_region(self._power_parts(), "coverage_region")
        return self._through_calendar(
            views.coverage(readings_df, keys), *_VIEW_CALENDAR_COLUMNS
        )

    def weather_hourly(self, powers: DataFrame | None = None) -> DataFrame:
        """Join the zoom region's hourly weather to its hourly generation."""
        weather_df = self._of_region(self._facts("fact_weather"), "zoom_region")
        weather_df = self._through_calendar(weather_df, "season")
        if powers is not None:
            hourly_generation_df = views.aggregate_hourly_generation(
                views.select_zoom_power(powers)
            )
            return views.join_weather_and_generation(weather_df, hourly_generation_df)
        # If local midnight is not on a whole UTC hour, a day's last hour extends into the next day.
        generation_df = self._of_region(
            self._facts("fact_generation", overhang=HOUR), "zoom_region"
        )
        # Including season in the join keys lets a filter on it prune partitions of both facts. A
        # generation hour that is missing from the calendar has no weather to match anyway.
        return views.join_weather_and_generation(
            weather_df,
            self._through_calendar(
                views.aggregate_hourly_generation(generation_df, PARTITION_COLUMN),
                "season",
            ),
            [*AREA_TIMESTAMP_KEY, "season"],
        )

    def source_pairs(self, powers: DataFrame | None = None) -> DataFrame:
        """Return the zoom region's solar and wind generation as separate columns."""
        if powers is not None:
            return views.source_pairs(
                views.select_zoom_power(self._without_overhang(powers))
            )
        generation_df = self._of_region(self._facts("fact_generation"), "zoom_region")
        return self._through_calendar(
            views.source_pairs(generation_df, [*AREA_TIMESTAMP_KEY, PARTITION_COLUMN])
        )

    def _power_parts(self, overhang: timedelta = timedelta()) -> DataFrame:
        """Return measured load and generation for all regions, treating load as a third source."""
        return self._facts(*_POWER_FACTS, overhang=overhang).select(
            *AREA_TIMESTAMP_KEY,
            PARTITION_COLUMN,
            "region",
            coalesce("source", lit("load")).alias("source"),
            coalesce("measured_mw", "load_mw").alias("measured_mw"),
        )

    def _without_overhang(self, powers: DataFrame) -> DataFrame:
        return (
            powers.filter(within("datetime_utc", self._bounds))
            if self._bounds
            else powers
        )

    def _facts(self, *names: str, overhang: timedelta = timedelta()) -> DataFrame:
        """Scan the named facts with the current filters, including the month partition column."""
        tables = [TABLES[name] for name in names]
        if self._bounds is None:
            return self._narrowed(self._scan(*tables), None)
        start = self._bounds[0]
        end = self._bounds[1] + overhang
        first_month, last_month = month_partition_range((start, end))
        stored_months = {
            month for table in tables for month in self._store.partitions(table)
        }
        df = self._scan(
            *tables,
            partitions=frozenset(
                m for m in stored_months if first_month <= m <= last_month
            ),
        )
        return self._narrowed(
            df.filter(df[PARTITION_COLUMN].between(first_month, last_month)),
            (start, end),
        )

    def _narrowed(self, df: DataFrame, bounds: Bounds | None) -> DataFrame:
        if bounds and "datetime_utc" in df.columns:
            df = df.filter(within("datetime_utc", bounds))
        for area_filter in self._restrictions if "area_id" in df.columns else ():
            df = area_filter(df)
        return df

    def _of_region(self, fact_df: DataFrame, region_column: str) -> DataFrame:
        return views.filter_fact_by_region(
            fact_df, self._store.read(AREAS), region_column
        )

    def _through_calendar(self, df: DataFrame, *calendar_columns: str) -> DataFrame:
        """Replace the partition column with calendar columns, enabling dynamic partition pruning.

        Spark cannot infer the month partition from a timestamp. It does push filters from either
        side of a join down to the calendar, then scans only the partitions that remain. The
        calendar contains every timestamp, so the join drops no rows. If the calendar is corrupt or
        too large to broadcast, its columns are computed instead.
        """
        calendar_table = TABLES["dim_datetime"]
        columns = df.drop(PARTITION_COLUMN).columns
        if self._store.n_bytes(
            calendar_table
        ) > MAX_CALENDAR_BYTES or not self._store.is_intact(calendar_table):
            return views.with_basic_calendar(df, self.settings.time_zone).select(
                *columns, *calendar_columns
            )
        month = TABLES["fact_load"].label().cast("string").alias(PARTITION_COLUMN)
        calendar_df = broadcast(
            self._store.read(calendar_table).select(
                "datetime_utc", month, *calendar_columns
            )
        )
        # Keep the calendar's timestamp column so filters inferred in later joins push down to it.
        return calendar_df.join(df, ["datetime_utc", PARTITION_COLUMN]).select(
            *columns, *calendar_columns
        )

    def describe(self) -> DataFrame:
        """Return each stored table's row count, time range and main measure's control total."""
        dimensions = {name: self.table(name) for name in DIMENSIONS}
        return describe_tables(dimensions | {name: self._facts(name) for name in FACTS})

    def register_views(self) -> None:
        """Register the six tables and three views as temp views in this session."""
        for name in (*STAR_SCHEMA, *VIEWS):
            self.table(name).createOrReplaceTempView(name)

    def run_report(
        self, name: str, sql: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a SQL query with `:named` parameters, ignoring any that are unused.

        The result is materialized eagerly, so row-level errors are raised with the report's name.
        """
        query_args = dict(parameters or {})
        with failing_as_report(name):
            with _VIEW_NAMES_LOCK:
                self.register_views()
                # DESCRIBE QUERY accepts only queries, so this rejects any write statement.
                self.spark.sql(f"DESCRIBE QUERY {sql}", args=query_args)
                result_df = self.spark.sql(sql, args=query_args)
            return checkpoint(result_df)


VIEWS = {
    "coverage_view": Warehouse.coverage,
    "weather_hourly": Warehouse.weather_hourly,
    "source_pairs": Warehouse.source_pairs,
}


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of control totals per warehouse table."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        agg_exprs = [lit(name).alias("table_name"), count("*").alias("n_rows")]
        if "datetime_utc" in df.columns:
            agg_exprs.append(F.min("datetime_utc").alias("first_utc"))
            agg_exprs.append(F.max("datetime_utc").alias("last_utc"))
        if measure := STAR_SCHEMA[name].control_measure:
            agg_exprs += [
                count(measure).alias("n_values"),
                F.sum(measure).alias("value_sum"),
            ]
        return df.agg(*agg_exprs)

    return union_all(describe_table(name, df) for name, df in tables.items())
