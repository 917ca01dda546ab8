"""Lazy DataFrames of the cleaned tables, computed from a folder of raw feeds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattshed.cleaning import views
from wattshed.cleaning.dimensions import get_feed_observations
from wattshed.cleaning.readings import (
    MEASURES,
    filter_valid_readings,
    union_load_and_generation,
    build_generation_fact,
    filter_to_period,
    build_load_fact,
    get_latest_region_readings,
    filter_readings_by_region,
    with_parse_barrier,
    standardise,
    standardise_with_prefilter,
)
from wattshed.cleaning.regions import RegionLookup
from wattshed.cleaning.weather import (
    AREA_HOUR_KEY,
    get_latest_cells,
    regional_weather,
    build_weather_fact,
)
from wattshed.errors import SettingsError
from wattshed.functions.instants import within
from wattshed.operators.columns import union_all
from wattshed.operators.spread import PartitionPlan
from wattshed.schemas import FACTS, RAW_TABLES
from wattshed.session import run_concurrently
from wattshed.settings import DEFAULTS, Bounds, Settings, local_days_to_utc_bounds
from wattshed.sources.feeds import KINDS, SOURCES, Feeds


@dataclass(frozen=True)
class Dataset:
    """Computes facts and views directly from the raw feeds, without a stored warehouse.

    `fetched_before` gives a point-in-time view of the readings and grid cells.
    `fetched_since` excludes rows fetched earlier, so use it only to merge into stored tables.
    `between` and `of_areas` filter all facts and views; the filters are pushed down to the scans.
    """

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULTS
    fetched_before: datetime | None = None
    fetched_since: datetime | None = None
    days: tuple[date, date] | None = None
    area_ids: frozenset[int] | None = None

    def between(self, start_date: date, end_date: date) -> Dataset:
        """Return a copy restricted to an inclusive range of local dates."""
        if start_date > end_date:
            raise SettingsError(
                f"the first day {start_date} must not be after the last, {end_date}"
            )
        current_start, current_end = self.days or (start_date, end_date)
        return replace(
            self, days=(max(start_date, current_start), min(end_date, current_end))
        )

    def of_areas(self, area_ids: Iterable[int]) -> Dataset:
        """Return a copy restricted to the given areas."""
        selected_ids = frozenset(area_ids)
        return replace(
            self,
            area_ids=(
                selected_ids if self.area_ids is None else selected_ids & self.area_ids
            ),
        )

    @property
    def day_bounds(self) -> Bounds | None:
        """UTC bounds of the selected date range, or None if there is no date filter."""
        return self.days and local_days_to_utc_bounds(
            *self.days, self.settings.time_zone
        )

    def narrowed(self, df: DataFrame, timestamp_col: str = "datetime_utc") -> DataFrame:
        """Filter to the selected areas and, if `df` has `timestamp_col`, to the selected dates."""
        if self.area_ids is not None:
            df = df.filter(col("area_id").isin(sorted(self.area_ids)))
        if self.days and timestamp_col in df.columns:
            df = df.filter(within(timestamp_col, self.day_bounds))
        return df

    @property
    def _reading_bounds(self) -> Bounds:
        start, end = self.settings.local_bounds
        day_start, day_end = self.day_bounds or (start, end)
        return max(start, day_start), min(end, day_end)

    def raw(self, table_name: str) -> DataFrame:
        """Read a raw table with the dataset's filters applied, but without cleaning it."""
        df = self.narrowed(
            Feeds(self.spark, self.folder).read(table_name), "valid_time"
        )
        if self.fetched_before and "fetched_at" in df.columns:
            df = df.filter(col("fetched_at") < lit(self.fetched_before))
        if self.fetched_since and "fetched_at" in df.columns:
            df = df.filter(col("fetched_at") >= lit(self.fetched_since))
        return df

    @cached_property
    def areas(self) -> DataFrame:
        """The configuration of every registered area."""
        return self.raw("areas")

    @cached_property
    def boxes(self) -> DataFrame:
        """The weather bounding box of every region."""
        return self.raw("region_boxes")

    def _each_feed(
        self, kinds: Sequence[str], transform: Callable[[DataFrame, str], DataFrame]
    ) -> DataFrame:
        """Transform each feed before the union, so the transform is compiled with the scan."""

        def read_feed(kind: str) -> DataFrame:
            return transform(self.raw(f"{kind}_readings"), kind)

        # Opening a table lists its files and reads a footer, so open the feeds concurrently.
        feed_dfs = run_concurrently(
            self.spark, {kind: partial(read_feed, kind) for kind in kinds}
        )
        return union_all(feed_dfs.values())

    def readings(self, kinds: Sequence[str] = KINDS) -> DataFrame:
        """Return all raw readings of the given kinds in the standard schema."""
        return self._each_feed(
            kinds, lambda raw_df, kind: with_parse_barrier(standardise(raw_df, kind))
        )

    def readings_in_period(self, kinds: Sequence[str] = KINDS) -> DataFrame:
        """Return the readings within the period, without validating their area or region."""
        bounds = self._reading_bounds
        return self._each_feed(
            kinds,
            lambda raw_df, kind: filter_to_period(
                standardise_with_prefilter(raw_df, kind, bounds), bounds
            ),
        )

    def admitted(self, kinds: Sequence[str] = KINDS) -> DataFrame:
        """Return all versions of the readings in the period with a known area and valid region."""
        areas_df = self.areas
        bounds = self._reading_bounds
        return self._each_feed(
            kinds,
            lambda raw_df, kind: filter_valid_readings(
                standardise_with_prefilter(raw_df, kind, bounds), areas_df, bounds
            ),
        )

    @cached_property
    def _spreads(self) -> dict[tuple[str, int], PartitionPlan]:
        return {}

    def spread(self, fact_name: str, n_buckets: int = 0) -> PartitionPlan:
        """Return a cached partition plan based on a fact's raw row counts and `n_buckets`."""
        if (fact_name, n_buckets) not in self._spreads:
            key_cols = (
                AREA_HOUR_KEY
                if fact_name == "fact_weather"
                else ("area_id", "datetime")
            )
            keys_df = union_all(
                self.raw(table).select(*key_cols) for table in RAW_TABLES[fact_name]
            )
            self._spreads[fact_name, n_buckets] = PartitionPlan.of(keys_df, n_buckets)
        return self._spreads[fact_name, n_buckets]

    def load(self, spread: PartitionPlan | None = None) -> DataFrame:
        """Build the load fact table."""
        return build_load_fact(self.admitted(["load"]), spread=spread)

    def generation(
        self, measures: Sequence[str] = MEASURES, spread: PartitionPlan | None = None
    ) -> DataFrame:
        """Build the generation fact table."""
        return build_generation_fact(
            self.admitted(SOURCES), self.areas, measures, spread
        )

    def series(self, measures: Sequence[str] = ("measured_mw",)) -> DataFrame:
        """Return the union of the load, solar and wind time series."""
        return union_load_and_generation(self.load(), self.generation(measures))

    def cells(self) -> DataFrame:
        """Return the latest record per grid cell and hour, including those outside the period."""
        return get_latest_cells(self.raw("weather_cells"))

    def regional_weather(
        self, boxes_df: DataFrame | None = None, spread: PartitionPlan | None = None
    ) -> DataFrame:
        """Return the hourly weather series for every region, or for the given bounding boxes."""
        boxes_df = self.boxes if boxes_df is None else boxes_df
        return regional_weather(
            self.raw("weather_cells"), boxes_df, self.settings.utc_bounds, spread
        )

    def weather(
        self, boxes_df: DataFrame | None = None, spread: PartitionPlan | None = None
    ) -> DataFrame:
        """Build the weather fact table for every region, or for the given bounding boxes."""
        return build_weather_fact(
            self.regional_weather(boxes_df, spread), self.settings.local_bounds
        )

    def fact(self, name: str, n_buckets: int = 0) -> DataFrame:
        """Build a fact table by name, reading only the raw tables it depends on.

        With `n_buckets`, the shuffle used for cleaning also partitions it into that many buckets.
        """
        builders = {
            "fact_load": self.load,
            "fact_generation": self.generation,
            "fact_weather": self.weather,
        }
        return builders[name](
            spread=self.spread(name, n_buckets) if n_buckets else None
        )

    def facts(self, n_buckets: int = 0) -> dict[str, DataFrame]:
        """Build all three fact tables, keyed by table name."""
        builders = {name: partial(self.fact, name, n_buckets) for name in FACTS}
        return run_concurrently(self.spark, builders)

    def observations(self) -> DataFrame:
        """Return the keys of all facts, including duplicates, for building the dimensions."""
        cells_df = self.raw("weather_cells").filter(
            within("valid_time", self.settings.utc_bounds)
            & within("valid_time", self.settings.local_bounds)
        )
        regional_cells_df = RegionLookup.indexed(cells_df, self.boxes).assign(cells_df)
        return get_feed_observations(self.admitted(), regional_cells_df)

    def output_parts(self, role: str) -> DataFrame:
        """Return the solar and wind series that sum to the `coverage_region` or `zoom_region`."""
        return get_latest_region_readings(
            filter_readings_by_region(self.admitted(SOURCES), role)
        )

    def coverage(self, measures: Sequence[str] = ("measured_mw",)) -> DataFrame:
        """Build the coverage view with calendar columns; add `dayahead_mw` to include forecasts."""
        readings_df = get_latest_region_readings(
            filter_readings_by_region(self.admitted(), "coverage_region"), measures
        )
        return views.with_basic_calendar(
            views.coverage(readings_df), self.settings.time_zone
        )

    def weather_hourly(self) -> DataFrame:
        """Return the zoom region's hourly weather joined with its hourly generation."""
        zoom_regions_df = self.areas.select(
            "area_id", col("zoom_region").alias("region")
        )
        zoom_boxes_df = self.boxes.join(
            zoom_regions_df, ["area_id", "region"], "left_semi"
        )
        return views.weather_hourly(
            self.weather(zoom_boxes_df),
            self.output_parts("zoom_region"),
            self.settings.time_zone,
        )

    def source_pairs(self) -> DataFrame:
        """Return the zoom region's solar and wind generation as separate columns."""
        return views.source_pairs(self.output_parts("zoom_region"))
