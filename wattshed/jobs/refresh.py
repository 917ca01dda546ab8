"""End-to-end batch pipeline: ingest downloads, build the warehouse and export reports."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattshed.cleaning.readings import (
    filter_valid_readings,
    build_generation_fact,
    build_load_fact,
)
from wattshed.cleaning.weather import build_weather_fact
from wattshed.errors import SettingsError
from wattshed.jobs import quality_gate, series_ingest, weather_ingest
from wattshed.jobs.analysis import analyze
from wattshed.jobs.warehouse import Warehouse, build_warehouse
from wattshed.quality.grid import validate_box_bounds
from wattshed.reports.headlines import refresh_summary
from wattshed.session import run_concurrently
from wattshed.settings import DEFAULTS, Settings
from wattshed.sources.buckets import estimate_bucket_count
from wattshed.sources.csv_folder import CsvFolder
from wattshed.sources.feeds import Feeds
from wattshed.sources.store import Store

logger = logging.getLogger(__name__)

STAGES = ("ingest_series", "ingest_weather", "build_warehouse", "analyze")


@dataclass(frozen=True)
class OutputPaths:
    """Output paths for each pipeline stage."""

    root: str

    @property
    def series(self) -> str:
        """Path to the raw store of CSV extracts."""
        return f"{self.root}/raw/series"

    @property
    def weather(self) -> str:
        """Path to the raw store of grid cells and the hourly series derived from them."""
        return f"{self.root}/raw/weather"

    @property
    def warehouse(self) -> str:
        """Path to the star schema."""
        return f"{self.root}/warehouse"

    @property
    def reports(self) -> str:
        """Path to the exported reports and headlines."""
        return f"{self.root}/reports"

    @property
    def faults(self) -> str:
        """Path to the data quality faults found in the landed downloads."""
        return f"{self.root}/faults"

    def live(self, job: str) -> str:
        """Return the path to a streaming job's tables and progress state."""
        return f"{self.root}/live/{job}"


@dataclass(frozen=True)
class RefreshPipeline:
    """Four-stage batch pipeline. Each stage reads stored upstream output, so any can run alone.

    Landed data is always validated and its faults are stored. A `strict` run fails on any fault
    before the hourly weather series or the warehouse is overwritten. If `extracts` is set, that
    folder's files are landed instead of the `series_files` table. `lenient` sets the parsing mode.
    """

    feeds: Feeds
    home: OutputPaths
    settings: Settings = DEFAULTS
    force: bool = False
    strict: bool = False
    extracts: CsvFolder | None = None
    lenient: bool = False

    def run(self, stages: Collection[str] = STAGES) -> dict[str, DataFrame]:
        """Validate the settings, run the selected stages in order, and return their reports."""
        if unknown := set(stages) - set(STAGES):
            raise SettingsError(
                f"unknown stages {sorted(unknown)}; choose from {STAGES}"
            )
        boxes = self.feeds.read("region_boxes")
        reports = {}
        validate_box_bounds(boxes)

        def run_if_selected(*candidates: str) -> None:
            for stage in candidates:
                if stage in stages:
                    logger.info("starting %s", stage)
                    reports[stage] = getattr(self, f"_{stage}")()

        run_if_selected("ingest_series", "ingest_weather")
        if reports or self.strict:
            reports["faults"] = self._check()
        if "ingest_weather" in stages:
            weather_ingest.publish_series(
                self._store(self.home.weather), boxes, self.settings
            )
        run_if_selected("build_warehouse", "analyze")
        return reports

    def land_and_check(self) -> DataFrame:
        """Land the downloads and return their faults, without updating any derived tables."""
        ingest_tasks = {"series": self._ingest_series, "weather": self._ingest_weather}
        run_concurrently(self.feeds.spark, ingest_tasks)
        return self._check()

    def _store(self, root: str) -> Store:
        return Store(self.feeds.spark, root)

    def _ingest_series(self) -> DataFrame:
        """Land the downloaded extracts."""
        downloads = (
            self.extracts.downloads()
            if self.extracts
            else self.feeds.read("series_files")
        )
        return series_ingest.land_series(
            self._store(self.home.series), downloads, self.force
        )

    def _ingest_weather(self) -> DataFrame:
        """Land the weather archives."""
        store = self._store(self.home.weather)
        archives = self.feeds.read("grid_archives")
        return weather_ingest.land_months(
            store, archives, self.settings.period, self.force
        )

    def _check(self) -> DataFrame:
        stores = map(
            self._store, (self.home.faults, self.home.series, self.home.weather)
        )
        return quality_gate.validate_landed_data(
            *stores, self.feeds, self.strict, self.lenient
        )

    def _build_warehouse(self) -> DataFrame:
        """Clean the landed data and rebuild the warehouse."""
        areas = self.feeds.read("areas")
        bounds = self.settings.local_bounds
        series_store = self._store(self.home.series)
        valid_df = filter_valid_readings(
            series_ingest.read_landed_readings(series_store, self.lenient),
            areas,
            bounds,
        )
        weather = weather_ingest.read_series(self._store(self.home.weather))
        facts = {
            "fact_load": build_load_fact(valid_df),
            "fact_generation": build_generation_fact(valid_df, areas),
            "fact_weather": build_weather_fact(weather, bounds),
        }
        n_buckets = estimate_bucket_count(
            series_store.n_bytes(series_ingest.RESPONSE_BODIES)
        )
        warehouse = build_warehouse(
            self.home.warehouse, facts, areas, self.settings, n_buckets
        )
        return warehouse.describe()

    def _analyze(self) -> DataFrame:
        """Run and export the reports."""
        warehouse = Warehouse(self.feeds.spark, self.home.warehouse)
        analysis = analyze(warehouse, self.home.reports, self.settings.thresholds)
        return refresh_summary(analysis.reports)
