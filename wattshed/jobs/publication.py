"""Publish datasets to stable paths for dashboards and BI tools.

    <destination>/<dataset>/part-*      the current rows only
    <destination>/settings/part-*       one row with the period, time zone and thresholds
    <destination>/_staging/<edition>/   a publication in progress
    <destination>/_replaced/<edition>/  the data that publication replaced, kept until expired

All datasets are fully staged before any is swapped in. Each has a marker file with its edition,
checksum, and file names and sizes. This lets readers detect a publication that was interrupted
between swaps or corrupted later; republishing fixes both.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection
from dataclasses import asdict
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, array_compact, col, count, lit, when
from pyspark.sql.types import StructType

from wattshed.errors import MissingInputError, SettingsError
from wattshed.jobs.analysis import Analysis
from wattshed.operators.columns import create_literal_df, union_all
from wattshed.reports.catalog import REPORTS
from wattshed.reports.headlines import headlines, recommendation_metrics
from wattshed.session import run_concurrently
from wattshed.settings import Period, Settings, Thresholds
from wattshed.sources.checksums import find_modified_tables, compute_text_checksums
from wattshed.sources.folders import DATA_FILE_GLOB, Folder
from wattshed.sources.formats import READ_OPTIONS, WRITE_OPTIONS

logger = logging.getLogger(__name__)

DATASETS = (*REPORTS, "headlines", "recommendation_metrics", "weather_hourly")

_SETTINGS_DATASET = "settings"
# Data file readers ignore names that start with an underscore.
_MARKER_FILE = "_PUBLISHED"


def locations(destination: str) -> dict[str, str]:
    """Return the output path of each dataset, including the settings."""
    return {
        name: f"{destination.rstrip('/')}/{name}"
        for name in (*DATASETS, _SETTINGS_DATASET)
    }


def _dataset_format(name: str) -> str:
    return "json" if name == "headlines" else "csv"


def _read_dataset(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> DataFrame:
    return spark.read.load(
        path, _dataset_format(name), schema, **READ_OPTIONS[_dataset_format(name)]
    )


def _file_sizes(folder: Folder, dataset: str) -> dict[str, int]:
    sizes = folder.sizes(f"{dataset}/{DATA_FILE_GLOB}")
    return {file.rpartition("/")[2]: size for file, size in sizes.items()}


def _read_markers(folder: Folder) -> dict[str, dict]:
    published = (
        name
        for name in (*DATASETS, _SETTINGS_DATASET)
        if folder.exists(f"{name}/{_MARKER_FILE}")
    )
    return {
        name: json.loads(folder.read_text(f"{name}/{_MARKER_FILE}"))
        for name in published
    }


def _find_corrupt_datasets(
    spark: SparkSession,
    folder: Folder,
    markers: dict[str, dict],
    unread: Collection[str] = (),
) -> list[str]:
    """List datasets that differ from their markers. Legacy markers lack file sizes or checksums."""
    size_mismatches = {
        name
        for name, marker in markers.items()
        if "files" in marker and marker["files"] != _file_sizes(folder, name)
    }
    paths_to_verify = {
        name: [folder.path_of(name)]
        for name in markers.keys() - {*size_mismatches, *unread}
    }
    checksums = {name: marker.get("checksum") for name, marker in markers.items()}
    return sorted(
        size_mismatches | find_modified_tables(spark, paths_to_verify, checksums)
    )


def damaged(spark: SparkSession, destination: str) -> list[str]:
    """Return the paths of datasets in which a file was removed, added or modified."""
    folder = Folder(spark, destination)
    markers = _read_markers(folder)
    if not markers:
        raise MissingInputError(f"nothing is stored or published at {destination}")
    return [
        folder.path_of(name) for name in _find_corrupt_datasets(spark, folder, markers)
    ]


def superseded(spark: SparkSession, destination: str) -> list[str]:
    """Return the paths left over from earlier publications, for a retention job to expire.

    Publications started after the last complete one may still be in progress and are excluded.
    """
    folder = Folder(spark, destination)
    # The settings dataset is swapped in last, so its edition is the last complete one.
    last_complete = _read_markers(folder).get(_SETTINGS_DATASET, {}).get("edition", "")
    leftover_dirs = folder.matches("{_replaced,_staging}/*")
    return [
        folder.path_of(name)
        for name in leftover_dirs
        if name.partition("/")[2] <= last_complete
    ]


def publish(analysis: Analysis, destination: str) -> None:
    """Publish a full analysis. Fails instead of overwriting a folder that has no marker file.

    Headlines and recommendation metrics are derived from the staged reports to avoid computing any
    report twice. Headlines that the caller has stored or modified are published as is.
    """
    spark = analysis.headlines.sparkSession
    settings = analysis.settings
    folder = Folder(spark, destination)
    edition = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    for name, path in locations(destination).items():
        if folder.exists(name) and not folder.exists(f"{name}/{_MARKER_FILE}"):
            raise SettingsError(
                f"{path} exists but is no publication; choose another destination"
            )
    period = {"period_start": settings.period.start, "period_end": settings.period.end}
    settings_row = {
        **period,
        "time_zone": settings.time_zone,
        **asdict(settings.thresholds),
    }
    datasets = {"weather_hourly": analysis.weather_hourly, **analysis.reports}

    def stage_dataset(name: str) -> list[str]:
        path = folder.path_of(f"_staging/{edition}/{name}")
        file_format = _dataset_format(name)
        datasets[name].write.save(path, file_format, **WRITE_OPTIONS[file_format])
        return [path]

    paths = run_concurrently(
        spark, {name: partial(stage_dataset, name) for name in datasets}
    )
    reports = {
        name: _read_dataset(spark, name, *paths[name], df.schema)
        for name, df in analysis.reports.items()
    }
    has_default_headlines = analysis.headlines.sameSemantics(
        headlines(analysis.reports)
    )
    summaries = {
        "headlines": (
            headlines(reports) if has_default_headlines else analysis.headlines
        ),
        "recommendation_metrics": recommendation_metrics(reports),
        _SETTINGS_DATASET: create_literal_df(spark, [settings_row]),
    }
    datasets |= summaries
    paths |= run_concurrently(
        spark, {name: partial(stage_dataset, name) for name in summaries}
    )
    for name, checksum in compute_text_checksums(spark, paths).items():
        staging_dir = f"_staging/{edition}/{name}"
        marker = {
            "edition": edition,
            "schema": datasets[name].schema.jsonValue(),
            "files": _file_sizes(folder, staging_dir),
            "checksum": checksum,
        }
        folder.publish_text(f"{staging_dir}/{_MARKER_FILE}", json.dumps(marker))
    for name in datasets:
        if folder.exists(name):
            folder.move(name, f"_replaced/{edition}/{name}")
        folder.move(f"_staging/{edition}/{name}", name)


def load_publication(
    spark: SparkSession, destination: str, with_weather_hourly: bool = True
) -> Analysis:
    """Load a publication with its stored schemas. The reports include the recommendation metrics.

    Fails if a dataset is missing or corrupt, except for the hourly weather, which is then omitted.
    That dataset is large, so only `damaged` reads it to verify its checksum.
    """
    folder = Folder(spark, destination)
    markers = _read_markers(folder)
    if not with_weather_hourly:
        markers.pop("weather_hourly", None)
    missing = set(locations(destination)) - {*markers, "weather_hourly"}
    if missing or len({marker["edition"] for marker in markers.values()}) > 1:
        raise MissingInputError(
            f"{destination} holds no complete publication; publish it again"
        )
    for name in _find_corrupt_datasets(
        spark, folder, markers, unread=["weather_hourly"]
    ):
        message = (
            f"files of {folder.path_of(name)} were lost or changed; publish it again"
        )
        if name != "weather_hourly":
            raise MissingInputError(message)
        logger.warning(message)
        del markers[name]

    def read(name: str) -> DataFrame:
        schema = StructType.fromJson(markers[name]["schema"])
        return _read_dataset(spark, name, folder.path_of(name), schema)

    datasets = {name: read(name) for name in markers}
    start, end, time_zone, *thresholds = datasets.pop(_SETTINGS_DATASET).first()
    settings = Settings(Period(start, end), time_zone, Thresholds(*thresholds))
    headlines_df = datasets.pop("headlines")
    weather_df = datasets.pop("weather_hourly", None)
    return Analysis(datasets, headlines_df, settings, weather_df)


def compute_control_totals(published: Analysis) -> DataFrame:
    """Return the row count, numeric value count, absolute sum and period per dataset and area."""

    def select_numeric_values(name: str, df: DataFrame) -> DataFrame:
        dtypes = df.drop("area_id").dtypes
        abs_values = [
            F.abs(col(c).cast("double"))
            for c, dtype in dtypes
            if dtype in ("bigint", "double")
        ]
        non_null_values = array_compact(array(*abs_values)).alias("numbers")
        return df.select(lit(name).alias("dataset"), "area_id", non_null_values)

    datasets = {**published.reports, "headlines": published.headlines}
    if published.weather_hourly is not None:
        datasets["weather_hourly"] = published.weather_hourly
    n_values = F.sum(F.size("numbers"))
    period = published.settings.period
    abs_sum = F.sum(aggregate("numbers", lit(0.0), lambda acc, x: acc + x))
    return (
        union_all(select_numeric_values(name, df) for name, df in datasets.items())
        .groupBy("dataset", "area_id")
        .agg(
            count("*").alias("n_rows"),
            n_values.alias("n_values"),
            when(n_values > 0, abs_sum).alias("abs_sum"),
        )
        .withColumns({"period_start": lit(period.start), "period_end": lit(period.end)})
    )
