"""Command-line interface. Exits with 2 for invalid settings, 1 for a failed job and 0 otherwise."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattshed.dataset import Dataset
from wattshed.errors import MissingInputError, SettingsError, WattshedError
from wattshed.jobs import publication, series_ingest
from wattshed.jobs.analysis import find_checksum_mismatches, analyze, update_export
from wattshed.jobs.backfill import backfill, reconcile
from wattshed.jobs.corrections import build_with_history, merge_into_warehouse
from wattshed.jobs.folder_build import build_from_folder
from wattshed.jobs.refresh import STAGES, OutputPaths, RefreshPipeline
from wattshed.jobs.repair import repair_warehouse
from wattshed.jobs.scenarios import compare_scenarios, read_scenarios
from wattshed.jobs.update import update
from wattshed.jobs.warehouse import TABLES, VIEWS, Warehouse, build_from_dataset
from wattshed.jobs.weather_ingest import read_series_files
from wattshed.operators.columns import create_literal_df
from wattshed.plans.catalog import QUERIES
from wattshed.quality.grid import check_boxes
from wattshed.session import build_session
from wattshed.settings import DEFAULTS, Settings
from wattshed.sources.csv_folder import CsvFolder, write_files
from wattshed.sources.feeds import Feeds
from wattshed.sources.folders import list_scratch_folders
from wattshed.sources.store import Store
from wattshed.streaming import electricity, extracts, sessions, weather

logger = logging.getLogger("wattshed")

EXIT_OK = 0
EXIT_FAILED = 1
EXIT_BAD_SETTINGS = 2

STREAMS = ("files", "load", "generation", "coverage", "weather", "alerts", "sessions")


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(args: Namespace, settings: Settings) -> Warehouse:
    """Open the warehouse, failing if a settings file specifies a different period or time zone."""
    warehouse = Warehouse(_spark(), OutputPaths(args.home).warehouse)
    if (
        args.settings
        and replace(warehouse.settings, thresholds=settings.thresholds) != settings
    ):
        raise SettingsError(
            "the warehouse has another period or time zone; build it again"
        )
    return warehouse


def _filter_warehouse(warehouse: Warehouse, args: Namespace) -> Warehouse:
    """Filter the warehouse to the requested date range and areas."""
    if args.first or args.last:
        period = warehouse.settings.period
        warehouse = warehouse.between(
            args.first or period.start, args.last or period.end
        )
    if args.areas:
        area_rows = ({"area_id": area_id} for area_id in args.areas)
        warehouse = warehouse.of_areas(create_literal_df(warehouse.spark, area_rows))
    return warehouse


def _load_incremental_dataset(args: Namespace, settings: Settings) -> Dataset:
    settings = _open_warehouse(args, settings).settings
    return Dataset(_spark(), args.input, settings, fetched_since=args.since)


def _load_filtered_dataset(args: Namespace, settings: Settings) -> Dataset:
    """Load the input dataset, filtered to the requested date range and areas."""
    dataset = Dataset(_spark(), args.input, _open_warehouse(args, settings).settings)
    if args.first or args.last:
        period = dataset.settings.period
        dataset = dataset.between(args.first or period.start, args.last or period.end)
    return dataset.of_areas(args.areas) if args.areas else dataset


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _show_settings(args: Namespace, settings: Settings) -> None:
    """Validate and print the settings."""
    print(json.dumps(settings.to_dict(), indent=2))


def _refresh(args: Namespace, settings: Settings) -> None:
    """Ingest and validate downloads, rebuild the warehouse and export the reports. Safe to rerun."""
    feeds = Feeds(_spark(), args.input)
    paths = OutputPaths(args.home)
    csv_folder = (
        CsvFolder(feeds.spark, args.extracts, args.area) if args.extracts else None
    )
    pipeline = RefreshPipeline(
        feeds, paths, settings, args.force, args.strict, csv_folder, args.lenient
    )
    for stage, report in pipeline.run(args.stage or STAGES).items():
        print(stage)
        report.show(truncate=False)


def _build(args: Namespace, settings: Settings) -> None:
    """Rebuild the warehouse from the raw reading and cell tables, ready for merges and updates."""
    dataset = Dataset(_spark(), args.input, settings)
    root = OutputPaths(args.home).warehouse
    if args.strict:
        check_boxes(dataset.raw("weather_cells"), dataset.boxes, strict=True)
    if args.no_history:
        build_from_dataset(root, dataset).describe().show()
    else:
        build_with_history(root, dataset).describe().show()


def _resolve_extract_areas(args: Namespace) -> DataFrame:
    """Read the areas table, or build a single-row table from `--area` and `--regions`."""
    spark, area_id = _spark(), args.area
    if bool(args.input) == bool(args.regions) or (args.regions and area_id is None):
        raise SettingsError(
            "name the areas either by --input, or by --area and --regions"
        )
    if args.input:
        return Feeds(spark, args.input).read("areas")
    regions = dict(zip(["coverage_region", "zoom_region"], args.regions))
    return create_literal_df(spark, [regions]).withColumn(
        "area_id", lit(area_id).cast("long")
    )


def _build_from_csv(args: Namespace, settings: Settings) -> None:
    """Rebuild the load and generation facts straight from a folder of CSV extracts."""
    spark = _spark()
    area_id = args.area
    areas = _resolve_extract_areas(args)
    csv_folder = CsvFolder(spark, args.extracts, area_id)
    paths = OutputPaths(args.home)
    weather_series = (
        read_series_files(spark, [args.weather], area_id) if args.weather else None
    )
    result = build_from_folder(
        csv_folder, areas, paths, settings, args.strict, weather_series
    )
    result.warehouse.describe().show()
    _write_or_show(result.faults, args.output)


def _stream_csv(args: Namespace, settings: Settings) -> None:
    """Start or resume streaming CSV extracts from a folder into the live series."""
    areas = _resolve_extract_areas(args)
    csv_folder = CsvFolder(_spark(), args.extracts, args.area)
    job = extracts.build_extract_job(csv_folder, areas, settings)
    job.start(OutputPaths(args.home).live("extracts"), args.every).awaitTermination()


def _unpack(args: Namespace, settings: Settings) -> None:
    """Write the ingested extracts to a new folder as the original downloaded files."""
    response_bodies = Store(_spark(), OutputPaths(args.home).series).read(
        series_ingest.RESPONSE_BODIES
    )
    logger.info(
        "wrote %d files to %s",
        write_files(response_bodies, args.extracts),
        args.extracts,
    )


def _merge(args: Namespace, settings: Settings) -> None:
    """Merge new readings and cells into the warehouse, and list the changes in solar and wind."""
    result = merge_into_warehouse(
        OutputPaths(args.home).warehouse, _load_incremental_dataset(args, settings)
    )
    _write_or_show(result.generation_changes(), args.output)


def _update(args: Namespace, settings: Settings) -> None:
    """Merge new data, re-export the changed areas, and list the restated headline metrics."""
    _write_or_show(
        update(OutputPaths(args.home), _load_incremental_dataset(args, settings)),
        args.output,
    )


def _reconcile(args: Namespace, settings: Settings) -> None:
    """List the values that differ between the warehouse and the input for selected days or areas."""
    dataset = _load_filtered_dataset(args, settings)
    _write_or_show(reconcile(OutputPaths(args.home).warehouse, dataset), args.output)


def _backfill(args: Namespace, settings: Settings) -> None:
    """Reload selected days or areas of the warehouse from the input, and list the changes."""
    dataset = _load_filtered_dataset(args, settings)
    _write_or_show(
        backfill(OutputPaths(args.home).warehouse, dataset, args.allow_removal),
        args.output,
    )


def _repair(args: Namespace, settings: Settings) -> None:
    """Restore corrupt monthly partitions from the warehouse history, and list the replaced folders."""
    for path in repair_warehouse(_spark(), OutputPaths(args.home).warehouse, args.deep):
        print(path)


def _export(args: Namespace, settings: Settings) -> None:
    """Bring the export up to date with the warehouse, and list the areas that were recomputed."""
    areas = update_export(
        _open_warehouse(args, settings), OutputPaths(args.home).reports
    )
    _write_or_show(areas, args.output)


def _publish(args: Namespace, settings: Settings) -> None:
    """Publish reports, headline metrics, hourly weather and settings at fixed locations."""
    thresholds = settings.thresholds if args.settings else None
    analysis = analyze(_open_warehouse(args, settings), thresholds=thresholds)
    publication.publish(analysis, args.destination)
    _list_locations(args, settings)


def _list_locations(args: Namespace, settings: Settings) -> None:
    """List the path of each dataset in a publication."""
    for name, path in publication.locations(args.destination).items():
        print(f"{name}\t{path}")


def _list_superseded(args: Namespace, settings: Settings) -> None:
    """List the folders that a store or publication no longer uses, for a retention job to remove."""
    store = Store(_spark(), args.store)
    for path in store.superseded() + publication.superseded(store.spark, args.store):
        print(path)


def _list_scratch(args: Namespace, settings: Settings) -> None:
    """List scratch folders left by runs before a cutoff timestamp, for a retention job to remove."""
    for path in list_scratch_folders(_spark(), args.before):
        print(path)


def _verify(args: Namespace, settings: Settings) -> None:
    """Fail if a store or publication has missing, extra or resized files, or modified reports."""
    store = Store(_spark(), args.store)
    if store.version:
        corrupt_paths = store.damaged(args.deep) + find_checksum_mismatches(store)
    else:
        corrupt_paths = publication.damaged(store.spark, args.store)
    if corrupt_paths:
        raise MissingInputError(
            f"files were lost or changed in {', '.join(corrupt_paths)}"
        )


def _compare(args: Namespace, settings: Settings) -> None:
    """Run the analysis for each settings file, and compare the results using the first as baseline."""
    scenarios = read_scenarios(
        map(Path, filter(None, [args.settings, *args.scenarios]))
    )
    _write_or_show(
        compare_scenarios(_spark(), args.input, scenarios, args.home), args.output
    )


def _scan(args: Namespace, settings: Settings) -> None:
    """Read a table or view, scanning only the requested monthly partitions."""
    _write_or_show(
        _filter_warehouse(_open_warehouse(args, settings), args).table(args.table),
        args.output,
    )


def _run_sql(args: Namespace, settings: Settings) -> None:
    """Run a SQL file against the warehouse. Thresholds are available as named parameters."""
    sql_path = Path(args.file)
    warehouse = _filter_warehouse(_open_warehouse(args, settings), args)
    thresholds = (settings if args.settings else warehouse.settings).thresholds
    parameters = {**asdict(thresholds), **dict(args.param)}
    _write_or_show(
        warehouse.run_report(sql_path.stem, sql_path.read_text("utf-8"), parameters),
        args.output,
    )


def _list_queries(args: Namespace, settings: Settings) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__}")


def _run_query(args: Namespace, settings: Settings) -> None:
    """Run a built-in query."""
    _write_or_show(QUERIES[args.name](_spark(), args.input, settings), args.output)


def _run_stream(args: Namespace, settings: Settings) -> None:
    """Start or resume a streaming job."""
    feeds = Feeds(_spark(), args.input)
    root = OutputPaths(args.home).live(args.job)
    live_from = args.live_from or settings.history_end
    job_factories = {
        "files": lambda: electricity.series_file_job(feeds),
        "load": lambda: electricity.load_job(feeds, settings),
        "generation": lambda: electricity.hourly_generation_job(feeds, settings),
        "coverage": lambda: electricity.coverage_job(feeds, settings),
        "weather": lambda: weather.regional_weather_job(feeds, settings),
        "alerts": lambda: electricity.build_alert_job(feeds, root, live_from, settings),
        "sessions": lambda: sessions.session_job(feeds),
    }
    job_factories[args.job]().start(root, args.every).awaitTermination()


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_ARGUMENTS = {
    "input": {"help": "folder of the raw tables"},
    "home": {
        "help": "folder of the raw stores, the warehouse, the reports and the live tables"
    },
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "see the command 'queries'",
    },
    "job": {"choices": STREAMS},
    "file": {"help": "file with one SELECT"},
    "destination": {"help": "folder of the publication"},
    "store": {
        "help": "folder of a publication or of one store, such as HOME/warehouse"
    },
    "table": {"choices": (*TABLES, *VIEWS)},
    "before": {
        "type": _parse_timestamp,
        "help": "an instant since which no earlier run is still going",
    },
    "extracts": {"help": "folder of CSV files, as AREA_ID/KIND/NAME"},
    "--extracts": {
        "help": "land this folder of CSV files instead of the table series_files"
    },
    "--area": {
        "type": int,
        "help": "all CSV files are this area's, and their names tell the kind",
    },
    "--input": {"help": "folder that holds the table of areas"},
    "--regions": {
        "nargs": 2,
        "metavar": ("WHOLE", "ZOOM"),
        "help": "the regions of the one area",
    },
    "--weather": {
        "help": "CSV of datetime_utc, region, ssrd, u10, v10, wind_speed and area_id"
    },
    "--lenient": {
        "action": "store_true",
        "help": "accept stray quotes and looser ISO instants",
    },
    "--from": {
        "dest": "first",
        "type": date.fromisoformat,
        "help": "first local date to read",
    },
    "--to": {
        "dest": "last",
        "type": date.fromisoformat,
        "help": "last local date to read",
    },
    "--areas": {
        "type": int,
        "nargs": "+",
        "metavar": "AREA_ID",
        "help": "read only these areas",
    },
    "scenarios": {"nargs": "+", "metavar": "scenario", "help": "settings file"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a fault in the input before using it",
    },
    "--deep": {
        "action": "store_true",
        "help": "read all Parquet pages against their checksums",
    },
    "--no-history": {"action": "store_true", "help": "store less; no merge can follow"},
    "--allow-removal": {
        "action": "store_true",
        "help": "drop stored rows that the input lacks",
    },
    "--settings": {"help": "TOML file with the period, time zone and thresholds"},
    "--stage": {
        "action": "append",
        "choices": STAGES,
        "help": "run only this stage; repeatable",
    },
    "--force": {
        "action": "store_true",
        "help": "land downloads again even if they are present",
    },
    "--param": {
        "action": "append",
        "type": _parse_parameter,
        "default": [],
        "metavar": "NAME=VALUE",
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it, rows are shown"
    },
    "--since": {
        "type": _parse_timestamp,
        "help": "take only rows fetched at or after this instant",
    },
    "--every": {
        "help": "keep running with a batch at this interval, such as '5 minutes'"
    },
    "--live-from": {"type": _parse_timestamp, "help": "where alerts' history ends"},
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wattshed", description="Electricity and weather analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace, Settings], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--settings"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    extract_flags = ("--extracts", "--area", "--lenient")
    filter_flags = ("--from", "--to", "--areas")
    area_flags = ("--input", "--area", "--regions")
    csv_build_flags = (*area_flags, "--weather")
    add_command("settings", _show_settings)
    add_command(
        "refresh",
        _refresh,
        "input",
        "home",
        "--stage",
        "--force",
        "--strict",
        *extract_flags,
    )
    add_command("build", _build, "input", "home", "--strict", "--no-history")
    add_command(
        "build-csv",
        _build_from_csv,
        "extracts",
        "home",
        *csv_build_flags,
        "--strict",
        "--output",
    )
    add_command("stream-csv", _stream_csv, "extracts", "home", *area_flags, "--every")
    add_command("unpack", _unpack, "home", "extracts")
    add_command("merge", _merge, "input", "home", "--since", "--output")
    add_command("update", _update, "input", "home", "--since", "--output")
    add_command("reconcile", _reconcile, "input", "home", "--output", *filter_flags)
    add_command(
        "backfill",
        _backfill,
        "input",
        "home",
        "--allow-removal",
        "--output",
        *filter_flags,
    )
    add_command("repair", _repair, "home", "--deep")
    add_command("export", _export, "home", "--output")
    add_command("publish", _publish, "home", "destination")
    add_command("locations", _list_locations, "destination")
    add_command("superseded", _list_superseded, "store")
    add_command("scratch", _list_scratch, "before")
    add_command("verify", _verify, "store", "--deep")
    add_command("compare", _compare, "input", "home", "scenarios", "--output")
    add_command("scan", _scan, "table", "home", "--output", *filter_flags)
    add_command("sql", _run_sql, "file", "home", "--param", "--output", *filter_flags)
    add_command("queries", _list_queries)
    add_command("query", _run_query, "name", "input", "--output")
    add_command("stream", _run_stream, "job", "input", "home", "--every", "--live-from")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(args, Settings.from_toml(args.settings) if args.settings else DEFAULTS)
    except SettingsError as error:
        logger.error("%s", error)
        return EXIT_BAD_SETTINGS
    except WattshedError as error:
        logger.error("%s", error)
        return EXIT_FAILED
    except Exception:
        logger.exception("the job failed; what was committed before is kept")
        return EXIT_FAILED
    return EXIT_OK
