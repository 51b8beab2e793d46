"""Ingest, audit and forecast the PM2.5 readings of a sensor network."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from airseries.jobs import end_to_end, ingest, modelling, refresh
from airseries.operators import dashboard, stations, status
from airseries.operators.archive import check_files, preview_files
from airseries.operators.cleaning import select_stations
from airseries.operators.uncertainty import Sampling
from airseries.plans import (
    diagnostics,
    dry_runs,
    forecasts,
    intake,
    models,
    profiles,
    residuals,
    series,
    serving,
)
from airseries.schemas import STATION
from airseries.session import build_session
from airseries.sources import archive, database, landing, layouts, lookup, snapshot
from airseries.sources.warehouse import Layout, Table, Warehouse
from airseries.streaming import live
from airseries.streaming.archive import start_archive_load
from airseries.streaming.runner import SYNC_INTERVAL

Query = Callable[[SparkSession, str], DataFrame]
Command = Callable[[SparkSession, Namespace], DataFrame | None]

_MAX_DISPLAY_ROWS = 50
_QUERY_SETTINGS = ("horizon", "clock", "paths", "level", "seed")


def discover_queries() -> dict[str, Query]:
    """Return the public query functions that take a session and a snapshot folder, by name."""
    modules = (
        intake,
        profiles,
        series,
        diagnostics,
        models,
        residuals,
        forecasts,
        serving,
        dry_runs,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Write any result to `--output` if set, otherwise print it."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airseries").setLevel(logging.INFO)
    result = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.database, options.warehouse)


def _get_table(spark: SparkSession, options: Namespace, layout: Layout) -> Table:
    return _get_warehouse(spark, options).table(layout)


def _read_table(spark: SparkSession, options: Namespace, layout: Layout) -> DataFrame:
    return select_stations(_get_table(spark, options, layout).read(), options.stations)


def _get_provided_options(options: Namespace, *names: str) -> dict[str, object]:
    """Return the named options, omitting unset ones so the callee's defaults apply."""
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


def _get_reference_time(options: Namespace) -> datetime:
    return options.clock or datetime.now(UTC)


def _get_serving_tables(spark: SparkSession, options: Namespace) -> list[Table]:
    return [
        _get_table(spark, options, layout)
        for layout in (layouts.READINGS, layouts.RECENT_HOURS)
    ]


def _read_current_hours(spark: SparkSession, options: Namespace) -> DataFrame:
    hourly_df = refresh.read_current_hours(*_get_serving_tables(spark, options))
    return select_stations(hourly_df, options.stations)


def _get_jdbc_database(options: Namespace) -> database.Database:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    return database.Database(options.url, options.table, properties)


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query on a snapshot."""
    query = discover_queries()[options.query]
    settings = _get_provided_options(options, *_QUERY_SETTINGS)
    if unsupported := sorted(
        settings.keys() - inspect.signature(query).parameters.keys()
    ):
        raise ValueError(f"{options.query} takes no --{' or --'.join(unsupported)}")
    with snapshot.only_stations(options.stations):
        return query(spark, options.snapshot, **settings)


def _import(spark: SparkSession, options: Namespace) -> None:
    """Import a snapshot into an empty warehouse."""
    for layout in ingest.SNAPSHOT_READERS:
        ingest.import_snapshot(options.snapshot, layout, _get_warehouse(spark, options))
    refresh.refresh_recent_hours(*_get_serving_tables(spark, options))


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the warehouse's measurements, readings and models to a new snapshot."""
    ingest.export_snapshot(_get_warehouse(spark, options), options.snapshot)


def _push(spark: SparkSession, options: Namespace) -> None:
    """Append the stored readings to a relational database."""
    database.append_readings(
        _get_table(spark, options, layouts.READINGS).read(), _get_jdbc_database(options)
    )


def _pull(spark: SparkSession, options: Namespace) -> DataFrame:
    """Extract readings from a relational database, for example into a snapshot."""
    return database.read_readings(spark, _get_jdbc_database(options))


def _preview(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the first rows of a day's archive files."""
    return preview_files(
        archive.read_day(spark, options.archive, options.day, options.stations)
    )


def _check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate a year's archive files without loading them."""
    return check_files(
        archive.read_archive(spark, options.archive, options.stations, options.year)
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Append a year of archive files to the measurements table."""
    target = _get_table(spark, options, layouts.MEASUREMENTS)
    ingest.load_archive(
        options.archive,
        options.stations,
        options.year,
        target,
        _get_reference_time(options),
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing PM2.5 readings from a year of archive files."""
    readings, recent = _get_serving_tables(spark, options)
    ingest.backfill_archive(options.archive, options.stations, options.year, readings)
    refresh.refresh_recent_hours(readings, recent)


def _sync(spark: SparkSession, options: Namespace) -> None:
    """Insert new PM2.5 readings from the live payloads in the landing folder."""
    readings, recent = _get_serving_tables(spark, options)
    ingest.sync_live(landing.read_payloads(spark, options.payloads), readings)
    refresh.refresh_recent_hours(readings, recent)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in the given tables."""
    for name in options.tables:
        _get_table(spark, options, layouts.BY_NAME[name]).compact()


def _series(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh the stored hourly series and list the hours that changed."""
    readings = _get_table(spark, options, layouts.READINGS)
    return refresh.refresh_series(
        readings, _get_table(spark, options, layouts.HOURLY_SERIES)
    )


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean and audit the stored readings."""
    readings, hours, audits = map(
        _get_warehouse(spark, options).table,
        (layouts.READINGS, layouts.SERVED_HOURS, layouts.AUDITS),
    )
    refresh.refresh_audits(readings, hours, audits)
    return select_stations(audits.read(), options.stations)


def _train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train and publish every station's models."""
    measurements_df = _read_table(spark, options, layouts.MEASUREMENTS)
    target = _get_table(spark, options, layouts.MODELS)
    return modelling.train_models(measurements_df, target, _get_reference_time(options))


def _choose(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train both model types, publish the better one, and forecast with simulated intervals."""
    forecast_df = modelling.forecast_with_chosen_models(
        _read_table(spark, options, layouts.MEASUREMENTS),
        _get_table(spark, options, layouts.MODELS),
        _get_reference_time(options),
        sampling=Sampling(**_get_provided_options(options, "paths", "seed")),
        **_get_provided_options(options, "horizon", "level"),
    )
    return forecast_df.select(
        STATION, "step", "ts", "median", "lower", "upper", "kind", "degenerate"
    )


def _promote(spark: SparkSession, options: Namespace) -> DataFrame:
    """Retrain, and publish only valid models that outperform the deployed ones."""
    measurements_df = _read_table(spark, options, layouts.MEASUREMENTS)
    target = _get_table(spark, options, layouts.MODELS)
    return modelling.promote_models(
        measurements_df, target, _get_reference_time(options)
    ).drop("last_logs")


def _status(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report each station's current value, status and freshness."""
    return status.station_status(
        _read_current_hours(spark, options), _get_reference_time(options)
    )


def _forecast(spark: SparkSession, options: Namespace) -> DataFrame:
    """Forecast from the published models and the latest readings."""
    models_df = _read_table(spark, options, layouts.MODELS)
    origins_df = dashboard.serving_origins(
        _read_current_hours(spark, options), models_df
    )
    forecast_df = dashboard.hybrid_forecast(
        origins_df, **_get_provided_options(options, "horizon")
    )
    return forecast_df.select(
        STATION, "step", "ts", "point", "volatility", "lower", "upper"
    )


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load, merge, train and forecast. Reuse a run's name to resume it."""
    run = end_to_end.Run(
        options.name,
        options.archive,
        options.year,
        _get_reference_time(options),
        options.stations,
        **_get_provided_options(options, "horizon"),
    )
    payloads_df = landing.read_payloads(spark, options.payloads)
    return end_to_end.run_end_to_end(run, payloads_df, _get_warehouse(spark, options))


def _cycle(spark: SparkSession, options: Namespace) -> None:
    """Continuously sync landed payloads, refreshing audits or advisories after each sync."""
    start_stream = (
        live.start_sync_and_audit
        if options.renew == "audits"
        else live.start_sync_and_forecast
    )
    payloads_df = landing.stream_payloads(spark, options.payloads, options.batch_bytes)
    interval = None if options.drain else options.every
    start_stream(
        payloads_df, _get_warehouse(spark, options), options.checkpoint, interval
    ).awaitTermination()


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Continuously load archive files as they arrive."""
    target = _get_table(spark, options, layouts.MEASUREMENTS)
    interval = None if options.drain else options.every
    with archive.tune_for_small_files(spark):
        start_archive_load(
            options.archive,
            target,
            options.checkpoint,
            interval,
            batch_bytes=options.batch_bytes,
        ).awaitTermination()


def _stations(spark: SparkSession, options: Namespace) -> DataFrame:
    """List catalog stations in a bounding box, and optionally export their name lookup."""
    catalog_df = landing.read_catalog(spark, options.catalog)
    stations_df = stations.search_stations(
        catalog_df, stations.BoundingBox(*options.area)
    )
    if options.lookup:
        lookup.write_lookup(stations_df, options.lookup)
    return stations_df


_WAREHOUSE_ARGS = ("--warehouse", "--database")
_ARCHIVE_ARGS = ("--archive", "--year", "--stations")
_JDBC_ARGS = ("--url", "--table", "--properties")
_STREAM_ARGS = ("--checkpoint", "--every", "--drain", "--batch-bytes")
_QUERY_SETTING_ARGS = tuple(f"--{name}" for name in _QUERY_SETTINGS)

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {
    "query": (
        _query,
        ("query", "--snapshot", "--stations", *_QUERY_SETTING_ARGS, "--output"),
    ),
    "import": (_import, (*_WAREHOUSE_ARGS, "--snapshot")),
    "export": (_export, (*_WAREHOUSE_ARGS, "--snapshot")),
    "push": (_push, (*_WAREHOUSE_ARGS, *_JDBC_ARGS)),
    "pull": (_pull, (*_JDBC_ARGS, "--output")),
    "preview": (_preview, ("--archive", "--day", "--stations", "--output")),
    "check": (_check, (*_ARCHIVE_ARGS, "--output")),
    "load": (_load, (*_WAREHOUSE_ARGS, *_ARCHIVE_ARGS, "--clock")),
    "backfill": (_backfill, (*_WAREHOUSE_ARGS, *_ARCHIVE_ARGS)),
    "sync": (_sync, (*_WAREHOUSE_ARGS, "--payloads")),
    "series": (_series, (*_WAREHOUSE_ARGS, "--output")),
    "compact": (_compact, ("tables", *_WAREHOUSE_ARGS)),
    "audit": (_audit, (*_WAREHOUSE_ARGS, "--stations", "--output")),
    "train": (_train, (*_WAREHOUSE_ARGS, "--stations", "--clock", "--output")),
    "choose": (
        _choose,
        (*_WAREHOUSE_ARGS, "--stations", *_QUERY_SETTING_ARGS, "--output"),
    ),
    "promote": (_promote, (*_WAREHOUSE_ARGS, "--stations", "--clock", "--output")),
    "status": (_status, (*_WAREHOUSE_ARGS, "--stations", "--clock", "--output")),
    "forecast": (_forecast, (*_WAREHOUSE_ARGS, "--stations", "--horizon", "--output")),
    "run": (
        _run,
        (
            "name",
            *_WAREHOUSE_ARGS,
            *_ARCHIVE_ARGS,
            "--payloads",
            "--clock",
            "--horizon",
            "--output",
        ),
    ),
    "cycle": (_cycle, (*_WAREHOUSE_ARGS, "--payloads", *_STREAM_ARGS, "--renew")),
    "watch": (_watch, (*_WAREHOUSE_ARGS, "--archive", *_STREAM_ARGS)),
    "stations": (_stations, ("--catalog", "--area", "--lookup", "--output")),
}


def _build_parser() -> ArgumentParser:
    query_names = sorted(discover_queries())
    arg_specs = {
        "query": {
            "choices": query_names,
            "metavar": "QUERY",
            "help": ", ".join(query_names),
        },
        "name": {"help": "the name of this run"},
        "tables": {
            "nargs": "+",
            "choices": sorted(layouts.BY_NAME),
            "metavar": "TABLE",
        },
        "--snapshot": {"required": True, "help": "folder of <table>.parquet"},
        "--warehouse": {"required": True, "help": "root folder of the warehouse"},
        "--database": {"default": "air_quality", "help": "its name in the catalog"},
        "--url": {"required": True, "help": "JDBC URL"},
        "--table": {"default": "readings", "help": "the relational table"},
        "--properties": {
            "type": Path,
            "help": "JSON file of JDBC properties, such as the login",
        },
        "--archive": {"required": True, "help": "root folder of the gzip CSV archive"},
        "--year": {"required": True, "type": int, "help": "the year folder to read"},
        "--day": {
            "required": True,
            "type": date.fromisoformat,
            "help": "local date, ISO 8601",
        },
        "--stations": {"nargs": "+", "type": int, "help": "station ids (default: all)"},
        "--payloads": {"required": True, "help": "folder of landed live responses"},
        "--catalog": {"required": True, "help": "folder of landed station records"},
        "--area": {
            "nargs": 4,
            "type": float,
            "default": stations.DEFAULT_AREA,
            "metavar": ("WEST", "SOUTH", "EAST", "NORTH"),
        },
        "--lookup": {"help": "JSON file to write the id-to-name lookup to"},
        "--clock": {
            "type": datetime.fromisoformat,
            "help": "ISO 8601 time with an offset",
        },
        "--horizon": {"type": int, "help": "hours to forecast"},
        "--paths": {"type": int, "help": "random paths per station"},
        "--level": {"type": float, "help": "percent of the paths inside the band"},
        "--seed": {"type": int, "help": "seed of the random paths"},
        "--batch-bytes": {
            "type": int,
            "help": "take a backlog in batches of this size",
        },
        "--checkpoint": {
            "required": True,
            "help": "shared folder for the stream's progress",
        },
        "--every": {
            "default": SYNC_INTERVAL,
            "help": "batch interval (default: %(default)s)",
        },
        "--drain": {
            "action": "store_true",
            "help": "handle what has landed, then stop",
        },
        "--renew": {"choices": ("audits", "advisories"), "default": "audits"},
        "--output": {"help": "new folder to write the whole result to, as Parquet"},
    }
    parser = ArgumentParser(prog="airseries", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **arg_specs[flag])
    return parser
