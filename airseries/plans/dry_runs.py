"""Dry runs that execute write jobs on a scratch copy of a snapshot and return the results."""

import uuid
from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_array_length

from airseries.functions import egarch
from airseries.jobs import ingest, modelling, refresh
from airseries.operators.mean_model import COEFFICIENTS
from airseries.operators.stations import (
    DEFAULT_AREA,
    BoundingBox,
    filter_stations_by_area,
)
from airseries.operators.uncertainty import Sampling
from airseries.operators.volatility import CYCLE_TERMS
from airseries.plans.inputs import ARCHIVE_YEAR, RUN_CLOCK, load_archive_year
from airseries.schemas import STATION
from airseries.sources import database, layouts, lookup, snapshot
from airseries.sources.scratch import materialize, new_scratch_path
from airseries.sources.warehouse import Table, Warehouse


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the cluster's shared scratch directory."""
    return Warehouse(
        spark, f"dry_run_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
    )


def readings_overview(readings: Table) -> DataFrame:
    """Return all stored readings with their origin, replacing the large raw JSON with a flag."""
    has_raw_json = col("raw_json").isNotNull().alias("has_raw_json")
    columns = ("id", STATION, "captured_at_utc", "pm25_value", has_raw_json, "origin")
    return readings.read().select(*columns)


def live_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the live payloads and return the inserted readings, including their raw JSON."""
    readings = ingest.import_snapshot(
        folder, layouts.READINGS, scratch_warehouse(spark)
    )
    previous_version = readings.version()
    ingest.sync_live(snapshot.live_payloads(spark, folder), readings)
    inserted = readings.read(after=previous_version).drop("origin")
    return inserted.withColumn("result_count", json_array_length("raw_json"))


def history_live_merge(
    spark: SparkSession, folder: str, year: int = ARCHIVE_YEAR
) -> DataFrame:
    """Run a backfill followed by a live sync and return the full readings table.

    For duplicate (station, timestamp) keys, precedence is: existing row, archive, live poll.
    """
    readings = ingest.import_snapshot(
        folder, layouts.READINGS, scratch_warehouse(spark)
    )
    ingest.backfill_rows(load_archive_year(spark, folder, year), readings)
    ingest.sync_live(snapshot.live_payloads(spark, folder), readings)
    return readings_overview(readings)


def incremental_series_refresh(
    spark: SparkSession, folder: str, year: int = ARCHIVE_YEAR
) -> DataFrame:
    """Return the hourly series rows that change after backfilling late-arriving readings."""
    warehouse = scratch_warehouse(spark)
    readings = ingest.import_snapshot(folder, layouts.READINGS, warehouse)
    series = warehouse.table(layouts.HOURLY_SERIES)
    refresh.refresh_series(readings, series)
    ingest.backfill_rows(load_archive_year(spark, folder, year), readings)
    return refresh.refresh_series(readings, series)


def train_hybrid_models(
    spark: SparkSession, folder: str, clock: datetime = RUN_CLOCK
) -> DataFrame:
    """Retrain all models on the measurements and return the training result per station.

    If fitting fails for a station, its existing model is retained.
    """
    models = ingest.import_snapshot(folder, layouts.MODELS, scratch_warehouse(spark))
    return modelling.train_models(
        snapshot.measurements(spark, folder), models, clock
    ).select(
        STATION,
        "hours",
        "n_resid",
        "log_offset",
        "fitted",
        *COEFFICIENTS,
        "sigma2",
        *egarch.PARAM_NAMES,
        "loglik",
        "last_resid",
        "last_sigma",
    )


def chosen_model_forecast(
    spark: SparkSession,
    folder: str,
    horizon: int = 24,
    paths: int = 1_000,
    level: float = 90.0,
    seed: int = 0,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Train and publish the best model per station, then forecast with a prediction interval."""
    forecasts = modelling.forecast_with_chosen_models(
        snapshot.measurements(spark, folder),
        scratch_warehouse(spark).table(layouts.MODELS),
        clock,
        horizon=horizon,
        level=level,
        sampling=Sampling(paths, seed),
    )
    forecast_cols = ("step", "ts", "median", "lower", "upper")
    model_cols = ("kind", "converged", "degenerate", "log_offset")
    return forecasts.select(
        STATION,
        *forecast_cols,
        *model_cols,
        *COEFFICIENTS,
        *egarch.PARAM_NAMES,
        *CYCLE_TERMS,
    )


def model_promotion(
    spark: SparkSession, folder: str, clock: datetime = RUN_CLOCK
) -> DataFrame:
    """Run model promotion, comparing retrained and deployed models on a one-day holdout."""
    models = ingest.import_snapshot(folder, layouts.MODELS, scratch_warehouse(spark))
    score_cols = ("n", "new_mae", "saved_mae", "coverage_pct", "promoted")
    return modelling.promote_models(
        snapshot.measurements(spark, folder), models, clock
    ).select(STATION, "kind", "degenerate", "log_offset", *COEFFICIENTS, *score_cols)


def select_volatility_model(
    spark: SparkSession, folder: str, clock: datetime = RUN_CLOCK
) -> DataFrame:
    """Select each station's volatility model by AIC, with or without the four Fourier terms."""
    selected_models = scratch_warehouse(spark).table(layouts.VOLATILITY_MODELS)
    modelling.choose_volatility_models(
        snapshot.measurements(spark, folder),
        snapshot.saved_models(spark, folder),
        selected_models,
        clock,
    )
    metric_cols = ("plain_loglik", "fourier_loglik", "plain_aic", "fourier_aic")
    return selected_models.read().select(
        STATION, "n", *metric_cols, col("kind").alias("chosen")
    )


def readings_database_exchange(
    spark: SparkSession, folder: str, target: database.Database | None = None
) -> DataFrame:
    """Append the readings to a relational database and read the table back.

    If `target` is omitted, an embedded database is used, which only works in local mode.
    """
    with nullcontext(target) if target else database.embedded_database(spark) as db:
        database.append_readings(snapshot.readings(spark, folder), db)
        return materialize(database.read_readings(spark, db))


def station_lookup_export(
    spark: SparkSession, folder: str, area: BoundingBox = DEFAULT_AREA
) -> DataFrame:
    """Export an ID-to-name JSON lookup for the stations in `area` and return its entries."""
    path = f"{new_scratch_path(spark, 'export')}/stations.json"
    lookup.write_lookup(
        filter_stations_by_area(snapshot.station_catalog(spark, folder), area), path
    )
    return lookup.read_lookup(spark, path)
