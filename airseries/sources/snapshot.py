"""Read and write snapshots: directories that store each network table as `<name>.parquet`."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airseries import schemas
from airseries.operators.cleaning import select_stations

# Snapshots store `ingestion_datetime` under this misspelled name.
_MISSPELLED_INGESTION_COLUMN = "ingenstion_datetime"

_station_filter: ContextVar[Sequence[int] | None] = ContextVar("stations", default=None)


@contextmanager
def only_stations(stations: Sequence[int] | None) -> Iterator[None]:
    """Filter snapshot reads built in this context to the given stations; None selects all."""
    token = _station_filter.set(stations)
    try:
        yield
    finally:
        _station_filter.reset(token)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename the misspelled ingestion column to `ingestion_datetime`."""
    return df.withColumnRenamed(_MISSPELLED_INGESTION_COLUMN, "ingestion_datetime")


def measurements(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read all measurements ingested from the archive, with values still as strings."""
    schema = schemas.MEASUREMENTS.replace(
        "ingestion_datetime", _MISSPELLED_INGESTION_COLUMN
    )
    return normalize_columns(_read(spark, snapshot_dir, "measurements", schema))


def archive_rows(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the rows of newly delivered archive files, including fields from their file paths."""
    return _read(spark, snapshot_dir, "archive_rows", schemas.ARCHIVE_ROWS)


def readings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the PM2.5 readings used by the audit and the dashboard."""
    return _read(spark, snapshot_dir, "readings", schemas.READINGS)


def live_payloads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the raw responses from the latest-readings service."""
    return _read(spark, snapshot_dir, "live_payloads", schemas.LIVE_PAYLOADS)


def station_catalog(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the raw station search records."""
    return _read(
        spark, snapshot_dir, "station_catalog", schemas.STATION_CATALOG, station="id"
    )


def saved_models(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the deployed model coefficients for each station."""
    return _read(spark, snapshot_dir, "saved_models", schemas.MODELS)


def write(df: DataFrame, snapshot_dir: str, name: str) -> None:
    """Write a table to a snapshot, failing if the table already exists."""
    renamed = df.withColumnRenamed("ingestion_datetime", _MISSPELLED_INGESTION_COLUMN)
    renamed.write.parquet(f"{snapshot_dir}/{name}.parquet")


def _read(
    spark: SparkSession,
    snapshot_dir: str,
    name: str,
    schema: str,
    station: str = schemas.STATION,
) -> DataFrame:
    df = spark.read.schema(schema).parquet(f"{snapshot_dir}/{name}.parquet")
    return select_stations(df, _station_filter.get(), station)
