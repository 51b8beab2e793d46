"""Ingestion and data quality queries for the archive and the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airseries.functions.times import to_local_time
from airseries.operators import archive, cleaning, merge, payloads
from airseries.operators.partitioning import filter_to_batch_time_range
from airseries.plans import inputs
from airseries.schemas import STATION
from airseries.sources import snapshot
from airseries.sources.scratch import materialize


def typed_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PM2.5 measurements with values cast to a numeric type.

    Non-decimal strings become null, and both timestamps are provided in local time. No range
    filter or deduplication is applied, so the result reflects the data as loaded.
    """
    typed = cleaning.cast_measurements(
        cleaning.select_series(snapshot.measurements(spark, folder))
    )
    return typed.select(
        STATION,
        "sensors_id",
        "ts",
        to_local_time(col("ts")).alias("local_time"),
        to_local_time(col("ingestion_datetime")).alias("ingestion_local_time"),
        "value",
    )


def deduplicated_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid PM2.5 measurements deduplicated by station and timestamp, as used in training.

    `copies` and `conflicting` identify duplicate loads and sensors with conflicting values.
    """
    return cleaning.deduplicate_measurements(
        cleaning.valid_measurements(snapshot.measurements(spark, folder))
    )


def measurement_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count each station's measurements by validation outcome.

    Each row is counted once, under the first rule it fails or as 'kept', so the counts sum to
    the station's total row count.
    """
    return cleaning.count_validation_outcomes(snapshot.measurements(spark, folder))


def archive_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return data quality metrics per archive file, to catch bad files before loading."""
    return archive.check_files(snapshot.archive_rows(spark, folder))


def archive_store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the readings table against the archive over the archive's time range.

    A backfill could insert the `archive_only` rows. It would not fix the `differing` rows,
    because existing rows are never updated.
    """
    return merge.reconcile(
        snapshot.archive_rows(spark, folder), snapshot.readings(spark, folder)
    )


def reading_id_assignment(
    spark: SparkSession, folder: str, year: int = inputs.ARCHIVE_YEAR
) -> DataFrame:
    """Preview the new readings and IDs that backfilling one archive year would insert.

    IDs are consecutive after the maximum existing ID, ordered by timestamp and then station.
    """
    existing = snapshot.readings(spark, folder)
    candidates = materialize(
        merge.archive_candidates(inputs.load_archive_year(spark, folder, year))
    )
    new_readings = merge.absent_from(
        candidates, filter_to_batch_time_range(existing, candidates, "captured_at_utc")
    )
    with_ids = merge.assign_reading_ids(new_readings, merge.greatest_id(existing))
    return with_ids.select("id", STATION, "captured_at_utc", "pm25_value")


def payload_records(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the live payloads to one row per sensor reading, for all pollutants.

    Failed and malformed responses are skipped, and duplicate responses are counted once.
    """
    return payloads.flatten_records(snapshot.live_payloads(spark, folder))


def payload_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest reading in each payload, as selected by the live sync.

    A large `age_seconds` indicates stale data: the API responds but the sensor has stopped.
    """
    return payloads.latest_readings(snapshot.live_payloads(spark, folder))


def poll_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report why each station's polls did or did not yield a new reading, for feed monitoring."""
    polls = snapshot.live_payloads(spark, folder)
    readings = snapshot.readings(spark, folder)
    return payloads.poll_outcomes(polls, readings)
