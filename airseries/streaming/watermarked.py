"""Stateful streaming jobs that use watermarks and never read their target table.

Micro-batches are cheaper than in `hourly` and `live`, but state older than `delay` is evicted.
Use these jobs only when the feed's lateness is known to be within `delay`.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, window
from pyspark.sql.streaming import StreamingQuery

from airseries.operators.cleaning import valid_readings
from airseries.operators.payloads import poll_readings
from airseries.schemas import STATION
from airseries.sources.scratch import materialize
from airseries.sources.warehouse import Table
from airseries.streaming.runner import SYNC_INTERVAL, start


def start_windowed_means(
    readings: DataFrame,
    means_table: Table,
    checkpoint: str,
    every: str | None = SYNC_INTERVAL,
    *,
    delay: str,
) -> StreamingQuery:
    """Upsert the hourly means updated by each micro-batch.

    Windows close `delay` behind the latest event time. Windows before 1970 are always closed,
    because the watermark starts at the Unix epoch.
    """
    hourly_means = (
        valid_readings(readings)
        .withWatermark("ts", delay)
        .groupBy(STATION, window("ts", "1 hour"))
        .agg(count("*").alias("n"), avg("value").alias("value"))
        .withColumn("ts", col("window.start"))
    )
    return start(
        hourly_means, partial(_write_batch, means_table), checkpoint, every, "update"
    )


def start_recent_dedup(
    payloads: DataFrame,
    target_table: Table,
    checkpoint: str,
    every: str | None = SYNC_INTERVAL,
    *,
    delay: str,
) -> StreamingQuery:
    """Append readings, dropping duplicates polled within `delay` of each other.

    The watermark is based on poll time, so a reading is never dropped for having an old timestamp.
    """
    deduped = (
        poll_readings(payloads)
        .select(STATION, "ts", "poll_id", "sensor_id", "value", "polled_at")
        .withWatermark("polled_at", delay)
        .dropDuplicatesWithinWatermark([STATION, "ts"])
    )
    return start(deduped, partial(_write_batch, target_table), checkpoint, every)


def _write_batch(table: Table, batch: DataFrame, label: str) -> None:
    """Materialize and write a micro-batch. Even a replay must be computed to advance the state."""
    table.write(materialize(batch), label)
