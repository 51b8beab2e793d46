"""Streaming jobs that compute hourly means and current station status from stored readings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airseries.functions.health import aqi_status
from airseries.operators.hourly import merge_hourly_means, served_hours
from airseries.operators.status import get_latest_hour, with_status
from airseries.schemas import STATION
from airseries.sources.scratch import materialize
from airseries.sources.warehouse import Table
from airseries.streaming.runner import SYNC_INTERVAL, start


def start_hourly_means(
    readings: DataFrame,
    means_table: Table,
    checkpoint: str,
    every: str | None = SYNC_INTERVAL,
) -> StreamingQuery:
    """Upsert the mean of every hour in each micro-batch, including partial hours and late data."""

    def upsert_means(batch: DataFrame, label: str) -> None:
        batch_means = materialize(served_hours(batch))
        means_table.write(
            merge_hourly_means(means_table.read_near(batch_means), batch_means), label
        )

    return start(readings, upsert_means, checkpoint, every)


def start_station_status(
    readings: DataFrame,
    status_table: Table,
    checkpoint: str,
    every: str | None = SYNC_INTERVAL,
) -> StreamingQuery:
    """Upsert a station's status when a micro-batch advances or adds readings to its latest hour."""

    def upsert_status(batch: DataFrame, label: str) -> None:
        existing = status_table.read()
        latest = get_latest_hour(
            merge_hourly_means(existing, get_latest_hour(served_hours(batch)))
        )
        changed = latest.join(existing, [STATION, "ts", "n"], "left_anti")
        status_table.write(
            changed.withColumn("status", aqi_status(col("value"))), label
        )

    return start(readings, upsert_status, checkpoint, every)


def read_station_status(status_table: Table, as_of: datetime) -> DataFrame:
    """Read station status, computing freshness at `as_of` since it changes even without new data."""
    return with_status(status_table.read(), as_of).select(
        STATION, "latest_ts", "n", "current_value", "status", "freshness"
    )
