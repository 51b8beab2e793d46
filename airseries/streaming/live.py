"""Streaming jobs that ingest readings from live payloads and refresh downstream tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airseries.jobs.ingest import sync_live
from airseries.jobs.refresh import (
    refresh_advisories,
    refresh_audits,
    refresh_recent_hours,
)
from airseries.operators.merge import absent_from, first_sightings
from airseries.schemas import STATION
from airseries.sources import layouts
from airseries.sources.scratch import materialize
from airseries.sources.warehouse import Table, Warehouse
from airseries.streaming.runner import SYNC_INTERVAL, start, with_heartbeat


def start_live_ingest(
    payloads: DataFrame,
    readings_table: Table,
    checkpoint: str,
    every: str | None = SYNC_INTERVAL,
) -> StreamingQuery:
    """Ingest the latest PM2.5 reading from each payload exactly once, regardless of its age."""

    def ingest_batch(batch: DataFrame, label: str) -> None:
        sync_live(batch, readings_table, label)

    return start(payloads, ingest_batch, checkpoint, every)


def start_sync_and_audit(
    payloads: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = SYNC_INTERVAL,
) -> StreamingQuery:
    """Ingest new readings and audit the affected stations on each trigger.

    Also runs while the feed is idle, so backfilled readings are audited too.
    """
    tables = map(
        warehouse.table, (layouts.READINGS, layouts.SERVED_HOURS, layouts.AUDITS)
    )
    return _start_refresh_stream(
        payloads, warehouse, partial(refresh_audits, *tables), checkpoint, every
    )


def start_sync_and_forecast(
    payloads: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = SYNC_INTERVAL,
) -> StreamingQuery:
    """Ingest new readings and refresh their stations' forecasts and advisories without refitting.

    Also runs while the feed is idle, to pick up backfills and retrained models.
    """
    tables = map(
        warehouse.table, (layouts.RECENT_HOURS, layouts.MODELS, layouts.ADVISORIES)
    )
    refresh_fn = partial(refresh_advisories, *tables)
    return _start_refresh_stream(payloads, warehouse, refresh_fn, checkpoint, every)


def start_reading_dedup(
    payloads: DataFrame,
    target_table: Table,
    checkpoint: str,
    every: str | None = SYNC_INTERVAL,
) -> StreamingQuery:
    """Deduplicate readings by station and timestamp, appending the first to `target_table`."""
    dedup_keys = ("ts", STATION)

    def append_new_readings(batch: DataFrame, label: str) -> None:
        deduped = materialize(first_sightings(batch, ["sensor_id", "value"]))
        target_table.write(
            absent_from(deduped, target_table.read_near(deduped), dedup_keys), label
        )

    return start(payloads, append_new_readings, checkpoint, every)


def _start_refresh_stream(
    payloads: DataFrame,
    warehouse: Warehouse,
    refresh_fn: Callable[[], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    readings = warehouse.table(layouts.READINGS)
    recent_hours = warehouse.table(layouts.RECENT_HOURS)

    def process_batch(batch: DataFrame, label: str) -> None:
        if not batch.isEmpty():
            sync_live(batch, readings, label)
        refresh_recent_hours(readings, recent_hours)
        refresh_fn()

    return start(with_heartbeat(payloads), process_batch, checkpoint, every)
