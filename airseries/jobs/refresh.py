"""Incrementally refresh derived tables, recomputing only stations whose inputs have changed.

Each refresh is labelled with its source table versions. The next one processes all batches
written since, by any writer, so a crash between a sync and its refresh loses no data and
refreshes are idempotent.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airseries.operators import hourly
from airseries.operators.audit import audit_report
from airseries.operators.dashboard import (
    DEFAULT_HORIZON,
    advisory_forecast,
    serving_origins,
)
from airseries.operators.mean_model import STATE_HOURS
from airseries.operators.windows import tail_rows
from airseries.schemas import STATION
from airseries.sources.scratch import materialize
from airseries.sources.warehouse import Table

_LABEL_PREFIX = "from-"


class _PendingChanges:
    """Source changes since a derived table's last refresh. Falsy if there are none."""

    def __init__(self, target: Table, *sources: Table) -> None:
        labels = target.labels()
        self._target = target
        self._based_on = len(labels)
        self._sources = sources
        self._versions = [source.version() for source in sources]
        self._seen = [0] * len(sources)
        if labels:
            self._seen = [
                int(v) for v in labels[-1].removeprefix(_LABEL_PREFIX).split("-")
            ]

    def __bool__(self) -> bool:
        return self._seen != self._versions

    def settled(self) -> DataFrame:
        return self._target.read(until=self._based_on)

    def added_to(self, source: Table) -> DataFrame:
        index = self._sources.index(source)
        return source.read(self._seen[index], self._versions[index])

    def affected(self, df: DataFrame) -> DataFrame:
        """Filter hourly rows to stations with pending changes.

        Skew is bounded because each station has at most one row per hour.
        """
        if not any(self._seen):
            return df
        station_dfs = (
            self.added_to(source).select(STATION) for source in self._sources
        )
        return df.join(
            reduce(DataFrame.union, station_dfs).distinct(), STATION, "left_semi"
        )

    def settle(self, df: DataFrame) -> None:
        label = _LABEL_PREFIX + "-".join(map(str, self._versions))
        self._target.write(df, label, self._based_on)


def refresh_served_hours(readings: Table, hours: Table) -> None:
    """Merge new readings into the stored hourly means without rescanning old readings."""
    if pending := _PendingChanges(hours, readings):
        updates_df = hourly.aggregate_serving_hourly_bulk(pending.added_to(readings))
        if hours.version():
            updates_df = materialize(updates_df)
            updates_df = hourly.merge_hourly_means(
                hours.read_near(updates_df), updates_df
            )
        pending.settle(updates_df)


def refresh_audits(readings: Table, hours: Table, audits: Table) -> None:
    """Recompute the audit row of each station with new readings from its stored hourly means."""
    refresh_served_hours(readings, hours)
    if pending := _PendingChanges(audits, hours):
        pending.settle(
            audit_report(hourly.interpolate_linear(pending.affected(hours.read())))
        )


def refresh_recent_hours(readings: Table, recent: Table) -> None:
    """Keep each station's last 26 observed hours, which is all that a forecast needs.

    An evicted hour can never re-enter the window, so old readings are not rescanned.
    """
    if pending := _PendingChanges(recent, readings):
        updates_df = tail_rows(
            hourly.aggregate_serving_hourly_bulk(pending.added_to(readings)),
            STATE_HOURS,
        )
        merged_df = hourly.merge_hourly_means(
            pending.affected(recent.read()), updates_df
        )
        pending.settle(tail_rows(merged_df, STATE_HOURS))


def read_current_hours(readings: Table, recent: Table) -> DataFrame:
    """Return the stored recent hours merged with any readings added since the last refresh.

    Used to serve status and forecasts. It is read-only, so it can run concurrently with a sync.
    """
    pending = _PendingChanges(recent, readings)
    updates_df = hourly.served_hours(pending.added_to(readings))
    return (
        hourly.merge_hourly_means(pending.settled(), updates_df)
        if pending
        else pending.settled()
    )


def refresh_advisories(
    recent: Table, models: Table, advisories: Table, horizon: int = DEFAULT_HORIZON
) -> None:
    """Recompute the forecast and advisory of each station whose recent hours or model changed."""
    if pending := _PendingChanges(advisories, recent, models):
        origins_df = serving_origins(pending.affected(recent.read()), models.read())
        pending.settle(advisory_forecast(origins_df, horizon))


def refresh_series(readings: Table, series: Table) -> DataFrame:
    """Merge new readings into the stored hourly series and return the hours that changed.

    Each stored hour includes its reading count, so old readings are not rescanned.
    """
    previous_version = series.version()
    if pending := _PendingChanges(series, readings):
        updates_df = hourly.served_hours(pending.added_to(readings))
        pending.settle(
            hourly.get_changed_hours(pending.affected(series.read()), updates_df)
        )
    new_value = col("value").alias("new_value")
    return (
        series.read(after=previous_version)
        .filter(col("change").isNotNull())
        .select(STATION, "ts", "change", "old_value", new_value, "interpolated")
    )
