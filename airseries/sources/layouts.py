"""Warehouse table definitions."""

from airseries import schemas
from airseries.schemas import STATION
from airseries.sources.warehouse import Layout


def _make_station_layout(name: str, schema: str) -> Layout:
    """Build the layout for a small, station-keyed table where each run replaces most rows."""
    return Layout(name, schema, key=(STATION,), carry_every=8)


MEASUREMENTS = Layout(
    "measurements", schemas.MEASUREMENTS, partitions=("year", "month")
)

# `origin` identifies the source of a row: 'archive', 'live', or 'stored' for imported rows.
# IDs increase monotonically from one batch to the next.
READINGS = Layout(
    "readings", f"{schemas.READINGS}, origin string", time_column="captured_at_utc"
)

DISTINCT_READINGS = Layout(
    "distinct_readings",
    "location_id bigint, ts timestamp, poll_id bigint, sensor_id bigint, value double",
    time_column="ts",
)

_HOURLY = "location_id bigint, ts timestamp, n bigint, value double"

HOURLY_MEANS = Layout("hourly_means", _HOURLY, key=(STATION, "ts"), time_column="ts")

# Hourly means kept in sync with the warehouse's readings table, used as the audit input.
SERVED_HOURS = Layout("served_hours", _HOURLY, key=(STATION, "ts"), time_column="ts")

# `change` and `old_value` record how the write that produced a row changed that hour.
HOURLY_SERIES = Layout(
    "hourly_series",
    f"{_HOURLY}, interpolated boolean, change string, old_value double",
    key=(STATION, "ts"),
)

RECENT_HOURS = _make_station_layout("recent_hours", _HOURLY)

STATION_STATUS = _make_station_layout("station_status", f"{_HOURLY}, status string")

AUDITS = _make_station_layout(
    "audits",
    "location_id bigint, hours bigint, adf_p_value double, stationary boolean, "
    "seasonal_strength double, strong_daily_pattern boolean, volatility_score double, "
    "missing_slots bigint, latest_ts timestamp",
)

MODELS = _make_station_layout("models", f"{schemas.MODELS}, {schemas.MODEL_DETAILS}")

VOLATILITY_MODELS = _make_station_layout(
    "volatility_models",
    "location_id bigint, saved_at timestamp, kind string, n bigint, "
    "omega double, alpha double, gamma double, beta double, nu double, "
    "c_sin24 double, c_cos24 double, c_sin168 double, c_cos168 double, "
    "last_resid double, last_sigma double, converged boolean, "
    "plain_loglik double, fourier_loglik double, plain_aic double, fourier_aic double",
)

ADVISORIES = _make_station_layout(
    "advisories",
    "location_id bigint, step int, ts timestamp, point double, advisory boolean",
)

FORECASTS = _make_station_layout(
    "forecasts",
    "location_id bigint, step int, ts timestamp, retrained boolean, ar1 double, ar2 double, "
    "point double, lower double, upper double",
)

BY_NAME = {
    layout.name: layout
    for layout in list(vars().values())
    if isinstance(layout, Layout)
}
