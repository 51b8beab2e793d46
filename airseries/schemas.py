"""Explicit schemas for all input datasets. Schema inference is never used."""

STATION = "location_id"
PM25 = "pm25"

# Data columns in an archive CSV file, and partition columns derived from its path.
ARCHIVE_FILE_COLUMNS = (
    "location_id bigint, sensors_id bigint, location string, datetime string, "
    "lat double, lon double, parameter string, units string, value string"
)
ARCHIVE_PARTITION_COLUMNS = "locationid bigint, year bigint, month string"
ARCHIVE_ROWS = f"{ARCHIVE_FILE_COLUMNS}, {ARCHIVE_PARTITION_COLUMNS}, day string"

MEASUREMENTS = (
    "location_id bigint, sensors_id bigint, location string, datetime timestamp, "
    "lat double, lon double, parameter string, units string, value string, "
    "month string, year bigint, ingestion_datetime timestamp"
)

READINGS = "id bigint, location_id bigint, captured_at_utc timestamp, pm25_value double, raw_json string"

LIVE_PAYLOADS = "poll_id bigint, location_id bigint, polled_at timestamp, status_code int, body string"

STATION_CATALOG = (
    "record_no bigint, id bigint, name string, "
    "coordinates struct<latitude: double, longitude: double>, provider struct<name: string>, "
    "is_monitor boolean, sensors array<struct<id: bigint>>, "
    "datetime_first struct<local: string>, datetime_last struct<local: string>"
)

MODELS = (
    "location_id bigint, saved_at timestamp, ar1 double, ar2 double, missing_coef double, "
    "omega double, alpha double, gamma double, beta double, nu double, "
    "last_resid double, last_sigma double"
)
# Columns populated by training; null for imported models. `last_logs` holds the 26 adjusted log
# values ending at `last_ts`. For 'fourier' models, the Fourier terms resume at position `n_resid`.
MODEL_DETAILS = (
    "kind string, converged boolean, degenerate boolean, log_offset double, "
    "c_sin24 double, c_cos24 double, c_sin168 double, c_cos168 double, "
    "n_resid bigint, last_ts timestamp, last_logs array<double>"
)
