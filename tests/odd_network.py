"""Edge-case test data for a small sensor network. All readings, responses and malformed values are synthetic."""

import csv
import gzip
import json
from collections import defaultdict
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# The series span a daylight saving time transition in the test session's time zone.
START = datetime(2025, 3, 1, tzinfo=UTC)

_INSTANT = pa.timestamp("us", "UTC")
_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_ARCHIVE_FILE_SCHEMA = {
    "location_id": _ID,
    "sensors_id": _ID,
    "location": _TEXT,
    "datetime": _TEXT,
    "lat": _NUMBER,
    "lon": _NUMBER,
    "parameter": _TEXT,
    "units": _TEXT,
    "value": _TEXT,
}
MODEL_COEFFICIENTS = {
    "ar1": 0.7,
    "ar2": 0.1,
    "missing_coef": -3.0,
    "omega": 0.3,
    "alpha": 0.2,
    "gamma": -0.05,
    "beta": 0.8,
    "nu": 6.5,
    "last_resid": -2.0,
    "last_sigma": 2.5,
}
SCHEMAS = {
    "measurements": _ARCHIVE_FILE_SCHEMA
    | {
        "datetime": _INSTANT,
        "month": _TEXT,
        "year": _ID,
        "ingenstion_datetime": _INSTANT,
    },
    "archive_rows": _ARCHIVE_FILE_SCHEMA
    | {"locationid": _ID, "year": _ID, "month": _TEXT, "day": _TEXT},
    "readings": {
        "id": _ID,
        "location_id": _ID,
        "captured_at_utc": _INSTANT,
        "pm25_value": _NUMBER,
        "raw_json": _TEXT,
    },
    "live_payloads": {
        "poll_id": _ID,
        "location_id": _ID,
        "polled_at": _INSTANT,
        "status_code": pa.int32(),
        "body": _TEXT,
    },
    "station_catalog": {
        "record_no": _ID,
        "id": _ID,
        "name": _TEXT,
        "coordinates": pa.struct({"latitude": _NUMBER, "longitude": _NUMBER}),
        "provider": pa.struct({"name": _TEXT}),
        "is_monitor": pa.bool_(),
        "sensors": pa.list_(pa.struct({"id": _ID})),
        "datetime_first": pa.struct({"local": _TEXT}),
        "datetime_last": pa.struct({"local": _TEXT}),
    },
    "saved_models": {"location_id": _ID, "saved_at": _INSTANT}
    | dict.fromkeys(MODEL_COEFFICIENTS, _NUMBER),
}

EDGE_CASE_VALUES = [
    "0",
    "-0",
    "-1",
    "500",
    "500.01",
    "150",
    " 14.2 ",
    "+7.5",
    "1.25e1",
    ".5",
    "160.",
]
MALFORMED_VALUES = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "1e999",
    "12,5",
    "<2",
    "1d",
    "0x1p3",
    "١٢",
    "7\n",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " Quay ",
    'Old "Mast"',
    "a,b",
    "Annex \\",
    "two\nlines",
    "观测点",
    "#1",
    "😀",
]


def timestamp_at_hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_measurement(
    station,
    ts,
    value,
    sensor=1,
    loaded=timestamp_at_hour(900),
    parameter="pm25",
    name="Mill",
):
    return {
        "location_id": station,
        "sensors_id": sensor,
        "location": name,
        "datetime": ts,
        "lat": 0.5,
        "lon": 36.25,
        "parameter": parameter,
        "units": "µg/m³",
        "value": value,
        "month": "03",
        "year": 2025,
        "ingenstion_datetime": loaded,
    }


def make_archive_row(
    station, ts_str, value, day="01", year=2025, folder=None, **fields
):
    path_fields = {"locationid": folder or station, "year": year, "day": day}
    return make_measurement(station, ts_str, value, **fields) | path_fields


def make_reading(row_id, station, ts, value, raw_json=None):
    return dict(
        zip(SCHEMAS["readings"], (row_id, station, ts, value, raw_json), strict=True)
    )


def make_api_record(ts, value, parameter="pm25", sensor=1):
    ts_str = ts if isinstance(ts, str) else ts.strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = {
        "datetime": {"utc": ts_str},
        "parameter": {"name": parameter, "units": "µg/m³"},
    }
    return fields | {"value": value, "sensorsId": sensor}


def make_response_body(*records) -> str:
    return json.dumps({"meta": {"page": 1}, "results": records})


def make_live_payload(poll_id, station, body, status=200):
    values = (poll_id, station, timestamp_at_hour(700 + poll_id / 7), status, body)
    return dict(zip(SCHEMAS["live_payloads"], values, strict=True))


def model(station, **overrides):
    return {"location_id": station, "saved_at": START} | MODEL_COEFFICIENTS | overrides


def generate_daily_series(hours: int, seed: int, level: float = 20.0) -> np.ndarray:
    """Generate a positive hourly series with daily seasonality and heavy-tailed AR(1) noise."""
    shocks = np.random.default_rng(seed).standard_t(5, hours) * 0.15
    noise = np.zeros(hours)
    for t in range(1, hours):
        noise[t] = 0.8 * noise[t - 1] + shocks[t]
    seasonal = 0.4 * np.sin(2 * np.pi * np.arange(hours) / 24)
    return np.round(level * np.exp(seasonal + noise), 2)


def _build_station_series() -> dict[int, dict[float, float]]:
    """Return each station's values, keyed by hour offset from START."""
    gaps = {30: 1, 40: 2, 50: 3, 70: 7, 90: 8, 110: 9, 130: 10, 160: 12, 200: 30}
    missing_hours = {start + i for start, length in gaps.items() for i in range(length)}
    pre_epoch_offset = (datetime(1969, 12, 30, 12, tzinfo=UTC) - START) / timedelta(
        hours=1
    )
    as_of_offset = (datetime(2026, 1, 2, tzinfo=UTC) - START) / timedelta(hours=1)
    return {
        1: {
            t: v
            for t, v in enumerate(generate_daily_series(420, 1))
            if t not in missing_hours
        },
        2: dict(enumerate(generate_daily_series(200, 2, level=120))),
        3: {t / 2: 12.3 for t in range(360) if not 200 < t < 240},
        4: dict.fromkeys(range(150), 42.0),
        5: {t: 10 + t / 10 for t in range(140)},
        6: {7.5: 35.004},
        7: dict.fromkeys(range(60), 0.0),
        8: {0: 10.0, 90: 100.0, 131: 4.0},
        9: {
            pre_epoch_offset + t + 0.25: v
            for t, v in enumerate(generate_daily_series(80, 3))
        },
        10: dict(enumerate(generate_daily_series(26, 4))),
        11: dict(enumerate(generate_daily_series(28, 5))),
        12: {as_of_offset - 1: 12.004},
        13: {as_of_offset + 2: 8.0},
        -14: dict(enumerate(generate_daily_series(170, 6))),
        2**40: dict(enumerate(generate_daily_series(160, 7))),
    }


def _build_measurements() -> list[dict]:
    rows = [
        make_measurement(s, timestamp_at_hour(t), str(v))
        for s, series in _build_station_series().items()
        for t, v in series.items()
    ]
    for i, raw_value in enumerate(EDGE_CASE_VALUES + MALFORMED_VALUES):
        rows.append(
            make_measurement(
                1,
                timestamp_at_hour(300 + i + 1 / 7),
                raw_value,
                name=EDGE_CASE_NAMES[i % len(EDGE_CASE_NAMES)],
            )
        )
    rows += [
        make_measurement(1, timestamp_at_hour(5), "90", parameter=p)
        for p in (None, "PM25", "pm25 ", "pm10")
    ]
    return rows + [
        *rows[:20],
        make_measurement(
            1, timestamp_at_hour(6), "77", loaded=timestamp_at_hour(800), sensor=None
        ),
        make_measurement(1, timestamp_at_hour(7), "77", loaded=timestamp_at_hour(950)),
        make_measurement(
            1, timestamp_at_hour(8), "-999", loaded=timestamp_at_hour(800)
        ),
        make_measurement(1, timestamp_at_hour(9), "1", sensor=None),
        make_measurement(1, timestamp_at_hour(10), "99", sensor=0),
        make_measurement(1, None, "5")
        | {"lat": float("nan"), "lon": None, "units": None},
        make_measurement(None, timestamp_at_hour(1), "5"),
        make_measurement(20, timestamp_at_hour(1), "n/a", name=None),
    ]


def _build_readings() -> list[dict]:
    rows = [
        (s, timestamp_at_hour(t), float(v))
        for s, series in _build_station_series().items()
        for t, v in series.items()
    ]
    edge_case_values = (None, float("nan"), float("inf"), -1.0, 0.0, 500.0, 500.5)
    rows += [
        (1, timestamp_at_hour(310.5 + i), value)
        for i, value in enumerate(edge_case_values)
    ]
    rows += [
        (1, timestamp_at_hour(2), 99.0),
        (1, timestamp_at_hour(500), -999.0),
        (None, timestamp_at_hour(1), 5.0),
        (1, None, 5.0),
    ]
    return [make_reading(2**33 + 3 * i, *row) for i, row in enumerate(rows)]


def _build_archive_rows() -> list[dict]:
    east_tz = timezone(timedelta(hours=5, minutes=30))
    west_tz = timezone(timedelta(hours=-6))
    timestamp_formatters = [
        lambda ts: ts.astimezone(east_tz).isoformat(),
        lambda ts: ts.astimezone(west_tz).isoformat(" "),
        lambda ts: ts.strftime("%Y-%m-%dT%H:%M:%S.000Z"),
        lambda ts: ts.strftime("%Y-%m-%d %H:%M:%S"),
    ]
    values = ["21.5", *EDGE_CASE_VALUES, *MALFORMED_VALUES]
    rows = [
        make_archive_row(
            1,
            timestamp_formatters[t % 4](timestamp_at_hour(t)),
            values[t % len(values)],
            day=f"{timestamp_at_hour(t).day:02}",
            name=EDGE_CASE_NAMES[t % len(EDGE_CASE_NAMES)],
        )
        for t in [*range(185, 240), *range(415, 425)]
    ]
    edge_case_timestamps = (
        None,
        "",
        "unknown",
        "2025-02-30T10:00:00Z",
        "2025-03-01T25:00:00",
        "2025-03-01",
    )
    rows += [make_archive_row(2, ts_str, "9") for ts_str in edge_case_timestamps]
    return rows + [
        *rows[:3],
        make_archive_row(1, timestamp_at_hour(311.5).isoformat(), "n/a", day="13"),
        make_archive_row(4, timestamp_at_hour(3).isoformat(), "42"),
        make_archive_row(4, timestamp_at_hour(3.5).isoformat(), "42"),
        make_archive_row(8, timestamp_at_hour(45).isoformat(), "55", day="02"),
        make_archive_row(30, timestamp_at_hour(1).isoformat(), "8", sensor=2),
        make_archive_row(30, timestamp_at_hour(1).isoformat(), "n/a", sensor=1),
        make_archive_row(30, timestamp_at_hour(2).isoformat(), "3", sensor=None),
        make_archive_row(30, timestamp_at_hour(2).astimezone(east_tz).isoformat(), "7"),
        make_archive_row(30, timestamp_at_hour(2).isoformat(), None),
        make_archive_row(30, timestamp_at_hour(3).isoformat(), "7", parameter="pm10"),
        make_archive_row(30, timestamp_at_hour(4).isoformat(), "7", year=2026),
        make_archive_row(31, timestamp_at_hour(5).isoformat(), "7", folder=30),
        make_archive_row(None, timestamp_at_hour(6).isoformat(), "7", folder=30)
        | {"lat": float("nan")},
        dict.fromkeys(_ARCHIVE_FILE_SCHEMA)
        | {"locationid": 30, "year": 2025, "month": "03", "day": "01"},
    ]


def _build_live_payloads() -> list[dict]:
    valid_body = make_response_body(make_api_record(timestamp_at_hour(421), 18.5))
    tied_record = make_api_record(
        timestamp_at_hour(422).astimezone(timezone(timedelta(hours=3))).isoformat(),
        2.0,
        sensor=2,
    )
    bodies = [
        valid_body,
        make_response_body(make_api_record(timestamp_at_hour(421), 99.0)),
        make_response_body(
            make_api_record(timestamp_at_hour(423), 1, "pm10"),
            tied_record,
            make_api_record(timestamp_at_hour(422), 3.0, sensor=2**40),
        ),
        make_response_body(make_api_record(timestamp_at_hour(3), 7.0)),
        make_response_body(make_api_record(timestamp_at_hour(210), 300)),
        make_response_body(
            make_api_record(timestamp_at_hour(424), None),
            make_api_record("pending", 4.0),
            {"value": 1.0},
        ),
        make_response_body(
            make_api_record(timestamp_at_hour(425), "12.5"),
            7,
            None,
            {"parameter": "pm25", "datetime": [], "value": 2},
        ),
        make_response_body(
            make_api_record(timestamp_at_hour(426), True)
            | {"flags": [{"note": "a\nb"}]},
            make_api_record(timestamp_at_hour(427), 1, "PM25"),
        ),
        json.dumps(
            json.loads(
                make_response_body(make_api_record(timestamp_at_hour(428), 9.5))
            ),
            indent=2,
        ),
        make_response_body(make_api_record(timestamp_at_hour(429), 5.0)) + " junk",
        make_response_body(make_api_record(timestamp_at_hour(430), 5.0))[:-1],
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        *(None, "", "null", "7", "<html>Back soon</html>", "{}"),
        *(json.dumps({"results": results}) for results in (None, [], {"a": 1}, "[1]")),
    ]
    rows = [make_live_payload(i, 1, body) for i, body in enumerate(bodies)]
    return rows + [
        rows[0],
        make_live_payload(
            50,
            1,
            make_response_body(make_api_record(timestamp_at_hour(431), 5.0)),
            status=500,
        ),
        make_live_payload(
            51,
            1,
            make_response_body(make_api_record(timestamp_at_hour(432), 5.0)),
            status=None,
        ),
        make_live_payload(52, 2, valid_body, status=399),
        make_live_payload(
            53, 10, make_response_body(make_api_record(timestamp_at_hour(26), 80.0))
        ),
        make_live_payload(54, 40, valid_body),
        make_live_payload(55, 1, valid_body),
    ]


def _build_station_catalog() -> list[dict]:
    coordinates = [
        (0.834931, 35.782471),
        (-1.0, 37.0),
        (0.835, 37.0),
        (None, 37.0),
        (0.0, 39.924316),
    ]
    providers = [{"name": "Breeze"}, {"name": "breeze "}, {"name": None}, None]
    last_seen_times = [
        "2025-12-01T03:00:00+03:00",
        "2025-12-01T00:00:00Z",
        "unknown",
        "2025-11-02 01:30:00",
    ]
    rows = []
    for record_no, station in enumerate([*range(1, 14), 100, -14, 2**40, 3, 2, 50, 51]):
        latitude, longitude = coordinates[record_no % len(coordinates)]
        rows.append(
            {
                "record_no": record_no,
                "id": station,
                "name": EDGE_CASE_NAMES[record_no % len(EDGE_CASE_NAMES)],
                "coordinates": {"latitude": latitude, "longitude": longitude},
                "provider": providers[record_no % len(providers)],
                "is_monitor": (True, False, None)[record_no % 3],
                "sensors": (None, [], [{"id": 1}, None])[record_no % 3],
                "datetime_first": None if record_no % 2 else {"local": None},
                "datetime_last": {
                    "local": last_seen_times[record_no % len(last_seen_times)]
                },
            }
        )
    return [*rows, {"record_no": 99, "id": 60}]


def tables() -> dict[str, list[dict]]:
    """Return the rows of all six tables, keyed by table name."""
    models = [model(station) for station in (1, 3, 4, 5, 6, 7, 8, 10, 11, -14, 99)]
    models += [
        model(2, ar1=1.1, nu=2.4, beta=0.95),
        model(9, nu=1.5),
        model(98, last_sigma=0.0),
    ]
    return {
        "measurements": _build_measurements(),
        "archive_rows": _build_archive_rows(),
        "readings": _build_readings(),
        "live_payloads": _build_live_payloads(),
        "station_catalog": _build_station_catalog(),
        "saved_models": models,
    }


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def write_snapshot(rows_by_table: dict[str, list[dict]], folder: Path) -> str:
    """Write a snapshot with one Parquet file per table. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_archive(rows: list[dict], root: Path) -> str:
    """Write archive rows as daily gzip CSV files, partitioned by location, year and month."""
    rows_by_path = defaultdict(list)
    for row in rows:
        partition_dir = "locationid={locationid}/year={year}/month={month}".format(
            **row
        )
        filename = "location-{locationid}-{year}{month}{day}.csv.gz".format(**row)
        rows_by_path[root / partition_dir / filename].append(
            [_format_csv_field(row[column]) for column in _ARCHIVE_FILE_SCHEMA]
        )
    for path, csv_rows in rows_by_path.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        with gzip.open(path, "wt", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows(
                [list(_ARCHIVE_FILE_SCHEMA), *csv_rows]
            )
    return str(root)


def _format_csv_field(value):
    return "NaN" if isinstance(value, float) and np.isnan(value) else value
