import json

import pandas as pd
import pyarrow.parquet as pq
import pytest

from airseries.cli import main
from airseries.plans.series import data_reliability
from airseries.plans.sql import load_statement
from tests import brute_force, odd_network
from tests.compare import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_query_writes_all_rows(odd, tmp_path):
    main(
        [
            "query",
            "data_reliability",
            "--snapshot",
            odd,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    expected = brute_force.stated("data_reliability", odd)
    assert len(pd.read_parquet(tmp_path / "out")) == len(expected)


def test_query_filters_stations_and_validates_options(odd, tmp_path):
    query_args = ["query", "volatility_forecast", "--snapshot", odd]
    options = ["--stations", "1", "3", "--horizon", "2", "--paths", "50", "--seed", "4"]
    main([*query_args, *options, "--output", str(tmp_path / "out")])
    forecast = pd.read_parquet(tmp_path / "out")
    assert sorted(zip(forecast.location_id, forecast.step)) == [
        (1, 1),
        (1, 2),
        (3, 1),
        (3, 2),
    ]
    with pytest.raises(ValueError, match="takes no --level"):
        main([*query_args, "--level", "80"])


def test_train_compact_and_forecast_for_single_station(odd, warehouse, tmp_path):
    warehouse_args = ["--warehouse", warehouse.root, "--database", warehouse.database]
    main(["import", *warehouse_args, "--snapshot", odd])
    station_args = [*warehouse_args, "--stations", "1", "--horizon", "3", "--output"]
    main(["choose", *station_args, str(tmp_path / "chosen"), "--level", "80"])
    main(["compact", "readings", "models", *warehouse_args])
    main(["forecast", *station_args, str(tmp_path / "served")])
    for name in ("chosen", "served"):
        forecast = pd.read_parquet(tmp_path / name)
        assert (
            forecast.location_id.tolist() == [1] * 3
            and (forecast.lower < forecast.upper).all()
        )


def test_backfill_sync_status_and_export_end_to_end(odd, warehouse, tmp_path, capsys):
    archive_root = odd_network.write_archive(
        odd_network.tables()["archive_rows"], tmp_path / "archive"
    )
    warehouse_args = ["--warehouse", warehouse.root, "--database", warehouse.database]
    main(
        [
            "backfill",
            *warehouse_args,
            "--archive",
            archive_root,
            "--year",
            "2025",
            "--stations",
            "8",
        ]
    )
    main(["sync", *warehouse_args, "--payloads", f"{odd}/live_payloads.parquet"])
    main(
        [
            "status",
            *warehouse_args,
            "--clock",
            odd_network.timestamp_at_hour(47).isoformat(),
        ]
    )
    output_lines = capsys.readouterr().out.splitlines()
    station_8_line = next(line for line in output_lines if line.startswith("|8 "))
    assert "Unhealthy" in station_8_line and "Delayed" in station_8_line

    main(["export", *warehouse_args, "--snapshot", str(tmp_path / "snapshot")])
    exported = pd.read_parquet(tmp_path / "snapshot" / "readings.parquet")
    assert set(exported.location_id) == {1, 2, 8, 10, 40}


def test_archive_file_check_matches_reference_sql(odd, tmp_path):
    archive_root = odd_network.write_archive(
        odd_network.tables()["archive_rows"], tmp_path / "archive"
    )
    main(
        [
            "check",
            "--archive",
            archive_root,
            "--year",
            "2025",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    expected = run_sql(
        f"FROM ({load_statement('archive_file_check')}) WHERE year = 2025", odd
    )
    assert_same_rows(pq.read_table(tmp_path / "out"), expected)


def test_stations_exports_lookup_for_bounding_box(tmp_path):
    coordinates = {"latitude": 1, "longitude": 2}
    record = {"record_no": 1, "id": 5, "name": "Mill", "coordinates": coordinates}
    (tmp_path / "catalog.json").write_text(json.dumps(record))
    lookup_path = tmp_path / "lookup.json"
    area_args = ["--area", "0", "0", "3", "3"]
    main(
        [
            "stations",
            "--catalog",
            str(tmp_path / "catalog.json"),
            *area_args,
            "--lookup",
            str(lookup_path),
        ]
    )
    assert json.loads(lookup_path.read_text()) == {"5": "Mill"}
