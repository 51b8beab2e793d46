"""Test load, merge and refresh jobs, including reruns and restarts."""

import json
from dataclasses import replace

import numpy as np
import pytest
from airseries.operators.hourly import build_serving_series, served_hours
from airseries.operators.status import station_status
from airseries.plans import dry_runs
from airseries.sources import snapshot
from airseries.sources.warehouse import Table
from tests import brute_force
from tests.compare import to_pandas
from tests.frames import column, table
from tests.odd_network import timestamp_at_hour


def test_live_sync_inserts_full_payload_of_first_poll(spark, odd):
    inserted = to_pandas(dry_runs.live_sync(spark, odd))
    stored = brute_force.stated("stored_readings", odd)
    join_keys = ["location_id", "captured_at_utc"]
    polled = brute_force.stated("live_readings", odd).merge(
        stored[[*join_keys, "id"]], "left"
    )
    expected = polled[polled.id.isna()].sort_values(join_keys[::-1], ignore_index=True)
    assert inserted[[*join_keys, "pm25_value"]].equals(
        expected[[*join_keys, "pm25_value"]]
    )
    assert (inserted.id - stored.id.max()).tolist() == list(range(1, len(expected) + 1))
    payloads = expected.results.map(json.loads).tolist()
    assert inserted.raw_json.map(json.loads).tolist() == payloads
    assert inserted.result_count.tolist() == [len(payload) for payload in payloads]
