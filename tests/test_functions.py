import math
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col, lit

from airseries.functions import distributions, health, numeric, parsing, times
from tests import brute_force
from tests.frames import evaluate
from tests.odd_network import EDGE_CASE_VALUES, MALFORMED_VALUES


def utc(*fields):
    return datetime(*fields, tzinfo=UTC)


def test_to_number_parses_decimals_only(spark):
    texts = [
        *EDGE_CASE_VALUES,
        "1e-999",
        *MALFORMED_VALUES,
        ".",
        "-",
        "1e",
        "1 2",
        "\t1",
        "9" * 400,
    ]
    numbers = evaluate(spark, parsing.to_number(col("x")), texts)
    num_valid = len(EDGE_CASE_VALUES) + 1
    assert numbers[:num_valid] == [float(text) for text in texts[:num_valid]]
    assert set(numbers[num_valid:]) == {None}


def test_parse_timestamp_applies_offsets_and_defaults_to_utc(spark):
    texts = [
        "2025-03-09T02:30:00",
        "2025-03-09 02:30",
        "2025-03-09T02:30Z",
        "2025-03-09T02:30:00.000Z",
        "2025-03-09T08:00+05:30",
        "2025-03-09T05:30:00+0300",
        "2025-03-08 20:30:00-06",
    ]
    assert set(evaluate(spark, parsing.parse_timestamp(col("x")), texts)) == {
        utc(2025, 3, 9, 2, 30)
    }


def test_parse_timestamp_rejects_invalid_input(spark):
    texts = [
        "2025-03-09",
        "now",
        "2025-3-9T02:30",
        "2025-02-30T10:00:00",
        "2025-03-09T02:30 EAT",
    ]
    assert set(evaluate(spark, parsing.parse_timestamp(col("x")), texts)) == {None}
    strict = parsing.parse_timestamp(col("x"), strict=True)
    assert evaluate(spark, strict, [None, "2025-03-09 02:30"]) == [
        None,
        utc(2025, 3, 9, 2, 30),
    ]
    with pytest.raises(SparkRuntimeException, match="Unreadable time: now"):
        evaluate(spark, strict, ["now"])


def test_hour_and_month_functions_use_utc(spark):
    timestamps = [utc(1969, 12, 31, 23, 59, 59, 999999), utc(2025, 4, 1, 0, 40)]
    truncated = evaluate(spark, times.truncate_to_hour(col("x")), timestamps)
    assert truncated == [utc(1969, 12, 31, 23), utc(2025, 4, 1)]
    assert evaluate(spark, times.hour_of_day(col("x")), timestamps) == [23, 0]
    assert evaluate(spark, times.year_month_key(col("x")), timestamps) == [
        196912,
        202504,
    ]


def test_local_time_and_labels_ignore_session_dst_transition(spark):
    in_session_dst_gap = [utc(2025, 3, 8, 23, 30)]
    local = evaluate(spark, times.to_local_time(col("x")), in_session_dst_gap)
    assert local == [datetime(2025, 3, 9, 2, 30)]
    patterns = (
        times.DATE_FORMAT,
        times.TIME_FORMAT,
        times.DAY_TIME_FORMAT,
        times.HOUR_FORMAT,
    )
    labels = array(
        *(times.format_timestamp(col("x"), p, times.LOCAL_ZONE) for p in patterns)
    )
    assert evaluate(spark, labels, in_session_dst_gap) == [
        ["Sunday, 09 Mar 2025", "02:30", "09 Mar, 02:30", "02:00"]
    ]


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        times.timestamp_literal(datetime(2026, 1, 1))


def test_aqi_status_uses_rounded_value(spark):
    values = [12.0, 12.004, 12.01, 35.0, 35.004, 35.01, None]
    assert evaluate(spark, health.aqi_status(col("x")), values) == (
        ["Good"] * 2 + ["Moderate"] * 3 + ["Unhealthy", None]
    )


def test_band_upper_bounds_are_inclusive(spark):
    bands = health.classify_bands(col("x"), health.INDEX_SCALE)
    assert evaluate(spark, bands, [50.0, 50.1, 500.0, 500.1]) == [
        "Good",
        "Satisfactory",
        "Severe",
        None,
    ]


def test_freshness_boundaries(spark):
    labels = evaluate(
        spark, health.freshness(col("x")), [-2.0, 1.49, 1.5, 2.99, 3.0, None]
    )
    assert labels == ["Active", "Active", "Delayed", "Delayed", "Offline", None]


def test_advisory_uses_rounded_peak(spark):
    assert evaluate(spark, health.needs_advisory(col("x")), [35.04, 35.06]) == [
        False,
        True,
    ]


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 0.135, 1.015, 2.675, -0.125]
    rounded = evaluate(spark, numeric.round_half_even(col("x"), 2), values)
    assert rounded == np.round(values, 2).tolist()


def test_clip_preserves_null(spark):
    clipped = evaluate(
        spark, numeric.clip(col("x"), 0, 1500), [-1.0, 7.0, math.inf, None]
    )
    assert clipped == [0, 7, 1500, None]


def test_inverse_log_inverts_log_shift(spark):
    round_trip = numeric.inverse_log(numeric.log_shift(col("x"), 0.005), 0.005)
    assert evaluate(spark, round_trip, [0.0, 12.3]) == pytest.approx([0.0, 12.3])
    with pytest.raises(ValueError, match="Unknown"):
        numeric.inverse_log(col("x"), 0.005, "square")


def test_stable_sum_is_exact_regardless_of_partitioning(spark):
    values = np.round(np.random.default_rng(0).uniform(0.01, 500, 2_000), 2).tolist()
    df = spark.createDataFrame([(value,) for value in values], "x double")
    total = numeric.stable_sum(col("x"))
    assert {df.repartition(n).agg(total).first()[0] for n in (1, 3, 7)} == {
        math.fsum(values)
    }


def test_normal_and_chi_square_probabilities(spark):
    normal = evaluate(
        spark, distributions.normal_cdf(col("x")), [0.0, 1.959964, -math.inf, None]
    )
    assert normal == pytest.approx([0.5, 0.975, 0.0, None])
    tail = distributions.chi_square_tail(col("x"), lit(3))
    assert evaluate(spark, tail, [0.0, 7.814728, 1e7, None]) == pytest.approx(
        [1, 0.05, 0, None]
    )


@pytest.mark.parametrize("nu", [0.3, 1.0, 2.0, 2.3, 6.5, 500.0, 1e5])
def test_t_quantile_inverts_cdf(spark, nu):
    probabilities = [1e-6, 0.001, 0.1, 0.4999999, 0.5, 0.51, 0.95, 1 - 1e-5]
    quantile = distributions.student_t_quantile(col("x"), lit(nu))
    cdf_values = [
        brute_force.t_cdf(t, nu) for t in evaluate(spark, quantile, probabilities)
    ]
    assert cdf_values == pytest.approx(probabilities, abs=1e-10, rel=0)
