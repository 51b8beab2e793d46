"""Test resampling, gap filling and window functions against hand-computed cases and pandas."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from airseries.operators import cleaning, hourly, windows
from airseries.sources import snapshot
from tests.compare import assert_same_rows, to_pandas
from tests.frames import column, make_hourly_series, table
from tests.odd_network import timestamp_at_hour, make_measurement, make_reading

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


@st.composite
def gappy_values(draw):
    """Generate hourly values with non-null endpoints and gaps of up to 14 hours."""
    value = st.floats(0.01, 500)
    runs = draw(st.lists(st.tuples(st.integers(0, 14), value), max_size=8))
    return [draw(value), *(v for gap, last in runs for v in [*[None] * gap, last])]


def make_observed_hours_df(spark, *stations):
    return make_hourly_series(spark, *stations).dropna().withColumn("n", lit(1))


def apply_per_station_in_pandas(stations, transform):
    return np.concatenate(
        [transform(pd.Series(values, dtype=float)) for values in stations]
    )


def test_range_filters_differ_only_on_zero(spark):
    df = make_hourly_series(spark, [-1, 0, 0.01, 500, 500.01, None])
    assert column(cleaning.filter_valid(df), "value") == [0, 0.01, 500]
    assert column(cleaning.filter_positive(df), "value") == [0.01, 500]


def test_select_series_filters_by_pollutant_and_station(spark):
    rows = [
        make_measurement(s, timestamp_at_hour(0), p, parameter=p)
        for s in (1, 2)
        for p in ("pm25", "pm10")
    ]
    selected_df = cleaning.select_series(
        table(spark, "measurements", rows), "pm10", [2, 3]
    )
    assert [(row.location_id, row.value) for row in selected_df.collect()] == [
        (2, "pm10")
    ]


def test_serving_series_averages_hourly_and_interpolates_gaps(spark):
    values = {1 / 6: 10.0, 5 / 6: 20.0, 1.5: 600.0, 3: 45.0}
    rows = [
        make_reading(i, 1, timestamp_at_hour(t), value)
        for i, (t, value) in enumerate(values.items())
    ]
    result = to_pandas(hourly.build_serving_series(table(spark, "readings", rows)))
    assert result.value.tolist() == [15, 25, 35, 45]
    assert result.interpolated.tolist() == [False, True, True, False]


def test_multi_year_gap_is_fully_interpolated(spark):
    rows = [
        make_reading(1, 1, timestamp_at_hour(0), 0.0),
        make_reading(2, 1, timestamp_at_hour(25_000), 250.0),
    ]
    result = to_pandas(hourly.build_serving_series(table(spark, "readings", rows)))
    np.testing.assert_allclose(result.value, np.arange(25_001) / 100)


def test_repair_gaps_leaves_nulls_beyond_fill_limits(spark):
    repaired_df = hourly.repair_gaps(
        make_observed_hours_df(spark, [10, *[None] * 11, 110])
    )
    assert column(repaired_df, "value") == [
        10,
        10,
        10,
        20,
        30,
        40,
        50,
        60,
        None,
        None,
        110,
        110,
        110,
    ]


@few_examples
@given(
    st.lists(gappy_values(), min_size=6, max_size=6),
    st.tuples(*[st.integers(1, 5)] * 3),
)
def test_gap_filling_matches_pandas(spark, stations, limits):
    ffill_limit, interp_limit, bfill_limit = limits
    expected = apply_per_station_in_pandas(
        stations,
        lambda s: s.ffill(limit=ffill_limit)
        .interpolate(limit=interp_limit)
        .bfill(limit=bfill_limit),
    )
    repaired_df = hourly.repair_gaps(
        make_observed_hours_df(spark, *stations), hourly.RepairLimits(*limits)
    )
    np.testing.assert_allclose(to_pandas(repaired_df).value, expected)

    stepwise_df = (
        make_hourly_series(spark, *stations)
        .withColumn("value", windows.forward_fill(col("value"), ffill_limit))
        .withColumn("value", windows.interpolate_time(col("value"), interp_limit))
        .withColumn("value", windows.backward_fill(col("value"), bfill_limit))
    )
    np.testing.assert_allclose(to_pandas(stepwise_df).value, expected)


@few_examples
@given(st.lists(gappy_values(), min_size=6, max_size=6), st.integers(3, 12))
def test_rolling_mean_matches_pandas(spark, stations, window_size):
    rolling_df = windows.add_rolling_mean(
        make_hourly_series(spark, *stations), col("value"), "mean", window_size, 2
    )
    expected = apply_per_station_in_pandas(
        stations, lambda s: s.rolling(window_size, min_periods=2).mean()
    )
    np.testing.assert_allclose(to_pandas(rolling_df)["mean"], expected)


def test_head_and_tail_limit_rows_per_station(spark):
    df = make_hourly_series(spark, [1, None, 3, 4], [5])
    assert column(windows.head_and_tail(df, 2, 0), "value") == [1, None, 5]
    assert column(windows.tail_rows(df, 2), "value") == [3, 4, 5]


@pytest.mark.parametrize("hours", [1, 48])
def test_interpolate_tail_matches_tail_of_full_interpolation(spark, odd, hours):
    hourly_df = hourly.served_hours(snapshot.readings(spark, odd))
    expected_df = windows.tail_rows(hourly.interpolate_linear(hourly_df), hours)
    assert_same_rows(
        hourly.interpolate_tail(hourly_df, hours), expected_df, tolerance=0
    )
