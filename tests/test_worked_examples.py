"""Tests with expected values computed by hand or with NumPy, independently of the SQL queries."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from airseries.functions.health import INDEX_IMPACT, INDEX_SCALE
from airseries.operators import (
    autocorrelation,
    pollution,
    profiling,
    quantiles,
    residual_checks,
    scoring,
    status,
)
from airseries.operators.forecast import empirical_band
from tests import brute_force
from tests.compare import to_pandas
from tests.frames import make_hourly_series, table
from tests.odd_network import generate_daily_series, timestamp_at_hour, model

VALUES = generate_daily_series(200, seed=3)


def collect_rows(df, *columns):
    return list(to_pandas(df.select(*columns)).itertuples(index=False, name=None))


def test_ljung_box_and_half_life(spark):
    series_df = make_hourly_series(spark, VALUES)
    value_col = col("value")
    statistics = {lag: brute_force.ljung_box(VALUES, lag) for lag in (10, 24, 48)}
    expected = [
        (lag, q, brute_force.chi_square_sf(q, lag)) for lag, q in statistics.items()
    ]
    actual = collect_rows(
        autocorrelation.ljung_box(series_df, value_col), "lag", "statistic", "p_value"
    )
    np.testing.assert_allclose(actual, expected, atol=1e-12)

    acf = {lag: brute_force.autocorrelation(VALUES, lag) for lag in range(1, 73)}
    expected = [(min(lag for lag in acf if acf[lag] < 0.5), acf[24], acf[72])]
    actual = collect_rows(
        autocorrelation.half_life(series_df, value_col), "half_life", "acf_24", "acf_72"
    )
    np.testing.assert_allclose(actual, expected)


def test_moments_histogram_and_density(spark):
    series_df = make_hourly_series(spark, VALUES)
    residual_stats = to_pandas(residual_checks.run_residual_tests(series_df, "value"))
    np.testing.assert_allclose(
        residual_stats.iloc[0, 2:], brute_force.residual_tests(VALUES)
    )

    histogram = to_pandas(
        residual_checks.compute_density_histogram(series_df, ["value"])
    )
    densities, bin_edges = np.histogram(VALUES, 50, density=True)
    np.testing.assert_allclose(
        [histogram.density, histogram.bin_low], [densities, bin_edges[:-1]]
    )

    kde = to_pandas(residual_checks.estimate_kernel_density(series_df, "value"))
    grid = np.linspace(VALUES.min(), VALUES.max(), 200)
    bandwidth = VALUES.std(ddof=1) * 200**-0.2
    kernels = np.exp(-(((grid[:, None] - VALUES) / bandwidth) ** 2) / 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose([kde.x, kde.density], [grid, kernels.mean(axis=1)])


def test_empirical_band_bounds(spark):
    residuals_df = make_hourly_series(
        spark, VALUES - 20, VALUES[:23]
    ).withColumnRenamed("value", "resid")
    forecasts_df = spark.range(2).selectExpr("id AS location_id", "5d AS point")
    abs_residuals = np.abs(VALUES - 20)
    half_width = np.percentile(abs_residuals, 97.5) * abs_residuals[-72:].mean()
    actual = collect_rows(
        empirical_band(forecasts_df, residuals_df), "location_id", "lower", "upper"
    )
    np.testing.assert_allclose(
        actual, [(0, 5 - half_width, 5 + half_width), (1, np.nan, np.nan)]
    )


def test_backtests_with_seasonal_naive_model(spark):
    daily_values = [10.0, 10.0, 50.0, 50.0, 20.0, 20.0]
    hourly_df = make_hourly_series(
        spark, [10.0, *np.repeat(daily_values, 24)]
    ).withColumn("interpolated", lit(False))
    models_df = table(spark, "saved_models", [model(0, ar1=0.0, ar2=0.0)])
    # The forecast errors for days three to six are -40, 0, 30 and 0.
    scores = collect_rows(
        scoring.run_rolling_backtest(hourly_df, models_df),
        "step",
        "n",
        "mae",
        "rmse",
        "bias",
    )
    np.testing.assert_allclose(
        scores, [(step, 4, 17.5, 25, -2.5) for step in range(1, 25)]
    )
    assert scoring.run_advisory_backtest(hourly_df, models_df).collect() == [
        (0, 4, 1, 1, 1, 1)
    ]


def test_episodes_end_at_gap_or_threshold(spark):
    episodes_df = pollution.detect_episodes(
        make_hourly_series(spark, [160, 200, 150, 151, 152, 156, None, 300])
    )
    assert collect_rows(episodes_df, "hours", "peak_value", "mean_value", "kind") == [
        (1, 300, 300, "spike"),
        (2, 200, 180, "spike"),
        (3, 156, 153, "sustained"),
    ]


def test_box_stats_and_stddev_of_extreme_values(spark):
    box_stats_df = quantiles.compute_box_stats(
        make_hourly_series(spark, [-20, 1, 2, 3, 4, 5, 6, 12, 13]), ["location_id"]
    )
    assert box_stats_df.collect() == [(0, 9, 2, 4, 6, 1, 12, 1, 1)]
    summary_df = quantiles.describe_numeric(
        make_hourly_series(spark, [-1e200, 0, 1e200]), ["location_id"]
    )
    assert summary_df.first()["std"] == pytest.approx(1e200)


def test_counts_intervals_between_readings(spark):
    rows = [(1, timestamp_at_hour(hour)) for hour in (0, 0, 0.25, 0.5, 1.5, 2.5, 900)]
    readings_df = spark.createDataFrame(rows, "location_id long, ts timestamp")
    counts_df = profiling.count_reading_intervals(readings_df)
    assert collect_rows(counts_df, *counts_df.columns[1:3]) == [
        (0, 1),
        (900, 2),
        (3_600, 2),
        (3_231_000, 1),
    ]


def test_provider_health(spark):
    stations = [{"record_no": i, "id": i, "provider": {"name": "A"}} for i in range(4)]
    hourly_df = (
        make_hourly_series(spark, [5, None, None, 5, 40], [5, 5, 5], [5])
        .dropna()
        .withColumn("n", lit(1))
    )
    catalog_df = table(spark, "station_catalog", stations)
    models_df = table(spark, "saved_models", [model(3)])
    (row,) = status.summarize_provider_health(
        catalog_df, hourly_df, models_df, timestamp_at_hour(4)
    ).collect()
    assert tuple(row) == ("A", 4, 1, 1, 1, 1, 1, 1, pytest.approx(700 / 9))


def test_daily_impact_uses_local_dates_and_inclusive_upper_bounds(spark):
    daily_df = pollution.classify_daily_impact(
        make_hourly_series(spark, [50 + 1e-10] * 21 + [100, None, 400]).dropna()
    )
    assert collect_rows(daily_df, "day", "hours", "band", "impact") == [
        (date(2025, 3, 1), 21, "Good", INDEX_IMPACT["Good"]),
        (date(2025, 3, 2), 2, "Poor", INDEX_IMPACT["Poor"]),
    ]
    assert collect_rows(daily_df, "mean_value", "peak_value")[1] == (250, 400)
    assert (
        list(INDEX_IMPACT) == list(INDEX_SCALE) and len(set(INDEX_IMPACT.values())) == 6
    )
