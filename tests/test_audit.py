import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from airseries.operators import audit, autocorrelation, stationarity
from airseries.plans import diagnostics
from tests import brute_force
from tests.compare import to_pandas
from tests.frames import column, make_hourly_series


def generate_ar_series(phi, hours=1_500):
    values = np.random.default_rng(3).normal(size=hours)
    for t in range(1, hours):
        values[t] += phi * values[t - 1]
    return values


@pytest.mark.parametrize(
    ("snapshot_name", "batch_rows"), [("odd", 7), ("small", 10_000)]
)
def test_adf_matches_ols_reference(
    spark, request, configure, snapshot_name, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    snapshot_dir = request.getfixturevalue(snapshot_name)
    series_by_station = brute_force.load_expected_by_station(
        "forecast_ready_series", snapshot_dir
    )
    result = to_pandas(diagnostics.adf_stationarity(spark, snapshot_dir))
    assert result.hours.tolist() == [len(rows) for rows in series_by_station.values()]
    for row in result.itertuples():
        expected = brute_force.adf(series_by_station[row.location_id].value.to_numpy())
        if expected is None:
            assert pd.isna([row.lags, row.statistic, row.p_value, row.stationary]).all()
        else:
            assert (row.lags, row.statistic, row.p_value) == pytest.approx(
                expected, rel=1e-7
            )
            assert row.stationary == (row.p_value < 0.05)


def test_adf_distinguishes_random_walk_from_stationary_ar1(spark):
    series_df = make_hourly_series(
        spark, generate_ar_series(0.5), generate_ar_series(1.0)
    )
    assert column(stationarity.adf_test(series_df), "stationary", ["location_id"]) == [
        True,
        False,
    ]


def test_adf_with_zero_lags_matches_dickey_fuller(spark):
    values = generate_ar_series(0.95, hours=200)
    row = stationarity.adf_test(make_hourly_series(spark, values), max_lag=0).first()
    assert (row.lags, row.statistic, row.p_value) == pytest.approx(
        brute_force.adf(values, 0)
    )


def test_audit_reports_all_stations_including_edge_cases(spark, odd):
    report = to_pandas(diagnostics.data_audit_report(spark, odd)).set_index(
        "location_id"
    )
    values = (
        brute_force.stated("forecast_ready_series", odd).groupby("location_id").value
    )
    seasonal = (
        brute_force.stated("seasonal_decomposition", odd)
        .groupby("location_id")
        .seasonal
    )
    strength = seasonal.std(ddof=0).reindex(report.index)
    p_values = [(brute_force.adf(v.to_numpy()) or [np.nan])[-1] for _, v in values]

    assert report.hours.to_dict() == values.size().to_dict()
    np.testing.assert_allclose(report.adf_p_value, p_values)
    np.testing.assert_allclose(report.seasonal_strength, strength, atol=1e-9)
    volatility = values.apply(lambda v: v.diff().var())
    np.testing.assert_allclose(report.volatility_score, volatility, atol=1e-9)
    assert (
        report.strong_daily_pattern.dropna().to_dict()
        == (strength.dropna() > 1).to_dict()
    )
    assert (report.missing_slots == 0).all()


@pytest.mark.parametrize("period", [24, 7])
def test_sine_wave_variation_is_entirely_seasonal(spark, period):
    sine_df = make_hourly_series(
        spark, 20 + 5 * np.sin(2 * np.pi * np.arange(10 * period) / period)
    )
    assert audit.series_quality(
        sine_df, period
    ).first().seasonal_strength == pytest.approx(5 / 2**0.5)
    components = to_pandas(audit.seasonal_decompose(sine_df, period)).dropna()
    np.testing.assert_allclose(
        components[["trend", "remainder"]], [[20, 0]] * len(components), atol=1e-9
    )


def test_acf_and_lag_correlation_are_different_estimators(spark):
    linear_df = make_hourly_series(spark, [1, 2, 3, 4, 5])
    acf = column(
        autocorrelation.acf(linear_df, col("value"), max_lag=2), "acf", ["lag"]
    )
    pearson = column(
        autocorrelation.lag_correlations(linear_df, 2), "correlation", ["lag_hours"]
    )
    assert (acf, pearson) == (pytest.approx([0.4, -0.1]), pytest.approx([1, 1]))


def test_pacf_of_ar1_process_cuts_off_after_lag_one(spark):
    result_df = autocorrelation.pacf(
        make_hourly_series(spark, generate_ar_series(0.5)), col("value"), max_lag=6
    )
    assert column(result_df, "pacf", ["lag"]) == pytest.approx(
        [0.5, 0, 0, 0, 0, 0], abs=0.07
    )
