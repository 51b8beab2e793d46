"""Test diagnostics, selection, promotion and prediction intervals for newly trained models."""

import numpy as np
import pandas as pd
import pytest

from airseries.functions.egarch import PARAM_NAMES
from airseries.operators import forecast, mean_model, volatility
from airseries.plans import dry_runs, models
from tests import brute_force, odd_network
from tests.compare import to_pandas
from tests.frames import make_hourly_series, table
from tests.odd_network import timestamp_at_hour

ALL_TERMS = [*PARAM_NAMES, *volatility.CYCLE_TERMS]
COEFFICIENTS = list(mean_model.COEFFICIENTS)


def compute_residuals(features, model):
    diffs = brute_force.mean_model_differences(features)
    raw_resid = brute_force.ar_residuals(
        *diffs, model.ar1, model.ar2, model.missing_coef
    )
    return raw_resid, 10 * raw_resid[features.is_missing[26:] == 0]


def generate_mean_model_series(hours, seed, daily_amplitude=0.0):
    """Simulate a series from the mean model, with optional daily seasonality in volatility."""
    scale = 0.05 * np.exp(daily_amplitude * np.sin(2 * np.pi * np.arange(hours) / 24))
    shocks = scale * np.random.default_rng(seed).standard_t(6, hours)
    return np.exp(brute_force.extend(np.full(26, 3.0), 0.7, 0.1, hours, shocks))


def make_measurements_df(spark, stations):
    rows = [
        odd_network.make_measurement(station, timestamp_at_hour(t), str(value))
        for station, values in stations.items()
        for t, value in enumerate(values)
    ]
    return table(spark, "measurements", rows)


def test_diagnostics_are_consistent_with_reported_coefficients(spark, odd):
    report = to_pandas(models.fresh_fit_diagnostics(spark, odd))
    stations = brute_force.load_expected_by_station("log_features", odd)
    assert set(report.location_id) == {1, 2, 5, -14, 2**40} and len(report) == 10
    assert report.chosen.equals(
        report.aic == report.groupby("location_id").aic.transform("min")
    )
    for _, row in report.iterrows():
        features = stations[row.location_id]
        params = row[ALL_TERMS].to_numpy(float)
        raw_resid, resid = compute_residuals(features, row)
        sigma = brute_force.conditional_volatility(resid, params)
        sigma2 = np.mean(raw_resid**2)
        k = 3 + features.is_missing.any()
        aic = 2 * k + len(raw_resid) * (np.log(2 * np.pi * sigma2) + 1)
        assert row.mean_aic == pytest.approx(
            aic if sigma2 >= 1e-12 else np.nan, nan_ok=True
        )
        assert row.loglik == pytest.approx(brute_force.row_logliks(resid, params).sum())
        for lag in (10, 24, 48):
            q = brute_force.ljung_box((resid / sigma) ** 2, lag)
            expected = q, brute_force.chi_square_sf(q, lag)
            assert (row[f"q_{lag}"], row[f"p_{lag}"]) == pytest.approx(
                expected, rel=1e-4
            )
        variance_clipped = np.abs(2 * np.log(sigma)).max() > 30 - 1e-9
        assert row.degenerate == (
            row.alpha < 0 or row.beta > 0.999 or row.nu < 2.051 or variance_clipped
        )


def test_seasonal_summary_is_consistent_with_estimates(spark, odd):
    summary = to_pandas(models.seasonal_ar_summary(spark, odd))
    stations = brute_force.load_expected_by_station("training_series", odd)
    assert summary.location_id.nunique() >= 3
    for station, rows in summary.groupby("location_id"):
        diffs = brute_force.daily_difference(np.log(stations[station].value.to_numpy()))
        estimates = rows.set_index("term").estimate

        def compute_seasonal_residuals(params, diffs=diffs):
            resid = brute_force.ar_residuals(
                diffs[24:], diffs[:-24], params.ar1, params.ar2, params.seasonal_ar
            )
            return resid[~np.isnan(resid)]

        def compute_logliks(params):
            return (
                -(
                    np.log(2 * np.pi * params.sigma2)
                    + compute_seasonal_residuals(params) ** 2 / params.sigma2
                )
                / 2
            )

        scores = np.array(
            [
                compute_logliks(estimates + 1e-40j * step).imag / 1e-40
                for step in np.eye(4)
            ]
        )
        std_errors = np.sqrt(np.diag(np.linalg.inv(scores @ scores.T)))
        np.testing.assert_allclose(rows.std_error, std_errors, rtol=1e-4)
        n = len(compute_seasonal_residuals(estimates))
        loglik = compute_logliks(estimates).sum()
        fit_stats = [n, loglik, 8 - 2 * loglik, 4 * np.log(n) - 2 * loglik]
        actual = rows.drop(columns=["location_id", "term", "estimate", "std_error"])
        expected = fit_stats + brute_force.residual_tests(
            compute_seasonal_residuals(estimates)
        )
        np.testing.assert_allclose(actual, [expected] * 4, rtol=1e-6, atol=1e-9)


def test_selected_model_prediction_interval_matches_simulated_percentiles(spark, small):
    result = to_pandas(dry_runs.chosen_model_forecast(spark, small))
    stations = brute_force.load_expected_by_station("log_features", small)
    in_bounds = []
    assert np.isfinite(result[["lower", "upper"]]).all(axis=None)
    for station, steps in result.groupby("location_id"):
        model, features = steps.iloc[0].copy(), stations[station]
        _, resid = compute_residuals(features, model)
        params = model[ALL_TERMS].to_numpy(float)
        model["last_resid"] = resid[-1]
        model["last_sigma"] = brute_force.conditional_volatility(resid, params)[-1]
        seasonal_offsets = params[5:] @ brute_force.fourier_terms(
            len(resid) + np.arange(24)
        )
        sigma, z = brute_force.simulate_paths(model, 24, 10_000, seasonal_offsets)
        u = features.log_value - model.missing_coef * features.is_missing
        log_paths = brute_force.extend(u, model.ar1, model.ar2, 24, sigma * z)
        values = np.exp(log_paths.clip(max=700)) - features.log_offset.max()
        assert steps.ts.tolist() == [
            features.ts.max() + pd.Timedelta(hours=k) for k in steps.step
        ]
        for name, percentile, tolerance in (
            ("median", 50, 7),
            ("lower", 5, 3.5),
            ("upper", 95, 3.5),
        ):
            bounds = np.percentile(
                values, (percentile - tolerance, percentile + tolerance), axis=1
            )
            in_bounds += (
                steps[name].clip(0, 1500).between(*bounds.clip(0, 1500)).tolist()
            )
    assert np.mean(in_bounds) > 0.99


def test_forecast_continues_fourier_phase_and_returns_null_on_overflow(
    spark, warehouse
):
    white_noise_params = {
        "alpha": 0.0,
        "gamma": 0.0,
        "beta": 0.0,
        "ar1": 0.0,
        "ar2": 0.0,
        "nu": 400.0,
    }
    models_df = table(
        spark,
        "saved_models",
        [odd_network.model(s, omega=0.0, **white_noise_params) for s in (1, 2)],
    )
    origins_df = models_df.selectExpr(
        "*",
        "saved_at AS ts",
        "array_repeat(if(location_id = 1, 0d, 800d), 26) AS state",
        "0d AS log_offset",
        "6L AS n_resid",
        "2d AS c_sin24",
        *(f"0d AS {term}" for term in volatility.CYCLE_TERMS[1:]),
    )
    steps = to_pandas(forecast.path_forecast(origins_df))
    finite_steps, overflow_steps = (
        steps[steps.location_id == station] for station in (1, 2)
    )
    expected_std = np.exp(np.cos(2 * np.pi * np.arange(24) / 24)) / 10
    np.testing.assert_allclose(
        np.log(finite_steps.upper), 1.645 * expected_std, rtol=0.15
    )
    assert overflow_steps["median"].isna().all() and set(overflow_steps.lower) == {1500}
