import numpy as np
import pytest

from airseries.operators import mean_model
from airseries.plans import models
from tests import brute_force
from tests.compare import to_pandas
from tests.frames import make_hourly_series


def assert_least_squares(y, x, coefficients, n, sigma2):
    resid = brute_force.ar_residuals(y, x, *coefficients)
    assert n == np.count_nonzero(~np.isnan(resid))
    assert sigma2 == pytest.approx(np.nanmean(resid**2), rel=1e-9, abs=1e-13)
    assert sigma2 <= brute_force.grid_search_min_mse(y, x) * (1 + 1e-9) + 1e-13


@pytest.mark.parametrize("snapshot_name", ["odd", "medium"])
def test_mean_model_minimizes_squared_error(spark, request, snapshot_name):
    snapshot_dir = request.getfixturevalue(snapshot_name)
    stations = brute_force.load_expected_by_station("log_features", snapshot_dir)
    fits = to_pandas(models.fit_mean_model(spark, snapshot_dir))
    assert fits.location_id.tolist() == [
        s for s, rows in stations.items() if len(rows) >= 126
    ]
    for fit in fits.itertuples():
        features = stations[fit.location_id]
        assert fit.missing_hours == features.is_missing.sum()
        assert fit.missing_hours or fit.missing_coef == 0
        y, x = brute_force.mean_model_differences(features)
        assert_least_squares(
            y, x, (fit.ar1, fit.ar2, fit.missing_coef), fit.n, fit.sigma2
        )


@pytest.mark.parametrize("snapshot_name", ["odd", "medium"])
def test_seasonal_model_minimizes_squared_error(spark, request, snapshot_name):
    snapshot_dir = request.getfixturevalue(snapshot_name)
    fits = to_pandas(models.fit_seasonal_ar(spark, snapshot_dir)).set_index(
        "location_id"
    )
    assert len(fits) > 1
    for station, rows in brute_force.load_expected_by_station(
        "training_series", snapshot_dir
    ).items():
        diffs = brute_force.daily_difference(np.log(rows.value.to_numpy()))
        y, x = diffs[24:], diffs[:-24]
        num_valid = np.count_nonzero(~np.isnan(brute_force.ar_residuals(y, x, 1, 1, 1)))
        assert (station in fits.index) == (num_valid >= 100)
        if num_valid >= 100:
            fit = fits.loc[station]
            assert_least_squares(
                y, x, (fit.ar1, fit.ar2, fit.seasonal_ar), fit.n, fit.sigma2
            )


def test_known_coefficients_are_recovered(spark):
    shocks = np.random.default_rng(5).normal(0, 0.02, 6_000)
    w, d, y = np.zeros((3, len(shocks)))
    for t in range(24, len(shocks)):
        w[t] = 0.6 * w[t - 1] + 0.2 * w[t - 2] + shocks[t]
        d[t] = w[t] - 0.4 * d[t - 24]
        y[t] = y[t - 24] + d[t]
    fit = mean_model.fit_seasonal_ar(make_hourly_series(spark, 20 * np.exp(y))).first()
    assert (fit.ar1, fit.ar2, fit.seasonal_ar) == pytest.approx(
        (0.6, 0.2, -0.4), abs=0.04
    )


def test_summary_statistics_are_consistent_with_estimates(spark, odd):
    stations = brute_force.load_expected_by_station("log_features", odd)
    summary = to_pandas(models.mean_model_summary(spark, odd))
    assert set(summary.location_id) == {
        station
        for station, features in stations.items()
        if len(features) >= 126
        and brute_force.grid_search_min_mse(
            *brute_force.mean_model_differences(features)
        )
        >= 1e-12
    }
    for station, terms in summary.set_index("term").groupby("location_id"):
        y, x = brute_force.mean_model_differences(stations[station])

        def compute_logliks(params, y=y, x=x):
            resid = brute_force.ar_residuals(
                y, x, params.ar1, params.ar2, params.get("missing_coef", 0)
            )
            return -(np.log(2 * np.pi * params.sigma2) + resid**2 / params.sigma2) / 2

        estimates, k = terms.estimate, len(terms)
        assert k == (4 if x.any() else 3)
        # Complex-step differentiation is accurate to machine precision.
        scores = np.array(
            [
                compute_logliks(estimates + 1e-40j * step).imag / 1e-40
                for step in np.eye(k)
            ]
        )
        loglik = compute_logliks(estimates).sum()
        n = len(y) - 2
        std_errors = np.sqrt(np.diag(np.linalg.inv(scores @ scores.T)))
        np.testing.assert_allclose(terms.std_error, std_errors, rtol=1e-4)
        expected = [n, loglik, 2 * k - 2 * loglik, k * np.log(n) - 2 * loglik]
        np.testing.assert_allclose(
            terms[["n", "loglik", "aic", "bic"]], [expected] * k, rtol=1e-6
        )


def test_unidentifiable_terms_have_null_standard_errors(spark):
    near_constant_df = make_hourly_series(spark, [7.0] * 199 + [12.0])
    summary = to_pandas(
        mean_model.mean_model_summary(mean_model.log_features(near_constant_df))
    )
    assert summary.term.tolist() == ["ar1", "ar2", "sigma2"]
    assert summary.std_error.isna().all() and summary.loglik.notna().all()


@pytest.mark.parametrize("gap", [(40, 43), (100, 160), (300, 331)])
def test_fit_finds_narrow_minimum(spark, gap):
    """For a nearly noiseless series, the loss has a very narrow minimum in `missing_coef`."""
    values = np.exp(0.01 * np.arange(400))
    values[slice(*gap)] = np.nan
    features_df = mean_model.log_features(make_hourly_series(spark, values))
    fit = mean_model.fit_mean_model(features_df).first()
    y, x = brute_force.mean_model_differences(to_pandas(features_df))
    resid = brute_force.ar_residuals(y, x, fit.ar1, fit.ar2, fit.missing_coef)
    assert np.mean(resid**2) <= brute_force.grid_search_min_mse(y, x) * 1.0001
