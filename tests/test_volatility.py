import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from airseries.functions.egarch import PARAM_NAMES
from airseries.functions.times import hour_index
from airseries.operators import volatility, windows
from airseries.plans import dry_runs, models, residuals, sql
from tests import brute_force
from tests.compare import assert_same_rows, run_sql, to_pandas
from tests.frames import make_hourly_series

FOURIER_TERMS = [*PARAM_NAMES, *volatility.CYCLE_TERMS]


def get_fittable_residuals(snapshot_dir):
    stations = brute_force.load_expected_by_station("observed_residuals", snapshot_dir)
    resid_by_station = {
        station: rows.resid.to_numpy() for station, rows in stations.items()
    }
    return {
        station: resid
        for station, resid in resid_by_station.items()
        if len(resid) >= 100 and brute_force.initial_variance(resid) >= 1e-12
    }


def generate_residuals(spark, hours, *daily_amplitudes):
    """Simulate a known EGARCH model once per amplitude of the daily log-variance cycle."""
    stations = []
    for amplitude in daily_amplitudes:
        shocks = np.random.default_rng(11).standard_t(6, hours) * math.sqrt(4 / 6)
        h, z, values = 0.0, 0.0, []
        for t, shock in enumerate(shocks):
            h = 0.02 + 0.2 * (abs(z) - math.sqrt(2 / math.pi)) - 0.05 * z + 0.9 * h
            h = h + amplitude * math.sin(2 * math.pi * t / 24)
            z = shock
            values.append(z * math.exp(h / 2))
        stations.append(np.array(values))
    columns = {"resid": col("value"), "position": windows.position() - 1}
    return stations, make_hourly_series(spark, *stations).withColumns(columns)


@pytest.mark.parametrize("snapshot_name", ["odd", "medium"])
def test_plain_and_fourier_fits_are_local_optima(spark, request, snapshot_name):
    snapshot_dir = request.getfixturevalue(snapshot_name)
    plain = to_pandas(models.fit_volatility_model(spark, snapshot_dir)).set_index(
        "location_id"
    )
    fourier = to_pandas(models.fit_volatility_fourier(spark, snapshot_dir)).set_index(
        "location_id"
    )
    stations = get_fittable_residuals(snapshot_dir)
    assert list(plain.index) == list(fourier.index) == list(stations)
    assert (fourier.loglik >= plain.loglik - 1e-6).all()
    np.testing.assert_allclose(plain.bic, 5 * np.log(plain.n) - 2 * plain.loglik)

    for fits, param_names in ((plain, list(PARAM_NAMES)), (fourier, FOURIER_TERMS)):
        assert fits.beta.between(0, 1).all() and fits.nu.between(2.05, 500).all()
        np.testing.assert_allclose(fits.aic, 2 * len(param_names) - 2 * fits.loglik)
        for station, resid in stations.items():
            params = fits[param_names].loc[station].to_numpy()
            loglik = fits.loglik[station]
            initial_params = np.array([0.1 * np.log(np.mean(resid**2)), 0.1, 0, 0.9, 8])
            assert loglik == pytest.approx(
                brute_force.row_logliks(resid, params).sum(), rel=1e-6
            )
            assert loglik >= brute_force.row_logliks(resid, initial_params).sum()
            assert brute_force.max_local_loglik_gain(resid, params) < 0.1


def test_recovers_known_parameters_and_selects_correct_model(spark):
    (plain_resid, _), residuals_df = generate_residuals(spark, 30_000, 0.0, 0.15)
    selected = to_pandas(
        volatility.select_model(volatility.fit_candidates(residuals_df), "bic")
    )
    assert selected.kind.tolist() == ["plain", "fourier"]
    assert selected.converged.all()
    true_params = np.array([0.02, 0.2, -0.05, 0.9, 6])
    assert selected.loglik[0] >= brute_force.row_logliks(plain_resid, true_params).sum()
    estimates = selected[["omega", "alpha", "gamma", "beta"]]
    np.testing.assert_allclose(estimates, [true_params[:4]] * 2, atol=0.04)
    np.testing.assert_allclose(selected.nu, 6, atol=1)
    np.testing.assert_allclose(selected.c_sin24, [np.nan, 0.15], atol=0.03)


def test_only_timestamp_based_phase_recovers_daily_cycle_across_gap(spark):
    _, complete_df = generate_residuals(spark, 6_000, 0.15)
    with_gap_df = complete_df.where("position NOT BETWEEN 3000 AND 3011")
    with_gap_df = with_gap_df.withColumn("position", windows.position() - 1)
    position_fit, timestamp_fit = (
        volatility.fit_candidates(with_gap_df, phase=phase)
        .where("kind = 'fourier'")
        .first()
        for phase in (None, hour_index(col("ts")))
    )
    assert (
        timestamp_fit.c_sin24 == pytest.approx(0.15, abs=0.03)
        and abs(position_fit.c_sin24) < 0.05
    )
    assert timestamp_fit.loglik > position_fit.loglik + 50


def test_standard_errors_match_numerical_sandwich_estimator(spark):
    (resid,), residuals_df = generate_residuals(spark, 3_000, 0.1)
    summary = to_pandas(
        volatility.summarize_volatility_models(volatility.fit_candidates(residuals_df))
    )
    for _, rows in summary.groupby("kind"):
        rows = rows.set_index("term").loc[FOURIER_TERMS[: len(rows)]]
        steps = 1e-4 * np.eye(len(rows))

        def central_difference(func, params, steps=steps):
            return (
                np.array([func(params + step) - func(params - step) for step in steps])
                / 2e-4
            )

        def compute_scores(params):
            return central_difference(
                lambda theta: brute_force.row_logliks(resid, theta), params
            )

        estimates = rows.estimate.to_numpy()
        inv_hessian = np.linalg.inv(
            central_difference(
                lambda params: compute_scores(params).sum(axis=1), estimates
            )
        )
        std_errors = np.linalg.norm(inv_hessian @ compute_scores(estimates), axis=1)
        np.testing.assert_allclose(rows.std_error, std_errors, rtol=2e-3)


def test_summary_lists_every_term_with_consistent_inference(spark, odd):
    summary = to_pandas(models.volatility_model_summary(spark, odd))
    assert summary.groupby("location_id").size().to_dict() == dict.fromkeys(
        get_fittable_residuals(odd), 5 + 9
    )
    np.testing.assert_allclose(summary.t_ratio, summary.estimate / summary.std_error)
    p_values = [math.erfc(abs(t) / math.sqrt(2)) for t in summary.t_ratio]
    np.testing.assert_allclose(summary.p_value, p_values, atol=1e-12)
    np.testing.assert_allclose(
        summary.ci_upper - summary.ci_lower, 3.919928 * summary.std_error
    )


def test_selects_candidate_with_lower_aic(spark, odd):
    selected = to_pandas(dry_runs.select_volatility_model(spark, odd))
    assert selected.n.tolist() == [
        len(resid) for resid in get_fittable_residuals(odd).values()
    ]
    np.testing.assert_allclose(selected.plain_aic, 10 - 2 * selected.plain_loglik)
    np.testing.assert_allclose(selected.fourier_aic, 18 - 2 * selected.fourier_loglik)
    assert (
        (selected.chosen == "fourier") == (selected.fourier_aic < selected.plain_aic)
    ).all()


def test_volatility_filter_preserves_state_across_arrow_batches(spark, odd, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    expected = run_sql(sql.load_statement("standardized_residuals"), odd)
    assert_same_rows(residuals.standardized_residuals(spark, odd), expected)


def test_qq_points_and_line(spark, odd):
    result = to_pandas(residuals.residual_qq(spark, odd))
    stations = brute_force.load_expected_by_station("standardized_residuals", odd)
    assert set(result.location_id) == {
        s for s, rows in stations.items() if len(rows) > 1
    }
    for station, points in result.groupby("location_id"):
        n, nu = len(points), brute_force.saved_models(odd).nu[station]
        probabilities = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
        probabilities[[0, -1]] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
        cdf_values = [brute_force.t_cdf(t, nu) for t in points.t_quantile]
        np.testing.assert_allclose(cdf_values, probabilities, rtol=1e-9)
        np.testing.assert_allclose(
            points.sample_quantile, np.sort(stations[station].z), atol=1e-9
        )
        line = np.polyfit(points.t_quantile, points.sample_quantile, 1)
        np.testing.assert_allclose(
            points[["slope", "intercept"]], [line] * n, atol=1e-9
        )


def test_band_calibration_counts_residuals_below_and_above_interval(spark, odd):
    result = to_pandas(residuals.band_calibration(spark, odd))
    stations = brute_force.load_expected_by_station("standardized_residuals", odd)
    nu = brute_force.saved_models(odd).nu
    assert set(result.location_id) == {
        station for station in stations if nu[station] > 2
    }
    for row in result.itertuples():
        dof = nu[row.location_id]
        unscaled = stations[row.location_id].z / math.sqrt(1 - 2 / dof)
        percentiles = np.array([100 * brute_force.t_cdf(t, dof) for t in unscaled])
        below = (percentiles < 50 - row.level / 2).sum()
        above = (percentiles > 50 + row.level / 2).sum()
        assert (row.n, row.below, row.above) == (len(percentiles), below, above)
        assert row.coverage_pct == pytest.approx(100 - 100 * (below + above) / row.n)
