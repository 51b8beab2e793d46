"""Test model training from raw measurements, publishing and holdout evaluation."""

import numpy as np
import pandas as pd
import pytest

from airseries.functions.egarch import PARAM_NAMES
from airseries.operators import scoring
from airseries.operators.mean_model import COEFFICIENTS
from airseries.plans import dry_runs, forecasts
from airseries.sources import snapshot
from tests import brute_force
from tests.compare import to_pandas
from tests.frames import make_hourly_series
from tests.odd_network import generate_daily_series


@pytest.fixture(scope="module")
def report(spark, odd):
    return to_pandas(dry_runs.train_hybrid_models(spark, odd)).set_index("location_id")


def test_volatility_model_is_fitted_to_new_residuals(report, odd):
    stations = brute_force.load_expected_by_station("log_features", odd)
    for station, row in report[report.fitted].iterrows():
        features = stations[station]
        diffs = brute_force.mean_model_differences(features)
        raw_resid = brute_force.ar_residuals(*diffs, row.ar1, row.ar2, row.missing_coef)
        resid = 10 * raw_resid[features.is_missing[26:] == 0]
        params = row[list(PARAM_NAMES)].to_numpy(float)
        expected = (
            np.mean(raw_resid**2),
            brute_force.row_logliks(resid, params).sum(),
            resid[-1],
            brute_force.conditional_volatility(resid, params)[-1],
        )
        assert (
            row.sigma2,
            row.loglik,
            row.last_resid,
            row.last_sigma,
        ) == pytest.approx(expected)
        assert brute_force.max_local_loglik_gain(resid, params) < 0.1


def test_holdout_metrics_are_consistent_with_coefficients(spark, medium):
    scores = to_pandas(forecasts.holdout_scorecard(spark, medium))
    stations = brute_force.load_expected_by_station("training_series", medium)
    assert len(scores) > 20
    for row in scores.itertuples():
        values = stations[row.location_id].value.to_numpy()
        train, holdout = values[:-24], values[-24:]
        offset = np.nanmin(train) / 2
        u = np.log(np.nan_to_num(train) + offset) - row.missing_coef * np.isnan(train)
        errors = pd.Series(
            np.exp(brute_force.extend(u, row.ar1, row.ar2, 24)) - offset - holdout
        )
        tail_errors = errors[holdout > 150].abs()
        assert (row.n, row.tail_n) == (errors.count(), tail_errors.count())
        expected = (
            errors.abs().mean(),
            (errors**2).mean() ** 0.5,
            errors.mean(),
            tail_errors.mean(),
        )
        assert (row.mae, row.rmse, row.bias, row.tail_mae) == pytest.approx(
            expected, nan_ok=True
        )
    # This prediction interval does not propagate shocks, so coverage is well below the nominal 90%.
    assert 60 < scores.coverage_pct.mean() < 82


def test_holdout_data_does_not_leak_into_training(spark):
    original = generate_daily_series(300, seed=8)
    perturbed = np.concatenate([original[:-24], np.full(24, 0.01)])
    scores = to_pandas(
        scoring.holdout_scorecard(make_hourly_series(spark, original, perturbed))
    )
    original_row, perturbed_row = (scores.loc[station] for station in (0, 1))
    assert original_row[list(COEFFICIENTS)].equals(perturbed_row[list(COEFFICIENTS)])
    assert (
        original_row.mae < perturbed_row.mae
        and original_row.coverage_pct > perturbed_row.coverage_pct == 0
    )
