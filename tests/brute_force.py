"""Naive single-series reference implementations of the statistics, used to verify the Spark jobs."""

import math
from functools import cache

import numpy as np
import pandas as pd

from airseries.plans.sql import load_statement
from tests.compare import run_sql, to_pandas


@cache
def stated(name: str, folder: str) -> pd.DataFrame:
    """Run one of the library's SQL statements and return the result sorted by its leading columns."""
    return to_pandas(run_sql(load_statement(name), folder))


def load_expected_by_station(name: str, folder: str) -> dict[int, pd.DataFrame]:
    return dict(list(stated(name, folder).groupby("location_id")))


def saved_models(folder: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/saved_models.parquet").set_index("location_id")


def adf(y: np.ndarray, max_lags: int | None = None) -> tuple[int, float, float] | None:
    """Return the augmented Dickey-Fuller lag order, statistic and p-value, or None if undefined."""
    n, diffs = len(y), np.diff(y)
    max_lags = (
        min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
        if max_lags is None
        else max_lags
    )

    def fit_ols(lags, start):
        rows = [[y[t], 1, *diffs[t - lags : t]] for t in range(start, n - 1)]
        design, target = np.array(rows), diffs[start:]
        coefs, _, rank, _ = np.linalg.lstsq(design, target, rcond=1e-12)
        return design, coefs, np.sum((target - design @ coefs) ** 2), rank

    if n < 48:
        return None
    *_, rss, rank = fit_ols(max_lags, max_lags)
    if rank < max_lags + 2 or rss < 1e-18:
        return None
    aic = [
        (n - 1 - max_lags) * math.log(fit_ols(k, max_lags)[2]) + 2 * k
        for k in range(max_lags + 1)
    ]
    lags = int(np.argmin(aic))
    design, coefs, rss, _ = fit_ols(lags, lags)
    variance = rss / (len(design) - lags - 2) * np.sum(np.linalg.pinv(design)[0] ** 2)
    t = coefs[0] / math.sqrt(variance)
    if not -18.83 <= t <= 2.74:
        return lags, t, float(t > 0)
    z_small_p = 2.1659 + 1.4412 * t + 0.038269 * t**2
    z_large_p = 1.7339 + 0.93202 * t - 0.12745 * t**2 - 0.010368 * t**3
    return (
        lags,
        t,
        math.erfc(-(z_small_p if t <= -1.61 else z_large_p) / math.sqrt(2)) / 2,
    )


def daily_difference(values: np.ndarray) -> np.ndarray:
    return values[24:] - values[:-24]


def ar_residuals(
    y: np.ndarray, x: np.ndarray, ar1: float, ar2: float, b: float
) -> np.ndarray:
    d = y - b * x
    return d[2:] - ar1 * d[1:-1] - ar2 * d[:-2]


def grid_search_min_mse(y: np.ndarray, x: np.ndarray) -> float:
    """Return the minimum MSE of `ar_residuals`, using a coarse-to-fine grid search over `b`."""

    def compute_mse(b):
        d = y - b * x
        rows = np.column_stack([d[2:], d[1:-1], d[:-2]])
        rows = rows[~np.isnan(rows).any(axis=1)]
        ar_coefs = np.linalg.lstsq(rows[:, 1:], rows[:, 0])[0]
        return np.mean((rows[:, 0] - rows[:, 1:] @ ar_coefs) ** 2)

    best_b = 0.0
    for radius in 12 / 50 ** np.arange(5):
        best_b = min(
            np.linspace(best_b - radius, best_b + radius, 121), key=compute_mse
        )
    return compute_mse(best_b)


def mean_model_differences(features: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return daily_difference(features.log_value.to_numpy()), daily_difference(
        features.is_missing.to_numpy()
    )


def extend(
    log_values: np.ndarray,
    ar1: float,
    ar2: float,
    horizon: int,
    shocks: np.ndarray | None = None,
) -> np.ndarray:
    """Forecast the next `horizon` log values, per path if `shocks` has shape (steps, paths)."""
    history = list(log_values)
    for shock in np.zeros(horizon) if shocks is None else shocks:
        ar_term = ar1 * (history[-1] - history[-25]) + ar2 * (
            history[-2] - history[-26]
        )
        history.append(history[-24] + ar_term + shock)
    return np.array(history[-horizon:])


def autocorrelation(x: np.ndarray, lag: int) -> float:
    centred = x - x.mean()
    return np.sum(centred[lag:] * centred[:-lag]) / np.sum(centred**2)


def ljung_box(x: np.ndarray, lags: int) -> float:
    n = len(x)
    return (
        n
        * (n + 2)
        * sum(autocorrelation(x, k) ** 2 / (n - k) for k in range(1, lags + 1))
    )


def chi_square_sf(x: float, even_dof: int) -> float:
    terms = ((x / 2) ** k / math.factorial(k) for k in range(even_dof // 2))
    return math.exp(-x / 2) * sum(terms)


def residual_tests(resid: np.ndarray) -> list[float]:
    """Return skewness, excess kurtosis, Jarque-Bera and its p-value, lag-1 Ljung-Box, variance ratio."""
    z = (resid - resid.mean()) / resid.std()
    segment_size = round(len(resid) / 3)
    skewness = np.mean(z**3)
    kurtosis = np.mean(z**4) - 3
    jb_stat = len(resid) / 6 * (skewness**2 + kurtosis**2 / 4)
    variance_ratio = np.sum(resid[-segment_size:] ** 2) / np.sum(
        resid[:segment_size] ** 2
    )
    return [
        skewness,
        kurtosis,
        jb_stat,
        math.exp(-jb_stat / 2),
        ljung_box(resid, 1),
        variance_ratio,
    ]


def initial_variance(resid: np.ndarray) -> float:
    pairs = [(0.94**i, r * r) for i, r in enumerate(resid[:75])]
    return sum(weight * square for weight, square in pairs) / sum(
        weight for weight, _ in pairs
    )


def fourier_terms(positions: np.ndarray) -> np.ndarray:
    angles = [2 * np.pi * positions / period for period in (24, 168)]
    return np.array(
        [trig_fn(angle) for angle in angles for trig_fn in (np.sin, np.cos)]
    )


def conditional_volatility(resid: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Compute EGARCH volatility from (omega, alpha, gamma, beta, nu) and four optional Fourier terms."""
    omega, alpha, gamma, beta = map(float, params[:4])
    offsets = (
        params[5:] @ fourier_terms(np.arange(len(resid)))
        if len(params) > 5
        else np.zeros(len(resid))
    )
    log_var = math.log(initial_variance(resid))
    shock = 0.0
    sigmas = []
    for value, offset in zip(resid.tolist(), offsets.tolist(), strict=True):
        log_var = max(-30, min(30, omega + shock + beta * log_var + offset))
        sigmas.append(math.exp(log_var / 2))
        z = value / sigmas[-1]
        shock = alpha * (abs(z) - math.sqrt(2 / math.pi)) + gamma * z
    return np.array(sigmas)


def t_log_density(x: np.ndarray, nu: float) -> np.ndarray:
    log_norm = (
        math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - math.log(nu * math.pi) / 2
    )
    return log_norm - (nu + 1) / 2 * np.log1p(x * x / nu)


def t_cdf(t: float, nu: float) -> float:
    """Compute the Student's t CDF by Gauss-Legendre quadrature, with x = sinh(s) for the heavy tail."""
    nodes, weights = _gauss_legendre_rule()
    half_width = math.asinh(t) / 2
    s = half_width * (nodes + 1)
    return 0.5 + half_width * np.sum(
        weights * np.exp(t_log_density(np.sinh(s), nu)) * np.cosh(s)
    )


@cache
def _gauss_legendre_rule() -> tuple[np.ndarray, np.ndarray]:
    return np.polynomial.legendre.leggauss(300)


def row_logliks(resid: np.ndarray, params: np.ndarray) -> np.ndarray:
    scale = conditional_volatility(resid, params) * math.sqrt(1 - 2 / params[4])
    return t_log_density(resid / scale, params[4]) - np.log(scale)


def max_local_loglik_gain(resid: np.ndarray, params: np.ndarray) -> float:
    """Return the largest log-likelihood gain from perturbing one parameter by 0.01 within bounds."""
    candidates = np.vstack(
        [params + 0.01 * np.eye(len(params)), params - 0.01 * np.eye(len(params))]
    )
    candidates[:, 3], candidates[:, 4] = candidates[:, 3].clip(0, 1), candidates[
        :, 4
    ].clip(2.05, 500)
    return (
        max(row_logliks(resid, candidate).sum() for candidate in candidates)
        - row_logliks(resid, params).sum()
    )


def simulate_paths(
    model: pd.Series, horizon: int, n_paths: int, offsets: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Simulate independent paths of log-scale volatility and standardized shocks, as (steps, paths)."""
    rng = np.random.default_rng(12345)
    log_var = np.full(n_paths, 2 * math.log(model.last_sigma))
    z = model.last_resid / model.last_sigma
    sigmas = []
    shocks = []
    for offset in np.zeros(horizon) + offsets:
        shock = model.alpha * (abs(z) - math.sqrt(2 / math.pi)) + model.gamma * z
        log_var = np.clip(model.omega + shock + model.beta * log_var + offset, -30, 30)
        z = rng.normal(size=n_paths) * np.sqrt(
            (model.nu - 2) / rng.chisquare(model.nu, n_paths)
        )
        sigmas.append(np.exp(log_var / 2) / 10)
        shocks.append(z)
    return np.array(sigmas), np.array(shocks)
