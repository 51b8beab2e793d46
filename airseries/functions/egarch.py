"""The EGARCH(1,1,1) recursion (Nelson 1991) and its Student-t likelihood.

    h[t] = omega + alpha * (|z[t-1]| - sqrt(2/pi)) + gamma * z[t-1] + beta * h[t-1] + c . x[t]

`h` is the log variance, `z = residual / exp(h/2)` and `x` holds optional regressors. Each step
depends nonlinearly on the previous one, so it cannot be expressed as a window function.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

PARAM_NAMES = ("omega", "alpha", "gamma", "beta", "nu")
MEAN_ABS_NORMAL = math.sqrt(2 / math.pi)
LOG_VARIANCE_LIMIT = 30.0
NU_RANGE = (2.05, 500.0)
_MAX_SOUND_BETA, _MIN_SOUND_NU = 0.999, 2.051

# Window size and decay of the weighted mean of squared residuals that seeds the recursion.
START_ROWS, _START_DECAY = 75, 0.94

# Indices into the optimiser's parameter vector: (omega, alpha, gamma, beta, ln(nu - 2), *c).
_OMEGA, _ALPHA, _GAMMA, _BETA, _SHAPE = range(len(PARAM_NAMES))
# On a stuck sensor, larger parameters would fit the rounding noise in its zero residuals.
# A fit that ends on this bound is reported as not converged.
_MAX_ABS_PARAM = 100.0
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-7
# Above this value of |dh/d(omega)|, the recursion amplifies its own rounding errors.
_MAX_SENSITIVITY = 1e5


class FitResult(NamedTuple):
    """Estimates and robust standard errors in `PARAM_NAMES` order, then one per regressor."""

    estimates: np.ndarray
    std_errors: np.ndarray
    loglik: float
    log_variances: np.ndarray
    converged: bool

    @property
    def degenerate(self) -> bool:
        """Whether alpha < 0, beta is near 1, nu is near its lower bound, or `h` was clipped."""
        _, alpha, _, beta, nu = self.estimates[: len(PARAM_NAMES)]
        is_clipped = np.abs(self.log_variances).max() >= LOG_VARIANCE_LIMIT
        return bool(
            alpha < 0 or beta > _MAX_SOUND_BETA or nu < _MIN_SOUND_NU or is_clipped
        )


def initial_variance(resid: np.ndarray) -> float:
    """Backcast the presample variance from the first `START_ROWS` residuals."""
    head = resid[:START_ROWS]
    return float(np.average(head**2, weights=_START_DECAY ** np.arange(len(head))))


def log_variances(
    resid: np.ndarray,
    coefficients: Sequence[float],
    h: float,
    prev_resid: float | None = None,
    shift: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Compute each residual's log variance given (omega, alpha, gamma, beta) and c . x = `shift`.

    `h` and `prev_resid` are the log variance and residual preceding `resid[0]`. At the start of a
    series `prev_resid` is None, and the first step has no shock terms.
    """
    omega, alpha, gamma, beta = map(float, coefficients)
    lagged_resid = _lag_values(resid, prev_resid or 0.0)
    impacts = alpha * np.abs(lagged_resid) + gamma * lagged_resid
    intercepts = np.full(len(resid), omega) + shift
    intercepts[int(prev_resid is None) :] -= alpha * MEAN_ABS_NORMAL

    exp = math.exp
    upper = LOG_VARIANCE_LIMIT
    lower = -LOG_VARIANCE_LIMIT
    path = []
    for intercept, impact in zip(intercepts.tolist(), impacts.tolist(), strict=True):
        h = intercept + impact * exp(-0.5 * h) + beta * h
        if h > upper:
            h = upper
        elif h < lower:
            h = lower
        path.append(h)
    return np.array(path)


def default_start_params(resid: np.ndarray) -> np.ndarray:
    """Return persistent, symmetric starting values whose long-run variance matches `resid`."""
    return np.array([0.1 * math.log(np.mean(resid**2)), 0.1, 0.0, 0.9, 8.0])


def fit(
    resid: np.ndarray, regressors: np.ndarray, start_params: np.ndarray
) -> FitResult:
    """Maximise the likelihood with damped Newton steps; never does worse than `start_params`."""
    lower = np.full(len(start_params), -_MAX_ABS_PARAM)
    upper = np.full(len(start_params), _MAX_ABS_PARAM)
    lower[_BETA], upper[_BETA] = 0.0, 1.0
    lower[_SHAPE], upper[_SHAPE] = (math.log(nu - 2) for nu in NU_RANGE)
    theta = start_params.astype(float)
    theta[_SHAPE] = math.log(start_params[_SHAPE] - 2)

    with np.errstate(all="ignore"):
        best = _Likelihood(resid, math.log(initial_variance(resid)), regressors, theta)
        is_stable, converged, damping = best.differentiate(), False, 0.01
        for _ in range(_MAX_ITERATIONS if is_stable else 0):
            step, expected_gain = _newton_step(best, lower, upper, damping)
            converged = expected_gain < _CONVERGENCE_TOLERANCE
            if converged or damping > 1e6:
                break
            trial = best.moved_to(np.clip(best.theta + step, lower, upper))
            if trial.loglik > best.loglik and trial.differentiate():
                best, damping = trial, damping / 5
            else:
                damping = max(damping * 8, 1e-9)
        estimates = best.theta.copy()
        estimates[_SHAPE] = best.nu
        std_errors = (
            best.robust_errors() if is_stable else np.full(len(start_params), np.nan)
        )
    within_bounds = np.abs(best.theta).max() < _MAX_ABS_PARAM
    return FitResult(
        estimates, std_errors, best.loglik, best.h, bool(converged and within_bounds)
    )


def _newton_step(
    likelihood: "_Likelihood", lower: np.ndarray, upper: np.ndarray, damping: float
) -> tuple[np.ndarray, float]:
    """Return an ascent step for parameters with no active bound and the expected remaining gain."""
    gradient = likelihood.scores.sum(axis=1)
    free = np.where(gradient < 0, likelihood.theta > lower, likelihood.theta < upper)
    scale = np.linalg.norm(likelihood.scores[free], axis=1) + 1e-12
    eigvals, eigvecs = np.linalg.eigh(
        likelihood.hessian[free][:, free] / np.outer(scale, scale)
    )
    rotated_gradient = eigvecs.T @ (gradient[free] / scale)
    eigvals = np.abs(eigvals) + 1e-12
    step = np.zeros_like(gradient)
    step[free] = eigvecs @ (rotated_gradient / (eigvals + damping)) / scale
    return step, float(np.sum(rotated_gradient**2 / eigvals) / 2)


class _Likelihood:
    """The log-likelihood of one series, evaluated at the parameter vector `theta`."""

    def __init__(
        self,
        resid: np.ndarray,
        log_start: float,
        regressors: np.ndarray,
        theta: np.ndarray,
    ) -> None:
        self.resid = resid
        self.log_start = log_start
        self.regressors = regressors
        self.theta = theta
        shape = theta[_SHAPE]
        self.nu = min(max(2 + math.exp(shape), NU_RANGE[0]), NU_RANGE[1])
        shift = theta[len(PARAM_NAMES) :] @ regressors
        self.h = log_variances(resid, theta[:_SHAPE], log_start, shift=shift)
        self.z = resid * np.exp(-self.h / 2)
        self.surprise = np.log1p(self.z**2 / (self.nu - 2))
        self.loglik = float(
            len(resid) * (_log_norm(self.nu) - shape / 2)
            - (self.h.sum() + (self.nu + 1) * self.surprise.sum()) / 2
        )
        self.scores = self.hessian = None

    def moved_to(self, theta: np.ndarray) -> "_Likelihood":
        return _Likelihood(self.resid, self.log_start, self.regressors, theta)

    def differentiate(self) -> bool:
        """Compute per-row scores and the Hessian. Return False if the recursion is unstable."""
        _, alpha, gamma, beta = self.theta[:_SHAPE]
        z = _lag_values(self.z)
        abs_z = np.abs(z)
        unclipped = np.abs(self.h) < LOG_VARIANCE_LIMIT
        impact = alpha * abs_z + gamma * z

        # Each parameter affects h[t] directly and through h[t-1]; `transition` is dh[t]/dh[t-1].
        transition = (beta - impact / 2) * unclipped
        partials = np.zeros((len(self.theta), len(z)))
        partials[_OMEGA] = 1.0
        partials[_ALPHA, 1:] = abs_z[1:] - MEAN_ABS_NORMAL
        partials[_GAMMA] = z
        partials[_BETA] = _lag_values(self.h, self.log_start)
        partials[len(PARAM_NAMES) :] = self.regressors
        dh = _linear_scan(transition, partials * unclipped)
        if not np.abs(dh[_OMEGA]).max() < _MAX_SENSITIVITY:
            return False

        # Differentiate each row's log density in h. The shape score is `dl_dh` plus `tail_term`.
        nu = self.nu
        excess_nu = self.nu - 2
        ratio = -np.expm1(-self.surprise)
        dl_dh = ((nu + 1) * ratio - 1) / 2
        d2l_dh2 = -(nu + 1) / 2 * ratio * (1 - ratio)
        d_log_norm, d2_log_norm = _log_norm_derivatives(nu)
        tail_term = excess_nu * (d_log_norm - self.surprise / 2)
        self.scores = dh * dl_dh
        self.scores[_SHAPE] = dl_dh + tail_term

        # Backward pass: weight each step's second derivatives by its effect on all later rows.
        adjoint = (
            _linear_scan(_lag_values(transition[::-1]), dl_dh[::-1].copy())[::-1]
            * unclipped
        )
        weighted_dh = dh[:, :-1] * adjoint[1:]
        cross_terms = np.zeros((len(self.theta), len(self.theta)))
        cross_terms[_ALPHA] = -weighted_dh @ abs_z[1:] / 2
        cross_terms[_GAMMA] = -weighted_dh @ z[1:] / 2
        cross_terms[_BETA] = weighted_dh.sum(axis=1)
        cross_terms[_SHAPE] = dh @ (d2l_dh2 + excess_nu * ratio / 2)
        self.hessian = (dh * d2l_dh2) @ dh.T + (weighted_dh * impact[1:] / 4) @ dh[
            :, :-1
        ].T
        self.hessian += cross_terms + cross_terms.T
        self.hessian[_SHAPE, _SHAPE] = np.sum(
            d2l_dh2 + excess_nu * ratio + tail_term + excess_nu**2 * d2_log_norm
        )
        return bool(np.isfinite(self.hessian).all())

    def robust_errors(self) -> np.ndarray:
        """Return sandwich standard errors (Bollerslev and Wooldridge 1992).

        The shape parameter's error is reported for nu rather than ln(nu - 2).
        """
        hessian = self.hessian.copy()
        hessian[_SHAPE, _SHAPE] -= self.scores[_SHAPE].sum()
        try:
            std_errors = np.linalg.norm(np.linalg.solve(hessian, self.scores), axis=1)
        except np.linalg.LinAlgError:
            return np.full(len(hessian), np.nan)
        std_errors[_SHAPE] *= self.nu - 2
        return std_errors


def _log_norm(nu: float) -> float:
    """Return the unit-variance t density's log normalising constant, without -ln(nu - 2) / 2."""
    return math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - math.log(math.pi) / 2


def _log_norm_derivatives(nu: float) -> tuple[float, float]:
    step = 3e-4 * nu
    f_minus = _log_norm(nu - step)
    f_mid = _log_norm(nu)
    f_plus = _log_norm(nu + step)
    return (f_plus - f_minus) / (2 * step), (f_plus - 2 * f_mid + f_minus) / step**2


def _lag_values(values: np.ndarray, fill_value: float = 0.0) -> np.ndarray:
    return np.concatenate(([fill_value], values[:-1]))


def _linear_scan(coefficients: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Solve y[t] = coefficients[t] * y[t-1] + values[t] in place, in log2(n) vectorised passes."""
    coefficients, stride = coefficients.copy(), 1
    while stride < len(coefficients):
        values[..., stride:] += coefficients[stride:] * values[..., :-stride]
        coefficients[stride:] = coefficients[stride:] * coefficients[:-stride]
        stride *= 2
    return values
