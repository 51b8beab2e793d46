"""Normal, chi-square and Student-t distribution functions, which Spark SQL lacks."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, try_reflect, when

# Standard normal critical value for a two-sided 95% interval.
Z_95 = 1.959964

# Apache Commons Math ships with Spark, so its special functions run without a Python worker.
_SPECIAL = "org.apache.commons.math3.special"

_MAX_TERMS = 2_000
_MAX_NEWTON_STEPS = 100


def normal_cdf(x: Column) -> Column:
    """Return the standard normal CDF at `x`."""
    return _call_special_function("Erf", "erfc", -x / math.sqrt(2)) / 2


def chi_square_tail(x: Column, degrees: Column) -> Column:
    """Return the chi-square survival function P(X > x) for the given degrees of freedom."""
    return _call_special_function("Gamma", "regularizedGammaQ", degrees / 2, x / 2)


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    result = try_reflect(lit(f"{_SPECIAL}.{class_name}"), lit(method_name), *args)
    return when(sum(args).isNotNull(), result.cast("double"))


def student_t_quantile(probability: Column, nu: Column) -> Column:
    """Return the Student-t quantile for `nu` > 0 degrees of freedom and 0 < probability < 1."""
    return arrow_udf(_t_quantiles, "double")(probability, nu)


def _t_quantiles(probabilities: pa.Array, degrees: pa.Array) -> pa.Array:
    """Compute Student-t quantiles with Newton's method.

    The log tail probability is concave in log t, so the iteration cannot diverge.
    """
    p = probabilities.to_numpy(zero_copy_only=False)
    nu = degrees.to_numpy(zero_copy_only=False)
    unique_nu, inverse_indices = np.unique(nu, return_inverse=True)
    log_beta = np.array([_log_beta_half(value) for value in unique_nu])[inverse_indices]

    target = np.log(2 * np.minimum(p, 1 - p))
    log_t = np.full(len(p), -np.inf)
    active_rows = np.flatnonzero(p != 0.5)
    log_t[active_rows] = _initial_guess(p[active_rows], nu[active_rows])
    for _ in range(_MAX_NEWTON_STEPS):
        if not len(active_rows):
            break
        log_tail, slope = _log_tails(
            log_t[active_rows], nu[active_rows], log_beta[active_rows]
        )
        step = (target[active_rows] - log_tail) / slope
        log_t[active_rows] += step
        active_rows = active_rows[np.abs(step) > 1e-7]
    return pa.array(np.sign(p - 0.5) * np.exp(log_t), from_pandas=True)


def _log_beta_half(nu: float) -> float:
    """Return ln B(nu/2, 1/2)."""
    if not nu > 0:
        return math.nan
    return math.lgamma(nu / 2) + math.lgamma(0.5) - math.lgamma((nu + 1) / 2)


def _initial_guess(p: np.ndarray, nu: np.ndarray) -> np.ndarray:
    """Estimate ln |t| from Polya's (1949) normal quantile and Wallace's (1959) normal-to-t map."""
    exponent = (
        -np.pi / 2 * np.minimum(np.log(4 * p * (1 - p)), -((2 * p - 1) ** 2)) / nu
    )
    return (np.log(nu) + exponent + np.log(-np.expm1(-exponent))) / 2


def _log_tails(
    log_t: np.ndarray, nu: np.ndarray, log_beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ln P(|T| > t) and its derivative in ln t using the incomplete beta function."""
    log_ratio = 2 * log_t - np.log(nu)
    log_x = -np.logaddexp(0, log_ratio)
    log_prefactor = nu / 2 * log_x + (log_ratio + log_x) / 2 - log_beta
    in_tail = log_x < np.log((nu + 2) / (nu + 5))
    a = np.where(in_tail, nu / 2, 0.5)
    b = np.where(in_tail, 0.5, nu / 2)
    x = np.exp(np.where(in_tail, log_x, log_ratio + log_x))
    log_betainc = log_prefactor + np.log(_beta_continued_fraction(a, b, x) / a)
    log_tail = np.where(in_tail, log_betainc, np.log1p(-np.exp(log_betainc)))
    return log_tail, -2 * np.exp(log_prefactor - log_tail)


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22) with Lentz's method."""
    c = np.ones_like(x)
    d = 1 / (1 - (a + b) * x / (a + 1))
    fraction = d.copy()
    for m in range(1, _MAX_TERMS):
        even_term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        for term in (even_term, odd_term):
            c, d = 1 + term / c, 1 / (1 + term * d)
            fraction *= c * d
        if not np.any(np.abs(c * d - 1) > 1e-14):
            break
    return fraction
