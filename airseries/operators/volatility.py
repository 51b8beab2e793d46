"""Per-station volatility model: a zero-mean EGARCH(1,1,1) with Student-t innovations.

The model is fitted to the `resid` column of `observed_residuals`. The 'plain' kind is standard
EGARCH; the 'fourier' kind adds daily and weekly seasonality to the log variance.
"""

import math
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    get,
    inline,
    lit,
    log,
    row_number,
    size,
    timestamp_micros,
    transform,
    try_divide,
    unix_micros,
    when,
)

from airseries.functions import egarch
from airseries.functions.distributions import Z_95, chi_square_tail, normal_cdf
from airseries.functions.numeric import MIN_VARIANCE, TOLERANCE
from airseries.functions.parsing import finite
from airseries.operators.vectorized import Batches, numpy_to_list_column, scan_stations
from airseries.operators.windows import CYCLE_HOURS, fourier_terms
from airseries.schemas import STATION

MIN_RESIDUALS = 100
# Ljung-Box lags used to test a fit for remaining volatility clustering.
TEST_LAGS = (10, 24, 48)
CYCLE_TERMS = tuple(
    f"c_{trig}{period}" for period in CYCLE_HOURS for trig in ("sin", "cos")
)

_RECURSION_TERMS = ("omega", "alpha", "gamma", "beta")
_ALL_TERMS = [*egarch.PARAM_NAMES, *CYCLE_TERMS]
_FIT_SCHEMA = (
    "n bigint, kind string, estimates array<double>, std_errors array<double>, loglik double, "
    "last_sigma double, converged boolean, last_resid double, degenerate boolean, "
    "ljung_box array<double>"
)


def standardized_residuals(residuals: DataFrame) -> DataFrame:
    """Apply each station's EGARCH filter to its residuals to compute `sigma`, `z` and `z_squared`.

    The input must include the model coefficients, as it does when `add_fitted_values` is called
    with the full model table. `resid` and `nu` are passed through. Series with near-zero initial
    variance are omitted.
    """
    filtered = scan_stations(
        residuals.withColumn("micros", unix_micros("ts")),
        ["micros", "resid", *egarch.PARAM_NAMES],
        _standardize_station_residuals,
        "location_id bigint, micros bigint, resid double, nu double, sigma double",
    )
    z = col("resid") / col("sigma")
    ts = timestamp_micros("micros").alias("ts")
    return filtered.select(
        STATION, ts, "resid", "nu", "sigma", z.alias("z"), (z * z).alias("z_squared")
    )


def _standardize_station_residuals(batches: Batches) -> Batches:
    """Compute `sigma` per batch, keeping only the latest log variance and residual as state."""
    first_batch = next(batches)
    while (
        len(first_batch) < egarch.START_ROWS
        and (next_batch := next(batches, None)) is not None
    ):
        first_batch = pa.concat_batches([first_batch, next_batch])
    variance = egarch.initial_variance(first_batch["resid"].to_numpy())
    if not variance >= MIN_VARIANCE:
        return
    coefficients = [first_batch[name][0].as_py() for name in _RECURSION_TERMS]
    log_variance = math.log(variance)
    last_resid = None
    for batch in chain([first_batch], batches):
        resid = batch["resid"].to_numpy()
        log_variances = egarch.log_variances(
            resid, coefficients, log_variance, last_resid
        )
        log_variance = float(log_variances[-1])
        last_resid = float(resid[-1])
        output_batch = batch.select([STATION, "micros", "resid", "nu"])
        yield output_batch.append_column("sigma", pa.array(np.exp(log_variances / 2)))


def fit_candidates(
    residuals: DataFrame,
    cycles: bool = True,
    constant_cols: Sequence[str] = (),
    phase: Column | None = None,
) -> DataFrame:
    """Fit models for stations with at least 100 residuals, returning one row per station and `kind`.

    If `cycles` is true, a 'fourier' model is fitted after the 'plain' one. Its Fourier terms use
    `phase`, which defaults to the residual's position. It is warm-started from the plain optimum,
    so its likelihood is never lower. Fits that do not converge still report their best estimates.

    `ljung_box` holds the statistics of the squared standardized residuals at `TEST_LAGS`.
    `constant_cols` must be constant within each station and are passed through to the output.
    """
    fourier_exprs = (
        fourier_terms(col("position") if phase is None else phase) if cycles else {}
    )
    fourier_cols = list(fourier_exprs)
    passthrough_cols = [STATION, *constant_cols]

    def fit_station(batches: Batches) -> Batches:
        yield from _fit_station(
            pa.concat_batches(list(batches)), fourier_cols, passthrough_cols
        )

    schema = f"{residuals.select(passthrough_cols).schema.toNullable().toDDL()}, {_FIT_SCHEMA}"
    columns = [*constant_cols, "resid", *fourier_cols]
    fits = scan_stations(
        residuals.withColumns(fourier_exprs), columns, fit_station, schema
    )

    num_params = size("estimates")
    loglik = col("loglik")
    coefficients = {name: get("estimates", i) for i, name in enumerate(_ALL_TERMS)}
    criteria = {
        "aic": 2 * num_params - 2 * loglik,
        "bic": num_params * log("n") - 2 * loglik,
    }
    return fits.withColumns(coefficients | criteria)


def _fit_station(
    batch: pa.RecordBatch, fourier_cols: Sequence[str], passthrough_cols: Sequence[str]
) -> Batches:
    resid = batch["resid"].to_numpy()
    if len(resid) < MIN_RESIDUALS or not egarch.initial_variance(resid) >= MIN_VARIANCE:
        return
    fits = {
        "plain": egarch.fit(
            resid, np.empty((0, len(resid))), egarch.default_start_params(resid)
        )
    }
    if fourier_cols:
        regressors = np.array([batch[name].to_numpy() for name in fourier_cols])
        start_params = np.concatenate(
            [fits["plain"].estimates, np.zeros(len(fourier_cols))]
        )
        fits["fourier"] = egarch.fit(resid, regressors, start_params)
    for kind, fit in fits.items():
        yield pa.record_batch(
            {name: batch[name][:1] for name in passthrough_cols}
            | {
                "n": [len(resid)],
                "kind": [kind],
                "estimates": numpy_to_list_column([fit.estimates]),
                "std_errors": numpy_to_list_column([fit.std_errors]),
                "loglik": [fit.loglik],
                "last_sigma": [math.exp(fit.log_variances[-1] / 2)],
                "converged": [fit.converged],
                "last_resid": resid[-1:],
                "degenerate": [fit.degenerate],
                "ljung_box": numpy_to_list_column(
                    [_ljung_box(resid**2 * np.exp(-fit.log_variances))]
                ),
            }
        )


def _ljung_box(values: np.ndarray) -> np.ndarray | None:
    """Return the Ljung-Box statistics at `TEST_LAGS`, or None for a constant series.

    Computing them while the series is already in memory avoids a second EGARCH filtering pass.
    """
    if not np.ptp(values) >= TOLERANCE:
        return None
    n = len(values)
    centred = values - values.mean()
    lags = np.arange(1, max(TEST_LAGS) + 1)
    lag_products = np.correlate(np.pad(centred, (0, len(lags))), centred)
    statistics = (
        n * (n + 2) * np.cumsum((lag_products[1:] / lag_products[0]) ** 2 / (n - lags))
    )
    return statistics[np.array(TEST_LAGS) - 1]


def is_best_candidate(criterion: str = "aic") -> Column:
    """Flag each station's candidate with the lowest 'aic' or 'bic', breaking ties by fewest terms."""
    rank_window = Window.partitionBy(STATION).orderBy(criterion, size("estimates"))
    return row_number().over(rank_window) == 1


def clustering_tests() -> dict[str, Column]:
    """Return a candidate's Ljung-Box statistics `q_<lag>` and p-values `p_<lag>` at `TEST_LAGS`."""
    statistics = {lag: col("ljung_box")[i] for i, lag in enumerate(TEST_LAGS)}
    return {f"q_{lag}": q for lag, q in statistics.items()} | {
        f"p_{lag}": when(q.isNotNull(), chi_square_tail(q, lit(lag)))
        for lag, q in statistics.items()
    }


def select_model(candidates: DataFrame, criterion: str = "aic") -> DataFrame:
    """Select each station's best model according to `is_best_candidate`.

    The log-likelihood and AIC of both kinds are added as `<kind>_loglik` and `<kind>_aic`.
    """
    station_window = Window.partitionBy(STATION)
    metrics_by_kind = {
        f"{kind}_{metric}": F.max(when(col("kind") == kind, col(metric))).over(
            station_window
        )
        for metric in ("loglik", "aic")
        for kind in ("plain", "fourier")
    }
    ranked = candidates.withColumns(
        metrics_by_kind | {"chosen": is_best_candidate(criterion)}
    )
    return ranked.filter("chosen").drop("chosen")


def summarize_volatility_models(candidates: DataFrame) -> DataFrame:
    """Return a coefficient table with one row per station, kind and term.

    Each row has a robust standard error, t-ratio, p-value and 95% confidence interval. All four
    rely on a normal approximation, which is unreliable if an estimate is at its bound or the
    optimizer did not converge.
    """
    estimate = col("estimate")
    std_error = col("std_error")
    coefficients = arrays_zip(
        F.slice(lit(_ALL_TERMS), 1, size("estimates")).alias("term"),
        col("estimates").alias("estimate"),
        transform("std_errors", finite).alias("std_error"),
    )
    t_ratio = try_divide(estimate, std_error)
    return candidates.select("*", inline(coefficients)).select(
        STATION,
        "kind",
        "term",
        "n",
        estimate,
        std_error,
        t_ratio.alias("t_ratio"),
        _two_sided_p(t_ratio).alias("p_value"),
        (estimate - Z_95 * std_error).alias("ci_lower"),
        (estimate + Z_95 * std_error).alias("ci_upper"),
        "loglik",
        "aic",
        "bic",
        "converged",
    )


def _two_sided_p(t_ratio: Column) -> Column:
    return 2 * normal_cdf(-F.abs(t_ratio))
