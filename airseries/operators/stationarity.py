"""The augmented Dickey-Fuller test (Said and Dickey 1984) for every station."""

import math
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, least, lit, when

from airseries.functions.distributions import normal_cdf
from airseries.operators.vectorized import Batches, scan_stations
from airseries.operators.windows import full_series_window
from airseries.schemas import STATION

MIN_HOURS = 48
SIGNIFICANCE = 0.05

# MacKinnon's (1994) p-value response surface for a regression with a constant: the statistic's
# lower bound, breakpoint and upper bound, then both polynomials' coefficients by ascending degree.
_LOWEST, _SWITCH, _HIGHEST = -18.83, -1.61, 2.74
_SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
_LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)

# A column contributing less than this fraction of the series' magnitude is only rounding error.
_RANK_TOLERANCE = 1e-12

_RESULT_SCHEMA = pa.schema(
    {
        STATION: pa.int64(),
        "hours": pa.int64(),
        "lags": pa.int32(),
        "statistic": pa.float64(),
    }
)


def adf_test(series: DataFrame, max_lag: int | None = None) -> DataFrame:
    """Test each gapless series for a unit root, choosing the lag order by AIC.

    `max_lag` defaults to Schwert's rule, 12 * (hours / 100)^(1/4). Results are null if the series
    is too short, or if the regression is singular or a perfect fit.
    """
    hours = col("hours")
    requested_max_lag = (
        ceil(12 * F.pow(hours / 100, 0.25)) if max_lag is None else lit(max_lag)
    )
    adf_input = series.withColumn(
        "hours", count("*").over(full_series_window())
    ).withColumn("max_lag", least(requested_max_lag, floor(hours / 2) - 2))
    schema = "location_id bigint, hours bigint, lags int, statistic double"
    return (
        scan_stations(
            adf_input, ["value", "hours", "max_lag"], _run_station_adf, schema
        )
        .withColumn("p_value", _p_value(col("statistic")))
        .withColumn("stationary", col("p_value") < SIGNIFICANCE)
    )


def _p_value(statistic: Column) -> Column:
    small_p_poly, large_p_poly = (
        sum(coef * F.pow(statistic, power) for power, coef in enumerate(coefficients))
        for coefficients in (_SMALL_P_COEFFICIENTS, _LARGE_P_COEFFICIENTS)
    )
    return (
        when(statistic < _LOWEST, 0.0)
        .when(statistic > _HIGHEST, 1.0)
        .otherwise(
            normal_cdf(when(statistic <= _SWITCH, small_p_poly).otherwise(large_p_poly))
        )
    )


def _run_station_adf(batches: Batches) -> Batches:
    """Run one station's ADF regression, using incremental QR decomposition to bound memory use."""
    first_batch = next(batches)
    result = {name: first_batch[name][0].as_py() for name in (STATION, "hours")}
    max_lag = first_batch["max_lag"][0].as_py()
    has_min_hours = result["hours"] >= MIN_HOURS

    head = tail = np.empty(0)
    r_factor = np.empty((0, max_lag + 3))
    for batch in chain([first_batch], batches):
        values = np.concatenate([tail, batch["value"].to_numpy()])
        if len(head) <= max_lag:
            head = values[: max_lag + 1]
        tail = values[-(max_lag + 1) :]
        if has_min_hours and len(values) > max_lag + 1:
            r_factor = np.linalg.qr(
                np.vstack([r_factor, _build_regression_matrix(values, max_lag)]), "r"
            )

    if has_min_hours and _has_full_rank(r_factor):
        result |= _fit_best_lag_order(r_factor, head, result["hours"])
    yield pa.RecordBatch.from_pylist([result], _RESULT_SCHEMA)


def _build_regression_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Build the ADF matrix: intercept, lagged level, `lags` lagged differences, current difference."""
    if len(values) <= lags + 1:
        return np.empty((0, lags + 3))
    diffs = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    levels = values[lags:-1]
    return np.column_stack([np.ones_like(levels), levels, diffs[:, 1:], diffs[:, 0]])


def _has_full_rank(r_factor: np.ndarray) -> bool:
    magnitude = np.linalg.norm(r_factor[:, 1:], axis=0).max()
    is_square = r_factor.shape[0] == r_factor.shape[1]
    return (
        is_square and np.abs(np.diag(r_factor)[1:]).min() > _RANK_TOLERANCE * magnitude
    )


def _fit_best_lag_order(
    r_factor: np.ndarray, head: np.ndarray, hours: int
) -> dict[str, float]:
    """Select the lag order by AIC on a common sample, then refit on all rows usable at that order."""
    max_lag = len(r_factor) - 3
    # R's last column holds each regressor's contribution, giving the RSS of every order at once.
    rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    aic = (hours - 1 - max_lag) * np.log(rss) + 2 * np.arange(max_lag + 1)
    lags = int(np.argmin(aic))

    matrix = np.vstack(
        [r_factor[:, [*range(lags + 2), -1]], _build_regression_matrix(head, lags)]
    )
    # With the level as the last regressor, its t-ratio follows from R's bottom-right 2 x 2 block.
    r_block = np.linalg.qr(matrix[:, [0, *range(2, lags + 2), 1, -1]], "r")[-2:, -2:]
    resid_std = abs(r_block[1, 1]) / math.sqrt(hours - 1 - lags - (lags + 2))
    return {
        "lags": lags,
        "statistic": float(np.sign(r_block[0, 0]) * r_block[0, 1] / resid_std),
    }
