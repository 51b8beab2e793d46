"""The mean model: an AR(2) on the 24-hour differences of the log series.

    u[t] = log_value[t] - missing_coef * is_missing[t]
    d[t] = u[t] - u[t-24]
    d[t] = ar1 * d[t-1] + ar2 * d[t-2] + error[t]

With no moving-average terms, Gaussian maximum likelihood conditional on the first 26 hours is
equivalent to least squares. Spark aggregates each series to 21 sums of products and passes only
those to the solver.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    log,
    try_divide,
    when,
)

from airseries.functions.least_squares import (
    ar2_with_regressor,
    standard_errors,
    symmetric,
)
from airseries.functions.numeric import MIN_VARIANCE, inverse_log, log_shift
from airseries.functions.times import HOURS_PER_DAY
from airseries.operators.columns import with_column_once
from airseries.operators.residual_checks import run_residual_tests
from airseries.operators.vectorized import numpy_to_list_column, list_column_to_numpy
from airseries.operators.windows import (
    station_time_window,
    position,
    full_series_window,
)
from airseries.schemas import STATION

COEFFICIENTS = ("ar1", "ar2", "missing_coef")
STATE_HOURS = HOURS_PER_DAY + 2
MIN_RESIDUALS = 100
# Residuals are scaled by this factor to keep the volatility model's variances near one.
RESIDUAL_SCALE = 10.0

# 24-hour differences of the series (y) and its regressor (x) at lags 0, 1 and 2.
_DIFF_COLUMNS = ("y0", "y1", "y2", "x0", "x1", "x2")


def log_features(series: DataFrame) -> DataFrame:
    """Add `is_missing`, the zero-imputed value, the per-station `log_offset` and `log_value`.

    The offset is half the station's smallest positive value and avoids log(0) on imputed rows.
    """
    value = col("value")
    return series.withColumns(
        {
            "is_missing": value.isNull().cast("int"),
            "value_imputed": coalesce(value, lit(0.0)),
            "log_offset": F.min(when(value > 0, value)).over(full_series_window()) / 2,
        }
    ).withColumn("log_value", log_shift(col("value_imputed"), col("log_offset")))


def fit_mean_model(features: DataFrame) -> DataFrame:
    """Fit the mean model to `log_features` output for stations with at least 100 residuals."""
    sums_df = (
        _with_differences(features, "log_value", "is_missing")
        .withColumn("missing_hours", F.sum("is_missing").over(full_series_window()))
        .filter(col("y2").isNotNull())
        .groupBy(STATION)
        .agg(
            count("*").alias("n"),
            F.max("missing_hours").alias("missing_hours"),
            _sums_of_products(_DIFF_COLUMNS).alias("products"),
        )
    )
    return _solve_coefficients(sums_df, "missing_coef")


def fit_seasonal_ar(series: DataFrame) -> DataFrame:
    """Fit the seasonal AR candidate model to the log series without imputing gaps.

    The seasonal factor subtracts a multiple of the previous day's difference, so this is the mean
    model with the series' own 24-hour lag as the regressor.
    """
    sums_df = (
        _compute_seasonal_differences(series)
        .groupBy(STATION)
        .agg(count("*").alias("n"), _sums_of_products(_DIFF_COLUMNS).alias("products"))
    )
    return _solve_coefficients(sums_df, "seasonal_ar")


def add_fitted_values(features: DataFrame, models: DataFrame) -> DataFrame:
    """Add the model columns, one-step-ahead `predicted_log`, `residual` and `fitted` value.

    The last three are null for a station's first 26 hours. Stations without a model are dropped.
    """
    return (
        _with_residuals(features, models)
        .drop(*_DIFF_COLUMNS)
        .withColumn("predicted_log", col("log_value") - col("residual"))
        .withColumn("fitted", inverse_log(col("predicted_log"), col("log_offset")))
    )


def observed_residuals(fitted_df: DataFrame) -> DataFrame:
    """Keep non-imputed hours with a residual; add the scaled `resid` and its 0-based `position`."""
    return fitted_df.filter(
        (col("is_missing") == 0) & col("residual").isNotNull()
    ).withColumns(
        {"position": position() - 1, "resid": col("residual") * RESIDUAL_SCALE}
    )


def mean_model_summary(features: DataFrame) -> DataFrame:
    """Fit the mean model and list its terms with standard errors, log-likelihood, AIC and BIC.

    Standard errors use the outer product of gradients (OPG) and are null if it is singular.
    Exact fits are excluded, and `missing_coef` is reported only for stations with missing hours.
    """
    return _summarize_fit(
        _with_residuals(features, fit_mean_model(features)),
        "missing_coef",
        _parameter_count(),
    )


def summarize_seasonal_ar(series: DataFrame) -> DataFrame:
    """Summarize `fit_seasonal_ar` like `mean_model_summary`, plus `run_residual_tests` output."""
    residuals = _apply_model(
        _compute_seasonal_differences(series), fit_seasonal_ar(series), "seasonal_ar"
    )
    test_results = run_residual_tests(residuals, "residual").drop("n")
    return _summarize_fit(residuals, "seasonal_ar", lit(4)).join(
        test_results, STATION, "left"
    )


def mean_model_aic() -> Column:
    """Compute the AIC of a `fit_mean_model` row, or null for an exact fit."""
    return when(col("sigma2") >= MIN_VARIANCE, 2 * _parameter_count() - 2 * _loglik())


def _parameter_count() -> Column:
    """Count both AR terms and the variance, plus `missing_coef` if any hour is missing."""
    return 3 + (col("missing_hours") > 0).cast("int")


def _loglik() -> Column:
    return -col("n") / 2 * (log(2 * math.pi * col("sigma2")) + 1)


def _summarize_fit(
    residuals: DataFrame, x_coef_col: str, term_count: Column
) -> DataFrame:
    sigma2 = col("sigma2")
    residual = col("residual")
    terms = col("terms")
    weighted_residual = try_divide(residual, sigma2)
    gradients = {
        "ar1": weighted_residual * _adjusted_difference(1, x_coef_col),
        "ar2": weighted_residual * _adjusted_difference(2, x_coef_col),
        "sigma2": try_divide(weighted_residual * residual - 1, 2 * sigma2),
        x_coef_col: weighted_residual * _innovation(col("x0"), col("x1"), col("x2")),
    }
    std_errors = arrow_udf(_compute_opg_standard_errors, "array<double>")(
        "products", terms
    )
    term_stats = arrays_zip(
        lit(list(gradients)).alias("term"),
        array(*gradients).alias("estimate"),
        coalesce(std_errors, array()).alias("std_error"),
    )
    return (
        residuals.withColumns(
            {f"by_{term}": gradient for term, gradient in gradients.items()}
        )
        .groupBy(STATION)
        .agg(
            F.max(term_count).alias("terms"),
            *(F.max(name).alias(name) for name in ("n", *gradients)),
            _sums_of_products([f"by_{term}" for term in gradients]).alias("products"),
        )
        .filter(sigma2 >= MIN_VARIANCE)
        .select(
            STATION,
            "n",
            inline(F.slice(term_stats, 1, terms)),
            _loglik().alias("loglik"),
            (2 * terms - 2 * _loglik()).alias("aic"),
            (terms * log("n") - 2 * _loglik()).alias("bic"),
        )
        .select(STATION, "term", "n", "estimate", "std_error", "loglik", "aic", "bic")
    )


def _compute_seasonal_differences(series: DataFrame) -> DataFrame:
    log_series = series.withColumn("log_value", log("value"))
    return _with_differences(
        log_series, "log_value", "log_value", x_delay=HOURS_PER_DAY
    ).dropna(subset=_DIFF_COLUMNS)


def _with_differences(series: DataFrame, y: str, x: str, x_delay: int = 0) -> DataFrame:
    """Add `_DIFF_COLUMNS` for columns `y` and `x`, with `x` lagged by `x_delay` hours."""
    window = station_time_window()

    def get_seasonal_diff(column: str, lag: int) -> Column:
        lagged_value = F.lag(column, lag).over(window) if lag else col(column)
        return lagged_value - F.lag(column, lag + HOURS_PER_DAY).over(window)

    diffs = [get_seasonal_diff(y, k) for k in range(3)] + [
        get_seasonal_diff(x, x_delay + k) for k in range(3)
    ]
    return series.withColumns(dict(zip(_DIFF_COLUMNS, diffs, strict=True)))


def _with_residuals(features: DataFrame, models: DataFrame) -> DataFrame:
    return _apply_model(
        _with_differences(features, "log_value", "is_missing"), models, "missing_coef"
    )


def _apply_model(diffs_df: DataFrame, models: DataFrame, x_coef_col: str) -> DataFrame:
    residual = _innovation(*(_adjusted_difference(lag, x_coef_col) for lag in range(3)))
    return diffs_df.join(models.drop("log_offset"), STATION).withColumn(
        "residual", residual
    )


def _adjusted_difference(lag: int, x_coef_col: str) -> Column:
    """Compute d[t - lag] from `_DIFF_COLUMNS` and the regressor coefficient in `x_coef_col`."""
    return col(f"y{lag}") - col(x_coef_col) * col(f"x{lag}")


def _innovation(current: Column, lag1: Column, lag2: Column) -> Column:
    return current - col("ar1") * lag1 - col("ar2") * lag2


def _sums_of_products(columns: Sequence[str]) -> Column:
    """Aggregate the upper triangle of the columns' cross-product matrix in row-major order."""
    sum_exprs = (
        f"sum({a} * {b})" for a, b in combinations_with_replacement(columns, 2)
    )
    return expr(f"array({', '.join(sum_exprs)})").cast("array<double>")


def _solve_coefficients(sums_df: DataFrame, x_coef_col: str) -> DataFrame:
    """Replace `products` with `ar1`, `ar2`, the regressor coefficient `x_coef_col` and `sigma2`."""
    solution = col("solution")
    solve_udf = arrow_udf(_solve_coefficients_batch, "array<double>")
    return (
        with_column_once(
            sums_df.filter(col("n") >= MIN_RESIDUALS), "solution", solve_udf("products")
        )
        .withColumns(
            {name: solution[i] for i, name in enumerate(("ar1", "ar2", x_coef_col))}
        )
        .withColumn("sigma2", solution[3] / col("n"))
        .drop("products", "solution")
    )


def _solve_coefficients_batch(products: pa.Array) -> pa.Array:
    return numpy_to_list_column(
        [ar2_with_regressor(symmetric(sums)) for sums in list_column_to_numpy(products)]
    )


def _compute_opg_standard_errors(products: pa.Array, terms: pa.Array) -> pa.Array:
    station_stats = zip(list_column_to_numpy(products), terms.to_pylist(), strict=True)
    return numpy_to_list_column(
        [standard_errors(symmetric(sums)[:k, :k]) for sums, k in station_stats]
    )
