"""Forecasts from the end of the training series, and forecast evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airseries.functions.numeric import inverse_log
from airseries.operators import forecast, scoring, uncertainty
from airseries.operators.mean_model import (
    COEFFICIENTS,
    add_fitted_values,
    observed_residuals,
)
from airseries.operators.uncertainty import Sampling
from airseries.plans import inputs
from airseries.schemas import STATION
from airseries.sources import snapshot


def mean_forecast(spark: SparkSession, folder: str, horizon: int = 24) -> DataFrame:
    """Forecast each training series `horizon` hours ahead with the saved mean model."""
    forecasts = forecast.mean_forecast(
        inputs.load_forecast_origins(spark, folder), horizon
    )
    return forecasts.select(STATION, "step", "ts", "log_point", "point")


def back_transform_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean forecast under each inverse log transform, to reconcile legacy results."""
    forecasts = forecast.mean_forecast(inputs.load_forecast_origins(spark, folder))
    point_cols = (
        inverse_log(col("log_point"), col("log_offset"), mode).alias(f"point_{mode}")
        for mode in ("exact", "expm1", "exp")
    )
    return forecasts.select(STATION, "step", "ts", *point_cols)


def volatility_forecast(
    spark: SparkSession,
    folder: str,
    horizon: int = 72,
    paths: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Forecast the expected hourly log-scale volatility from each model's saved state."""
    models = snapshot.saved_models(spark, folder)
    return uncertainty.volatility_forecast(models, horizon, Sampling(paths, seed))


def quantile_forecast(
    spark: SparkSession,
    folder: str,
    horizon: int = 24,
    paths: int = 1_000,
    level: float = 90.0,
    seed: int = 0,
) -> DataFrame:
    """Return the median and `level`% prediction interval of a Monte Carlo forecast."""
    origins = inputs.load_forecast_origins(spark, folder)
    forecasts = forecast.quantile_forecast(
        origins, horizon, level, Sampling(paths, seed)
    )
    return forecasts.select(STATION, "step", "ts", "median", "lower", "upper")


def quantile_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last 30 training hours, then the median forecast and its 90% interval.

    Stations without a model have history rows only.
    """
    features = inputs.features(spark, folder)
    origins = forecast.training_origins(features, snapshot.saved_models(spark, folder))
    return forecast.with_history(forecast.quantile_forecast(origins), features)


def empirical_band_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean forecast with an interval from past residuals, not the volatility model."""
    features = inputs.features(spark, folder)
    models = snapshot.saved_models(spark, folder)
    forecasts = forecast.mean_forecast(forecast.training_origins(features, models))
    residuals = observed_residuals(add_fitted_values(features, models))
    return forecast.empirical_band(
        forecasts.select(STATION, "step", "ts", "point"), residuals
    )


def holdout_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain with the last day held out and score the out-of-sample forecast for that day."""
    return scoring.holdout_scorecard(inputs.training_series(spark, folder)).select(
        STATION,
        "n",
        "tail_n",
        *COEFFICIENTS,
        "mae",
        "rmse",
        "bias",
        "coverage_pct",
        "tail_mae",
    )


def positional_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Score the next day's forecast against the last known day, as a quick sanity check."""
    return scoring.compare_to_previous_day(inputs.load_forecast_origins(spark, folder))


def rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the serving forecast from every past midnight and report error by lead time."""
    series = inputs.load_serving_series(spark, folder)
    models = snapshot.saved_models(spark, folder)
    return scoring.run_rolling_backtest(series, models)


def advisory_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the advisory from every past midnight and count hits, false alarms and misses."""
    series = inputs.load_serving_series(spark, folder)
    models = snapshot.saved_models(spark, folder)
    return scoring.run_advisory_backtest(series, models)
