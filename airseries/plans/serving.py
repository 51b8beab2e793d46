"""Dashboard metrics and forecasts for all stations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airseries.operators import dashboard, hourly, pollution, status
from airseries.operators.dashboard import DEFAULT_HORIZON, HISTORY_HOURS
from airseries.operators.mean_model import STATE_HOURS
from airseries.plans.inputs import STATUS_CLOCK
from airseries.schemas import STATION
from airseries.sources import snapshot


def dashboard_status(
    spark: SparkSession, folder: str, clock: datetime = STATUS_CLOCK
) -> DataFrame:
    """Return each station's latest hourly air quality and its feed freshness as of `clock`."""
    return status.station_status(_load_serving_hours(spark, folder), clock)


def provider_health(
    spark: SparkSession, folder: str, clock: datetime = STATUS_CLOCK
) -> DataFrame:
    """Summarize station freshness, data completeness and model coverage per provider."""
    return status.summarize_provider_health(
        snapshot.station_catalog(spark, folder),
        _load_serving_hours(spark, folder),
        snapshot.saved_models(spark, folder),
        clock,
    )


def daily_health_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six-level air quality index and its health impact per station and local day."""
    return pollution.classify_daily_impact(_load_serving_hours(spark, folder))


def model_state_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's serving model state: 26 log values and two coefficients."""
    return dashboard.state_rows(_load_serving_origins(spark, folder))


def dashboard_forecast(
    spark: SparkSession, folder: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast 1 to 72 hours ahead by applying the saved models to the latest readings.

    Each station requires a saved model and at least 26 hours of history.
    """
    forecasts = dashboard.hybrid_forecast(_load_serving_origins(spark, folder), horizon)
    return forecasts.select(
        STATION, "step", "ts", "point", "volatility", "lower", "upper"
    )


def forecast_insights(
    spark: SparkSession, folder: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Return summary metrics for the serving forecast and whether it triggers an advisory."""
    return dashboard.forecast_insights(
        dashboard.hybrid_forecast(_load_serving_origins(spark, folder), horizon)
    )


def forecast_timeline(
    spark: SparkSession, folder: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Return a continuous chart series per station: two days of history, then the forecast."""
    return dashboard.forecast_timeline(
        _load_serving_origins(spark, folder, HISTORY_HOURS), horizon
    )


def dashboard_bulletin(
    spark: SparkSession, folder: str, clock: datetime = STATUS_CLOCK
) -> DataFrame:
    """Build the display text per station: local times, current and peak values, health outlook."""
    return dashboard.bulletin(_load_serving_origins(spark, folder), clock)


def refreshed_band_forecast(
    spark: SparkSession, folder: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Return the serving forecast with a 95% interval sampled from the latest volatility state."""
    hourly_means = _load_serving_hours(spark, folder)
    saved_models = snapshot.saved_models(spark, folder)
    refreshed_models = dashboard.refresh_volatility_state(
        hourly.interpolate_linear(hourly_means), saved_models
    )
    origins = dashboard.serving_origins(hourly_means, refreshed_models)
    forecasts = dashboard.sampled_band_forecast(origins, horizon)
    return forecasts.select(
        STATION, "step", "ts", "point", "volatility", "lower", "upper"
    )


def _load_serving_hours(spark: SparkSession, folder: str) -> DataFrame:
    return hourly.served_hours(snapshot.readings(spark, folder))


def _load_serving_origins(
    spark: SparkSession, folder: str, history: int = STATE_HOURS
) -> DataFrame:
    models = snapshot.saved_models(spark, folder)
    return dashboard.serving_origins(
        _load_serving_hours(spark, folder), models, history
    )
