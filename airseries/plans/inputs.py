"""Defaults and intermediate DataFrames shared across queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airseries.operators import forecast, hourly, mean_model, volatility
from airseries.sources import snapshot

# Snapshots are static, so queries default to fixed times for reproducible results:
# the end of the snapshot's readings, the simulated job run time, and the archive year to load.
STATUS_CLOCK = datetime(2026, 1, 2, 0, 30, tzinfo=UTC)
RUN_CLOCK = datetime(2026, 1, 3, 0, 30, tzinfo=UTC)
ARCHIVE_YEAR = 2025


def load_archive_year(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """Load the archive rows for one year partition."""
    return snapshot.archive_rows(spark, folder).filter(col("year") == year)


def load_serving_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gap-filled hourly serving series from the stored readings."""
    return hourly.build_serving_series(snapshot.readings(spark, folder))


def load_training_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the measurements to hourly means, without filling gaps."""
    return hourly.aggregate_training_hourly(snapshot.measurements(spark, folder))


def training_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly training series from the measurements, with short gaps imputed."""
    return hourly.training_series(snapshot.measurements(spark, folder))


def features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training series with the mean model's feature columns."""
    return mean_model.log_features(training_series(spark, folder))


def load_forecast_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved models with their forecast origins at the end of the training series."""
    return forecast.training_origins(
        features(spark, folder), snapshot.saved_models(spark, folder)
    )


def fitted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved mean models' fitted values for the training series."""
    return mean_model.add_fitted_values(
        features(spark, folder), snapshot.saved_models(spark, folder)
    )


def load_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved mean models' scaled residuals, excluding imputed hours."""
    return mean_model.observed_residuals(fitted(spark, folder))


def load_standardized_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the residuals divided by the saved models' conditional standard deviations."""
    return volatility.standardized_residuals(load_residuals(spark, folder))
