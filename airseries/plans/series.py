"""Hourly serving and training series, with gap and trend reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airseries.operators import hourly, pollution, status, windows
from airseries.plans import inputs
from airseries.schemas import STATION
from airseries.sources import snapshot


def forecast_ready_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the serving series: one value per hour from a station's first reading to its last.

    Hours without a valid reading (0 to 500 µg/m³) are `interpolated`. This is the input to both
    the audit and the dashboard.
    """
    return inputs.load_serving_series(spark, folder)


def training_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training series: hourly means of the deduplicated measurements.

    Gaps of up to nine hours are imputed; longer gaps remain null in the middle. Each station's
    first hour is dropped because it has no `value_lag1`.
    """
    return inputs.training_series(spark, folder)


def missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """List the hours missing from the training data; `repaired` flags those that are imputed."""
    return hourly.missing_hours(inputs.load_training_hours(spark, folder))


def gap_repair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per gap with its length, boundary values and imputation details."""
    return hourly.build_gap_report(inputs.load_training_hours(spark, folder))


def gap_repair_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each hour's value from its observed mean through each imputation step."""
    grid = hourly.hourly_grid(inputs.load_training_hours(spark, folder))
    return (
        grid.select(STATION, "ts", "n", col("value").alias("observed"))
        .withColumn("after_forward", windows.forward_fill(col("observed")))
        .withColumn(
            "after_interpolation", windows.interpolate_time(col("after_forward"))
        )
        .withColumn("after_backward", windows.backward_fill(col("after_interpolation")))
    )


def data_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Report each serving series' share of non-interpolated hours and its longest gap."""
    return status.compute_reliability(
        hourly.served_hours(snapshot.readings(spark, folder))
    )


def weekly_rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the imputed series with a 168-hour rolling mean that smooths out short spikes."""
    imputed = hourly.repair_gaps(inputs.load_training_hours(spark, folder))
    smoothed = windows.add_rolling_mean(imputed, col("value"), "weekly_mean")
    return smoothed.select(STATION, "ts", "value", "n", "weekly_mean")


def series_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 1-hour and 24-hour lagged differences of the serving series."""
    return windows.compute_differences(inputs.load_serving_series(spark, folder))


def series_head_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 5 and last 30 hours of each training series."""
    head_tail = windows.head_and_tail(inputs.training_series(spark, folder))
    return head_tail.select(STATION, "ts", "position", "from_end", "value")


def pollution_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive training hours above 150 µg/m³; runs of 3+ hours are 'sustained'."""
    return pollution.detect_episodes(inputs.training_series(spark, folder))


def serving_training_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Join the serving and training series by station and hour.

    The series are built from different tables with different rules. Large differences indicate
    training-serving skew.
    """
    serving = inputs.load_serving_series(spark, folder)
    training = inputs.training_series(spark, folder)
    return hourly.align_series(serving, training)
