"""Statistical diagnostics of the hourly series for the recurring audit and model selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airseries.operators import audit, autocorrelation, stationarity
from airseries.plans import inputs


def data_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each serving series is suitable for forecasting.

    Includes the stationarity test result, daily seasonality strength, variance of the hourly
    differences and any remaining missing hours. The report does not block the pipeline.
    """
    return audit.audit_report(inputs.load_serving_series(spark, folder)).drop(
        "latest_ts"
    )


def adf_stationarity(spark: SparkSession, folder: str) -> DataFrame:
    """Run the augmented Dickey-Fuller stationarity test on each serving series."""
    return stationarity.adf_test(inputs.load_serving_series(spark, folder))


def seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each serving series additively into 24-hour trend, daily seasonality and residual."""
    return audit.seasonal_decompose(inputs.load_serving_series(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 2 x 2 correlation matrix of `value` and `value_lag1` for each station."""
    series = inputs.training_series(spark, folder)
    return autocorrelation.correlation_matrix(series, ["value", "value_lag1"])


def lag_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson correlations at lags 1 to 24, measured in elapsed hours even across gaps."""
    return autocorrelation.lag_correlations(inputs.training_series(spark, folder))


def series_acf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ACF of the training series. Slow decay suggests that differencing is needed.

    Gaps are dropped first, so the remaining rows are treated as consecutive. Values outside plus
    or minus `band` are significant at the 5% level.
    """
    return autocorrelation.acf(inputs.training_series(spark, folder), col("value"))


def series_pacf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the PACF for lags of up to three days. The cutoff lag suggests the AR order."""
    return autocorrelation.pacf(inputs.training_series(spark, folder), col("value"))
