"""Residual diagnostics for the saved models on the training series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airseries.operators import autocorrelation, forecast, residual_checks
from airseries.plans import inputs
from airseries.schemas import STATION


def fitted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved mean model's one-step-ahead predictions over the training series."""
    columns = ("value", "is_missing", "predicted_log", "residual", "fitted")
    return inputs.fitted(spark, folder).select(STATION, "ts", *columns)


def observed_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the volatility model's input: residuals scaled by 10, excluding imputed hours."""
    return inputs.load_residuals(spark, folder).select(
        STATION, "ts", "position", "resid"
    )


def residual_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Test the mean model's residuals for normality, autocorrelation and heteroskedasticity."""
    return residual_checks.run_residual_tests(inputs.fitted(spark, folder), "residual")


def realised_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute model-free volatility as the rolling mean of the last 72 absolute residuals."""
    rolling_volatility = forecast.realised_volatility(
        inputs.load_residuals(spark, folder)
    )
    return rolling_volatility.select(STATION, "ts", "n", "volatility")


def volatility_half_life(spark: SparkSession, folder: str) -> DataFrame:
    """Report the half-life (hours) and multi-day persistence of the squared residuals' ACF."""
    squared_residual = col("resid") * col("resid")
    return autocorrelation.half_life(
        inputs.load_residuals(spark, folder), squared_residual
    )


def standardized_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the residuals divided by the saved model's conditional standard deviation.

    For a correctly specified model, `z` is i.i.d. Student-t noise. The queries below check this.
    """
    return inputs.load_standardized_residuals(spark, folder).select(
        STATION, "ts", "sigma", "z", "z_squared"
    )


def squared_residual_acf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the autocorrelation function (ACF) of `z_squared`.

    Peaks at lags 24, 48 and 72 indicate unmodelled daily seasonality.
    """
    return autocorrelation.acf(
        inputs.load_standardized_residuals(spark, folder), col("z_squared"), max_lag=72
    )


def ljung_box(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Ljung-Box test on `z_squared` with 10, 24 and 48 lags.

    A small p-value indicates remaining volatility clustering.
    """
    return autocorrelation.ljung_box(
        inputs.load_standardized_residuals(spark, folder), col("z_squared")
    )


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 50-bin histograms of `z` and `z_squared`, normalized to unit area."""
    return residual_checks.compute_density_histogram(
        inputs.load_standardized_residuals(spark, folder), ["z", "z_squared"]
    )


def residual_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a kernel density estimate of `z_squared` to overlay on its histogram."""
    return residual_checks.estimate_kernel_density(
        inputs.load_standardized_residuals(spark, folder), "z_squared"
    )


def residual_qq(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Q-Q plot points and reference line; tail deviations suggest a misestimated `nu`."""
    return residual_checks.compute_student_t_qq(
        inputs.load_standardized_residuals(spark, folder), "z"
    )


def band_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute historical coverage of each saved model's one-step 50%, 90% and 99% intervals."""
    return residual_checks.compute_band_calibration(
        inputs.load_standardized_residuals(spark, folder)
    )
