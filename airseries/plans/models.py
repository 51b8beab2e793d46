"""Queries for model features, model fitting and fit summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from airseries.functions import egarch
from airseries.functions.times import hour_index
from airseries.operators import mean_model, training, volatility, windows
from airseries.plans import inputs
from airseries.schemas import STATION


def log_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean model's features: log-transformed values and a missing-value indicator."""
    columns = ("is_missing", "value_imputed", "log_offset", "log_value")
    return inputs.features(spark, folder).select(STATION, "ts", *columns)


def fourier_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the volatility model's daily and weekly Fourier terms from residual position."""
    positions = inputs.load_residuals(spark, folder).select(STATION, "ts", "position")
    return positions.withColumns(windows.fourier_terms(col("position")))


def clock_fourier_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Fourier terms from timestamps, so their phase tracks time of day across gaps."""
    hours = inputs.load_residuals(spark, folder).select(STATION, "ts")
    return hours.withColumns(windows.fourier_terms(hour_index(col("ts"))))


def fit_seasonal_ar(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the alternative mean model, which has a seasonal AR term and skips unfilled gaps."""
    return mean_model.fit_seasonal_ar(inputs.training_series(spark, folder))


def seasonal_ar_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the seasonal AR model and report coefficients, goodness of fit and residual tests."""
    return mean_model.summarize_seasonal_ar(inputs.training_series(spark, folder))


def fit_mean_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the production mean model for every station with at least 100 usable hours."""
    return mean_model.fit_mean_model(inputs.features(spark, folder))


def mean_model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the mean model and report coefficient uncertainty and goodness of fit."""
    return mean_model.mean_model_summary(inputs.features(spark, folder))


def fit_volatility_model(spark: SparkSession, folder: str) -> DataFrame:
    """Refit each station's volatility model to the residuals of its saved mean model."""
    fits = volatility.fit_candidates(inputs.load_residuals(spark, folder), cycles=False)
    return fits.select(
        STATION, "n", *egarch.PARAM_NAMES, "loglik", "aic", "bic", "converged"
    )


def fit_volatility_fourier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the volatility model with daily and weekly Fourier terms in the log variance."""
    return _fit_fourier_models(inputs.load_residuals(spark, folder), col("position"))


def fit_volatility_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the volatility model with timestamp-based Fourier terms, which gaps cannot shift."""
    return _fit_fourier_models(
        inputs.load_residuals(spark, folder), hour_index(col("ts"))
    )


def volatility_model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the plain and Fourier volatility models and report coefficient significance."""
    return volatility.summarize_volatility_models(
        volatility.fit_candidates(inputs.load_residuals(spark, folder))
    )


def fresh_fit_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Train from scratch and report diagnostics for the plain and Fourier volatility models.

    A small p-value means that the model has left volatility clustering unexplained.
    """
    clustering_tests = volatility.clustering_tests()
    diagnostic_cols = (
        "chosen",
        "converged",
        "degenerate",
        "mean_aic",
        "loglik",
        "aic",
        *clustering_tests,
    )
    param_cols = (
        *mean_model.COEFFICIENTS,
        *egarch.PARAM_NAMES,
        *volatility.CYCLE_TERMS,
    )
    return (
        training.train_candidates(inputs.features(spark, folder))
        .withColumns({"chosen": volatility.is_best_candidate()} | clustering_tests)
        .select(STATION, "kind", "n", *diagnostic_cols, *param_cols)
    )


def _fit_fourier_models(residuals: DataFrame, phase: Column) -> DataFrame:
    fits = volatility.fit_candidates(residuals, phase=phase).filter(
        col("kind") == "fourier"
    )
    return fits.select(
        STATION,
        "n",
        *egarch.PARAM_NAMES,
        *volatility.CYCLE_TERMS,
        "loglik",
        "aic",
        "converged"
    )
