"""Generate forecasts from saved model coefficients without refitting.

A forecast *origin* is the row a forecast starts from. It holds a station's model, its last hour
`ts`, the `log_offset` of its log transform, and its `state` (the last 26 log values, oldest first).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    element_at,
    exp,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from airseries.functions.numeric import clip, inverse_log
from airseries.functions.parsing import finite
from airseries.functions.times import HOURS_PER_DAY, add_hours
from airseries.operators.mean_model import STATE_HOURS
from airseries.operators.partitioning import spread
from airseries.operators.uncertainty import (
    DEFAULT_SAMPLING,
    Sampling,
    path_percentiles,
    shock_factors,
)
from airseries.operators.volatility import CYCLE_TERMS
from airseries.operators.windows import position_from_end, add_rolling_mean, tail_rows
from airseries.schemas import STATION

# Simulated prediction interval bounds are clipped to this range, in µg/m³.
BAND_RANGE = (0.0, 1500.0)
# Rolling window size and minimum number of residuals for realised volatility.
RECENT_ROWS, MIN_RECENT_ROWS = 72, 24


def collect_last_hours(tail_df: DataFrame, *columns: str) -> DataFrame:
    """Collect each station's rows into a time-ordered array `hours`, with the latest hour as `ts`.

    The input must already be limited to a fixed number of rows per station. Stations with too
    few rows to initialize the model state are dropped.
    """
    hours = sort_array(collect_list(struct("ts", *columns)))
    collected_df = tail_df.groupBy(STATION).agg(
        F.max("ts").alias("ts"), hours.alias("hours")
    )
    return collected_df.filter(size("hours") >= STATE_HOURS)


def training_origins(features: DataFrame, models: DataFrame) -> DataFrame:
    """Build a forecast origin from the last `log_features` rows of each modelled station."""
    tail_df = tail_rows(features, STATE_HOURS)
    state = transform(
        "hours",
        lambda hour: hour["log_value"] - col("missing_coef") * hour["is_missing"],
    )
    return (
        collect_last_hours(tail_df, "log_value", "is_missing", "log_offset", "value")
        .join(models, STATION)
        .withColumns({"state": state, "log_offset": col("hours")[0]["log_offset"]})
    )


def saved_origins(models: DataFrame) -> DataFrame:
    """Build a forecast origin for each model that was saved with its final training state."""
    models_with_state = spread(models.filter(col("last_logs").isNotNull()), STATION)
    return models_with_state.withColumnsRenamed({"last_ts": "ts", "last_logs": "state"})


def log_forecast_path(horizon: int) -> Column:
    """Return an array column of an origin's log forecasts for steps 1 to `horizon`."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one hour, not {horizon}")

    def append_forecast(path: Column, _: Column) -> Column:
        def get_seasonal_diff(lag: int) -> Column:
            return element_at(path, -lag) - element_at(path, -lag - HOURS_PER_DAY)

        seasonal_lag = element_at(path, -HOURS_PER_DAY)
        next_value = (
            seasonal_lag
            + col("ar1") * get_seasonal_diff(1)
            + col("ar2") * get_seasonal_diff(2)
        )
        return concat(path, array(next_value))

    state = col("state").cast("array<double>")
    full_path = aggregate(sequence(lit(1), lit(horizon)), state, append_forecast)
    return F.slice(full_path, -horizon, horizon)


def mean_forecast(origins: DataFrame, horizon: int = HOURS_PER_DAY) -> DataFrame:
    """Return one row per origin and `step`, with the forecast's `ts`, `log_point` and `point`."""
    step = col("step") + 1
    steps_df = origins.select(
        "*", posexplode(log_forecast_path(horizon)).alias("step", "log_point")
    )
    return steps_df.withColumns(
        {
            "step": step,
            "ts": add_hours(col("ts"), step),
            "point": inverse_log(col("log_point"), col("log_offset")),
        }
    )


def quantile_forecast(
    origins: DataFrame,
    horizon: int = HOURS_PER_DAY,
    level: float = 90.0,
    sampling: Sampling = DEFAULT_SAMPLING,
) -> DataFrame:
    """Extend `mean_forecast` with the `median`, `lower` and `upper` quantiles of simulated paths.

    Each path adds volatility model shocks to the log forecast. Shocks do not propagate to later
    steps.
    """
    sampled_df = origins.withColumn("factors", shock_factors(horizon, level, sampling))
    median, lower, upper = (
        exp("log_point") * get("factors", 3 * (col("step") - 1) + i) - col("log_offset")
        for i in range(3)
    )
    quantiles = {
        "median": median,
        "lower": clip(lower, *BAND_RANGE),
        "upper": clip(upper, *BAND_RANGE),
    }
    return mean_forecast(sampled_df, horizon).withColumns(quantiles).drop("factors")


def path_forecast(
    origins: DataFrame,
    horizon: int = HOURS_PER_DAY,
    level: float = 90.0,
    sampling: Sampling = DEFAULT_SAMPLING,
) -> DataFrame:
    """Forecast like `quantile_forecast`, but propagate shocks so the interval widens over time.

    If the origins include a trained model's cycle terms and `n_resid`, its cycles continue into
    the forecast. The median is null on overflow.
    """
    has_cycles = set(CYCLE_TERMS) <= set(origins.columns)
    percentiles = path_percentiles(
        log_forecast_path(horizon), horizon, level, sampling, has_cycles
    )
    median, lower, upper = (
        get("percentiles", 3 * (col("step") - 1) + i) - col("log_offset")
        for i in range(3)
    )
    bounds = {"lower": clip(lower, *BAND_RANGE), "upper": clip(upper, *BAND_RANGE)}
    steps_df = mean_forecast(origins.withColumn("percentiles", percentiles), horizon)
    return steps_df.withColumns({"median": finite(median)} | bounds).drop("percentiles")


def with_history(forecast: DataFrame, series: DataFrame, hours: int = 30) -> DataFrame:
    """Union the series' last hours with a `quantile_forecast`.

    The `kind` column labels each row as 'history' or 'forecast'.
    """
    recent_df = tail_rows(series, hours)
    history_df = recent_df.select(STATION, "ts", lit("history").alias("kind"), "value")
    future_df = forecast.withColumns({"kind": lit("forecast"), "value": col("median")})
    return history_df.unionByName(
        future_df.select(*history_df.columns, "lower", "upper"),
        allowMissingColumns=True,
    )


def realised_volatility(residuals: DataFrame) -> DataFrame:
    """Add `volatility`, the mean absolute `resid` of the last 72 rows, and their count `n`."""
    return add_rolling_mean(
        residuals, F.abs("resid"), "volatility", RECENT_ROWS, MIN_RECENT_ROWS
    )


def empirical_band(
    forecast: DataFrame, residuals: DataFrame, percentile: float = 97.5
) -> DataFrame:
    """Add an empirical prediction interval based on past residuals.

    The half-width is a percentile of the absolute residuals times their recent mean, both on the
    residual scale. The bounds are null for stations with fewer than 24 residuals.
    """
    abs_resid = F.abs("resid")
    is_recent = col("from_end") <= RECENT_ROWS
    residual_stats = (
        residuals.withColumn("from_end", position_from_end())
        .groupBy(STATION)
        .agg(
            F.percentile(abs_resid, percentile / 100).alias("critical"),
            avg(when(is_recent, abs_resid)).alias("recent_volatility"),
            count("*").alias("residuals"),
        )
        .filter(col("residuals") >= MIN_RECENT_ROWS)
        .drop("residuals")
    )
    half_width = col("critical") * col("recent_volatility")
    return forecast.join(residual_stats, STATION, "left").withColumns(
        {"lower": col("point") - half_width, "upper": col("point") + half_width}
    )
