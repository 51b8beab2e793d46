"""Evaluate forecasts against actuals."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    get,
    lag,
    lead,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from airseries.functions.health import (
    ADVISORY_THRESHOLD,
    SPIKE_THRESHOLD,
    needs_advisory,
)
from airseries.functions.numeric import exceeds_with_tolerance, inverse_log
from airseries.functions.times import HOURS_PER_DAY, hour_index, hour_of_day
from airseries.operators.dashboard import DEFAULT_HORIZON, served_state
from airseries.operators.forecast import (
    log_forecast_path,
    mean_forecast,
    path_forecast,
    quantile_forecast,
    saved_origins,
    training_origins,
)
from airseries.operators.mean_model import COEFFICIENTS, STATE_HOURS, log_features
from airseries.operators.training import train_hybrid
from airseries.operators.uncertainty import DEFAULT_SAMPLING, Sampling
from airseries.operators.windows import position_from_end
from airseries.schemas import STATION


def forecast_error_metrics(threshold: float = SPIKE_THRESHOLD) -> list[Column]:
    """Return aggregates comparing `point` with `actual`: count, MAE, RMSE, bias and spike MAE."""
    error = col("point") - col("actual")
    return [
        count("actual").alias("n"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(error).alias("bias"),
        avg(when(exceeds_with_tolerance(col("actual"), threshold), F.abs(error))).alias(
            "tail_mae"
        ),
    ]


def band_coverage() -> Column:
    """Return an aggregate for the percentage of actuals between `lower` and `upper`, inclusive."""
    is_covered = col("actual").between(col("lower"), col("upper"))
    return (100 * avg(is_covered.cast("int"))).alias("coverage_pct")


def holdout_scorecard(
    series: DataFrame,
    horizon: int = HOURS_PER_DAY,
    sampling: Sampling = DEFAULT_SAMPLING,
) -> DataFrame:
    """Hold out each station's last `horizon` hours, train on the rest and score the forecast.

    No holdout row leaks into training, including through the log offset. The series is split as
    given, so any imputation already applied across the split boundary is retained.
    """
    flagged = series.withColumn("held_out", position_from_end() <= horizon)
    features = log_features(flagged.filter(~col("held_out")))
    actuals = flagged.filter("held_out").select(
        STATION, "ts", col("value").alias("actual")
    )
    origins = training_origins(features, train_hybrid(features))
    spike_count = count_if(
        exceeds_with_tolerance(col("actual"), SPIKE_THRESHOLD)
    ).alias("tail_n")
    return (
        quantile_forecast(origins, horizon, sampling=sampling)
        .join(actuals, [STATION, "ts"])
        .groupBy(STATION, *COEFFICIENTS)
        .agg(*forecast_error_metrics(), spike_count, band_coverage())
    )


def split_last_hours(
    hourly: DataFrame, hours: int = HOURS_PER_DAY
) -> tuple[DataFrame, DataFrame]:
    """Split unimputed observations into training data and a holdout of each station's last `hours`."""
    hour = hour_index(col("ts"))
    is_holdout = hour > F.max(hour).over(Window.partitionBy(STATION)) - hours
    flagged = hourly.withColumn("held_out", is_holdout)
    return tuple(
        flagged.filter(col("held_out") == flag).drop("held_out")
        for flag in (False, True)
    )


def compare_models(
    new_models: DataFrame,
    saved_models: DataFrame,
    features: DataFrame,
    holdout: DataFrame,
    sampling: Sampling = DEFAULT_SAMPLING,
) -> DataFrame:
    """Score the new and saved models' forecasts for the day after `features` against `holdout`.

    Adds `n`, `new_mae`, `saved_mae` and the band's `coverage_pct` to `new_models`. A new model is
    `promoted` if it is not degenerate and either has a lower MAE or has no saved baseline.
    """
    baseline = mean_forecast(
        training_origins(features, saved_models.select(STATION, *COEFFICIENTS))
    )
    actual = col("actual")
    join_keys = [STATION, "ts"]
    scores = (
        path_forecast(saved_origins(new_models), sampling=sampling)
        .join(
            baseline.select(*join_keys, col("point").alias("saved_point")),
            join_keys,
            "left",
        )
        .join(
            holdout.select(*join_keys, col("value").alias("actual")), join_keys, "left"
        )
        .groupBy(STATION)
        .agg(
            count(actual).alias("n"),
            avg(F.abs(col("point") - actual)).alias("new_mae"),
            avg(F.abs(col("saved_point") - actual)).alias("saved_mae"),
            band_coverage(),
            (count("saved_point") == 0).alias("unrivalled"),
        )
    )
    is_better = coalesce(col("new_mae") < col("saved_mae"), col("unrivalled"))
    is_promoted = ~col("degenerate") & is_better
    return (
        new_models.join(scores, STATION)
        .withColumn("promoted", is_promoted)
        .drop("unrivalled")
    )


def compare_to_previous_day(
    origins: DataFrame, sampling: Sampling = DEFAULT_SAMPLING
) -> DataFrame:
    """Compare a 24-hour forecast from `training_origins` with the previous day, hour by hour.

    This measures deviation from a seasonal naive forecast, not forecast accuracy.
    """
    previous_day_value = element_at("hours.value", col("step") - HOURS_PER_DAY - 1)
    return (
        quantile_forecast(origins, HOURS_PER_DAY, sampling=sampling)
        .withColumn("actual", previous_day_value)
        .groupBy(STATION)
        .agg(*forecast_error_metrics(), band_coverage())
    )


def build_midnight_origins(
    series: DataFrame, models: DataFrame, horizon: int
) -> DataFrame:
    """Build a forecast origin at each observed UTC midnight of a serving series.

    `actuals` holds the subsequent values, with interpolated ones set to null. Origins must be
    observed so that earlier interpolation cannot leak future readings. Hours are grouped into
    daily arrays so the window functions process only one row per day.
    """
    observed = when(~col("interpolated"), col("value")).alias("actual")
    daily = series.groupBy(STATION, ceil(hour_index(col("ts")) / HOURS_PER_DAY)).agg(
        F.max("ts").alias("ts"),
        sort_array(collect_list(struct("ts", "value", observed))).alias("hours"),
    )
    daily_window = Window.partitionBy(STATION).orderBy("ts")
    future_actuals = [
        coalesce(lead("hours.actual", day_offset).over(daily_window), array())
        for day_offset in range(1, math.ceil(horizon / HOURS_PER_DAY) + 1)
    ]
    return (
        daily.select(
            STATION,
            "ts",
            element_at("hours.actual", -1).alias("at_origin"),
            concat(lag("hours.value").over(daily_window), "hours.value").alias("known"),
            F.slice(concat(*future_actuals), 1, horizon).alias("actuals"),
        )
        .filter(hour_of_day(col("ts")) == 0)
        .filter(col("at_origin").isNotNull() & (size("known") >= STATE_HOURS))
        .join(models, STATION)
        .withColumns(served_state(col("known")))
    )


def run_rolling_backtest(
    series: DataFrame, models: DataFrame, horizon: int = HOURS_PER_DAY
) -> DataFrame:
    """Backtest the serving forecast from every midnight origin and score it per station and step."""
    return (
        mean_forecast(build_midnight_origins(series, models, horizon), horizon)
        .withColumn("actual", get("actuals", col("step") - 1))
        .filter(col("actual").isNotNull())
        .groupBy(STATION, "step")
        .agg(*forecast_error_metrics())
    )


def run_advisory_backtest(
    series: DataFrame, models: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Compute each station's confusion matrix of midnight advisories against actual exceedances."""
    actual_peak = array_max("actuals")
    advisory = col("advisory")
    exceedance = col("event")
    forecast_peak = inverse_log(
        array_max(log_forecast_path(horizon)), col("log_offset")
    )
    return (
        build_midnight_origins(series, models, horizon)
        .filter(actual_peak.isNotNull())
        .withColumns(
            {
                "advisory": needs_advisory(forecast_peak),
                "event": exceeds_with_tolerance(actual_peak, ADVISORY_THRESHOLD),
            }
        )
        .groupBy(STATION)
        .agg(
            count("*").alias("origins"),
            count_if(advisory & exceedance).alias("hits"),
            count_if(advisory & ~exceedance).alias("false_alarms"),
            count_if(~advisory & exceedance).alias("misses"),
            count_if(~advisory & ~exceedance).alias("quiet"),
        )
    )
