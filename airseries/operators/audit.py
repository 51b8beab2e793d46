"""Daily seasonality of a gapless hourly series, and the audit that runs after every sync."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
)

from airseries.functions.times import HOURS_PER_DAY, hour_index
from airseries.operators.stationarity import adf_test
from airseries.operators.windows import station_time_window, full_series_window
from airseries.schemas import STATION

# Seasonality is strong if the component's standard deviation exceeds this, in µg/m³.
STRONG_SEASONALITY_THRESHOLD = 1.0


def seasonal_decompose(series: DataFrame, period: int = HOURS_PER_DAY) -> DataFrame:
    """Decompose `value` into a moving-average `trend`, a `seasonal` component and a `remainder`.

    Stations with fewer than two full periods are dropped.
    """
    value = col("value")
    trend = col("trend")
    seasonal = col("seasonal")
    phase_window = Window.partitionBy(STATION, "phase")
    # Divide by each phase's row count so that all phases have equal weight in the mean.
    mean_effect = (
        F.sum(col("effect") / col("rows")).over(Window.partitionBy(STATION)) / period
    )
    return (
        series.withColumns(
            _trend_and_phase(period) | {"hours": count("*").over(full_series_window())}
        )
        .filter(col("hours") >= 2 * period)
        .withColumns(
            {
                "effect": avg(value - trend).over(phase_window),
                "rows": count("*").over(phase_window),
            }
        )
        .withColumn("seasonal", col("effect") - mean_effect)
        .select(STATION, "ts", value, trend, seasonal)
        .withColumn("remainder", value - trend - seasonal)
    )


def _trend_and_phase(period: int) -> dict[str, Column]:
    """Return the one-period centred moving average (null at the edges) and position in the period."""
    half, window = period // 2, station_time_window()
    endpoint_sum = lag("value", half).over(window) + lead("value", half).over(window)
    # For an even period the window has one extra row, so both endpoints get half weight.
    endpoint_correction = endpoint_sum * (0.5 if period % 2 == 0 else 0.0)
    return {
        "trend": (
            F.sum("value").over(window.rowsBetween(-half, half)) - endpoint_correction
        )
        / period,
        "phase": pmod(hour_index(col("ts")), lit(period)),
    }


def series_quality(series: DataFrame, period: int = HOURS_PER_DAY) -> DataFrame:
    """Compute each station's seasonal strength, hourly change variance, null count and last hour.

    Strength is the population standard deviation of the seasonal component. All four metrics are
    computed in one pass by first aggregating to one row per phase.
    """
    row_count = col("rows")
    effect = col("effect")
    change = col("change")
    with_changes = series.withColumns(
        _trend_and_phase(period)
        | {"change": col("value") - lag("value").over(station_time_window())}
    )
    phase_stats = with_changes.groupBy(STATION, "phase").agg(
        count("*").alias("rows"),
        avg(col("value") - col("trend")).alias("effect"),
        count(change).alias("changes"),
        F.sum(change).alias("net"),
        F.sum(change * change).alias("squares"),
        count_if(isnull("value")).alias("missing"),
        F.max("ts").alias("ts"),
    )
    station_window = Window.partitionBy(STATION)
    centred = effect - F.sum(effect * row_count).over(station_window) / F.sum(
        row_count
    ).over(station_window)
    strength = when(
        F.sum(row_count) >= 2 * period,
        sqrt(F.sum(effect * effect * row_count) / F.sum(row_count)),
    )
    sum_sq_deviations = F.abs(
        F.sum("squares") - try_divide(F.sum("net") ** 2, F.sum("changes"))
    )
    return (
        phase_stats.withColumn("effect", centred)
        .groupBy(STATION)
        .agg(
            strength.alias("seasonal_strength"),
            (strength > STRONG_SEASONALITY_THRESHOLD).alias("strong_daily_pattern"),
            try_divide(sum_sq_deviations, F.sum("changes") - 1).alias(
                "volatility_score"
            ),
            F.sum("missing").alias("missing_slots"),
            F.max("ts").alias("latest_ts"),
        )
    )


def audit_report(series: DataFrame) -> DataFrame:
    """Report stationarity and `series_quality` per station. Short or constant series get nulls."""
    stationarity = adf_test(series).select(
        STATION, "hours", col("p_value").alias("adf_p_value"), "stationary"
    )
    return stationarity.join(series_quality(series), STATION)
