"""Window operations on hourly series. Frames are row-based; rows equal hours on a gapless grid."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    desc,
    first,
    last,
    lit,
    pmod,
    row_number,
    sin,
    struct,
    try_divide,
    when,
)

from airseries.functions.numeric import split_for_stable_sum
from airseries.functions.times import HOURS_PER_DAY, HOURS_PER_WEEK, hours_between
from airseries.operators.columns import stack_columns
from airseries.schemas import STATION

CYCLE_HOURS = (HOURS_PER_DAY, HOURS_PER_WEEK)


def station_time_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by ascending timestamp."""
    return Window.partitionBy(STATION).orderBy("ts")


def full_series_window() -> WindowSpec:
    """Return an unbounded station window, ordered so it shares a pass with `station_time_window`."""
    return station_time_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def cumulative_window() -> WindowSpec:
    """Return a window over a station's rows up to and including the current row."""
    return station_time_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def position() -> Column:
    """Return the 1-based row number within each station, oldest first."""
    return row_number().over(station_time_window()).cast("long")


def position_from_end() -> Column:
    """Return the 1-based row number within each station, latest first."""
    return count("*").over(full_series_window()) - position() + 1


def tail_rows(series: DataFrame, n: int = 48) -> DataFrame:
    """Return the last `n` rows for each station."""
    rank = row_number().over(Window.partitionBy(STATION).orderBy(desc("ts")))
    return series.withColumn("rank", rank).filter(col("rank") <= n).drop("rank")


def head_and_tail(series: DataFrame, head: int = 5, tail: int = 30) -> DataFrame:
    """Return each station's first `head` and last `tail` rows, numbered from both ends."""
    numbered = series.withColumns(
        {"position": position(), "from_end": position_from_end()}
    )
    return numbered.filter((col("position") <= head) | (col("from_end") <= tail))


def add_lag_features(series: DataFrame, lags: Sequence[int] = (1,)) -> DataFrame:
    """Add `value_lag<k>`, the value `k` rows earlier, for each lag."""
    window = station_time_window()
    return series.withColumns(
        {f"value_lag{k}": F.lag("value", k).over(window) for k in lags}
    )


def compute_differences(
    series: DataFrame, lags: Sequence[int] = (1, HOURS_PER_DAY)
) -> DataFrame:
    """Return the non-null lagged differences of `value`, one row per station, lag and hour."""
    diffs = {lag: col("value") - col(f"value_lag{lag}") for lag in lags}
    return (
        add_lag_features(series, lags)
        .select(STATION, "ts", stack_columns("lag_hours", "difference", diffs))
        .filter(col("difference").isNotNull())
        .select(STATION, "lag_hours", "ts", "difference")
    )


def add_rolling_mean(
    series: DataFrame,
    value: Column,
    output_col: str,
    window_size: int = HOURS_PER_WEEK,
    min_periods: int = 1,
) -> DataFrame:
    """Add the mean of the last `window_size` rows as `output_col`, and the non-null count as `n`.

    A sliding frame would re-aggregate the whole window for every row. Differencing cumulative sums
    costs the same for any window size, and `split_for_stable_sum` prevents floating-point drift.
    """
    coarse, remainder = split_for_stable_sum(coalesce(value, lit(0.0)))
    totals = {"n": count(value), "coarse": F.sum(coarse), "rest": F.sum(remainder)}
    cumulative = series.withColumns(
        {key: total.over(cumulative_window()) for key, total in totals.items()}
    )
    windowed = cumulative.withColumns(
        {
            key: col(key) - F.lag(key, window_size, 0).over(station_time_window())
            for key in totals
        }
    )
    mean = try_divide(col("coarse") + col("rest"), col("n"))
    return windowed.withColumn(output_col, when(col("n") >= min_periods, mean)).drop(
        "coarse", "rest"
    )


def forward_fill(value: Column, limit: int = 2) -> Column:
    """Fill the first `limit` rows of each gap with the previous non-null value."""
    return last(value, ignorenulls=True).over(
        station_time_window().rowsBetween(-limit, 0)
    )


def backward_fill(value: Column, limit: int = 2) -> Column:
    """Fill the last `limit` rows of each gap with the next non-null value."""
    return first(value, ignorenulls=True).over(
        station_time_window().rowsBetween(0, limit)
    )


def interpolate_time(value: Column, limit: int = 5) -> Column:
    """Linearly interpolate the first `limit` rows of each interior gap between the gap's endpoints."""
    observation = when(value.isNotNull(), struct("ts", value.alias("value")))
    prev_obs = forward_fill(observation, limit)
    # A running frame in descending order is O(n); an unbounded following frame would be O(n^2).
    descending_window = Window.partitionBy(STATION).orderBy(desc("ts"))
    next_obs = last(observation, ignorenulls=True).over(descending_window)
    weight = try_divide(
        hours_between(prev_obs["ts"], col("ts")),
        hours_between(prev_obs["ts"], next_obs["ts"]),
    )
    return coalesce(
        value, prev_obs["value"] + (next_obs["value"] - prev_obs["value"]) * weight
    )


def fourier_terms(
    phase: Column, periods: Sequence[int] = CYCLE_HOURS
) -> dict[str, Column]:
    """Return `sin<period>` and `cos<period>` for an integer phase (row position or hour index)."""
    terms = {}
    for period in periods:
        angle = pmod(phase, lit(period)) * (2 * math.pi / period)
        terms |= {f"sin{period}": sin(angle), f"cos{period}": cos(angle)}
    return terms
