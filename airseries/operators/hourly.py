"""Resample irregular readings to hourly series, and report or fill their gaps.

Serving and training intentionally handle gaps differently. The serving series must be gapless,
so every gap is interpolated. Models should not learn from synthetic data, so the training series
fills only the edges of a long gap.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    floor,
    greatest,
    last,
    lead,
    least,
    lit,
    when,
    xxhash64,
)

from airseries.functions.numeric import TOLERANCE, stable_sum
from airseries.functions.times import (
    add_hours,
    hour_index,
    truncate_to_hour,
    to_local_time,
)
from airseries.operators.cleaning import (
    deduplicate_measurements,
    valid_measurements,
    valid_readings,
)
from airseries.operators.partitioning import spread, estimate_partition_count
from airseries.operators.windows import (
    station_time_window,
    add_lag_features,
    cumulative_window,
    tail_rows,
    full_series_window,
)
from airseries.schemas import STATION

# Explode gaps in chunks of this many hours so an outlier timestamp cannot create a huge array.
_GAP_CHUNK_HOURS = 10_000
# Width of the time buckets used to partition a station's history across tasks.
_STRETCH_HOURS = 256


class RepairLimits(NamedTuple):
    """Maximum hours of a gap that each fill step may cover, in execution order."""

    forward: int = 2
    interpolate: int = 5
    backward: int = 2


TRAINING_LIMITS = RepairLimits()


def hourly_mean(series: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the reading count `n` and mean `value` for each station and UTC hour with data."""
    return series.groupBy(
        STATION, *extra_keys, truncate_to_hour(col("ts")).alias("ts")
    ).agg(count("*").alias("n"), (stable_sum(col("value")) / count("*")).alias("value"))


def merge_hourly_means(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge the hourly means of two disjoint sets of readings, weighted by reading count."""
    columns = [STATION, "ts", "n", "value"]
    weighted_mean = F.sum(col("value") * col("n")) / F.sum("n")
    return (
        left_df.select(columns)
        .unionByName(right_df.select(columns))
        .groupBy(STATION, "ts")
        .agg(
            F.sum("n").alias("n"),
            when(count("*") == 1, F.max("value"))
            .otherwise(weighted_mean)
            .alias("value"),
        )
    )


def with_following_gap(hourly: DataFrame) -> DataFrame:
    """Add `gap_hours` (missing hours after each row) and `value_after` (the next observed value).

    The same pass adds the hours `elapsed` since the station's first observation and `remaining`
    until its last.
    """
    hour = col("hour")
    window = station_time_window()
    columns = {
        "gap_hours": coalesce(lead(hour).over(window) - hour - 1, lit(0)),
        "value_after": lead("value").over(window),
        "elapsed": hour - first(hour).over(cumulative_window()),
        "remaining": last(hour).over(full_series_window()) - hour,
    }
    return (
        hourly.withColumn("hour", hour_index(col("ts")))
        .withColumns(columns)
        .drop("hour")
    )


def hourly_grid(hourly: DataFrame, tail_hours: int | None = None) -> DataFrame:
    """Build a dense hourly grid over each station's time range, or only its last `tail_hours`.

    Each observed hour is exploded over the gap that follows it, avoiding a calendar join. A
    missing hour has `n` 0, a null `value` and a 1-based `slot` within its gap. It also carries
    `gap_hours`, `value_before` and `value_after`, so gap filling needs no neighbour lookup.
    """
    first_slot = (
        "0L" if tail_hours is None else f"greatest(remaining - {tail_hours - 1}, 0)"
    )
    return _unroll(_pieces(hourly, first_slot))


def _pieces(hourly: DataFrame, first_slot: str) -> DataFrame:
    """Explode each observed hour into one row per gap chunk (`piece`), starting at `first_slot`."""
    chunks_expr = (
        f"explode(sequence({first_slot}, gap_hours, {_GAP_CHUNK_HOURS})) AS piece"
    )
    gaps_df = with_following_gap(spread(hourly, STATION))
    return gaps_df.filter(f"{first_slot} <= gap_hours").selectExpr("*", chunks_expr)


def _unroll(chunks_df: DataFrame) -> DataFrame:
    slots_expr = f"explode(sequence(piece, least(piece + {_GAP_CHUNK_HOURS - 1}, gap_hours))) AS slot"
    return chunks_df.selectExpr("*", slots_expr).selectExpr(
        STATION,
        "timestamp_seconds(unix_seconds(ts) + 3600 * slot) AS ts",
        "if(slot = 0, n, 0) AS n",
        "if(slot = 0, value, NULL) AS value",
        "elapsed + slot AS elapsed",
        "slot",
        "gap_hours",
        "value AS value_before",
        "value_after",
    )


def interpolate_linear(hourly: DataFrame, tail_hours: int | None = None) -> DataFrame:
    """Linearly interpolate every gap in the `hourly_grid`, regardless of length."""
    return hourly_grid(hourly, tail_hours).selectExpr(
        STATION,
        "ts",
        "n",
        f"coalesce(value, {_interpolation_sql(0)}) AS value",
        "slot > 0 AS interpolated",
    )


def repair_gaps(hourly: DataFrame, limits: RepairLimits = TRAINING_LIMITS) -> DataFrame:
    """Fill the edges of each gap, leaving the middle of long gaps null.

    A single expression applies forward fill, interpolation of the remaining hours and backward
    fill, each up to its limit.
    """
    value_expr = f"{_gap_fill_sql(limits)} AS value"
    return hourly_grid(hourly).selectExpr(
        STATION, "ts", value_expr, "slot = 0 AS observed", "elapsed"
    )


def _gap_fill_sql(limits: RepairLimits) -> str:
    """Build the SQL expression for a slot's value after the three fill steps."""
    return f"""
        CASE WHEN slot <= {limits.forward} THEN value_before
             WHEN slot <= {limits.forward + limits.interpolate} THEN {_interpolation_sql(limits.forward)}
             WHEN slot > gap_hours - {limits.backward} THEN value_after
        END
    """


def _interpolation_sql(start_slot: int) -> str:
    """Build SQL that interpolates linearly from `value_before` at `start_slot` to `value_after`."""
    delta_expr = f"(value_after - value_before) * (slot - {start_slot}) / (gap_hours + 1 - {start_slot})"
    return f"value_before + {delta_expr}"


def served_hours(readings: DataFrame) -> DataFrame:
    """Compute hourly means of the valid stored readings."""
    return hourly_mean(valid_readings(readings))


def aggregate_serving_hourly_bulk(readings: DataFrame) -> DataFrame:
    """Compute `served_hours` with task sizes independent of the history length.

    Repartitions before aggregating. With few readings per hour, map-side aggregation would barely
    reduce the shuffle, and each task would hold nearly all of its input in memory.
    """
    time_bucket = floor(hour_index(col("ts")) / _STRETCH_HOURS)
    series = valid_readings(readings).withColumn("stretch", time_bucket)
    partitioned_df = series.repartition(
        estimate_partition_count(readings), STATION, "stretch"
    )
    return hourly_mean(partitioned_df, "stretch").drop("stretch")


def aggregate_training_hourly(measurements: DataFrame) -> DataFrame:
    """Compute hourly means of the valid PM2.5 measurements after deduplicating timestamps."""
    return hourly_mean(deduplicate_measurements(valid_measurements(measurements)))


def build_serving_series(readings: DataFrame) -> DataFrame:
    """Build each station's gapless hourly series for the audit and the dashboard."""
    return interpolate_linear(served_hours(readings)).drop("n")


def interpolate_tail(hourly: DataFrame, hours: int) -> DataFrame:
    """Return the last `hours` rows of `interpolate_linear` without building the full grid.

    The last `hours` observations always go back far enough to anchor the interpolation.
    """
    return interpolate_linear(tail_rows(hourly, hours), hours)


def get_changed_hours(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the rows to upsert into a stored `interpolate_linear` series given new hourly means.

    `change` is 'inserted', or 'updated' with an `old_value`. It is null for rows that must be
    rewritten without a visible change, such as when only the reading count increased.
    """
    merged_df = interpolate_linear(
        merge_hourly_means(stored_df.filter(~col("interpolated")), batch_df)
    )
    old_df = stored_df.select(
        STATION, "ts", col("n").alias("old_n"), col("value").alias("old_value")
    )
    value = col("value")
    old_value = col("old_value")
    is_newly_observed = (col("old_n") == 0) & ~col("interpolated")
    change_type = when(old_value.isNull(), "inserted").when(
        (F.abs(value - old_value) > TOLERANCE) | is_newly_observed, "updated"
    )
    return (
        merged_df.join(old_df, [STATION, "ts"], "left")
        .filter(~value.eqNullSafe(old_value) | (col("n") != col("old_n")))
        .withColumn("change", change_type)
        .drop("old_n")
    )


def training_series(measurements: DataFrame) -> DataFrame:
    """Build each station's gap-filled hourly series with a one-hour lag feature.

    The first hour is dropped because it has no lagged value.
    """
    return build_training_series_from_hourly(aggregate_training_hourly(measurements))


def build_training_series_from_hourly(hourly: DataFrame) -> DataFrame:
    """Build the training series from the output of `aggregate_training_hourly`."""
    lagged_df = add_lag_features(repair_gaps(hourly)).filter("elapsed > 0")
    local_time = to_local_time(col("ts")).alias("local_time")
    return lagged_df.select(STATION, "ts", local_time, "value", "value_lag1")


def missing_hours(
    hourly: DataFrame, limits: RepairLimits = TRAINING_LIMITS
) -> DataFrame:
    """List the missing hours between observations and flag those that `repair_gaps` fills.

    Gap chunks are repartitioned before being exploded, so a centuries-long gap caused by an
    outlier timestamp does not skew the work onto one task.
    """
    chunks_df = spread(_pieces(hourly, "1L"), xxhash64(STATION, "ts", "piece"))
    return _unroll(chunks_df).selectExpr(
        STATION, "ts", f"{_gap_fill_sql(limits)} IS NOT NULL AS repaired"
    )


def build_gap_report(
    hourly: DataFrame, limits: RepairLimits = TRAINING_LIMITS
) -> DataFrame:
    """Return one row per gap, with the number of hours covered by each fill step."""
    remaining, fill_counts = col("gap_hours"), []
    names = ("forward_filled", "interpolated", "backward_filled")
    for name, limit in zip(names, limits, strict=True):
        fill_counts.append(least(remaining, lit(limit)).alias(name))
        remaining = greatest(remaining - limit, lit(0))
    return (
        with_following_gap(hourly)
        .filter(col("gap_hours") > 0)
        .select(
            STATION,
            add_hours(col("ts"), lit(1)).alias("gap_start"),
            col("gap_hours").alias("hours"),
            col("value").alias("value_before"),
            "value_after",
            *fill_counts,
            remaining.alias("left_missing"),
        )
    )


def align_series(serving_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Left-join the training values onto the serving series by station and hour."""
    training_state = when(col("value").isNull(), "missing").otherwise("present")
    training_values = training_df.select(
        STATION,
        "ts",
        training_state.alias("training_state"),
        col("value").alias("training_value"),
    )
    # Force a sort-merge join: Spark estimates the grid's size from its source files, ignoring
    # the exploded gaps, and might otherwise broadcast it.
    return serving_df.join(
        training_values.hint("merge"), [STATION, "ts"], "left"
    ).select(
        STATION,
        "ts",
        col("value").alias("serving_value"),
        "interpolated",
        coalesce("training_state", lit("absent")).alias("training_state"),
        "training_value",
        (col("value") - col("training_value")).alias("difference"),
    )
