"""Filter, cast, validate and deduplicate raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from airseries.functions.health import SENSOR_MAX
from airseries.functions.parsing import to_number
from airseries.operators.columns import with_column_once, stack_columns
from airseries.schemas import PM25, STATION


def select_series(
    df: DataFrame, parameter: str = PM25, stations: Sequence[int] | None = None
) -> DataFrame:
    """Filter to one pollutant by exact match and, optionally, to the given stations."""
    return select_stations(df.filter(col("parameter") == parameter), stations)


def select_stations(
    df: DataFrame, stations: Sequence[int] | None, column: str = STATION
) -> DataFrame:
    """Filter to the given stations, or return all rows if `stations` is None."""
    return df if stations is None else df.filter(col(column).isin(list(stations)))


def cast_measurements(measurements: DataFrame) -> DataFrame:
    """Cast `value` to a number (null if unparseable) and rename `datetime` to `ts`."""
    renamed = measurements.withColumnRenamed("datetime", "ts")
    return with_column_once(renamed, "value", to_number(col("value")))


def filter_valid(
    series: DataFrame, low: float = 0.0, high: float = SENSOR_MAX
) -> DataFrame:
    """Keep rows with a non-null station and timestamp and a value within the inclusive bounds."""
    return _drop_null_keys(series).filter(col("value").between(low, high))


def filter_positive(series: DataFrame, high: float = SENSOR_MAX) -> DataFrame:
    """Like `filter_valid`, but also drop zeros, whose logarithm is undefined."""
    return _drop_null_keys(series).filter((col("value") > 0) & (col("value") <= high))


def _drop_null_keys(series: DataFrame) -> DataFrame:
    return series.filter(f"{STATION} IS NOT NULL AND ts IS NOT NULL")


def valid_readings(readings: DataFrame) -> DataFrame:
    """Return the valid stored readings as a series for the audit and the dashboard."""
    ts = col("captured_at_utc").alias("ts")
    value = col("pm25_value").alias("value")
    return filter_valid(readings.select(STATION, ts, value))


def valid_measurements(measurements: DataFrame) -> DataFrame:
    """Return the valid PM2.5 measurements for training, without deduplicating them."""
    return filter_positive(cast_measurements(select_series(measurements)))


def deduplicate_measurements(measurements: DataFrame) -> DataFrame:
    """Deduplicate typed measurements by station and time, adding a row count and a conflict flag.

    Precedence is earliest ingestion time, then lowest sensor id (nulls last), then lowest value.
    Using an aggregate lets duplicates be combined map-side, before the shuffle.
    """
    precedence = struct(
        "ingestion_datetime",
        col("sensors_id").isNull().alias("unknown"),
        "sensors_id",
        "value",
    )
    # Group by `ts` first: this sort-based aggregate is fastest with a high-cardinality leading key.
    deduplicated = measurements.groupBy("ts", STATION).agg(
        F.min(precedence).alias("kept"),
        count("*").alias("copies"),
        (F.min("value") != F.max("value")).alias("conflicting"),
    )
    return deduplicated.select(
        STATION, "ts", "kept.sensors_id", "kept.value", "copies", "conflicting"
    )


def count_validation_outcomes(measurements: DataFrame) -> DataFrame:
    """Count each station's measurements as kept, duplicate, or by first failed training check."""
    value = col("value")
    rejection_reason = (
        when(~col("parameter").eqNullSafe(PM25), "other_parameter")
        .when(col("ts").isNull(), "no_time")
        .when(value.isNull(), "unreadable")
        .when(value < 0, "negative")
        .when(value == 0, "zero")
        .when(value > SENSOR_MAX, "above_500")
    )
    is_valid = col("rejection").isNull()
    group_counts = (
        cast_measurements(measurements.filter(col(STATION).isNotNull()))
        .withColumn("rejection", rejection_reason)
        .groupBy(STATION, "rejection", when(is_valid, col("ts")))
        .agg(count("*").alias("rows"))
    )
    dedup_counts = {"kept": lit(1).cast("long"), "duplicate": col("rows") - 1}
    return (
        group_counts.select(
            STATION, "rejection", stack_columns("fate", "rows", dedup_counts)
        )
        .filter(col("rows") > 0)
        .groupBy(STATION, coalesce("rejection", "fate").alias("outcome"))
        .agg(F.sum("rows").alias("row_count"))
    )
