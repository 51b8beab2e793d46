"""Profile raw tables: completeness, size, top values, reading intervals and approximate stats."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    floor,
    inline,
    isnotnull,
    lag,
    lit,
    nanvl,
    octet_length,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    zeroifnull,
)

from airseries.functions.times import HOURS_PER_DAY, hour_index, seconds_between
from airseries.operators.columns import stack_columns
from airseries.operators.partitioning import estimate_partition_count
from airseries.schemas import STATION

PERCENTILES = (5.0, 25.0, 50.0, 75.0, 95.0, 97.5)

_FIXED_WIDTH_BYTES = 8
# A sketch keeps 2^14 hashes: it is exact up to that count and has a 0.8% standard error beyond.
_SKETCH_BITS = 14


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's non-null count, null count and logical size, plus a final 'total' row.

    NaN counts as null. Strings are sized by their UTF-8 length and all other values as eight bytes.
    """
    column_stats = [_column_stats(name, data_type) for name, data_type in df.dtypes]
    total = struct(
        lit("total").alias("column_name"),
        lit(None).cast("string").alias("data_type"),
        *(
            aggregate(
                f"cells.{metric}", lit(0).cast("long"), lambda acc, x: acc + x
            ).alias(metric)
            for metric in ("non_null", "nulls", "logical_bytes")
        ),
    )
    return (
        df.agg(array(*column_stats).alias("cells"))
        .select(inline(concat("cells", array(total))))
        .withColumn("megabytes", col("logical_bytes") / 1_000_000)
    )


def _column_stats(name: str, data_type: str) -> Column:
    non_null_count = count(nanvl(name, lit(None)) if data_type == "double" else name)
    size_bytes = non_null_count * _FIXED_WIDTH_BYTES
    if data_type == "string":
        size_bytes = zeroifnull(F.sum(octet_length(name)))
    return struct(
        lit(name).alias("column_name"),
        lit(data_type).alias("data_type"),
        non_null_count.alias("non_null"),
        (count("*") - non_null_count).alias("nulls"),
        size_bytes.alias("logical_bytes"),
    )


def describe_text(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the count, distinct count and most frequent value per group and text column.

    Strings are compared exactly, and ties resolve to the smallest value.
    """
    is_not_null = col("text").isNotNull()
    most_frequent = F.min(
        when(is_not_null, struct((-col("count")).alias("rarity"), "text"))
    )
    return (
        df.select(
            *keys, stack_columns("column_name", "text", {c: col(c) for c in columns})
        )
        .groupBy(*keys, "column_name", "text")
        .count()
        .groupBy(*keys, "column_name")
        .agg(
            F.sum(when(is_not_null, col("count")).otherwise(0)).alias("n"),
            count("text").alias("distinct_values"),
            most_frequent["text"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )


def count_reading_intervals(series: DataFrame) -> DataFrame:
    """Count each interval length, in whole seconds, between a station's consecutive readings.

    To avoid a window over a station's raw rows, the input is repartitioned by station and day,
    with the partition count scaled to its size. Duplicate timestamps are aggregated before each
    day is sorted. A day has fewer than 420 distinct intervals, and only their counts are shuffled
    by station to compute the intervals across day boundaries.
    """
    ts = col("ts")
    num_partitions = estimate_partition_count(series)
    day_window = Window.partitionBy(STATION, "day").orderBy("ts")
    daily_counts = (
        series.select(STATION, ts, floor(hour_index(ts) / HOURS_PER_DAY).alias("day"))
        .repartition(num_partitions, STATION, "day")
        .groupBy(STATION, "day", "ts")
        .count()
        .withColumn("step", seconds_between(lag(ts).over(day_window), ts))
        .groupBy(STATION, "day", "step")
        .agg(
            count("*").alias("instants"),
            F.sum("count").alias("rows"),
            F.max(ts).alias("ts"),
        )
        .repartition(num_partitions, STATION)
    )
    prior_days_window = (
        Window.partitionBy(STATION)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    interval = coalesce("step", seconds_between(F.max(ts).over(prior_days_window), ts))
    stack_expr = "stack(2, step, instants, 0L, rows - instants) AS (interval_seconds, occurrences)"
    return (
        daily_counts.withColumn("step", interval)
        .selectExpr(STATION, stack_expr)
        .filter("interval_seconds IS NOT NULL AND occurrences > 0")
        .groupBy(STATION, "interval_seconds")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def approx_percentiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[float] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of `value` within 0.01% rank error, one row per group and percentile."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles]
    )
    pairs = arrays_zip(
        lit([float(p) for p in percentiles]).alias("percent"), "estimate"
    )
    return (
        df.filter(col("value").isNotNull())
        .groupBy(*keys)
        .agg(count("*").alias("n"), estimates.alias("estimate"))
        .select(*keys, "n", inline(pairs))
        .select(*keys, "percent", "n", "estimate")
    )


def approx_distinct(*columns: str) -> Column:
    """Build an approximate distinct count of the column combinations, ignoring rows with a null.

    A theta sketch depends only on the set of values, so duplicates and row order do not affect it.
    """
    all_not_null = reduce(operator.and_, map(isnotnull, columns))
    sketch = theta_sketch_agg(when(all_not_null, xxhash64(*columns)), _SKETCH_BITS)
    return theta_sketch_estimate(sketch)
