"""Exact quantiles of raw rows, for groups of any size.

Spark's built-in `percentile` holds all distinct values of a group in one task's memory. This
module computes value counts first, then ranks them within narrow value buckets distributed across
the cluster. The window over the whole group processes only one summary row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    signum,
    sqrt,
    try_divide,
    when,
)

from airseries.functions.numeric import TOLERANCE
from airseries.operators.partitioning import join_salted

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Buckets per natural log unit. All finite doubles fit in fewer than 750,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256
# Lower bound on the natural log of any positive double.
_MIN_LOG = -750


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each `value` per group as `weight`."""
    return df.groupBy(*keys, "value").agg(count("*").alias("weight"))


def rank_values(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative count `at_or_below` and group `n`, `mean` and `scale` to `value_counts`.

    `scale` is the group's maximum absolute value. Keys must not be null. Rows with a null value
    are kept but excluded from these statistics.
    """
    value = col("value")
    weight = when(value.isNotNull(), col("weight")).otherwise(0)
    signed_log = signum(value) * (log(F.abs(value)) - _MIN_LOG)
    bucketed_df = counts_df.withColumn(
        "range", coalesce(floor(signed_log * _BUCKETS_PER_LOG_UNIT), lit(0))
    )

    cumulative_window = Window.partitionBy(*keys).orderBy("range")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n = F.sum("size").over(group_window)
    bucket_stats = (
        bucketed_df.groupBy(*keys, "range")
        .agg(
            F.sum(weight).alias("size"),
            F.sum(value * weight).alias("total"),
            F.max(F.abs(value)).alias("greatest"),
        )
        .select(
            *keys,
            "range",
            (F.sum("size").over(cumulative_window) - col("size")).alias("below"),
            n.alias("n"),
            try_divide(F.sum("total").over(group_window), n).alias("mean"),
            F.max("greatest").over(group_window).alias("scale"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "range").orderBy("value")
    cumulative_count = (col("below") + F.sum(weight).over(bucket_window)).alias(
        "at_or_below"
    )
    return bucketed_df.join(bucket_stats, [*keys, "range"]).select(
        *keys, "value", "weight", cumulative_count, "n", "mean", "scale"
    )


def quantile(p: float) -> Column:
    """Aggregate `rank_values` output to the linearly interpolated value at position p * (n - 1)."""
    position = p * (col("n") - 1)
    low = F.min(when(col("at_or_below") > floor(position), col("value")))
    high = F.min(when(col("at_or_below") > ceil(position), col("value")))
    return low + (high - low) * F.max(position - floor(position))


def describe_numeric(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute summary statistics of `value` per group.

    Includes the count, null count, mean, sample standard deviation, min, quartiles and max.
    """
    return describe_counts(value_counts(df, keys), keys)


def describe_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `describe_numeric` statistics from precomputed `value_counts`."""
    value, weight = col("value"), col("weight")
    # Scale by the maximum absolute value so squaring a parseable 1e200 does not overflow.
    scale_factor = greatest("scale", lit(1.0))
    deviation = (value - col("mean")) / scale_factor
    variance = try_divide(F.sum(weight * deviation * deviation), F.max("n") - 1)
    return (
        rank_values(counts_df, keys)
        .groupBy(*keys)
        .agg(
            F.max("n").alias("n"),
            (F.sum(weight) - F.max("n")).alias("missing"),
            F.max("mean").alias("mean"),
            (F.max(scale_factor) * sqrt(variance)).alias("std"),
            F.min(value).alias("min_value"),
            *(quantile(p).alias(name) for name, p in QUARTILES.items()),
            F.max(value).alias("max_value"),
        )
    )


def compute_box_stats(
    df: DataFrame, keys: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute box plot statistics of `value` per group.

    The outlier fences lie `iqr_multiplier` interquartile ranges below Q1 and above Q3.
    """
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    counts_df = value_counts(df.filter(value.isNotNull()), keys)
    quartiles_df = (
        rank_values(counts_df, keys)
        .groupBy(*keys)
        .agg(*(quantile(p).alias(name) for name, p in QUARTILES.items()))
    )
    is_low_outlier = value < q1 - iqr_multiplier * (q3 - q1) - TOLERANCE
    is_high_outlier = value > q3 + iqr_multiplier * (q3 - q1) + TOLERANCE
    inlier_value = when(~is_low_outlier & ~is_high_outlier, value)
    return (
        join_salted(counts_df, quartiles_df, keys, by="value")
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            least(F.min(inlier_value), F.max(q1)).alias("whisker_low"),
            greatest(F.max(inlier_value), F.max(q3)).alias("whisker_high"),
            F.sum(when(is_low_outlier, col("weight")).otherwise(0)).alias(
                "outliers_low"
            ),
            F.sum(when(is_high_outlier, col("weight")).otherwise(0)).alias(
                "outliers_high"
            ),
        )
    )
