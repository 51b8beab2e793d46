"""Threshold exceedances, pollution episodes and the distribution of readings by health band."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from airseries.functions.health import (
    CHART_SCALE,
    INDEX_SCALE,
    SPIKE_THRESHOLD,
    classify_bands,
    health_impact,
)
from airseries.functions.numeric import TOLERANCE, exceeds_with_tolerance
from airseries.functions.times import hour_index, to_local_time
from airseries.operators.columns import stack_columns
from airseries.operators.quantiles import describe_counts
from airseries.operators.windows import position
from airseries.schemas import STATION

_MAX_SPIKE_HOURS = 2


def filter_exceedances(
    series: DataFrame, threshold: float = SPIKE_THRESHOLD
) -> DataFrame:
    """Return the readings strictly above the threshold, with their `local_time`."""
    exceedances = series.filter(col("value") > threshold)
    return exceedances.withColumn("local_time", to_local_time(col("ts")))


def summarize_distinct_values(series: DataFrame) -> DataFrame:
    """Return each station's distinct values with their counts and first and last timestamps."""
    return series.groupBy(STATION, "value").agg(
        count("*").alias("occurrences"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def exceedance_summary(
    series: DataFrame, threshold: float = SPIKE_THRESHOLD
) -> DataFrame:
    """Compute each station's exceedance statistics and count the local dates with an exceedance."""
    day = col("local_time").cast("date").alias("day")
    weight = F.sum("count").alias("weight")
    # Both branches use this entire aggregate, so Spark scans and shuffles the input only once.
    counts_df = (
        filter_exceedances(series, threshold).groupBy(STATION, day, "value").count()
    )
    day_counts = (
        counts_df.groupBy(STATION, "day")
        .agg(weight)
        .groupBy(STATION)
        .agg(F.sum("weight").alias("n"), count("*").alias("days"))
    )
    stats_df = describe_counts(
        counts_df.groupBy(STATION, "value").agg(weight), [STATION]
    )
    return day_counts.join(stats_df.drop("n", "missing"), STATION)


def detect_episodes(series: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Return one row per run of consecutive exceedance hours, labelled 'spike' or 'sustained'."""
    # Gaps and islands: among exceedances, hour index minus row number is constant within a run.
    run_id = hour_index(col("ts")) - position()
    kind = when(col("hours") <= _MAX_SPIKE_HOURS, "spike").otherwise("sustained")
    return (
        series.filter(exceeds_with_tolerance(col("value"), threshold))
        .withColumn("run", run_id)
        .groupBy(STATION, "run")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("hours"),
            F.max("value").alias("peak_value"),
            avg("value").alias("mean_value"),
        )
        .withColumn("kind", kind)
        .drop("run")
    )


def compute_band_distribution(series: DataFrame) -> DataFrame:
    """Count each station's readings per band of the chart scale and of the six-level index."""
    scales = {"chart": CHART_SCALE, "index": INDEX_SCALE}
    bands = {
        name: classify_bands(col("value"), scale) for name, scale in scales.items()
    }
    return (
        series.select(STATION, stack_columns("scale", "band", bands))
        .groupBy(STATION, "scale", "band")
        .agg(count("*").alias("n"))
        .withColumn(
            "share", col("n") / F.sum("n").over(Window.partitionBy(STATION, "scale"))
        )
    )


def classify_daily_impact(hourly: DataFrame, timezone: str = "+03:00") -> DataFrame:
    """Classify each day in `timezone` on the index scale, using the mean of its observed hours."""
    return (
        hourly.groupBy(
            STATION, to_local_time(col("ts"), timezone).cast("date").alias("day")
        )
        .agg(
            count("*").alias("hours"),
            avg("value").alias("mean_value"),
            F.max("value").alias("peak_value"),
        )
        .withColumn("band", classify_bands(col("mean_value") - TOLERANCE, INDEX_SCALE))
        .withColumn("impact", health_impact(col("band")))
    )
