"""Current status of stations and their providers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by

from airseries.functions import health, times
from airseries.operators.hourly import with_following_gap
from airseries.operators.stations import get_latest_stations
from airseries.schemas import STATION

_NO_PROVIDER = "(none)"


def get_latest_hour(hourly: DataFrame) -> DataFrame:
    """Return the latest hourly mean record for each station."""
    return hourly.groupBy(STATION).agg(*_latest_hour_aggregates())


def _latest_hour_aggregates() -> list[Column]:
    return [
        F.max("ts").alias("ts"),
        *(max_by(c, "ts").alias(c) for c in ("n", "value")),
    ]


def with_status(latest: DataFrame, as_of: datetime) -> DataFrame:
    """Add air quality status, advice, and age and freshness at `as_of` to `get_latest_hour` rows."""
    age = times.hours_between(col("ts"), times.timestamp_literal(as_of))
    return (
        latest.withColumns(
            {"status": health.aqi_status(col("value")), "age_hours": age}
        )
        .withColumns(
            {
                "advice": health.advice(col("status")),
                "freshness": health.freshness(col("age_hours")),
            }
        )
        .withColumnsRenamed({"ts": "latest_ts", "value": "current_value"})
    )


def station_status(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Return each station's current PM2.5, status, advice and feed freshness at `as_of`."""
    label = times.format_timestamp(col("latest_ts"), times.DAY_TIME_FORMAT).alias(
        "hour_label"
    )
    return with_status(get_latest_hour(hourly), as_of).select(
        STATION,
        "latest_ts",
        "current_value",
        "status",
        "advice",
        "age_hours",
        "freshness",
        label,
    )


def compute_reliability(hourly: DataFrame) -> DataFrame:
    """Compute the percentage of hours observed between each station's first and last reading."""
    return (
        with_following_gap(hourly)
        .groupBy(STATION)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            _expected_hour_count().alias("grid_hours"),
            count("*").alias("observed_hours"),
            (100 * count("*") / _expected_hour_count()).alias("reliability_pct"),
            F.max("gap_hours").alias("longest_gap_hours"),
        )
    )


def _expected_hour_count() -> Column:
    return times.hour_index(F.max("ts")) - times.hour_index(F.min("ts")) + 1


def summarize_provider_health(
    catalog: DataFrame, hourly: DataFrame, models: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate freshness, air quality, reliability and model coverage by provider."""
    feed_stats = hourly.groupBy(STATION).agg(
        *_latest_hour_aggregates(),
        _expected_hour_count().alias("grid_hours"),
        count("*").alias("observed_hours")
    )
    provider = coalesce("provider", lit(_NO_PROVIDER)).alias("provider")
    freshness = col("freshness")
    return (
        get_latest_stations(catalog)
        .select(col("id").alias(STATION), provider)
        .join(with_status(feed_stats, as_of), STATION, "left")
        .join(models.select(STATION, "saved_at"), STATION, "left")
        .groupBy("provider")
        .agg(
            count("*").alias("stations"),
            count("saved_at").alias("with_model"),
            count_if(freshness == "Active").alias("active"),
            count_if(freshness == "Delayed").alias("delayed"),
            count_if(freshness == "Offline").alias("offline"),
            count_if(freshness.isNull()).alias("no_data"),
            count_if(col("status") == "Unhealthy").alias("unhealthy"),
            (100 * F.sum("observed_hours") / F.sum("grid_hours")).alias(
                "reliability_pct"
            ),
        )
    )
