"""Data profiling queries for the raw measurements and readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from airseries.operators import cleaning, pollution, profiling, quantiles
from airseries.schemas import STATION
from airseries.sources import snapshot

_TEXT_COLUMNS = ("location", "parameter", "units", "value", "month")


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness and size of each measurement column, with a 'total' row."""
    return profiling.column_profile(snapshot.measurements(spark, folder))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the raw values per station and parameter, with exact quartiles.

    Error codes and duplicates are retained so that they are visible in the statistics.
    """
    group_cols = [STATION, "parameter"]
    typed = cleaning.cast_measurements(
        snapshot.measurements(spark, folder).dropna(subset=group_cols)
    )
    return quantiles.describe_numeric(typed, group_cols)


def text_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cardinality and most frequent value of each string column per station.

    Multiple names or spellings indicate inconsistent source files.
    """
    measurements = snapshot.measurements(spark, folder).filter(col(STATION).isNotNull())
    return profiling.describe_text(measurements, [STATION], _TEXT_COLUMNS)


def value_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for each station's raw PM2.5 values."""
    measurements = snapshot.measurements(spark, folder).filter(col(STATION).isNotNull())
    typed = cleaning.cast_measurements(cleaning.select_series(measurements))
    return quantiles.compute_box_stats(typed, [STATION])


def reading_interval_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the intervals between each station's valid measurements by length in seconds.

    A zero interval indicates a duplicate or a second sensor; long intervals indicate outages.
    """
    return profiling.count_reading_intervals(_load_valid_measurements(spark, folder))


def exceedance_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid PM2.5 measurements above 150 µg/m³ with local time, including duplicates."""
    exceedances = pollution.filter_exceedances(_load_valid_measurements(spark, folder))
    return exceedances.select(STATION, "sensors_id", "ts", "local_time", "value")


def exceedance_values(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each station's distinct values above 150. A stuck sensor reports only one."""
    return pollution.summarize_distinct_values(
        pollution.filter_exceedances(_load_valid_measurements(spark, folder))
    )


def exceedance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize exceedances per station: count, magnitude and number of local days affected."""
    return pollution.exceedance_summary(_load_valid_measurements(spark, folder))


def air_quality_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's share of stored readings per air quality band, on two scales."""
    return pollution.compute_band_distribution(
        cleaning.valid_readings(snapshot.readings(spark, folder))
    )


def approx_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate monthly percentiles per parameter across all stations.

    The groups are few and very large, so a single-pass sketch is used instead of exact ranking.
    """
    measurements = snapshot.measurements(spark, folder).filter(
        col("parameter").isNotNull()
    )
    typed = cleaning.cast_measurements(measurements)
    return profiling.approx_percentiles(typed, ["parameter", "year", "month"])


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly distinct counts of stations, sensors, readings and raw value strings.

    `row_count` well above `sensor_readings` means that a month was loaded more than once.
    """
    return (
        snapshot.measurements(spark, folder)
        .groupBy("year", "month")
        .agg(
            count("*").alias("row_count"),
            profiling.approx_distinct(STATION).alias("stations"),
            profiling.approx_distinct("sensors_id").alias("sensors"),
            profiling.approx_distinct("sensors_id", "datetime").alias(
                "sensor_readings"
            ),
            profiling.approx_distinct("value").alias("value_texts"),
        )
    )


def _load_valid_measurements(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.valid_measurements(snapshot.measurements(spark, folder))
