"""Readers for the archive, which has one gzipped CSV file (with header) per station and local day.

<root>/locationid=<id>/year=<yyyy>/month=<mm>/location-<id>-<yyyymmdd>.csv.gz
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    max_by,
    regexp_extract,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from airseries.schemas import (
    ARCHIVE_FILE_COLUMNS,
    ARCHIVE_PARTITION_COLUMNS,
    ARCHIVE_ROWS,
)
from airseries.session import default_settings
from airseries.sources import files
from airseries.sources.landing import stream_options

_FILE_PATTERN = "location-*.csv.gz"
# Quoted names may contain newlines. Gzip is not splittable anyway, so `multiLine` adds no cost.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "inputBufferSize": 16 << 10,
}
# Spark's partition discovery is quadratic in the number of partitions, so partition values
# are parsed from each file's path instead.
_FILE_LOOKUP_OPTIONS = {"pathGlobFilter": _FILE_PATTERN, "recursiveFileLookup": True}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SMALL_FILES_CONF = {
    "spark.sql.files.openCostInBytes": 64 << 10,
    # Each task's files are spread across all hosts, so block locations only add listing overhead.
    "spark.sql.sources.ignoreDataLocality": True,
}


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to list and read many small files in fewer tasks.

    By default, Spark launches a task per directory and per few files, so scheduling overhead
    dominates archive reads. Existing session settings take precedence.
    """
    parallelism = max(spark.sparkContext.defaultParallelism, 16)
    return default_settings(
        spark, {_LISTING_PARALLELISM_KEY: parallelism, **_SMALL_FILES_CONF}
    )


def read_archive(
    spark: SparkSession,
    root: str,
    station_ids: Sequence[int] | None = None,
    year: int | None = None,
) -> DataFrame:
    """Read archive rows with their path-derived columns, optionally filtered by station and year.

    Partitions for other stations and years are pruned before file listing.
    """
    return _read_matching(
        spark, root, station_ids, "" if year is None else f"/year={year}"
    )


def read_day(
    spark: SparkSession, root: str, day: date, station_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read one local day, listing only its month partitions and opening only that day's files."""
    df = _read_matching(spark, root, station_ids, f"/year={day.year}/month={day:%m}")
    return df.filter(col("day") == f"{day:%d}")


def read_latest_days(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest file for each station.

    Files are selected by name without being opened, so the reader gets one path per station.
    """
    with tune_for_small_files(spark):
        file_listing = spark.read.load(root, "binaryFile", **_FILE_LOOKUP_OPTIONS)
    latest_files = (
        file_listing.select("path", "_metadata.file_name")
        .groupBy(regexp_extract("file_name", r"^(.*)-", 1))
        .agg(max_by("path", "file_name").alias("path"))
    )
    return _read(
        spark, root, [row.path for row in latest_files.select("path").collect()]
    )


def _read_matching(
    spark: SparkSession,
    root: str,
    station_ids: Sequence[int] | None,
    partition_suffix: str,
) -> DataFrame:
    station_glob = (
        "*" if station_ids is None else f"{{{','.join(map(str, station_ids))}}}"
    )
    try:
        return _read(
            spark, root, [f"{root}/locationid={station_glob}{partition_suffix}"]
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or not files.exists(spark, root):
            raise
        return _read(spark, root, [])


def _read(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], ARCHIVE_ROWS)
    with tune_for_small_files(spark):
        df = (
            spark.read.schema(ARCHIVE_FILE_COLUMNS)
            .options(**_CSV_OPTIONS, **_FILE_LOOKUP_OPTIONS)
            .csv(paths)
        )
    return _with_path_fields(df)


def stream_archive(
    spark: SparkSession, root: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream rows from archive files as they arrive, with their path-derived columns."""
    reader = spark.readStream.options(
        **stream_options(batch_bytes), **_CSV_OPTIONS, **_FILE_LOOKUP_OPTIONS
    )
    return _with_path_fields(reader.schema(ARCHIVE_FILE_COLUMNS).csv(root))


def _with_path_fields(df: DataFrame) -> DataFrame:
    partition_schema = StructType.fromDDL(ARCHIVE_PARTITION_COLUMNS)
    partition_cols = {
        field.name: _extract_partition_value(field.name).try_cast(field.dataType)
        for field in partition_schema
    }
    day = substring("_metadata.file_name", -len("dd.csv.gz"), len("dd"))
    return df.withColumns(partition_cols | {"day": day})


def _extract_partition_value(name: str) -> Column:
    """Extract the value of the file path's last `<name>=<value>` directory, or null if absent."""
    path = col("_metadata.file_path")
    prefix = f"/{name}="
    return when(
        path.contains(prefix),
        substring_index(substring_index(path, prefix, -1), "/", 1),
    )
