"""The station catalogue: current records, search by area and the id-to-name lookup."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, asc, col, desc_nulls_last, max_by, struct

from airseries.functions.parsing import parse_timestamp
from airseries.operators.numbering import number_rows


class BoundingBox(NamedTuple):
    """A geographic bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float


# Default bounding box for station searches.
DEFAULT_AREA = BoundingBox(35.782471, -1.988126, 39.924316, 0.834931)


def get_latest_stations(catalog: DataFrame) -> DataFrame:
    """Return the most recently ingested record for each station, with nested fields flattened."""
    record = struct(
        "name",
        "coordinates.latitude",
        "coordinates.longitude",
        col("provider.name").alias("provider"),
        "is_monitor",
        array_size("sensors").alias("sensor_count"),
        parse_timestamp(col("datetime_first.local")).alias("first_seen"),
        parse_timestamp(col("datetime_last.local")).alias("last_seen"),
    )
    latest = catalog.groupBy("id").agg(max_by(record, "record_no").alias("record"))
    return latest.select("id", "record.*")


def filter_stations_by_area(
    catalog: DataFrame, area: BoundingBox = DEFAULT_AREA
) -> DataFrame:
    """Return the stations whose latest coordinates fall within `area`."""
    return get_latest_stations(catalog).filter(
        col("longitude").between(area.west, area.east)
        & col("latitude").between(area.south, area.north)
    )


def search_stations(catalog: DataFrame, area: BoundingBox = DEFAULT_AREA) -> DataFrame:
    """Return the stations in `area` with a `recency_rank`, ranking the most recently seen first."""
    order_by = [desc_nulls_last("last_seen"), asc("id")]
    return number_rows(filter_stations_by_area(catalog, area), order_by, "recency_rank")
