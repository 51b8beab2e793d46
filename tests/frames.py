"""Helpers for building small test DataFrames and collecting their values."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from airseries.sources.snapshot import normalize_columns
from tests.odd_network import to_arrow_table, timestamp_at_hour


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the named snapshot table."""
    return normalize_columns(spark.createDataFrame(to_arrow_table(name, rows)))


def make_hourly_series(
    spark: SparkSession, *stations: Sequence[float | None]
) -> DataFrame:
    """Build hourly series for stations 0, 1, ...; None and NaN mark missing values."""
    ids = [location_id for location_id, values in enumerate(stations) for _ in values]
    timestamps = [
        timestamp_at_hour(t) for values in stations for t in range(len(values))
    ]
    values = pa.array(
        [v for values in stations for v in values], pa.float64(), from_pandas=True
    )
    return spark.createDataFrame(
        pa.table({"location_id": ids, "ts": timestamps, "value": values})
    )


def evaluate(spark: SparkSession, expression: Column, inputs: Sequence) -> list:
    """Evaluate the expression for each input, supplied as column `x`."""
    df = spark.createDataFrame(pa.table({"x": inputs}))
    return df.select(expression).toArrow().column(0).to_pylist()


def column(
    df: DataFrame, name: str, order: Sequence[str] = ("location_id", "ts")
) -> list:
    return df.orderBy(*order).select(name).toArrow()[name].to_pylist()
