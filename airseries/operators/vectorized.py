"""Helpers for processing hourly series in NumPy, as array blocks or ordered Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, floor, sort_array, struct

from airseries.operators.partitioning import spread
from airseries.operators.windows import position
from airseries.schemas import STATION

Batches = Iterator[pa.RecordBatch]

BLOCK_ROWS = 1_024


def pack_into_blocks(
    series: DataFrame,
    column: str,
    constant_cols: Sequence[str] = (),
    block_size: int = BLOCK_ROWS,
) -> DataFrame:
    """Collect a column into time-ordered `values` arrays of at most `block_size` elements.

    `block` is the zero-based block index within a station, and `constant_cols` are passed through.
    Use this for partial aggregation: NumPy processes each block and Spark sums the results.
    """
    sorted_values = sort_array(collect_list(struct("ts", column)))[column]
    return (
        series.withColumn("block", floor((position() - 1) / block_size))
        .groupBy(STATION, "block", *constant_cols)
        .agg(sorted_values.alias("values"))
    )


def scan_stations(
    series: DataFrame,
    columns: Sequence[str],
    scan_fn: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Apply `scan_fn` to each station's rows as a time-ordered stream of Arrow batches.

    Use this for recurrences, where each row depends on the previous row's result.
    """

    def validated_scan(batches: Batches) -> Batches:
        yield from scan_fn(_validate_time_order(batches))

    return (
        spread(series.select(STATION, "ts", *columns), STATION)
        .sortWithinPartitions(STATION, "ts")
        .groupBy(STATION)
        .applyInArrow(validated_scan, schema)
    )


def _validate_time_order(batches: Batches) -> Batches:
    """Yield the batches unchanged, raising if timestamps are out of order.

    Spark preserves the sort order within a group in practice but does not guarantee it, and
    unsorted input would silently produce wrong results.
    """
    last_ts = np.iinfo(np.int64).min
    for batch in batches:
        timestamps = batch["ts"].cast(pa.int64()).to_numpy()
        if timestamps[0] < last_ts or np.any(timestamps[1:] < timestamps[:-1]):
            raise RuntimeError("A station's hours reached the scan out of order")
        last_ts = timestamps[-1]
        yield batch


def list_column_to_numpy(list_column: pa.Array) -> list[np.ndarray]:
    """Convert an Arrow list column to NumPy arrays. Null lists become empty arrays."""
    lengths = list_column.value_lengths().fill_null(0).to_numpy()
    return np.split(
        list_column.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths)
    )[:-1]


def numpy_to_list_column(arrays: Sequence[np.ndarray | None]) -> pa.Array:
    """Convert NumPy arrays to an Arrow column of type array<double>."""
    return pa.array(arrays, pa.list_(pa.float64()))
