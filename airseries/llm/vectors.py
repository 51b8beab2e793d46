"""Reduce a DataFrame to one fixed-length NumPy vector, such as counts or averaged weights."""

from collections.abc import Callable
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airseries.operators.vectorized import Batches

# Number of slices each vector is split into, to distribute the sum across the cluster.
_VECTOR_SLICES = 256


def sum_vectors(
    df: DataFrame, summarize: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Apply `summarize` to each partition and sum the resulting vectors of length `size`.

    Executors sum the vectors slice by slice, so only the total is collected to the driver.
    """

    def emit_slices(batches: Batches) -> Batches:
        slices = np.array_split(summarize(batches), _VECTOR_SLICES)
        values = pa.array(slices, pa.list_(pa.float64()))
        yield pa.record_batch({"slice": np.arange(_VECTOR_SLICES), "values": values})

    def sum_slices(batches: Batches) -> Batches:
        total = 0.0
        for batch in batches:
            values = batch["values"].flatten().to_numpy()
            total = total + values.reshape(len(batch), len(values) // len(batch)).sum(
                axis=0
            )
        values = pa.array([total], pa.list_(pa.float64()))
        yield pa.record_batch({"slice": batch["slice"][:1], "values": values})

    schema = "slice long, values array<double>"
    totals = (
        df.mapInArrow(emit_slices, schema)
        .groupBy("slice")
        .applyInArrow(sum_slices, schema)
        .toArrow()
    )
    if not len(totals):
        return np.zeros(size)
    return totals.sort_by("slice")["values"].combine_chunks().flatten().to_numpy()


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays of any dtype and shape into one binary value."""
    buffer = BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def unpack_arrays(data: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by `pack_arrays`."""
    buffer, arrays = BytesIO(data), []
    while buffer.tell() < len(data):
        arrays.append(np.load(buffer))
    return arrays
