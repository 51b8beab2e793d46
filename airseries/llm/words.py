"""Vectorized word splitting and hashing of Arrow text columns inside a task."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from airseries.operators.vectorized import Batches

# Bytes of text a task processes at a time, which bounds the size of temporary NumPy arrays.
CHUNK_BYTES = 4 << 20
# Fixed per-row overhead, so that empty texts also count towards the chunk size.
ROW_BYTES = 64

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Polynomial hash base. Any large odd number works, as odd numbers are invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps matching bytes to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE = byte_class(rb"\S")
# Every non-ASCII character counts as a letter.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")


class Words(NamedTuple):
    """The words of a batch of texts, stored as byte ranges into the concatenated texts in `data`.

    Text `i` covers the byte range `text_bounds[i:i + 2]` and the word range `bounds[i:i + 2]`.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return bounds_to_segment_ids(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return from_bytes(self.data, offsets, pa.large_string()).take(
            2 * np.arange(len(self.starts))
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word.

        The first and last eight bytes of a word are read as two integers. Only the few words
        longer than 16 bytes are also hashed byte by byte.
        """
        padded = np.pad(self.data, (0, 8))
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = uint64_view[self.starts] & _BYTE_MASKS.take(lengths, mode="clip")
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] ^= mix_hashes(uint64_view[self.ends[over_8_bytes] - 8])
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        long_word_data = self.data[
            expand_ranges(self.starts[over_16_bytes], lengths[over_16_bytes])
        ]
        offsets = lengths_to_bounds(lengths[over_16_bytes])
        hashes[over_16_bytes] ^= range_hashes(long_word_data, offsets[:-1], offsets[1:])
        hashes += lengths.view(np.uint64) * np.uint64(_BASE)
        return mix_hashes(hashes)

    def char_offsets(
        self, positions: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in `data` to code-point offsets in the texts at `row_indices`."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_bounds[row_indices]
        n_continuations = continuations.searchsorted(
            positions
        ) - continuations.searchsorted(text_starts)
        return positions - text_starts - n_continuations


def split_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """Lowercase A-Z and split texts into maximal runs of `word_bytes`. A null text has no words."""
    data, text_bounds = to_bytes(texts)
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    lowercased = np.frombuffer(data.lower(), np.uint8)
    return Words(
        lowercased, text_bounds, starts, ends, starts.searchsorted(text_bounds)
    )


def to_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return an array's concatenated bytes and the bounds of each value. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def from_bytes(
    data: bytes | np.ndarray, bounds: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Wrap `data`, without copying it, as a large string or binary array split at `bounds`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(bounds) - 1, buffers)


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each `values[start:end]`."""
    prefix_sums = _powers(_BASE, len(values) + 1)
    prefix_sums[1:] *= values
    np.cumsum(prefix_sums, out=prefix_sums)
    # Two small lookup tables give the inverse power at each start, avoiding one entry per value.
    inverse_high = _powers(pow(_BASE, -256, 2**64), len(prefix_sums) // 256 + 1)[
        starts >> 8
    ]
    inverse_low = _powers(pow(_BASE, -1, 2**64), 256)[starts & 255]
    return mix_hashes(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_high * inverse_low
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on all input bits."""
    hashes = hashes ^ (hashes >> 30)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes


def bag_of_hashes(
    row_indices: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row, `bits`-bit hash bucket) pairs and their counts."""
    # Use 32-bit keys where they fit, as they sort twice as fast.
    dtype = (
        np.uint32 if int(row_indices.max(initial=0)) < 2 ** (32 - bits) else np.int64
    )
    keys = row_indices.astype(dtype) << bits | (hashes >> (64 - bits)).astype(dtype)
    pairs, counts = np.unique(keys, return_counts=True)
    pairs = pairs.astype(np.int64, copy=False)
    return pairs >> bits, pairs & (2**bits - 1), counts


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive ranges to their start offsets plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the bounds of consecutive segments."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of integers."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def to_list_array(
    row_indices: np.ndarray, values: pa.Array, row_count: int
) -> pa.Array:
    """Group values into a list array of `row_count` rows. `row_indices` must be sorted ascending."""
    return pa.ListArray.from_arrays(
        row_indices.searchsorted(np.arange(row_count + 1)), values
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `CHUNK_BYTES`, unless the session already sets a limit.

    Spark's default suits narrow rows. With documents, the JVM and the Python worker would each
    buffer tens of megabytes.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, CHUNK_BYTES)


def chunks(batches: Batches, limit: int = CHUNK_BYTES) -> Batches:
    """Rebatch rows in order, emitting each batch as soon as it reaches `limit` bytes of text."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        offsets = lengths_to_bounds(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                offsets.searchsorted(offsets[start] + limit - buffered_bytes),
                len(batch),
            )
            buffered.append(batch.slice(start, stop - start))
            buffered_bytes += offsets[stop] - offsets[start]
            start = stop
            if buffered_bytes >= limit:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def map_texts(
    function: Callable[[pa.Array], pa.Array], result_type: str, limit: int = CHUNK_BYTES
) -> Column:
    """Apply `function` to the `text` column as an Arrow UDF, one chunk at a time."""

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(
            (pa.record_batch({"text": texts}) for texts in columns), limit
        ):
            yield function(chunk["text"])

    # Spark would inline a deterministic UDF into each filter on its result and evaluate it twice.
    return arrow_udf(apply, result_type).asNondeterministic()("text")


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)
