"""Store token ids as memory-mappable Arrow stream files of fixed-length sequences.

A token folder contains `part-*.arrows` files and a Parquet `manifest` that lists them in order.
Each row of a file is one sequence:

- `input_ids`: a fixed-size list of uint16, or of uint32 for a larger vocabulary;
- `attention_mask`: a fixed-size list of booleans, false on the padding of a file's last row;
- `documents`: the `doc_id` and `offset` of each document that starts in the row. The end id may
  also occur inside a text, so it is not a reliable document delimiter on its own.

Every task attempt writes to a unique file name. The manifest is written last and lists only the
attempts that Spark accepted, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from airseries.llm import storage
from airseries.llm.frames import select_id_and_text
from airseries.llm.tokenizer import Encoder, SharedTokenizer, pack_token_ids
from airseries.llm.words import (
    lengths_to_bounds,
    chunks,
    to_list_array,
    limit_arrow_batch_size,
)
from airseries.operators.partitioning import spread
from airseries.operators.vectorized import Batches
from airseries.sources import files

_WRITE_SUMMARY_SCHEMA = "part long, file string, n_sequences long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2_048,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids in ascending `doc_id` order.

    Each `doc_id` range partition becomes one file, so the session's shuffle settings determine the
    file size. A task streams its partition and buffers a few megabytes, or one document if larger.

    A null or empty text produces only the end id. A long text spans as many rows as needed. Rows
    with duplicate ids are all written, ordered by text; null ids sort first. Empty input produces
    an empty manifest. Raises `FileExistsError` if the folder already has a manifest.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    folder = files.make_folder(spark, folder)
    if files.list_folder(spark, folder, "manifest"):
        raise FileExistsError(f"{folder} holds token files already")
    tokenizer = SharedTokenizer(spark, tokenizer_path)

    def write_partition(batches: Batches) -> Batches:
        sequences = _sequences(batches, tokenizer, end_id, sequence_length)
        if (first_batch := next(sequences, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"part-{partition_id:07}-{uuid.uuid4().hex}.arrows"
        entry = {
            "part": partition_id,
            "file": file_name,
            "n_sequences": 0,
            "n_tokens": 0,
        }
        filesystem, path = storage.resolve(f"{folder}/{file_name}")
        with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
            sink, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], sequences):
                writer.write_batch(batch)
                entry["n_sequences"] += len(batch)
                entry["n_tokens"] += batch["attention_mask"].flatten().true_count
        yield pa.RecordBatch.from_pylist([entry])

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_summary = (
        sorted_docs.mapInArrow(write_partition, _WRITE_SUMMARY_SCHEMA)
        .toArrow()
        .sort_by("part")
    )
    token_offsets = lengths_to_bounds(write_summary["n_tokens"].to_numpy())[:-1]
    manifest = spark.createDataFrame(
        write_summary.append_column("first_token", pa.array(token_offsets))
    )
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset, excluding padding. `ids` includes the end id
    and is packed as little-endian unsigned 32-bit integers.
    """
    folder = files.get_qualified_uri(spark, folder)

    def read_part_files(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = storage.resolve(f"{folder}/{entry['file']}")
            with filesystem.open_input_stream(path) as source:
                yield from _reassemble_documents(
                    pa.ipc.open_stream(source), entry["first_token"]
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    return spread(manifest, "part").mapInArrow(read_part_files, _DOCUMENTS_SCHEMA)


def memory_map_sequences(local_path: str) -> pa.Table:
    """Memory-map a token file as an Arrow table for zero-copy random access."""
    return pa.ipc.open_stream(pa.memory_map(local_path)).read_all()


class _TokenBuffer:
    """FIFO buffer of token ids that tracks the id and start offset of each document."""

    def __init__(self) -> None:
        self.ids = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.doc_ids = pa.array([], pa.int64())

    def push(self, ids: np.ndarray, starts: np.ndarray, doc_ids: pa.Array) -> None:
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.doc_ids = pa.concat_arrays([self.doc_ids, doc_ids])
        self.ids = np.concatenate([self.ids, ids])

    def pop(self, count: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        n_docs = self.starts.searchsorted(count)
        popped = self.ids[:count], self.starts[:n_docs], self.doc_ids[:n_docs]
        self.ids, self.doc_ids = self.ids[count:], self.doc_ids[n_docs:]
        self.starts = self.starts[n_docs:] - count
        return popped


def _sequences(
    batches: Batches, tokenizer: SharedTokenizer, end_id: int, length: int
) -> Batches:
    buffer = _TokenBuffer()

    def pop_sequences(n_rows: int, encoder: Encoder) -> pa.RecordBatch:
        ids, starts, doc_ids = buffer.pop(n_rows * length)
        fits_uint16 = max(encoder.vocabulary_size - 1, end_id) < 2**16
        padded = np.zeros(n_rows * length, np.uint16 if fits_uint16 else np.uint32)
        mask = np.zeros(n_rows * length, bool)
        padded[: len(ids)], mask[: len(ids)] = ids, True
        offsets = (starts % length).astype(np.int32)
        documents = pa.StructArray.from_arrays([doc_ids, offsets], ["doc_id", "offset"])
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
                "documents": to_list_array(starts // length, documents, n_rows),
            }
        )

    for chunk in chunks(batches):
        ids, bounds = tokenizer.encoder().encode(chunk["text"], end_id)
        buffer.push(ids, bounds[:-1], chunk["doc_id"])
        if len(buffer.ids) >= length:
            yield pop_sequences(len(buffer.ids) // length, tokenizer.encoder())
    if len(buffer.ids):
        yield pop_sequences(1, tokenizer.encoder())


def _reassemble_documents(
    sequences: Iterator[pa.RecordBatch], token_offset: int
) -> Batches:
    buffer = _TokenBuffer()

    def pop_documents(count: int) -> pa.RecordBatch:
        nonlocal token_offset
        ids, starts, doc_ids = buffer.pop(count)
        bounds = np.append(starts, count)
        columns = {
            "doc_id": doc_ids,
            "start": token_offset + starts,
            "n_tokens": np.diff(bounds),
            "ids": pack_token_ids(ids, bounds).cast(pa.binary()),
        }
        token_offset += count
        return pa.record_batch(columns)

    for batch in sequences:
        n_tokens = batch["attention_mask"].flatten().true_count
        documents, row_indices = (
            batch["documents"].flatten(),
            batch["documents"].value_parent_indices(),
        )
        row_starts = row_indices.to_numpy() * batch["input_ids"].type.list_size
        starts = row_starts + documents.field("offset").to_numpy()
        buffer.push(
            batch["input_ids"].flatten().to_numpy()[:n_tokens],
            starts,
            documents.field("doc_id"),
        )
        # Keep the last document buffered, as it may continue in the next batch.
        yield pop_documents(buffer.starts[-1])
    yield pop_documents(len(buffer.ids))
