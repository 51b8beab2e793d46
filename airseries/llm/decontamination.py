"""Find and remove benchmark text in training documents, using one FM-index per shard.

The documents are never shuffled: a task splits its partition into shards and indexes their words.
Spark writes the benchmark's distinct phrases to shared storage, and each shard streams them
through its index in batches, so the benchmark is never collected or broadcast, whatever its size.
"""

from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
)

from airseries.llm import spans, storage
from airseries.llm.fm_index import FMIndex
from airseries.llm.frames import (
    bind,
    nest_columns,
    unnest_columns,
    with_derived_columns,
)
from airseries.llm.words import (
    ALPHANUMERIC,
    CHUNK_BYTES,
    to_list_array,
    map_texts,
    split_words,
    limit_arrow_batch_size,
)
from airseries.operators.vectorized import Batches
from airseries.sources import files
from airseries.sources.scratch import new_scratch_path

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_OVERLAP_SCHEMA = f"struct<n_words: long, n_hit: long, items: array<string>, spans: {spans.SPANS_SCHEMA}>"
_PHRASES_PER_BLOCK = 65_536
# Document separator symbol. It never occurs in a phrase, as word symbols are numbered after it.
_SEPARATOR = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Flag the words in each document that match a phrase from `benchmark` (`item_id`, `text`).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A phrase is
    any `window` consecutive words of an item, or the whole item if it is shorter. Every shard is
    searched for every phrase, so prefer large shards for a large benchmark.

    Adds `n_words`; `n_hit`; `item_ids`, the matched items, sorted as strings; `hit_spans`, the
    merged matches as code-point offsets; and `contaminated`, true if there are matches and they
    cover at least `min_percent` of the words.

    Each row is searched independently and in full, regardless of length or id. Null and empty texts
    have no words, in either input. Duplicate items count once; an item with a null id flags words
    but is omitted from `item_ids`. An empty benchmark produces no matches.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be at least 1")
    limit_arrow_batch_size(docs.sparkSession)
    search = partial(_search_shard, phrase_files=_write_phrases(benchmark, window))

    def build_fields(overlap: Column) -> dict[str, Column]:
        n_words = overlap["n_words"]
        n_hit = overlap["n_hit"]
        return {
            "n_words": n_words,
            "n_hit": n_hit,
            "item_ids": sort_array(overlap["items"]),
            "hit_spans": overlap["spans"],
            "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * n_words),
        }

    return with_derived_columns(
        docs, map_texts(search, _OVERLAP_SCHEMA, shard_bytes), build_fields
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop contaminated rows and remove matched spans from the rest. No columns are added."""
    annotated = find_contamination(nest_columns(docs), benchmark, window, min_percent)
    cleaned_text = spans.remove_spans(col("text"), col("hit_spans"))
    return unnest_columns(
        annotated.filter("NOT contaminated").withColumn("text", cleaned_text)
    )


def _write_phrases(benchmark: DataFrame, window: int) -> list[str]:
    """Write each distinct phrase and its item ids to Parquet, and return the file URIs."""

    def extract_phrases(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window + 1, lit(1)))
        return when(
            size(words) > 0, transform(starts, lambda i: F.slice(words, i, window))
        )

    spark = benchmark.sparkSession
    folder = files.get_qualified_uri(
        spark, new_scratch_path(spark, "benchmark-phrases")
    )
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)
    (
        benchmark.select(
            "item_id", explode(bind(words, extract_phrases)).alias("words")
        )
        .groupBy("words")
        .agg(collect_set(col("item_id").cast("string")).alias("items"))
        .write.parquet(folder)
    )
    return [f"{folder}/{name}" for name in files.list_folder(spark, folder, "part-*")]


def _read_phrase_batches(phrase_files: list[str]) -> Batches:
    buffer, num_rows = [], 0
    for uri in phrase_files:
        filesystem, path = storage.resolve(uri)
        with pq.ParquetFile(path, filesystem=filesystem) as file:
            for batch in file.iter_batches(_PHRASES_PER_BLOCK, use_threads=False):
                buffer.append(batch)
                num_rows += len(batch)
                if num_rows >= _PHRASES_PER_BLOCK:
                    yield pa.concat_batches(buffer)
                    buffer, num_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _search_shard(texts: pa.Array, phrase_files: list[str]) -> pa.Array:
    words = split_words(texts, ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    symbols = encoded.indices.to_numpy() + _SEPARATOR + 1
    index = FMIndex(np.insert(symbols, words.bounds[1:], _SEPARATOR))
    # In the index, each document is shifted by the separators before it.
    shifted_bounds = words.bounds + np.arange(len(words.bounds))

    coverage_deltas = np.zeros(shifted_bounds[-1] + 1, np.int64)
    item_ids = [set() for _ in texts]
    for batch in _read_phrase_batches(phrase_files):
        codes = pc.index_in(
            batch["words"].flatten().cast(pa.large_string()), encoded.dictionary
        )
        phrase_symbols = pc.add(codes, _SEPARATOR + 1).fill_null(-1).to_numpy()
        bounds = batch["words"].offsets.to_numpy()
        phrase_ids, positions = index.search(phrase_symbols, bounds)
        np.add.at(coverage_deltas, positions, 1)
        np.add.at(coverage_deltas, positions + np.diff(bounds)[phrase_ids], -1)
        rows = shifted_bounds.searchsorted(positions, "right") - 1
        rows, phrase_ids = np.divmod(
            np.unique(rows * len(batch) + phrase_ids), len(batch)
        )
        for row, matched_ids in zip(rows, batch["items"].take(phrase_ids).to_pylist()):
            item_ids[row].update(matched_ids)

    # Merge overlapping and adjacent matches into spans, which never cross a document separator.
    span_bounds = np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
    rows = shifted_bounds.searchsorted(span_bounds[::2], "right") - 1
    starts = span_bounds[::2] - rows
    ends = span_bounds[1::2] - rows
    offsets = words.char_offsets(
        np.stack([words.starts[starts], words.ends[ends - 1]]), rows
    )
    hit_spans = pa.StructArray.from_arrays(
        list(offsets.astype(np.int32)), ["start", "end"]
    )
    columns = {
        "n_words": np.diff(words.bounds),
        "n_hit": np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        "items": pa.array(item_ids, pa.list_(pa.string())),
        "spans": to_list_array(rows, hit_spans, len(texts)),
    }
    return pa.record_batch(columns).to_struct_array()
