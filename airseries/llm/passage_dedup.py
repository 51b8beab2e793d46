"""Deduplicate repeated text by hashing units of text and grouping them by digest across the corpus.

The basic unit is a line, which in extracted prose is a paragraph. Line hashing alone misses
passages quoted inside a longer line, so word n-grams selected by content (winnowing, Schleimer
et al. 2003) are also treated as units, as is each full text, however short. Each unit is
normalised word by word to lower-case letters and digits, then hashed to a 64-bit digest.

Only digests and offsets are shuffled to find duplicates. Each chunk of a few megabytes flags its
local duplicates first and contributes one candidate per digest, which keeps groups small even for
the most frequent passages.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    first,
    size,
    struct,
    when,
    xxhash64,
)

from airseries.llm import spans
from airseries.llm.frames import document_key, select_id_and_text, join_document_results
from airseries.llm.words import (
    ALPHANUMERIC,
    Words,
    chunks,
    range_hashes,
    mix_hashes,
    split_words,
    to_bytes,
    limit_arrow_batch_size,
)
from airseries.operators.vectorized import Batches

_UNIT_SCHEMA = "start int, end int, digest long, later boolean"


def remove_repeats(
    docs: DataFrame,
    min_line_words: int = 20,
    passage_words: int | None = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Keep the first occurrence of each unit and remove its duplicates from `text`.

    Occurrences are ordered by `rank` (ascending; e.g. a crawl date), then `doc_id`, then offset,
    with nulls last. Lines with fewer than `min_line_words` words are not units, however often they
    occur. A full text with at least one word is always a unit, so its later copies are removed.
    A duplicate passage of at least `passage_words` words is detected at any position and removed,
    leaving less than a quarter of that length at either end. A duplicate of up to three quarters
    of that length is removed only if it is a line. Pass `None` to disable passage matching.

    Adds `removed_spans` (code-point offsets into the original text), `n_removed_spans` and
    `n_removed_chars`. All rows are returned and texts are processed without truncation. Null and
    empty texts are unchanged. Duplicates within a text are also removed. Duplicate rows (same id
    and text) count as one document, so they are not deduplicated against each other.
    """
    if min_line_words < 1 or (passage_words is not None and passage_words < 4):
        raise ValueError("Expected min_line_words >= 1 and passage_words >= 4")
    limit_arrow_batch_size(docs.sparkSession)
    rank_cols = {} if rank is None else {"rank": rank}
    order = [*rank_cols, "doc_id", "text_hash"]
    hash_cols = {"text_hash": xxhash64("text"), "owner": xxhash64("doc_id", "text")}
    hashed_df = select_id_and_text(docs, **hash_cols, **rank_cols)
    find_units = partial(
        _extract_units, min_line_words=min_line_words, passage_words=passage_words
    )
    occurrences_df = hashed_df.mapInArrow(
        partial(_find_occurrences, order=order, find_units=find_units),
        f"{hashed_df.select(order).schema.toNullable().toDDL()}, {_UNIT_SCHEMA}",
    )

    # Salt known duplicates by location so that frequent digests do not cause skew.
    location = struct("doc_id", "text_hash", "start")
    is_duplicate = col("later")
    digest_window = Window.partitionBy("digest", when(is_duplicate, F.hash(location)))
    first_location = first(location).over(
        digest_window.orderBy(*map(asc_nulls_last, order), "start")
    )
    duplicate_spans_df = (
        occurrences_df.withColumn("later", is_duplicate | (location != first_location))
        .filter("later")
        .groupBy(document_key(col("text_hash")).alias("document"))
        .agg(spans.merge_spans(collect_set(struct("start", "end"))).alias("spans"))
    )

    def build_columns(result: Column) -> dict[str, Column]:
        removed_spans = coalesce(result["spans"], array().cast(spans.SPANS_SCHEMA))
        return {
            "text": spans.remove_spans(col("text"), removed_spans),
            "n_removed_spans": size(removed_spans).cast("long"),
            "n_removed_chars": spans.total_span_length(removed_spans),
            "removed_spans": removed_spans,
        }

    return join_document_results(docs, duplicate_spans_df, build_columns)


def _find_occurrences(
    batches: Batches, order: list[str], find_units: Callable
) -> Batches:
    """Yield units with their document's `order` columns; `later` flags in-chunk duplicates."""
    for chunk in chunks(batches):
        chunk = chunk.sort_by([(name, "ascending") for name in order])
        rows, starts, ends, digests = find_units(chunk["text"])
        _, first_indices, group_ids = np.unique(
            digests, return_index=True, return_inverse=True
        )
        earliest = first_indices[group_ids]
        doc_hashes = chunk["owner"].to_numpy()[rows]
        is_duplicate = (doc_hashes != doc_hashes[earliest]) | (
            starts != starts[earliest]
        )
        units = {"start": starts, "end": ends, "digest": digests, "later": is_duplicate}
        yield pa.record_batch({name: chunk[name].take(rows) for name in order} | units)


def _extract_units(
    texts: pa.Array, min_line_words: int, passage_words: int | None
) -> tuple[np.ndarray, ...]:
    """Return the row, start, end and digest of every unit, sorted by start position."""
    words = split_words(texts, ALPHANUMERIC)
    lowercase_bytes, bounds = to_bytes(pc.utf8_lower(words.strings()))
    hashes = range_hashes(
        np.frombuffer(lowercase_bytes, np.uint8), bounds[:-1], bounds[1:]
    )
    units = [
        _hash_full_texts(words, hashes),
        _hash_lines(words, hashes, min_line_words),
    ]
    if passage_words is not None and len(hashes) >= passage_words:
        units.append(_winnow_passages(words, hashes, passage_words))
    starts, ends, digests = (np.concatenate(column) for column in zip(*units))
    order = np.argsort(starts)
    rows = words.text_bounds.searchsorted(starts[order], "right") - 1
    char_offsets = words.char_offsets(np.stack([starts[order], ends[order]]), rows)
    return rows, *char_offsets.astype(np.int32), digests[order].view(np.int64)


def _hash_full_texts(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the start byte, end byte and digest of each text with at least one word."""
    rows = np.flatnonzero(np.diff(words.bounds))
    # Rehash so that a full text does not collide with a line or n-gram of the same words.
    digests = mix_hashes(
        range_hashes(hashes, words.bounds[rows], words.bounds[rows + 1])
    )
    return words.text_bounds[rows], words.text_bounds[rows + 1], digests


def _hash_lines(
    words: Words, hashes: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return the byte range (line feed included) and digest of lines of `min_words` or more."""
    offsets = np.union1d(np.flatnonzero(words.data == ord("\n")) + 1, words.text_bounds)
    bounds = words.starts.searchsorted(offsets)
    lines = np.flatnonzero(np.diff(bounds) >= min_words)
    # Invert the bits so that a line does not collide with an n-gram of the same words.
    return (
        offsets[lines],
        offsets[lines + 1],
        ~range_hashes(hashes, bounds[lines], bounds[lines + 1]),
    )


def _winnow_passages(
    words: Words, hashes: np.ndarray, passage_words: int
) -> tuple[np.ndarray, ...]:
    """Return the byte range and digest of the lowest-digest n-gram per `passage_words` window."""
    ngrams_per_window = passage_words // 4
    ngram_size = passage_words - ngrams_per_window + 1
    ngram_starts = np.arange(len(hashes) - ngram_size + 1)
    digests = range_hashes(hashes, ngram_starts, ngram_starts + ngram_size)
    min_offsets = sliding_window_view(digests, ngrams_per_window).argmin(axis=1)
    rows = words.rows()
    window_starts = np.flatnonzero(
        rows[: len(min_offsets)] == rows[passage_words - 1 :]
    )
    selected = np.flatnonzero(np.bincount(window_starts + min_offsets[window_starts]))
    return (
        words.starts[selected],
        words.ends[selected + ngram_size - 1],
        digests[selected],
    )
