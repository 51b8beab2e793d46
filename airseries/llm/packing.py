"""Pack documents into training sequences so that lexically related ones share a context window.

One pass computes corpus length statistics. A single shuffle then partitions the documents into
shards of a few megabytes, whose token ids and indexes are written to shared storage. Many sequences
are filled concurrently: their seed documents are sent to all shards as a batch of queries, and each
sequence takes the top-ranked unused documents in the corpus. The search is exact, so its cost is
O(seeds * documents).

Sharding only affects the index layout, and search is faster when a shard's documents share words.
Documents are therefore routed by MinHash, using the word with the lowest hash (the anchor). Two
documents share an anchor with probability equal to the Jaccard similarity of their word sets
(Broder 1997).
"""

from array import array
from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from airseries.llm import bm25, storage
from airseries.llm.frames import select_id_and_text
from airseries.llm.retrieval import CorpusSearch
from airseries.llm.tokenizer import SharedTokenizer, pack_token_ids
from airseries.llm.vectors import sum_vectors
from airseries.llm.words import (
    ALPHANUMERIC,
    CHUNK_BYTES,
    ROW_BYTES,
    lengths_to_bounds,
    chunks,
    expand_ranges,
    bounds_to_segment_ids,
    split_words,
    limit_arrow_batch_size,
)
from airseries.operators.vectorized import Batches
from airseries.sources.scratch import new_scratch_path

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
_PARTS_SCHEMA = (
    "part long, doc_ids array<long>, lengths array<long>, ids binary, index string"
)
# A routing key combines topic and MinHash buckets, so the per-key size table has a fixed length.
_TOPICS, _ANCHORS = 256, 2_048
_MAX_SHARDS_PER_TASK = 64
# A lane fills sequences one after another. A sequence id is the lane index followed by a counter
# of this many bits.
_SEQUENCE_BITS = 32
# Text bytes per lane, and the lane limit. More lanes need fewer searches but compete for neighbours.
_LANE_BYTES, _MAX_LANES = 256 << 10, 4_096
# Total neighbours returned per search across all seeds. A seed that exhausts its hits is requeried.
_HITS_PER_SEARCH = 2**18


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4_096,
    topic: Column | None = None,
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of `window` tokens.

    Each sequence starts with a seed document. All unused documents are ranked against all of the
    seed's terms and appended in rank order. A document that overflows is split, and its remainder
    seeds the next sequence. Once there are enough sequences for all tokens, remainders return to
    the unused pool instead, so total padding is less than one window. Documents with the same
    `topic` (e.g. a language or cluster) are indexed together in shards of `shard_bytes`; neither
    setting restricts search results. The driver holds a few integers per document, but no text,
    terms or token ids.

    Returns one row per piece: `doc_id`; `start` and `length` within the document; `doc_tokens`,
    the document's token count including the trailing `end_id`; `sequence_id` and the `offset`
    within that sequence; and token `ids` as little-endian unsigned 32-bit integers. The result is
    independent of input partitioning.

    Null or empty text yields only `end_id`, and long texts span multiple sequences. Ties are broken
    by lowest `doc_id`. Duplicate rows and rows with a null id or topic are all packed. Empty input
    returns no rows.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be at least 1")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    topic_bucket = pmod(xxhash64(lit(0) if topic is None else topic), lit(_TOPICS))
    texts = select_id_and_text(docs, topic=topic_bucket)
    bytes_per_key, mean_length = _corpus_statistics(texts)
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    index_dir = storage.create_scratch_dir(spark, "index")

    def index_shard(batches: Batches) -> Batches:
        # A shard only needs multiple parts if it has a very long text or a heavily duplicated row.
        for part_index, part in enumerate(chunks(batches, 2 * shard_bytes)):
            token_ids, bounds = tokenizer.encoder().encode(part["text"], end_id)
            serialized_index = _stored_index(part["text"], mean_length)
            yield pa.record_batch(
                {
                    "part": [part["shard"][0].as_py() << 32 | part_index],
                    "doc_ids": pa.ListArray.from_arrays([0, len(part)], part["doc_id"]),
                    "lengths": [np.diff(bounds)],
                    "ids": [token_ids.tobytes()],
                    "index": [storage.write(index_dir, serialized_index)],
                }
            )

    sharded_docs = _repartition_by_shard(
        texts, bytes_per_key, shard_bytes
    ).sortWithinPartitions("shard", "doc_id", "text")
    parts_path = new_scratch_path(spark, "packing")
    # Each row is several megabytes, so write one per file to keep read batches small.
    writer = (
        sharded_docs.groupBy("shard").applyInArrow(index_shard, _PARTS_SCHEMA).write
    )
    writer.option("maxRecordsPerFile", 1).parquet(parts_path, compression="zstd")
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(parts_path)

    part_metadata = parts.select("part", "doc_ids", "lengths").toArrow().sort_by("part")
    if not len(part_metadata):
        return spark.createDataFrame([], _PIECES_SCHEMA)
    doc_indices_by_part, lengths = _assign_document_indices(part_metadata)
    lanes = min(ceil(bytes_per_key.sum() / min(shard_bytes, _LANE_BYTES)), _MAX_LANES)
    pieces = _fill_windows(
        lengths, CorpusSearch(parts, doc_indices_by_part).neighbours, window, lanes
    )
    return _slice_token_ids(parts, doc_indices_by_part, pieces)


def _compute_routing_keys(
    topics: pa.Array, word_hashes: np.ndarray, word_bounds: np.ndarray
) -> np.ndarray:
    """Compute each text's routing key. Texts with no words use MinHash bucket 0."""
    minhash_buckets = np.zeros(len(topics), np.int64)
    has_words = np.diff(word_bounds) > 0
    minhash_buckets[has_words] = (
        np.minimum.reduceat(word_hashes, word_bounds[:-1][has_words]) % _ANCHORS
    )
    return topics.to_numpy() * _ANCHORS + minhash_buckets


def _corpus_statistics(texts: DataFrame) -> tuple[np.ndarray, float]:
    """Return the total bytes per routing key and the mean word count per document."""
    section_bounds = lengths_to_bounds([2, _TOPICS * _ANCHORS])

    def summarize_partition(batches: Batches) -> np.ndarray:
        sums = np.zeros(section_bounds[-1])
        totals, bytes_per_key = np.split(sums, section_bounds[1:-1])
        for chunk in chunks(batches):
            words = split_words(chunk["text"], ALPHANUMERIC)
            hashes = words.hashes()
            row_sizes = (
                pc.binary_length(chunk["text"]).fill_null(0).to_numpy() + ROW_BYTES
            )
            totals += len(chunk), len(hashes)
            np.add.at(
                bytes_per_key,
                _compute_routing_keys(chunk["topic"], hashes, words.bounds),
                row_sizes,
            )
        return sums

    sums = sum_vectors(texts.drop("doc_id"), summarize_partition, section_bounds[-1])
    (n_documents, n_words), bytes_per_key = np.split(sums, section_bounds[1:-1])
    return bytes_per_key, n_words / max(n_documents, 1)


def _repartition_by_shard(
    texts: DataFrame, bytes_per_key: np.ndarray, shard_bytes: int
) -> DataFrame:
    """Assign documents to evenly sized shards and repartition by shard id.

    Routing keys occupy consecutive byte ranges, and each document is hashed to an offset in its
    key's range. Shards are assigned to tasks round-robin, as hashing so few ids would cause skew.
    """
    spark = texts.sparkSession
    key_bounds = lengths_to_bounds(bytes_per_key)
    bounds_broadcast = spark.sparkContext.broadcast(key_bounds)

    @arrow_udf("int")
    def assign_shard(text: pa.Array, topic: pa.Array, doc_hash: pa.Array) -> pa.Array:
        words = split_words(text, ALPHANUMERIC)
        routing_keys = _compute_routing_keys(topic, words.hashes(), words.bounds)
        start = bounds_broadcast.value[routing_keys]
        end = bounds_broadcast.value[routing_keys + 1]
        return pa.array(
            (start + doc_hash.to_numpy() % (end - start)) // shard_bytes, pa.int32()
        )

    n_shards = int(key_bounds[-1]) // shard_bytes + 1
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        min(n_shards, shuffle_partitions), ceil(n_shards / _MAX_SHARDS_PER_TASK)
    )
    shard = assign_shard("text", "topic", xxhash64("doc_id", "text")).alias("shard")
    return texts.select("doc_id", "text", shard).repartitionById(
        n_partitions, col("shard")
    )


def _stored_index(texts: pa.Array, mean_length: float) -> bytes:
    return bm25.ShardIndex.of_texts(texts, mean_length).to_bytes()


def _assign_document_indices(
    parts: pa.Table,
) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Assign indices in `doc_id` order; return the indices per part and token count per index."""
    sort_order = pc.sort_indices(pc.list_flatten(parts["doc_ids"])).to_numpy()
    part_ends = np.cumsum(pc.list_value_length(parts["doc_ids"]).to_numpy())
    doc_indices_by_part = dict(
        zip(parts["part"].to_pylist(), np.split(np.argsort(sort_order), part_ends[:-1]))
    )
    return doc_indices_by_part, pc.list_flatten(parts["lengths"]).to_numpy()[sort_order]


def _fill_windows(
    lengths: np.ndarray, neighbours: Callable, window: int, lanes: int
) -> np.ndarray:
    """Return (document index, start, length, sequence id, offset) per piece, in packing order."""
    remaining_tokens, is_unused = lengths.copy(), np.ones(len(lengths), bool)
    remaining_sequences = ceil(lengths.sum() / window)
    # `seeds` maps each lane with a partially filled sequence to that sequence's seed document.
    tokens_per_lane, seeds, pieces = [0] * lanes, {}, array("q")

    def pack_document(lane: int, doc_index: int) -> None:
        nonlocal remaining_sequences
        while remaining_tokens[doc_index] and (lane in seeds or remaining_sequences):
            if lane not in seeds:
                seeds[lane], remaining_sequences = doc_index, remaining_sequences - 1
            sequence_index, offset = divmod(tokens_per_lane[lane], window)
            start, length = lengths[doc_index] - remaining_tokens[doc_index], min(
                remaining_tokens[doc_index], window - offset
            )
            pieces.extend(
                (
                    doc_index,
                    start,
                    length,
                    lane << _SEQUENCE_BITS | sequence_index,
                    offset,
                )
            )
            remaining_tokens[doc_index] -= length
            tokens_per_lane[lane] += length
            if offset + length == window:
                del seeds[lane]
        is_unused[doc_index] = remaining_tokens[doc_index] > 0

    while True:
        for lane in range(lanes):
            while lane not in seeds and remaining_sequences:
                pack_document(lane, int(is_unused.argmax()))
        unused_docs = np.flatnonzero(is_unused)
        if not len(unused_docs):
            return np.frombuffer(pieces, np.int64).reshape(-1, 5)
        query_docs = list(seeds.values())
        # When few documents remain, prefetch rankings for all possible future seeds in one search.
        if (len(query_docs) + len(unused_docs)) * len(unused_docs) <= _HITS_PER_SEARCH:
            query_docs += unused_docs.tolist()
        rankings = dict(
            zip(
                query_docs,
                neighbours(
                    query_docs, is_unused, ceil(_HITS_PER_SEARCH / len(query_docs))
                ),
            )
        )
        for lane in list(seeds):
            while (ranking := rankings.get(seed := seeds.get(lane))) is not None:
                for doc_index in ranking[is_unused[ranking]]:
                    pack_document(lane, int(doc_index))
                    if seeds.get(lane) != seed:
                        break
                del rankings[seed]


def _slice_token_ids(
    parts: DataFrame, doc_indices_by_part: dict[int, np.ndarray], pieces: np.ndarray
) -> DataFrame:
    """Slice the stored token ids into pieces within each partition to avoid a shuffle."""
    pieces = pieces[np.argsort(pieces[:, 0], kind="stable")]
    bounds = lengths_to_bounds(np.bincount(pieces[:, 0]))
    plan_broadcast = parts.sparkSession.sparkContext.broadcast(
        (doc_indices_by_part, bounds, pieces[:, 1:])
    )

    def slice_partition(batches: Batches) -> Batches:
        doc_indices_by_part, bounds, pieces = plan_broadcast.value
        for batch in batches:
            for part, doc_ids, doc_tokens, packed_ids in zip(*batch.columns):
                doc_indices = doc_indices_by_part[part.as_py()]
                token_ids = np.frombuffer(packed_ids.as_py(), "<u4")
                piece_counts = bounds[doc_indices + 1] - bounds[doc_indices]
                rows = bounds_to_segment_ids(lengths_to_bounds(piece_counts))
                piece_indices = expand_ranges(bounds[doc_indices], piece_counts)
                starts, lengths, sequence_ids, offsets = pieces[piece_indices].T
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values.take(rows),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_tokens.values.take(rows),
                        "sequence_id": sequence_ids,
                        "offset": offsets,
                        "ids": pack_token_ids(
                            token_ids, lengths_to_bounds(lengths)
                        ).cast(pa.binary()),
                    }
                )

    return parts.select("part", "doc_ids", "lengths", "ids").mapInArrow(
        slice_partition, _PIECES_SCHEMA
    )
