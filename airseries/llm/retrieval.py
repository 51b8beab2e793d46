"""Exact BM25 corpus search: query every index shard with seed documents and merge the results."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from airseries.llm import storage
from airseries.llm.bm25 import (
    ForwardIndex,
    Queries,
    distinct_terms,
    compute_idf,
    intersect_terms,
)
from airseries.llm.vectors import pack_arrays, unpack_arrays
from airseries.llm.words import lengths_to_bounds
from airseries.operators.vectorized import Batches
from airseries.sources.scratch import materialize

# A hit is one integer that sorts by relevance: the score bits, then the inverted document index.
_DOC_INDEX_MASK = 2**32 - 1
_NO_HIT = -1
# With more tasks than this, partial results are merged on the executors before being collected.
_DIRECT_ANSWERS = 16
# Target number of seeds per query block; a block holds at most twice this many.
_SEEDS_PER_BLOCK = 512
# Number of shards whose term counts are aggregated at a time.
_SHARDS_PER_COUNT = 16
# If more than this fraction of a seed's scores are candidates, ranking all beats filtering first.
_DENSE_HIT_FRACTION = 1 / 4


class CorpusSearch:
    """BM25 search over `parts`, which has a `part` key and a serialised `ShardIndex` in `index`.

    `index` holds either the bytes or, as a string, the URI of a shared file containing them. Files
    avoid copying all indexes from the JVM to Python on every search. `doc_indices` maps each part
    to the corpus-wide indices of its documents.

    Tasks exchange terms through shared storage; the driver receives only the hits. Every pass uses
    an Arrow function, because RDD functions would start separate Python workers alongside those
    that built the index and still hold their memory.
    """

    def __init__(self, parts: DataFrame, doc_indices: dict[int, np.ndarray]) -> None:
        self._spark = parts.sparkSession
        self._context = parts.sparkSession.sparkContext
        self._tasks = min(self._context.defaultParallelism, len(doc_indices))
        self._numbers = self._context.broadcast(doc_indices)
        # Adjacent parts share terms, which suits query blocks. Round-robin balances search load.
        range_partitioned_df = parts.select("part", "index").repartitionByRange(
            self._tasks, "part"
        )
        self._adjacent = materialize(range_partitioned_df.sortWithinPartitions("part"))
        self._mixed = materialize(self._adjacent.repartition(self._tasks))
        self._vocabulary = self._count_terms(ceil(len(doc_indices) / _SHARDS_PER_COUNT))

    def neighbours(
        self, seeds: list[int], unused: np.ndarray, top_k: int
    ) -> np.ndarray:
        """Return one row per seed with its `top_k` unused documents; the lower index wins ties."""
        doc_indices, top_k = self._numbers, min(top_k, int(unused.sum()))
        unique_seeds, inverse = np.unique(seeds, return_inverse=True)
        unused_broadcast = self._context.broadcast(unused)

        def search(batches: Batches) -> np.ndarray:
            rows, queries = _read_queries(block_files)
            top_hits = np.full((len(unique_seeds), top_k), _NO_HIT, np.int64)
            for shard_docs, index in _iter_shards(
                batches, doc_indices.value, unused_broadcast.value.take
            ):
                for scores in index.scores(queries):
                    top_hits = _update_top_hits(top_hits, scores, shard_docs)
                    shard_docs = shard_docs[scores.shape[1] :]
            return top_hits[np.argsort(rows)]

        with storage.temporary_folder(self._spark, "seeds") as folder:
            block_files = self._write_queries(unique_seeds, len(unused), folder)
            hits = self._gather(search)
        unused_broadcast.destroy()
        return _DOC_INDEX_MASK - (np.sort(hits)[inverse, ::-1] & _DOC_INDEX_MASK)

    def _count_terms(self, n_slices: int) -> list[str]:
        """Write sorted terms with their document frequencies, if above 1, and return the URIs."""
        folder = storage.create_scratch_dir(self._spark, "vocabulary")
        slice_bounds = np.array(
            [2**64 * i // n_slices for i in range(n_slices)], np.uint64
        )

        def compute_partial_counts(batches: Batches) -> Batches:
            indexes = (
                _load_index(stored_index)
                for batch in batches
                for stored_index in batch["index"]
            )
            term_counts = ((index.terms, index.frequencies()) for index in indexes)
            while shard_counts := list(islice(term_counts, _SHARDS_PER_COUNT)):
                terms, counts = _merge_term_counts(shard_counts)
                splits = terms.searchsorted(slice_bounds[1:])
                packed = list(
                    map(pack_arrays, np.split(terms, splits), np.split(counts, splits))
                )
                yield pa.record_batch(
                    {"slice": np.arange(n_slices, dtype=np.int32), "tally": packed}
                )

        def write_total_counts(batches: Batches) -> Batches:
            term_counts = (
                unpack_arrays(data.as_py())
                for batch in batches
                for data in batch["tally"]
            )
            terms, counts = _merge_term_counts(term_counts)
            recurring = pack_arrays(terms[counts > 1], counts[counts > 1])
            yield pa.record_batch({"uri": [storage.write(folder, recurring)]})

        partial_counts_df = self._adjacent.mapInArrow(
            compute_partial_counts, "slice int, tally binary"
        )
        groups = partial_counts_df.repartitionById(n_slices, col("slice")).groupBy(
            "slice"
        )
        return [
            uri
            for (uri,) in groups.applyInArrow(
                write_total_counts, "uri string"
            ).collect()
        ]

    def _write_queries(
        self, seeds: np.ndarray, documents: int, folder: str
    ) -> list[str]:
        """Write each block's positions in the sorted `seeds` and its queries; return the URIs."""
        doc_indices = self._numbers
        vocabulary = self._vocabulary
        block_size = _SEEDS_PER_BLOCK

        def write_blocks(batches: Batches) -> Batches:
            shards = _iter_shards(
                batches,
                doc_indices.value,
                lambda shard_docs: np.isin(shard_docs, seeds),
            )
            seed_queries = (
                (position, index.terms_of(row))
                for shard_docs, index in shards
                for row, position in enumerate(seeds.searchsorted(shard_docs))
            )
            while block := list(islice(seed_queries, 2 * block_size)):
                rows, queries = zip(*block)
                terms, term_indices = distinct_terms(np.concatenate(queries))
                idf = compute_idf(_document_frequencies(terms, vocabulary), documents)
                bounds = lengths_to_bounds(list(map(len, queries)))
                data = pack_arrays(
                    np.array(rows), terms, idf, term_indices.astype(np.int32), bounds
                )
                yield pa.record_batch({"uri": [storage.write(folder, data)]})

        indexes_df = self._adjacent.coalesce(ceil(len(seeds) / block_size))
        return [
            uri
            for (uri,) in indexes_df.mapInArrow(write_blocks, "uri string").collect()
        ]

    def _gather(self, search: Callable[[Batches], np.ndarray]) -> np.ndarray:
        def search_partition(batches: Batches) -> Batches:
            yield pa.record_batch({"answer": [pack_arrays(search(batches))]})

        def merge_results(batches: Batches) -> Batches:
            partial_results = (
                data.as_py() for batch in batches for data in batch["answer"]
            )
            yield pa.record_batch(
                {"answer": [pack_arrays(_merge_partial_results(partial_results))]}
            )

        results_df = self._mixed.mapInArrow(search_partition, "answer binary")
        if self._tasks > _DIRECT_ANSWERS:
            keyed_df = results_df.withColumn(
                "team", spark_partition_id() % _DIRECT_ANSWERS
            )
            results_df = keyed_df.groupBy("team").applyInArrow(
                merge_results, "answer binary"
            )
        return _merge_partial_results(data for (data,) in results_df.collect())


def _read_queries(block_files: list[str]) -> tuple[np.ndarray, Queries]:
    """Return each query's position in the sorted seeds and the merged queries of all blocks."""
    blocks = (unpack_arrays(storage.read(uri)) for uri in block_files)
    rows, terms, idf, term_indices, bounds = zip(*blocks)
    merged_terms, first_indices, inverse = np.unique(
        np.concatenate(terms), return_index=True, return_inverse=True
    )
    index_maps = np.split(
        inverse.astype(np.int32), lengths_to_bounds(list(map(len, terms)))[1:-1]
    )
    queries = [
        query
        for index_map, local_indices, query_bounds in zip(
            index_maps, term_indices, bounds
        )
        for query in np.split(index_map.take(local_indices), query_bounds[1:-1])
    ]
    return np.concatenate(rows), Queries(
        merged_terms, np.concatenate(idf)[first_indices], queries
    )


def _load_index(
    stored_index: pa.Scalar, selection: np.ndarray | slice = slice(None)
) -> ForwardIndex:
    value = stored_index.as_py()
    return ForwardIndex.from_bytes(
        storage.read(value) if isinstance(value, str) else value, selection
    )


def _iter_shards(
    batches: Batches,
    doc_indices: dict[int, np.ndarray],
    choose: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, ForwardIndex]]:
    """Yield each part's selected document indices and forward index; skip parts with none."""
    for batch in batches:
        for part, stored_index in zip(*batch.columns):
            shard_docs = doc_indices[part.as_py()]
            if (mask := choose(shard_docs)).any():
                yield shard_docs[mask], _load_index(stored_index, mask)


def _merge_term_counts(
    term_counts: Iterable[Iterable[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge `(terms, counts)` pairs into sorted distinct terms and their total counts."""
    terms, counts = map(np.concatenate, zip(*term_counts))
    terms, inverse = np.unique(terms, return_inverse=True)
    return terms, np.bincount(inverse, counts).astype(np.uint32)


def _document_frequencies(terms: np.ndarray, vocabulary: list[str]) -> np.ndarray:
    frequencies = np.ones(len(terms), np.uint32)
    for uri in vocabulary:
        vocab_terms, counts = unpack_arrays(storage.read(uri))
        term_indices, vocab_indices = intersect_terms(terms, vocab_terms)
        frequencies[term_indices] = counts[vocab_indices]
    return frequencies


def _update_top_hits(
    top_hits: np.ndarray, scores: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Merge scores into `top_hits`. If few reach a row's lowest hit, rank only those."""
    # Hits store float32 scores, so a score above the next lower float32 may round up to a tie.
    thresholds = np.nextafter(
        (top_hits[:, 0] >> 32).clip(0).astype(np.int32).view(np.float32), -np.inf
    )
    # Scores are stored in document-major order, so read them in that order.
    is_candidate = scores.T >= thresholds.astype(float)
    updated = top_hits.copy()
    counts = is_candidate.sum(axis=0, dtype=np.min_scalar_type(len(is_candidate)))
    is_dense = counts > _DENSE_HIT_FRACTION * len(is_candidate)
    if is_dense.any():
        hits = _encode_hits(
            scores.T.compress(is_dense, axis=1).T, doc_indices[: len(is_candidate)]
        )
        updated[is_dense], counts[is_dense] = (
            _merge_top_hits(top_hits[is_dense], hits),
            0,
        )
        is_candidate &= ~is_dense
    columns, rows = np.divmod(np.flatnonzero(is_candidate), len(top_hits))
    hits = _encode_hits(scores[rows, columns], doc_indices.take(columns))
    sparse_rows = np.flatnonzero(counts)
    row_order = np.argsort(
        rows.astype(np.min_scalar_type(len(top_hits))), kind="stable"
    )
    new_hits = np.full((len(sparse_rows), counts.max()), _NO_HIT, np.int64)
    new_hits[np.arange(new_hits.shape[1]) < counts[sparse_rows, None]] = hits.take(
        row_order
    )
    updated[sparse_rows] = _merge_top_hits(top_hits[sparse_rows], new_hits)
    return updated


def _encode_hits(scores: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    bits = scores.astype(np.float32, order="C").view(np.int32)
    return bits.astype(np.int64) << 32 | _DOC_INDEX_MASK - doc_indices


def _merge_partial_results(partial_results: Iterable[bytes]) -> np.ndarray:
    return reduce(_merge_top_hits, (unpack_arrays(data)[0] for data in partial_results))


def _merge_top_hits(some: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Return the top k hits per row, with the lowest first, where k is the width of `some`."""
    hits = np.concatenate([some, more], axis=1)
    top_k = some.shape[1]
    hits.partition(-top_k)
    return hits[:, -top_k:].copy()
