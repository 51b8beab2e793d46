"""A per-shard BM25 index that can be queried with documents from any shard."""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airseries.llm.vectors import pack_arrays, unpack_arrays
from airseries.llm.words import (
    ALPHANUMERIC,
    lengths_to_bounds,
    expand_ranges,
    bounds_to_segment_ids,
    split_words,
)

# Standard BM25 term-frequency saturation and length-normalisation constants.
_K1, _B = 1.2, 0.75
# Adjacent queries share words, so each query group has an incidence matrix of its frequent terms.
_QUERY_GROUP, _FREQUENT_SHARE = 512, 1 / 8
# A term that matches more than this fraction of all query-document pairs is faster to score with
# a dense matrix product.
_DENSE_TERM_FRACTION = 1 / 200
# Batch size limits for documents, dense terms and scores, to bound temporary memory.
_DOCUMENT_BATCH = 4_096
_TERM_BATCH = 1_024
_SCORE_BATCH = 1_500_000
# Each term's query ids are stored in fixed-width blocks (strips), which are copied whole.
_STRIP_SIZE = 8


def compute_idf(document_frequencies: np.ndarray, num_docs: float) -> np.ndarray:
    """Return the inverse document frequency of each term, which is never negative."""
    odds = (num_docs - document_frequencies + 0.5) / (document_frequencies + 0.5)
    return np.log1p(odds)


def distinct_terms(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct terms and inverse indices, deduplicating before the sort."""
    encoded = pa.array(terms).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    return distinct.take(order), _build_rank_lookup(order, len(order)).take(
        encoded.indices.to_numpy()
    )


def intersect_terms(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common terms in each of two sorted arrays."""
    if len(left) < len(right):
        return intersect_terms(right, left)[::-1]
    left_idx = left.searchsorted(right)
    right_idx = np.flatnonzero(left.take(left_idx, mode="clip") == right)
    return left_idx[right_idx], right_idx


class Queries:
    """A query batch, built from sorted distinct `terms`, their `idf` and per-query term indices.

    Each entry of `groups` holds a slice of the queries, the indices of its frequent terms, and a
    term-query incidence matrix. `density` is the fill ratio of a term's rows in those matrices.
    The ids of queries containing `terms[i]` are in `strips[bounds[2 * i]:bounds[2 * i + 2]]`, with
    those not covered by a matrix before `bounds[2 * i + 1]`. Ids of `size` or more are padding.
    """

    def __init__(
        self, terms: np.ndarray, idf: np.ndarray, term_indices: list[np.ndarray]
    ) -> None:
        self.size = len(term_indices)
        self.terms = terms
        self.idf = idf
        self.groups, group_postings = [], []
        widths = np.zeros(len(terms))
        totals = np.zeros(2 * len(terms), np.int32)
        for start in range(0, self.size, _QUERY_GROUP):
            group = term_indices[start : start + _QUERY_GROUP]
            group_terms, counts, rows = _build_inverted_index(group)
            is_frequent = counts > _FREQUENT_SHARE * len(group)
            incidence = np.zeros((is_frequent.sum(), len(group)), bool)
            incidence[
                bounds_to_segment_ids(lengths_to_bounds(counts[is_frequent])),
                rows[is_frequent.repeat(counts)],
            ] = True
            self.groups.append(
                (slice(start, start + len(group)), group_terms[is_frequent], incidence)
            )
            list_ids = 2 * group_terms + is_frequent
            widths[group_terms[is_frequent]] += len(group)
            totals[list_ids] += counts
            group_postings.append((start, list_ids, counts, rows))
        self.density = totals[1::2] / np.maximum(widths, 1)
        self.bounds = lengths_to_bounds((totals + _STRIP_SIZE - 1) // _STRIP_SIZE)
        padding = (self.size + np.arange(_STRIP_SIZE)).astype(
            np.min_scalar_type(self.size + _STRIP_SIZE)
        )
        self.strips, write_offsets = (
            np.tile(padding, (self.bounds[-1], 1)),
            _STRIP_SIZE * self.bounds,
        )
        for start, list_ids, counts, rows in group_postings:
            self.strips.put(
                expand_ranges(write_offsets[list_ids], counts),
                rows.astype(padding.dtype) + start,
            )
            write_offsets[list_ids] += counts


class ShardIndex(NamedTuple):
    """An inverted index over `size` documents. A term is the 64-bit hash of a word.

    `bounds[i:i + 2]` delimits the `rows` and `weights` of `terms[i]`. The queries supply the IDF.
    """

    size: int
    terms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, mean_length: float) -> "ShardIndex":
        """Index texts from a corpus whose documents average `mean_length` words."""
        words = split_words(texts, ALPHANUMERIC)
        terms, slots = distinct_terms(words.hashes())
        pairs, term_freqs = np.unique(slots << 32 | words.rows(), return_counts=True)
        rows = (pairs & (2**32 - 1)).astype(np.min_scalar_type(len(texts)))
        length_norm = _K1 * (1 - _B + _B * np.diff(words.bounds)[rows] / mean_length)
        weights = term_freqs * (_K1 + 1) / (term_freqs + length_norm)
        bounds = lengths_to_bounds(np.bincount(pairs >> 32)).astype(np.int32)
        return cls(len(texts), terms, bounds, rows, weights.astype(np.float32))

    def by_document(self) -> "ForwardIndex":
        """Convert to a forward index, the layout used for storage and search."""
        order = np.argsort(self.rows, kind="stable")
        bounds = lengths_to_bounds(np.bincount(self.rows, minlength=self.size))
        return ForwardIndex(
            self.terms,
            bounds,
            bounds_to_segment_ids(self.bounds)[order],
            self.weights[order],
        )

    def to_bytes(self) -> bytes:
        """Serialise the index in the format that `ForwardIndex.from_bytes` reads."""
        return self.by_document().to_bytes()

    def terms_of(self, row: int) -> np.ndarray:
        """Return the distinct terms of a document."""
        postings = np.flatnonzero(self.rows == row).astype(self.bounds.dtype)
        return self.terms[self.bounds.searchsorted(postings, "right") - 1]

    def scores(self, queries: Queries, selection: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a (queries, documents) score matrix for each batch of the selected documents."""
        return ForwardIndex.from_bytes(self.to_bytes(), selection).scores(queries)


class ForwardIndex(NamedTuple):
    """Postings by document: `bounds[i:i + 2]` delimits the `slots` and `weights` of row `i`.

    A slot is an index into `terms`. This layout lets a search decode only the selected documents
    and score each one against all queries, in a row that stays in the CPU cache.
    """

    terms: np.ndarray
    bounds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_bytes(
        cls, data: bytes, selection: np.ndarray | slice = slice(None)
    ) -> "ForwardIndex":
        """Deserialise the selected documents from `to_bytes` output, preserving their order."""
        terms, page_counts, low_bits, distinct_weights, codes = unpack_arrays(data)
        counts = page_counts.sum(axis=1)
        starts = lengths_to_bounds(counts)[:-1][selection]
        counts = counts[selection]
        page_counts = page_counts[selection]
        postings = expand_ranges(starts, counts)
        slots = np.tile(np.arange(page_counts.shape[1]) << 16, len(page_counts)).repeat(
            page_counts.ravel()
        )
        slots |= low_bits.take(postings)
        return cls(
            terms,
            lengths_to_bounds(counts),
            slots,
            distinct_weights.take(codes.take(postings)),
        )

    def to_bytes(self) -> bytes:
        """Serialise the index with dictionary-encoded weights and 16 bits per slot.

        A document's slots are sorted, so their count per page of 2**16 determines the high bits.
        """
        encoded = pa.array(self.weights).dictionary_encode()
        distinct_weights = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(distinct_weights))
        )
        num_docs = len(self.bounds) - 1
        num_pages = (len(self.terms) >> 16) + 1
        page_ids = bounds_to_segment_ids(self.bounds) * num_pages + (self.slots >> 16)
        page_counts = (
            np.bincount(page_ids, minlength=num_docs * num_pages)
            .reshape(num_docs, num_pages)
            .astype(np.int32)
        )
        return pack_arrays(
            self.terms,
            page_counts,
            self.slots.astype(np.uint16),
            distinct_weights,
            codes,
        )

    def frequencies(self) -> np.ndarray:
        """Return the document frequency of each term."""
        return np.bincount(self.slots, minlength=len(self.terms))

    def terms_of(self, row: int) -> np.ndarray:
        """Return the distinct terms of a document."""
        return self.terms.take(self.slots[self.bounds[row] : self.bounds[row + 1]])

    def scores(self, queries: Queries) -> Iterator[np.ndarray]:
        """Yield a (queries, documents) score matrix for each batch of documents."""
        num_docs = len(self.bounds) - 1
        doc_freqs = self.frequencies()
        used_slots = np.flatnonzero(doc_freqs > 0)
        query_slots, shared_slots = intersect_terms(
            queries.terms, self.terms.take(used_slots)
        )
        shared_slots = used_slots.take(shared_slots)
        is_dense = (
            queries.density.take(query_slots) * doc_freqs.take(shared_slots)
            > _DENSE_TERM_FRACTION * num_docs
        )
        idf, (strip_starts, strip_counts) = np.zeros(len(doc_freqs)), np.zeros(
            (2, len(doc_freqs)), np.intp
        )
        idf[shared_slots], strip_starts[shared_slots] = queries.idf.take(
            query_slots
        ), queries.bounds.take(2 * query_slots)
        strip_counts[shared_slots] = (
            queries.bounds.take(2 * query_slots + 2 - is_dense)
            - strip_starts[shared_slots]
        )
        columns = _build_rank_lookup(shared_slots[is_dense], len(doc_freqs))
        batch_size = min(_DOCUMENT_BATCH, ceil(_SCORE_BATCH / queries.size))
        for start in range(0, num_docs, batch_size):
            bounds = self.bounds[start : start + batch_size + 1]
            slots = self.slots[bounds[0] : bounds[-1]]
            weights = self.weights[bounds[0] : bounds[-1]] * idf.take(slots)
            scores = np.zeros((len(bounds) - 1, queries.size + _STRIP_SIZE))
            bounds = bounds - bounds[0]
            _set_dense_scores(
                scores,
                queries,
                query_slots[is_dense],
                bounds,
                columns.take(slots),
                weights,
            )
            _add_sparse_scores(
                scores,
                queries,
                bounds,
                strip_starts.take(slots),
                strip_counts.take(slots),
                weights,
            )
            yield scores[:, : queries.size].T


def _build_inverted_index(
    term_indices: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct term indices, their query counts, and query ids grouped by term."""
    slots = np.concatenate(term_indices, dtype=np.int64)
    pairs = np.sort(
        slots << 32
        | bounds_to_segment_ids(lengths_to_bounds(list(map(len, term_indices))))
    )
    counts = np.bincount(slots).astype(np.int32)
    used_slots = np.flatnonzero(counts > 0)
    return (
        used_slots,
        counts[used_slots],
        (pairs & (2**32 - 1)).astype(np.min_scalar_type(len(term_indices))),
    )


def _set_dense_scores(
    scores: np.ndarray,
    queries: Queries,
    dense_terms: np.ndarray,
    bounds: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Score dense terms by multiplying their weights by each query group's incidence matrix.

    `columns` holds the index of each posting's term in `dense_terms`, or -1 if absent.
    """
    rows = bounds_to_segment_ids(bounds)
    for start in range(0, len(dense_terms), _TERM_BATCH):
        term_batch = dense_terms[start : start + _TERM_BATCH]
        postings = np.flatnonzero(
            (columns >= start) & (columns < start + len(term_batch))
        )
        weight_matrix = np.zeros((len(term_batch), len(scores)))
        weight_matrix.put(
            (columns[postings] - start) * len(scores) + rows[postings],
            weights[postings],
        )
        for group, frequent_terms, incidence in queries.groups:
            frequent_idx, batch_idx = intersect_terms(frequent_terms, term_batch)
            operands = weight_matrix.take(batch_idx, axis=0).T, incidence.take(
                frequent_idx, axis=0
            ).astype(float)
            if start:
                scores[:, group] += np.matmul(*operands)
            elif len(batch_idx):
                np.matmul(*operands, out=scores[:, group])


def _add_sparse_scores(
    scores: np.ndarray,
    queries: Queries,
    bounds: np.ndarray,
    strip_starts: np.ndarray,
    strip_counts: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Scatter-add each posting's weight to the scores of the queries in its range of strips."""
    postings = np.flatnonzero(strip_counts > 0)
    strip_starts = strip_starts.take(postings)
    strip_counts = strip_counts.take(postings)
    weights = weights.take(postings)
    strip_bounds = lengths_to_bounds(strip_counts)
    bounds = postings.searchsorted(bounds).tolist()
    shifts = strip_starts - strip_bounds[:-1]
    entry_counts = strip_counts * _STRIP_SIZE
    for row, start, stop in zip(scores, bounds, bounds[1:]):
        if start < stop:
            strip_ids = shifts[start:stop].repeat(strip_counts[start:stop])
            strip_ids += np.arange(strip_bounds[start], strip_bounds[stop])
            query_ids = queries.strips.take(strip_ids, axis=0).astype(np.intp)
            np.add.at(
                row,
                query_ids.ravel(),
                weights[start:stop].repeat(entry_counts[start:stop]),
            )


def _build_rank_lookup(values: np.ndarray, size: int) -> np.ndarray:
    """Map each integer below `size` to its index in `values`, or -1 if absent."""
    ranks = np.full(size, -1)
    ranks[values] = np.arange(len(values))
    return ranks
