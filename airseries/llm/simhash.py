"""Near-duplicate clustering with SimHash and multi-index hashing (Norouzi et al. 2012).

Two fingerprints within a small Hamming distance are very close in at least one segment. Each
segment value therefore defines a hash bucket, and a fingerprint probes the buckets in a small
Hamming ball around its own. Candidates are verified on all 64 bits, with no false negatives.

Exact duplicates share a fingerprint and are searched once. Large buckets are split into tiles of
bounded size, and each task reduces its edges to a spanning forest instead of emitting all pairs.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from airseries.llm.components import connected_components, to_star_edges
from airseries.llm.frames import document_key, lookup
from airseries.llm.words import map_texts, limit_arrow_batch_size
from airseries.operators.vectorized import Batches, list_column_to_numpy
from airseries.sources.scratch import materialize

_SEED = 42
# Number of edges a task buffers before reducing them to a spanning forest.
_MAX_BUFFERED_EDGES = 1 << 18


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of `text` as a signed long.

    A-Z are lower-cased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles. A text with fewer than `shingle_words` words is a
    single shingle; a null text or one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's smallest id).

    Clusters are connected components, with an edge between fingerprints that differ in at most
    `max_distance` bits. Texts are not truncated; null and empty texts are duplicates of each other.
    Duplicate rows are preserved. `component_id` is null only if every id in the cluster is null.
    Empty input produces no rows.
    """
    return _assign_duplicate_classes(
        docs, shingle_words, max_distance, segments
    ).select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Keep one row with the smallest `doc_id` from each `near_duplicate_classes` cluster.

    Identical rows are deduplicated before the shuffle, so each task sends at most one copy.
    """
    canonical_df = _assign_duplicate_classes(
        docs, shingle_words, max_distance, segments
    ).filter("document = first")
    keyed_df = docs.select(document_key().alias("document"), struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    # Avoid a semi-join: Spark would push it below the window and shuffle every duplicate.
    return (
        keyed_df.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .join(canonical_df.select("document").distinct(), "document")
        .select("row.*")
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int = 3, segments: int = 2, tile: int = 1_024
) -> DataFrame:
    """Return edges `(a, b)` giving distinct fingerprints the same components as all close pairs.

    Each segment should have about log2(number of fingerprints) bits, so two segments suit billions
    of fingerprints. More segments mean fewer probes but larger buckets. A task compares about
    `tile` x `tile` fingerprints at a time.
    """
    if not (2 <= segments <= 64 and max_distance >= 0):
        raise ValueError("Expected 2 to 64 segments and max_distance >= 0")
    probes_df = _generate_probes(fingerprints, max_distance, segments)
    bucket_sizes_df = (
        probes_df.groupBy("cell")
        .agg(count_if("home").alias("residents"), count("*").alias("visitors"))
        .filter("residents > 0 AND visitors > 1")
    )

    def assign_tiles(count_col: str, is_own_side: Column) -> Column:
        """Hash a fingerprint to one block on its own side; replicate it to all on the other."""
        n_blocks = ceil(col(count_col) / tile)
        own_block = array(pmod(xxhash64("fingerprint"), n_blocks))
        return explode(
            when(is_own_side, own_block).otherwise(sequence(lit(0), n_blocks - 1))
        )

    is_indexed = col("resident")
    sides = when(col("home"), lit([True, False])).otherwise(lit([False]))
    return (
        lookup(probes_df, bucket_sizes_df, "cell")
        .withColumn("resident", explode(sides))
        .withColumn("tile_row", assign_tiles("residents", is_indexed))
        .withColumn("tile_column", assign_tiles("visitors", ~is_indexed))
        .groupBy("cell", "tile_row", "tile_column")
        .agg(
            collect_list(when(is_indexed, col("fingerprint"))).alias("residents"),
            collect_list(when(~is_indexed, col("fingerprint"))).alias("visitors"),
        )
        .mapInArrow(
            partial(_verify_candidates, max_distance=max_distance), "a long, b long"
        )
    )


def _assign_duplicate_classes(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and its cluster's smallest key, `first`."""
    limit_arrow_batch_size(docs.sparkSession)
    fingerprint_col = fingerprint(shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs.select(document_key().alias("document"), fingerprint_col)
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    components_df = connected_components(
        find_hamming_edges(distinct_df, max_distance, segments)
    )
    labelled_df = materialize(
        distinct_df.join(
            components_df, col("fingerprint") == col("node"), "left"
        ).select(
            "fingerprint", "first", coalesce("label", "fingerprint").alias("label")
        )
    )
    canonical_df = labelled_df.groupBy("label").agg(F.min("first").alias("first"))
    return fingerprints_df.join(
        lookup(labelled_df.drop("first"), canonical_df, "label"), "fingerprint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        if words := text.lower().split():
            shifted = (
                islice(words, i, None) for i in range(min(shingle_words, len(words)))
            )
            shingles = map(b" ".join, zip(*shifted))
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
            )
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
            majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _generate_probes(
    fingerprints: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Return the buckets (`cell`) each fingerprint probes; `home` flags those it is indexed in.

    If every segment differed by more than its radius, the distance would exceed `max_distance`.
    For each pair of buckets only the higher probes the lower, which halves the number of probes.
    """
    hamming_balls = []
    for segment in range(min(segments, max_distance + 1)):
        low, high = 64 * segment // segments, 64 * (segment + 1) // segments
        radius = (max_distance - segment) // segments
        bit_flips = (
            bits
            for n in range(radius + 1)
            for bits in combinations(range(high - low), n)
        )
        masks = [sum(1 << bit for bit in bits) for bits in bit_flips]
        value = shiftrightunsigned("fingerprint", low).bitwiseAND(2 ** (high - low) - 1)
        masks_col = from_json(lit(str(masks)), "array<bigint>")
        hamming_balls.append(
            struct((value + (segment << 32)).alias("own"), masks_col.alias("masks"))
        )
    bucket = col("own").bitwiseXOR(col("mask"))
    return (
        fingerprints.select("fingerprint", inline(array(*hamming_balls)))
        .select("fingerprint", "own", explode("masks").alias("mask"))
        .filter(bucket <= col("own"))
        .select("fingerprint", bucket.alias("cell"), (col("mask") == 0).alias("home"))
    )


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    def build_spanning_forest(edges: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(dict(zip("ab", to_star_edges(np.concatenate(edges)).T)))

    edges, buffer_size = [], 0
    for batch in batches:
        for indexed, probes in zip(
            list_column_to_numpy(batch["residents"]),
            list_column_to_numpy(batch["visitors"]),
        ):
            distances = np.bitwise_count((indexed[:, None] ^ probes).view(np.uint64))
            indexed_matches, probe_matches = np.nonzero(distances <= max_distance)
            edges.append(
                np.column_stack([indexed[indexed_matches], probes[probe_matches]])
            )
            buffer_size += 1 + len(indexed_matches)
            if buffer_size >= _MAX_BUFFERED_EDGES:
                yield build_spanning_forest(edges)
                edges, buffer_size = [], 0
    if edges:
        yield build_spanning_forest(edges)
