import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from airseries.llm.components import connected_components, to_star_edges
from airseries.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_classes,
)
from tests.llm import corpus
from tests.llm.corpus import make_sentence


def reference_simhash(text):
    words = corpus.extract_ascii_words(text)
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def is_within_hamming_distance(a, b, max_distance):
    return ((a ^ b) % 2**64).bit_count() <= max_distance


def make_near_duplicates():
    return [
        (i, f"{make_sentence(i % 6, 250)} {make_sentence(i, 1) if i % 4 else ''}")
        for i in range(48)
    ]


def test_near_duplicate_clusters_match_brute_force(spark):
    rows = make_near_duplicates() + corpus.make_edge_case_rows()
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_connected_components(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if is_within_hamming_distance(a, b, 3)
    )
    ids_by_root = {root: [] for root in roots.values()}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_root[roots[fingerprint]] += [] if doc_id is None else [doc_id]
    expected = [
        (i, fp, min(ids_by_root[roots[fp]], default=None))
        for (i, _), fp in zip(rows, fingerprints)
    ]
    assert len(ids_by_root) < len(roots)

    result_df = near_duplicate_classes(
        corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    )
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in result_df.collect()
    ]
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)


@pytest.mark.parametrize(
    ("distance", "segments"), [(3, 2), (4, 3), (5, 2), (2, 5), (0, 2)]
)
def test_hamming_edges_preserve_connectivity_in_skewed_buckets(
    spark, distance, segments
):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, -1, rng.getrandbits(63)):
        for _ in range(70):
            flipped = centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
            fingerprints.add((flipped + 2**63) % 2**64 - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, distance, segments, tile=2).collect()
    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair, distance)
    ]
    assert reference_connected_components(edges) == reference_connected_components(
        expected_pairs
    )


def test_dense_cluster_yields_sparse_edges_instead_of_all_pairs(spark):
    fingerprints_df = spark.range(512).toDF("fingerprint")
    assert 511 <= find_hamming_edges(fingerprints_df).count() < 8 * 512


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(999, i) for i in range(100, 200)]
        + [(-5, -7)]
    )
    labels = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert reference_connected_components(
        labels.items()
    ) == reference_connected_components(edges)
    assert len(set(labels.values())) == 3


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)), min_size=1))
def test_star_edges_link_each_node_to_component_minimum(edges):
    expected = {
        (root, node)
        for node, root in reference_connected_components(edges).items()
        if root != node
    }
    assert set(map(tuple, to_star_edges(np.array(edges)).tolist())) == expected


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = make_sentence(0, 80)
    rows = [
        (5, text),
        (3, text),
        (3, text),
        (None, text),
        (7, None),
        (8, ""),
        (None, make_sentence(1, 9)),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    actual = corpus.collect_and_check_passthrough(drop_near_duplicates(docs_df))
    assert corpus.sort_rows(tuple(row.values()) for row in actual) == [
        (3, text),
        (7, None),
        rows[-1],
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(corpus.make_documents_df(spark, [])).count() == 0


def test_heavily_duplicated_rows_are_partially_deduplicated_before_shuffle(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = (
        [(7, make_sentence(7, 30))] * 500
        + [(None, make_sentence(8, 30))] * 500
        + [(9, make_sentence(9, 30))]
    )
    deduplicated_df = drop_near_duplicates(corpus.make_documents_df(spark, rows))
    plan_below_partial_limit = corpus.get_physical_plan(deduplicated_df).split(
        "row_number(), 1, Partial"
    )[1]
    assert "Join" not in plan_below_partial_limit.split("RoundRobinPartitioning")[0]
    assert corpus.sort_rows(map(tuple, deduplicated_df.collect())) == corpus.sort_rows(
        set(rows)
    )
