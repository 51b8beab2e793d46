import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, nullif

from airseries.llm import bm25, packing, retrieval
from airseries.llm.packing import pack_by_retrieval
from airseries.llm.retrieval import CorpusSearch
from tests.llm import corpus
from tests.llm.corpus import make_sentence

WORD_VOCAB_FILE = "word_bpe_49k.json"


def run_packing(docs, **options):
    return corpus.collect_records(
        pack_by_retrieval(docs, corpus.vocabulary(WORD_VOCAB_FILE), 2, **options)
    )


def group_by_sequence(chunks):
    sequences = defaultdict(list)
    for chunk in sorted(
        chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    ):
        sequences[chunk["sequence_id"]].append(chunk)
    return sequences


def make_topic_text(doc_id, num_topics):
    words = corpus.make_sentence(doc_id % num_topics, 40).split()
    return " ".join(random.Random(doc_id).choices(words, k=30) + ["the", "of"])


def test_scores_match_bm25_formula(spark):
    texts = [make_topic_text(i, 25) for i in range(60)] + ["", None]
    term_freqs = [
        Counter(corpus.extract_ascii_words(text, rb"[^ .]+")) for text in texts
    ]
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    doc_freq = Counter(term for tf in term_freqs for term in tf)

    def score_term(term, tf):
        idf = math.log(
            1 + (len(term_freqs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    index = bm25.ShardIndex.of_texts(pa.array(texts), mean_length)
    idf = bm25.compute_idf(np.diff(index.bounds), len(texts))
    queries = bm25.Queries(
        index.terms, idf, [index.terms.searchsorted(index.terms_of(0))]
    )
    ((scores,),) = index.scores(queries, np.ones(len(texts), bool))
    expected = [
        sum(score_term(term, tf) for term in term_freqs[0]) for tf in term_freqs[1:]
    ]
    np.testing.assert_allclose(scores[1:], expected, rtol=1e-5)

    unused_mask = np.arange(len(texts)) > 25
    index_df = spark.createDataFrame([(0, index.to_bytes())], "part long, index binary")
    (ranked,) = (
        CorpusSearch(index_df, {0: np.arange(62)})
        .neighbours([0], unused_mask, 62)
        .tolist()
    )
    assert ranked[0] == 50 and ranked[-2:] == [60, 61]
    assert sorted(ranked) == list(range(26, 62))


def test_packs_each_token_once_and_fills_all_but_last_sequence_per_shard(spark):
    edge_cases = [
        row for row in corpus.make_edge_case_rows() if row[0] not in (None, 910, 911)
    ]
    rows = [(i, corpus.make_sentence(i, 3 * i)) for i in range(60)] + edge_cases
    docs = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    topic = nullif(col("doc_id") % 2, lit(1))
    options = {"window": 256, "shard_bytes": 30_000, "topic": topic}
    chunks = run_packing(docs, **options)

    expected = dict(
        zip(
            dict(rows),
            corpus.encode_with_reference_tokenizer(
                WORD_VOCAB_FILE, [text for _, text in rows]
            ),
        )
    )
    reconstructed = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids = np.frombuffer(chunk["ids"], "<u4").tolist()
        assert (chunk["start"], chunk["length"]) == (
            len(reconstructed[chunk["doc_id"]]),
            len(token_ids),
        )
        assert chunk["doc_tokens"] == len(expected[chunk["doc_id"]])
        reconstructed[chunk["doc_id"]] += token_ids
    assert reconstructed == expected

    sequences = group_by_sequence(chunks)
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 3
    for sequence_id, sequence in sequences.items():
        end_offsets = np.cumsum([chunk["length"] for chunk in sequence]).tolist()
        assert [chunk["offset"] for chunk in sequence] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] == 256 or (
            end_offsets[-1] < 256 and sequence_id + 1 not in sequences
        )
    assert corpus.sort_rows(
        run_packing(docs.repartition(2, "text"), **options)
    ) == corpus.sort_rows(chunks)


def test_sequences_group_documents_by_topic(spark):
    chunks = run_packing(
        corpus.make_documents_df(
            spark, [(i, make_topic_text(i, 5)) for i in range(200)]
        ),
        window=400,
    )
    topics_per_sequence = [
        {c["doc_id"] % 5 for c in sequence}
        for sequence in group_by_sequence(chunks).values()
    ]
    assert len(topics_per_sequence) > 30
    assert sum(len(topics) > 1 for topics in topics_per_sequence) <= 4


def test_packs_duplicate_rows_and_null_ids(spark):
    rows = [(1, "same"), (1, "same"), (None, "no id"), (None, None), (2, "")]
    chunks = run_packing(corpus.make_documents_df(spark, rows))
    actual = [(c["doc_id"], np.frombuffer(c["ids"], "<u4").tolist()) for c in chunks]
    expected = zip(
        [row[0] for row in rows],
        corpus.encode_with_reference_tokenizer(
            WORD_VOCAB_FILE, [row[1] for row in rows]
        ),
    )
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)


def test_duplicate_rows_exceeding_shard_size_are_split_into_parts(spark, monkeypatch):
    def index_ten_rows(texts, *args, build_index=packing._stored_index):
        assert len(texts) == 10
        return build_index(texts, *args)

    monkeypatch.setattr(packing, "_stored_index", index_ten_rows)
    chunks = run_packing(
        corpus.make_documents_df(spark, [(1, "same")] * 100), shard_bytes=340
    )
    (sequence,) = group_by_sequence(chunks).values()
    assert [chunk["offset"] for chunk in sequence] == [
        i * sequence[0]["length"] for i in range(100)
    ]


def test_handles_empty_input_and_empty_texts(spark):
    assert run_packing(corpus.make_documents_df(spark, [])) == []
    chunks = run_packing(corpus.make_documents_df(spark, [(2, None), (1, "")]))
    assert sorted((c["doc_id"], c["offset"], c["length"]) for c in chunks) == [
        (1, 0, 1),
        (2, 1, 1),
    ]


def get_shard_and_lane_assignments(spark, rows, shard_bytes):
    vocab_path = corpus.vocabulary("word_bpe_49k.json")
    packed_df = pack_by_retrieval(
        corpus.make_documents_df(spark, rows), vocab_path, 2, shard_bytes=shard_bytes
    )
    # One of the two exchanges comes from repartitioning the test input.
    assert corpus.get_physical_plan(packed_df).count("Exchange") <= 2
    parts = (
        spark.read.parquet(*packed_df.inputFiles()).select("part", "doc_ids").collect()
    )
    shards = {doc_id: part >> 32 for part, doc_ids in parts for doc_id in doc_ids}
    return shards, {
        chunk.doc_id: chunk.sequence_id >> 32 for chunk in packed_df.collect()
    }


def test_similar_documents_are_colocated_with_many_shards(spark):
    rows = [
        (i, f"{make_sentence(i % 100, 60)} {make_sentence(1_000 + i, 10)}")
        for i in range(200)
    ]
    shards, lanes = get_shard_and_lane_assignments(spark, rows, shard_bytes=8_000)
    assert len(set(shards.values())) > 12
    # Each pair has a Jaccard similarity of 0.75. Random sharding would colocate about seven pairs.
    assert sum(shards[i] == shards[i + 100] for i in range(100)) > 55
    assert sum(lanes[i] == lanes[i + 100] for i in range(100)) > 55


def test_large_duplicate_group_is_distributed_across_shards(spark):
    for assignments in get_shard_and_lane_assignments(
        spark, [(i, make_sentence(0, 20)) for i in range(600)], 12_000
    ):
        assert max(Counter(assignments.values()).values()) < 90


def test_seed_document_retrieves_nearest_neighbor_across_shards(spark):
    rows = [(i, " ".join(f"w{i}x{word}" for word in range(30))) for i in range(100)]
    rows[0], rows[99] = (0, f"{rows[0][1]} heron"), (99, f"{rows[99][1]} heron")
    chunks = run_packing(
        corpus.make_documents_df(spark, rows), shard_bytes=1_000, topic=col("doc_id")
    )
    sequences = [
        [c["doc_id"] for c in sequence]
        for sequence in group_by_sequence(chunks).values()
    ]
    assert [0, 99] in [sequence[:2] for sequence in sequences]


@pytest.mark.parametrize("hits", [40, 2**21])
def test_sequences_are_extended_with_highest_scoring_unused_document(
    spark, monkeypatch, hits
):
    texts = [
        f"{make_topic_text(i % 50, 7)} {make_sentence(i % 50, i % 5)}"
        for i in range(60)
    ]
    term_freqs = [
        Counter(corpus.extract_ascii_words(text, rb"[^ .]+")) for text in texts
    ]
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    doc_freq = Counter(term for tf in term_freqs for term in tf)

    def score_term(term, tf):
        idf = math.log(
            1 + (len(term_freqs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    placements = []

    def record_placements(*args, fill_windows=packing._fill_windows):
        placements.extend(chunks := fill_windows(*args))
        return chunks

    monkeypatch.setattr(packing, "_fill_windows", record_placements)
    monkeypatch.setattr(packing, "_HITS_PER_SEARCH", hits)
    chunks = run_packing(
        corpus.make_documents_df(spark, list(enumerate(texts))),
        window=500,
        shard_bytes=2_000,
    )
    remaining_tokens = Counter(
        {chunk["doc_id"]: chunk["doc_tokens"] for chunk in chunks}
    )
    sequences = group_by_sequence(chunks)
    assert len(sequences) == math.ceil(remaining_tokens.total() / 500)
    for doc_id, _, length, sequence_id, offset in placements:
        seed_terms = term_freqs[sequences[sequence_id][0]["doc_id"]]
        scores = {
            i: math.fsum(score_term(term, term_freqs[i]) for term in seed_terms)
            for i in sorted(+remaining_tokens)
        }
        assert offset == 0 or doc_id == max(scores, key=scores.get)
        remaining_tokens[doc_id] -= length
    assert set(remaining_tokens.values()) == {0}


def test_indexing_and_search_share_worker_pool(spark, monkeypatch, tmp_path):
    def track_worker_pool(step, func):
        def wrapper(*args):
            if TaskContext.get():
                (tmp_path / f"{os.getppid()}.{step}").touch()
            return func(*args)

        return wrapper

    monkeypatch.setattr(
        packing, "_stored_index", track_worker_pool("index", packing._stored_index)
    )
    monkeypatch.setattr(retrieval, "Queries", track_worker_pool("search", bm25.Queries))
    run_packing(
        corpus.make_documents_df(spark, [(i, make_topic_text(i, 3)) for i in range(9)])
    )
    (index_marker,), (search_marker,) = tmp_path.glob("*.index"), tmp_path.glob(
        "*.search"
    )
    assert search_marker.stem == index_marker.stem


def test_merging_search_results_on_executors_matches_driver_merge(spark, monkeypatch):
    docs = corpus.make_documents_df(
        spark, [(i, make_topic_text(i, 3)) for i in range(30)]
    )
    expected = run_packing(docs, window=500, shard_bytes=2_000)
    monkeypatch.setattr(retrieval, "_DIRECT_ANSWERS", 1)
    assert corpus.sort_rows(
        run_packing(docs, window=500, shard_bytes=2_000)
    ) == corpus.sort_rows(expected)
