import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from airseries.llm import decontamination
from airseries.llm.decontamination import decontaminate, find_contamination
from airseries.llm.fm_index import FMIndex, suffix_array
from airseries.llm.words import lengths_to_bounds
from tests.llm import corpus
from tests.llm.corpus import make_sentence

WORD_PATTERN = rb"[0-9a-z\x80-\xff]+"


def compute_expected_overlap(text, items, ngram_size):
    words = corpus.extract_ascii_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = corpus.extract_ascii_words(item_text, WORD_PATTERN)
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_array_matches_naive_sort(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 2, 3, 700]), min_size=1, max_size=60), st.data())
def test_fm_index_finds_all_occurrences(symbols, data):
    text = symbols * 3
    alphabet = st.sampled_from([-1, *sorted(set(text))])
    phrases = data.draw(
        st.lists(st.lists(alphabet, min_size=1, max_size=4), min_size=1)
    )
    bounds = lengths_to_bounds([len(phrase) for phrase in phrases])
    phrase_ids, positions = FMIndex(np.array(text)).search(
        np.concatenate(phrases), bounds
    )
    assert sorted(zip(phrase_ids.tolist(), positions.tolist())) == [
        (phrase_id, i)
        for phrase_id, phrase in enumerate(phrases)
        for i in range(len(text))
        if text[i : i + len(phrase)] == phrase
    ]


def test_overlap_matches_brute_force_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_PHRASES_PER_BLOCK", 16)
    rng = random.Random(0)

    def make_random_text(num_words):
        return "".join(
            rng.choice("aAbcÉé7") + rng.choice(" -\n_") for _ in range(num_words)
        )

    items = [(i, make_random_text(i)) for i in range(3, 14)]
    items += [items[-1], (5, "ONE!"), (None, "two words"), (20, None), (21, "?!")]
    rows = [
        (i, make_random_text(2 * i)) for i in range(60)
    ] + corpus.make_edge_case_rows()
    docs = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    result = find_contamination(
        docs, corpus.make_documents_df(spark, items, "item_id"), 4, shard_bytes=1_500
    )
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    actual = [
        tuple(map(row.get, columns))
        for row in corpus.collect_and_check_passthrough(result)
    ]
    assert corpus.sort_rows(actual) == corpus.sort_rows(
        (i, *compute_expected_overlap(text, items, 4)) for i, text in rows
    )


def test_ngrams_do_not_match_across_document_boundaries(spark):
    docs = (
        corpus.make_documents_df(spark, [(1, "alpha beta"), (2, "gamma delta")])
        .sort("doc_id")
        .coalesce(1)
    )
    benchmark = corpus.make_documents_df(spark, [(1, "beta gamma")], "item_id")
    assert {row.n_hit for row in find_contamination(docs, benchmark).collect()} == {0}


def test_drops_contaminated_documents_and_strips_overlaps_below_threshold(spark):
    question = make_sentence(0, 15)
    rows = [
        (1, f"{make_sentence(1, 285)} {question}"),
        (2, f"{make_sentence(2, 280)} {question} {make_sentence(3, 6)}"),
        (3, " ".join(question.split()[:12])),
        (4, None),
    ]
    docs = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    result = decontaminate(
        docs, corpus.make_documents_df(spark, [(1, question)], "item_id")
    )
    assert result.columns == docs.columns
    assert {
        row["doc_id"]: row["text"]
        for row in corpus.collect_and_check_passthrough(result)
    } == {
        2: f"{make_sentence(2, 280)} . {make_sentence(3, 6)}",
        **dict(rows[2:]),
    }


def test_handles_empty_inputs(spark):
    non_empty, empty = [(1, "some text")], []
    for rows, items, expected in [
        (non_empty, empty, [0]),
        (empty, non_empty, []),
        ([(1, None)], non_empty, [0]),
    ]:
        benchmark = corpus.make_documents_df(spark, items, "item_id")
        result = find_contamination(corpus.make_documents_df(spark, rows), benchmark)
        assert [row.n_hit for row in result.collect()] == expected
