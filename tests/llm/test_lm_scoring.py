import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from airseries.llm import gru
from airseries.llm.gru import END, LanguageModel
from airseries.llm.lm_scoring import TrainingConfig, score_documents
from airseries.llm.words import lengths_to_bounds
from tests.llm import corpus

TOKEN_COUNTS = np.array([9, 40, 20, 9, 5, 3, 2, 1])
BASE_COLUMNS = ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens")


def make_random_model():
    num_params = len(LanguageModel(TOKEN_COUNTS, 3, 3).vector)
    return LanguageModel(
        TOKEN_COUNTS, 3, 3, np.random.default_rng(1).normal(0, 0.7, num_params)
    )


def compute_log_likelihoods(model, docs, window=4):
    bounds = lengths_to_bounds([len(doc) for doc in docs])
    return model.log_likelihoods(np.concatenate(docs), bounds, window)


def run_scoring(spark, rows, **settings):
    docs = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    return corpus.collect_records(
        score_documents(docs, col("doc_id") % 5 == 2, TrainingConfig(**settings))
    )


def test_backpropagation_matches_finite_differences():
    model = make_random_model()
    docs = [[3, 7, END], [1, 6, 2, 2, 5, END]]
    tokens = np.concatenate(docs)
    inputs = np.append(np.roll(tokens, 1), END)
    targets = np.append(tokens, -1)
    gradient, _ = model.gradient(inputs[:, None], targets[:, None], np.zeros((3, 1)))

    def compute_loss(delta):
        return -compute_log_likelihoods(
            LanguageModel(TOKEN_COUNTS, 3, 3, model.vector + delta), docs
        ).sum()

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(gradient))
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


@pytest.mark.parametrize("constant", ["_SOFTMAX_BLOCK", "_SAFE_SCORE"])
def test_gradient_is_invariant_to_softmax_block_size_and_shift(monkeypatch, constant):
    tokens = np.random.default_rng(0).integers(0, len(TOKEN_COUNTS), (21, 3))
    window = tokens[:-1], tokens[1:], np.zeros((3, 3))
    expected, _ = make_random_model().gradient(*window)
    monkeypatch.setattr(gru, constant, 1)
    np.testing.assert_allclose(
        make_random_model().gradient(*window)[0], expected, atol=1e-12
    )


def test_scores_are_finite_with_large_weights():
    model = LanguageModel(
        TOKEN_COUNTS, 3, 3, 500 * make_random_model().vector.astype(np.float32)
    )
    assert np.isfinite(compute_log_likelihoods(model, [[*range(1, 8), END]])).all()


def test_continuation_probabilities_sum_to_one():
    model = make_random_model()
    total = sum(
        math.exp(
            model.log_likelihoods(np.array([*pair, END]), np.array([0, 2, 3]), 4)[0]
        )
        for pair in product(range(len(TOKEN_COUNTS)), repeat=2)
    )
    assert total == pytest.approx(1)


def test_score_is_independent_of_window_size_and_other_documents():
    model = make_random_model()
    rng = np.random.default_rng(0)
    docs = [[*rng.integers(1, 8, length), END] for length in [700, *range(300)]]
    unbatched_scores = [
        compute_log_likelihoods(model, [doc], window=1_000)[0] for doc in docs[:9]
    ]
    np.testing.assert_allclose(
        compute_log_likelihoods(model, docs, window=1)[:9], unbatched_scores
    )


@pytest.mark.parametrize("listed_words", [0, 40])
def test_baseline_and_untrained_model_match_brute_force_unigram_scores(
    spark, listed_words
):
    rows = [
        (i, f"The the OF {corpus.make_sentence(i % 9, i)} {i}") for i in range(40)
    ] + corpus.make_edge_case_rows()
    held_out = {i: i is not None and i > 0 and i % 5 == 2 for i, _ in rows}
    tokenized_docs = [
        (i, [*corpus.extract_ascii_words(text), None]) for i, text in rows
    ]
    counts = Counter(
        token for i, tokens in tokenized_docs if not held_out[i] for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = {
        (
            i,
            held_out[i],
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        ): sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        for i, tokens in tokenized_docs
    }
    settings = {"vocabulary": 10, "learning_rate": 0.0, "averagings": 1}
    scored_rows = run_scoring(spark, rows, listed_words=listed_words, **settings)
    assert len(scored_rows) == len(rows)
    for score_col, tolerance in [("base_score", 1e-10), ("score", 1e-5)]:
        actual = {
            tuple(map(row.get, BASE_COLUMNS)): row[score_col] for row in scored_rows
        }
        assert actual == pytest.approx(expected, rel=tolerance)


def test_model_learns_word_order_from_training_documents(spark):
    words = corpus.make_sentence(0, 12).split()
    rng = random.Random(0)
    rows = [(i, " ".join((words * 9)[i % 12 :])) for i in range(400)]
    rows.append((1_002, " ".join(rng.sample(words * 9, 108))))
    held_out = {
        row["doc_id"]: row for row in run_scoring(spark, rows) if row["held_out"]
    }
    shuffled = held_out.pop(1_002)
    assert all(row["score"] > row["base_score"] / 4 for row in held_out.values())
    assert shuffled["score"] < shuffled["base_score"]


def test_handles_empty_training_set(spark):
    assert run_scoring(spark, [], averagings=1) == []
    (row,) = run_scoring(spark, [(2, "never seen")], averagings=1)
    assert (*map(row.get, BASE_COLUMNS), row["base_score"]) == (2, True, 3, 0, 0, 0.0)
    assert row["score"] == pytest.approx(3 * math.log10(0.5))
