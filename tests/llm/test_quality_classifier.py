import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from airseries.llm import ordinal, quality_classifier
from airseries.llm.quality_classifier import (
    fit_grader,
    grade_documents,
    extract_text_features,
)
from tests.llm import corpus
from tests.llm.corpus import make_sentence

# Synthetic placeholders for offensive words.
INSULTS = ["zorkface", "blargh", "snivelwit"]


def make_graded_text(doc_id):
    """Generate text of grade `doc_id % 3`: 0 contains an insult, 1 is garbled and 2 is clean."""
    words = make_sentence(doc_id, 20 + doc_id % 200).split()
    if doc_id % 3 == 0:
        words.insert(7, random.Random(doc_id).choice(INSULTS))
    return ("### " if doc_id % 3 == 1 else " ").join(words)


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def test_gradients_match_finite_differences():
    levels = np.array([0, 1, 2, 3, 1, 3, 2, 2])
    params = np.random.default_rng(0).normal(size=len(levels) + 3)

    def loss(values):
        scores, spacing = np.split(values, [len(levels)])
        thresholds = np.array(
            [-np.inf, *ordinal.spacing_to_thresholds(spacing), np.inf]
        )
        upper, lower = (
            1 / (1 + np.exp(scores - thresholds[levels + k])) for k in (1, 0)
        )
        return -np.log(upper - lower).sum()

    numeric = [
        (loss(params + d) - loss(params - d)) / 2e-6 for d in 1e-6 * np.eye(len(params))
    ]
    analytic = ordinal.compute_gradients(*np.split(params, [len(levels)]), levels)
    np.testing.assert_allclose(np.concatenate(analytic), numeric, atol=1e-6)


def test_fit_ordinal_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 0.0, 1.0])
    feature_matrix = rng.random((8_000, 4)) < 0.4
    thresholds = np.array([-1.0, 0.5, 1.2, 3.0])
    grades = 1.0 + thresholds.searchsorted(
        feature_matrix @ weights + rng.logistic(size=8_000)
    )
    examples = list(map(np.flatnonzero, feature_matrix))
    model = ordinal.fit_ordinal(examples, grades, penalty=1.0, max_features=10)
    assert model.grades.tolist() == [1, 2, 3, 4, 5]
    np.testing.assert_allclose(model.thresholds, thresholds, atol=0.15)
    np.testing.assert_allclose(
        np.bincount(model.features, model.weights, 4), weights, atol=0.15
    )


def test_features_do_not_depend_on_neighbouring_rows():
    texts = [text for _, text in corpus.make_edge_case_rows()]
    row_indices, features = extract_text_features(pa.array(texts))
    for row_index, text in enumerate(texts):
        single_row_features = extract_text_features(pa.array([text], pa.string()))[1]
        assert (
            features[row_indices == row_index].tolist() == single_row_features.tolist()
        )


def test_predicts_grades_of_held_out_documents(spark):
    docs_df = corpus.make_documents_df(
        spark,
        [(i, make_graded_text(i)) for i in range(450)] + corpus.make_edge_case_rows(),
    )
    docs_df = corpus.with_conflicting_columns(docs_df)
    ratings = [(i, i % 3) for i in range(300)]
    ratings += [(0, 2), (None, 0), (901, None), (5_000, 9), (911, 2)]
    model = fit_grader(docs_df, make_ratings_df(spark, ratings))
    assert (
        model.grades.tolist() == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    )

    actual = corpus.collect_and_check_passthrough(
        grade_documents(docs_df, model, min_grade=2)
    )
    assert len(actual) == 450 + len(corpus.make_edge_case_rows())
    assert all(
        0 <= 2 * row["tail_probability"] <= row["expected_grade"] <= 2 for row in actual
    )
    by_id = {row["doc_id"]: row for row in actual}
    for i in range(300, 450):
        assert (round(by_id[i]["expected_grade"]), by_id[i]["kept"]) == (
            i % 3,
            i % 3 == 2,
        )
    assert by_id[901]["expected_grade"] == by_id[902]["expected_grade"]


@pytest.mark.parametrize("bound", [{"max_examples": 7}, {"max_sample_bytes": 75}])
def test_training_sample_respects_size_limits(spark, monkeypatch, bound):
    monkeypatch.setattr(
        quality_classifier, "fit_ordinal", lambda examples, *args: len(examples)
    )
    docs_df = corpus.make_documents_df(spark, [(i, "ten bytes!") for i in range(50)])
    assert (
        fit_grader(docs_df, docs_df.withColumn("grade", col("doc_id") % 2), **bound)
        == 7
    )


def test_handles_single_grade_or_no_ratings(spark):
    docs_df = corpus.make_documents_df(spark, [(1, "some text"), (2, None)])
    for ratings, expected in [
        ([(1, 1), (2, 1)], (1.0, 0.0, False)),
        ([], (None, None, True)),
    ]:
        graded_df = grade_documents(
            docs_df, fit_grader(docs_df, make_ratings_df(spark, ratings)), min_grade=2
        )
        assert [tuple(row)[2:] for row in graded_df.collect()] == [expected] * 2


def test_empty_input_returns_no_rows(spark):
    docs_df = corpus.make_documents_df(spark, [])
    assert (
        grade_documents(
            docs_df, fit_grader(docs_df, make_ratings_df(spark, [(1, 1)])), 1
        ).count()
        == 0
    )
