"""Grade documents with an ordinal regression model fitted to a sample of rated documents.

Spark samples the documents and hashes their text; the model is fitted locally on those features
alone. Scoring is a single pass with no shuffle, and the model shipped to the executors has only a
few thousand weights.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, tanh, xxhash64

from airseries.llm.frames import select_id_and_text, with_derived_columns
from airseries.llm.ordinal import OrdinalModel, fit_ordinal
from airseries.llm.words import (
    ALPHANUMERIC,
    bag_of_hashes,
    byte_class,
    to_list_array,
    map_texts,
    range_hashes,
    mix_hashes,
    split_words,
    limit_arrow_batch_size,
)
from airseries.operators.vectorized import list_column_to_numpy

_FEATURE_BITS = 20
_STEM_BYTES = 5
# Extracting several features per word is memory-intensive, and larger chunks bring no benefit.
_CHUNK_BYTES = 1 << 19
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
# A ratio produces one binary feature for each threshold it exceeds.
_RATIO_THRESHOLDS = np.arange(1, 10) / 10


def fit_grader(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_sample_bytes: int = 64 << 20,
    penalty: float = 1.0,
    max_features: int = 4_096,
) -> OrdinalModel:
    """Fit a model to `ratings` (`doc_id`, a numeric `grade`; higher is better).

    Rated documents are sampled in order of their hashed id, up to `max_examples` documents and
    `max_sample_bytes` of untruncated text.

    Ratings with a null id or grade, or with no matching document, are ignored. A document with
    multiple ratings gets its lowest grade, and rows with the same id count as one example. If the
    sample has only one grade, every text gets that grade; if it is empty, the model has no grades.
    """
    limit_arrow_batch_size(docs.sparkSession)
    grades_df = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("double").alias("grade"))
        .dropna()
    )
    texts_df = select_id_and_text(docs)
    sizes_df = (
        texts_df.groupBy("doc_id")
        .agg(F.max(octet_length("text")).alias("bytes"))
        .fillna(0)
    )
    sample = sizes_df.join(grades_df, "doc_id").filter(col("bytes") <= max_sample_bytes)
    sample = sample.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples).toArrow()
    sample = sample.filter(np.cumsum(sample["bytes"].to_numpy()) <= max_sample_bytes)
    features_col = map_texts(_extract_feature_lists, "array<int>", _CHUNK_BYTES)
    examples = (
        texts_df.join(broadcast(docs.sparkSession.createDataFrame(sample)), "doc_id")
        .select("doc_id", "grade", features_col.alias("features"))
        .groupBy("doc_id", "grade")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    features = [
        row
        for chunk in examples["features"].chunks
        for row in list_column_to_numpy(chunk)
    ]
    order = np.argsort(examples["doc_id"].to_numpy())
    sorted_features = [features[row] for row in order]
    return fit_ordinal(
        sorted_features, examples["grade"].to_numpy()[order], penalty, max_features
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of `min_grade` or better) and `kept`.

    `kept` is true if that probability is at least `min_probability`. Each row is scored
    independently and without truncation, regardless of its id; null text is treated as empty.
    A model with no grades has no basis for rejecting rows, so it returns null scores and keeps all.
    """

    def score(texts: pa.Array) -> pa.Array:
        weights = np.zeros(2**_FEATURE_BITS)
        weights[model.features] = model.weights
        rows, features = extract_text_features(texts)
        return pa.array(np.bincount(rows, weights[features], len(texts)), pa.float64())

    def build_columns(latent: Column) -> dict[str, Column]:
        grades = model.grades.tolist()
        if not grades:
            null_score = lit(None).cast("double")
            return {
                "expected_grade": null_score,
                "tail_probability": null_score,
                "kept": lit(True),
            }
        probs_above = [
            0.5 + 0.5 * tanh(0.5 * (latent - cutpoint))
            for cutpoint in model.thresholds.tolist()
        ]
        tail_probs = [lit(1.0), *probs_above, lit(0.0)]
        grade_deltas = np.diff(grades, prepend=0).tolist()
        tail_prob = tail_probs[model.grades.searchsorted(min_grade)]
        return {
            "expected_grade": sum(
                delta * prob for delta, prob in zip(grade_deltas, tail_probs)
            ),
            "tail_probability": tail_prob,
            "kept": tail_prob >= min_probability,
        }

    return with_derived_columns(
        docs, map_texts(score, "double", _CHUNK_BYTES), build_columns
    )


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each text's distinct features, ordered by row.

    Features are lower-cased words, their stems, punctuation runs, and threshold indicators for
    the ratios of repeated words, consecutively repeated words and punctuation.
    """
    lowercased = pc.utf8_lower(texts)
    words = split_words(lowercased, ALPHANUMERIC)
    punct = split_words(lowercased, _PUNCTUATION)
    stem_ends = np.minimum(words.ends, words.starts + _STEM_BYTES)
    starts = np.concatenate([words.starts, words.starts, punct.starts])
    hashes = range_hashes(
        words.data, starts, np.concatenate([words.ends, stem_ends, punct.ends])
    )

    rows = words.rows()
    n_words = np.diff(words.bounds)
    word_hashes = hashes[: len(rows)]
    distinct_rows, _, _ = bag_of_hashes(rows, word_hashes, 32)
    repeats_previous = (word_hashes[1:] == word_hashes[:-1]) & (rows[1:] == rows[:-1])
    counts = [
        n_words - np.bincount(distinct_rows, minlength=len(texts)),
        np.bincount(rows[1:][repeats_previous], minlength=len(texts)),
        np.diff(punct.bounds),
    ]
    ratios = np.column_stack(counts) / np.maximum(n_words, 1)[:, None]
    ratio_rows, ratio_features = np.nonzero(
        (ratios[:, :, None] > _RATIO_THRESHOLDS).reshape(len(texts), -1)
    )

    rows = np.concatenate([rows, rows, punct.rows(), ratio_rows])
    hashes = np.concatenate([hashes, mix_hashes(~ratio_features.astype(np.uint64))])
    return bag_of_hashes(rows, hashes, _FEATURE_BITS)[:2]


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    rows, features = extract_text_features(texts)
    return to_list_array(rows, pa.array(features, pa.int32()), len(texts))
