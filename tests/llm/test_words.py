import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from airseries.llm import spans, words
from airseries.llm.vectors import sum_vectors
from tests.llm.corpus import extract_ascii_words, collect_records

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aZ9 \n\t.é世😀 ", max_size=20), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_and_offsets_match_regex_reference(texts):
    actual = words.split_words(
        pa.array(["skipped", *texts], pa.string())[1:], words.NON_SPACE
    )
    expected = [extract_ascii_words(text) for text in texts]
    assert np.diff(actual.bounds).tolist() == [len(row) for row in expected]
    assert actual.strings().to_pylist() == [
        word.decode() for row in expected for word in row
    ]
    expected_starts = [
        m.start() for text in texts for m in re.finditer(r"\S+", text or "", re.ASCII)
    ]
    assert actual.char_offsets(actual.starts, actual.rows()).tolist() == expected_starts


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(texts):
    actual = words.split_words(pa.array(texts * 2, pa.string()), words.NON_SPACE)
    word_strings = actual.strings().to_pylist()
    hashes = actual.hashes().tolist()
    assert (
        len(set(word_strings))
        == len(set(hashes))
        == len(set(zip(word_strings, hashes)))
    )


def test_word_hash_depends_on_every_byte_and_length():
    unique_words = {
        f"{'a' * i}{char}{'a' * j}"
        for i in range(25)
        for j in range(25)
        for char in "ab\0"
    }
    actual = words.split_words(pa.array([" ".join(unique_words)] * 2), words.NON_SPACE)
    assert len(set(actual.hashes().tolist())) == len(unique_words)


def test_chunks_split_and_merge_batches_in_order():
    texts = ["a" * 36, None, "b" * 900, "c" * 36, "d" * 36, "e" * 36]
    batches = [pa.record_batch({"text": pa.array(texts[i : i + 4])}) for i in (0, 4)]
    chunks = [
        chunk["text"].to_pylist() for chunk in words.chunks(iter(batches), limit=200)
    ]
    assert chunks == [texts[:3], texts[3:5], texts[5:]]


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    rows = [("0é2345😀789", [(7, 8), (1, 5), (2, 3), (5, 6)]), ("abc", []), (None, [])]
    df = spark.createDataFrame(rows, f"text string, spans {spans.SPANS_SCHEMA}")
    merged_df = df.select("text", spans.merge_spans(col("spans")).alias("spans"))
    remaining_text = spans.remove_spans(col("text"), col("spans"))
    removed_length = spans.total_span_length(col("spans"))
    assert collect_records(merged_df)[0]["spans"] == [
        {"start": 1, "end": 6},
        {"start": 7, "end": 8},
    ]
    assert list(
        map(tuple, merged_df.select(remaining_text, removed_length).collect())
    ) == [
        ("0😀89", 6),
        ("abc", 0),
        (None, 0),
    ]


def test_sums_vectors_across_partitions(spark):
    def compute_histogram(batches):
        return sum(
            (np.bincount(b["id"].to_numpy() % 7, minlength=7) for b in batches),
            np.zeros(7),
        )

    assert (
        sum_vectors(spark.range(0, 70, 1, 3), compute_histogram, 7).tolist() == [10] * 7
    )
