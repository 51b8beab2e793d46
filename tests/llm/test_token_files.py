from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer, models

from airseries.llm import token_files, tokenizer
from airseries.llm.token_files import (
    memory_map_sequences,
    read_documents,
    write_token_files,
)
from tests.llm import corpus

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [*"aB7 \n\t.,'s#é́ßΣ \u0085 　世😀", "'ll", "<|endoftext|>", "  "]
FRAGMENTS += [" J\u030c", "\nJo", " <|Endoftext|>"]
FRAGMENTS += [*"!?:;$%&*×÷Éÿ", " the", " süß"]


@cache
def both_encoders(name):
    tokenizer_json = Path(corpus.vocabulary(name)).read_text(encoding="utf-8")
    return tokenizer.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_to_lists(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()), 2)
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    encoder, reference_tokenizer = both_encoders(name)
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    assert encode_to_lists(encoder, texts) == expected


def test_plain_words_skip_preprocessing_without_changing_token_ids():
    encoder, _ = both_encoders(WORDS)
    assert encoder._ask_plain != encoder._ask
    texts = [corpus.make_sentence(seed, 3_000) for seed in range(4)]
    assert encode_to_lists(encoder, texts) == corpus.encode_with_reference_tokenizer(
        WORDS, texts
    )


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 2_000)
    encoder = tokenizer.Encoder(
        Path(corpus.vocabulary(BYTES)).read_text(encoding="utf-8")
    )
    texts = [corpus.make_sentence(seed % 3, 30) for seed in range(6)]
    assert [
        encode_to_lists(encoder, [text])[0] for text in texts
    ] == corpus.encode_with_reference_tokenizer(BYTES, texts)


def test_text_is_not_split_when_vocabulary_tokens_span_whitespace():
    spanning_tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 3}, [("a", " ")]))
    assert encode_to_lists(
        tokenizer.Encoder(spanning_tokenizer.to_str()), ["a a", ""]
    ) == [[3, 0, 2], [2]]


@pytest.mark.parametrize("length", [1, 64])
def test_documents_round_trip_in_id_order(spark, tmp_path, configure, length):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (i, corpus.make_sentence(i, i)) for i in range(40)
    ] + corpus.make_edge_case_rows()
    docs_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    output_dir = str(tmp_path / "token files")
    write_token_files(docs_df, output_dir, corpus.vocabulary(BYTES), 2, length)

    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    expected_ids = corpus.encode_with_reference_tokenizer(
        BYTES, [text for _, text in rows]
    )
    actual = corpus.collect_records(read_documents(spark, output_dir).orderBy("start"))
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in actual] == expected_ids
    assert [row["n_tokens"] for row in actual] == list(map(len, expected_ids))
    assert [row["start"] for row in actual] == list(
        accumulate(map(len, expected_ids[:-1]), initial=0)
    )


def test_reader_ignores_output_of_failed_task_attempt(spark, tmp_path, monkeypatch):
    original_sequences = token_files._sequences

    def fail_first_attempt(*args):
        for batch in original_sequences(*args):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a made-up loss of the executor")

    monkeypatch.setattr(token_files, "_sequences", fail_first_attempt)
    texts = [corpus.make_sentence(i, 30) for i in range(5)]
    docs_df = corpus.make_documents_df(spark, list(enumerate(texts)))
    write_token_files(docs_df, str(tmp_path), corpus.vocabulary(BYTES), 2, 64)
    assert len(list(tmp_path.glob("*.arrows"))) == 2
    actual = read_documents(spark, str(tmp_path)).orderBy("start").collect()
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]
    assert token_ids == corpus.encode_with_reference_tokenizer(BYTES, texts)


def test_documents_spanning_batches_are_reassembled(spark, tmp_path):
    rows = [(i, "word " * (450_000 + i)) for i in range(4)]
    write_token_files(
        corpus.make_documents_df(spark, rows),
        str(tmp_path),
        corpus.vocabulary(BYTES),
        2,
    )
    actual = read_documents(spark, str(tmp_path)).drop("ids").orderBy("start").collect()
    lengths = [450_002 + i for i in range(4)]
    assert list(map(tuple, actual)) == list(
        zip(range(4), accumulate(lengths, initial=0), lengths)
    )


def test_sequences_are_fixed_length_and_memory_mapped_without_copying(spark, tmp_path):
    texts = [corpus.make_sentence(1, 90), corpus.make_sentence(2, 40)]
    docs_df = corpus.make_documents_df(spark, list(enumerate(texts)))
    write_token_files(docs_df, str(tmp_path), corpus.vocabulary(BYTES), 2, 32)
    expected_ids = sum(corpus.encode_with_reference_tokenizer(BYTES, texts), [])
    (token_file,) = tmp_path.glob("*.arrows")

    allocated_before = pa.total_allocated_bytes()
    table = memory_map_sequences(str(token_file))
    assert pa.total_allocated_bytes() <= allocated_before
    assert table.schema.field("input_ids").type == pa.list_(pa.uint16(), 32)
    assert (
        table["input_ids"][3].values.to_numpy(zero_copy_only=True).tolist()
        == expected_ids[96:128]
    )
    mask = sum(table["attention_mask"].to_pylist(), [])
    assert mask == [True] * len(expected_ids) + [False] * (-len(expected_ids) % 32)


def test_writes_empty_input_and_refuses_to_overwrite(spark, tmp_path):
    args = (
        corpus.make_documents_df(spark, []),
        str(tmp_path),
        corpus.vocabulary(BYTES),
        2,
    )
    write_token_files(*args)
    assert read_documents(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*args)
