import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from airseries.llm import queries
from airseries.llm.__main__ import main
from tests.llm import corpus
from tests.llm.corpus import make_sentence
from tests.llm.test_decontamination import compute_expected_overlap
from tests.llm.test_quality_classifier import make_graded_text
from tests.llm.test_simhash import reference_simhash

BANNER = "Welcome to our site"
QUESTION = make_sentence(5_000, 20)


def write_tables(spark, data_dir, rows, labels):
    docs = corpus.make_documents_df(spark, rows).withColumns(
        {"lang": when(col("doc_id") > 50, "en"), "n_chars": length("text").cast("long")}
    )
    tables = {
        "documents": corpus.with_conflicting_columns(docs),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": corpus.make_documents_df(spark, [(1, QUESTION)], "item_id"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir, name):
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [tuple(row.values())[:2] for row in rows]


def test_each_stage_removes_expected_content(spark, tmp_path):
    rows = [(i, f"{BANNER}\n{make_graded_text(i)}") for i in range(240)]
    rows += [
        (300, make_sentence(300, 400)),
        (301, make_sentence(300, 400)),
        (302, f"{make_sentence(300, 400)} more"),
    ]
    rows += [
        (400, f"{make_sentence(400, 60)} {QUESTION}"),
        *corpus.make_edge_case_rows(),
    ]
    labels = [(i, int(i % 3 != 1), int(i % 3 == 0)) for i in range(180)] + [
        (181, None, None)
    ]
    data_dir = write_tables(spark, tmp_path, rows, labels)

    docs = queries.read_table(spark, data_dir, "documents")
    texts_by_stage = [dict(rows)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        assert spark.read.parquet(f"{data_dir}/{name}").schema == docs.schema
        docs = spark.read.parquet(f"{data_dir}/{name}")
        output_rows = corpus.collect_and_check_passthrough(docs)
        assert all(
            row["n_chars"] == len(row["text"])
            for row in output_rows
            if row["text"] is not None
        )
        texts_by_stage.append({row["doc_id"]: row["text"] for row in output_rows})

    dropped_ids = [
        before.keys() - after.keys()
        for before, after in zip(texts_by_stage, texts_by_stage[1:])
    ]
    assert dropped_ids[0] & set(range(900)) == {i for i in range(240) if i % 3 != 2}
    assert dropped_ids[1] == set()
    assert [i for i, text in texts_by_stage[2].items() if BANNER in (text or "")] == [2]
    assert dropped_ids[2] & set(range(900)) == {301, 302}
    assert dropped_ids[3] == {400}
    assert [row["doc_id"] for row in output_rows].count(910) == 1

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    token_ids = corpus.encode_with_reference_tokenizer(
        "word_bpe_49k.json", [row["text"] for row in output_rows]
    )
    assert {chunk.doc_id for chunk in chunks} == texts_by_stage[-1].keys()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )


def test_token_checksums_cover_entire_corpus(spark, small):
    rows = sorted(read_table_rows(small, "documents"))
    expected, offset = [], 0
    for (doc_id, _), token_ids in zip(
        rows,
        corpus.encode_with_reference_tokenizer(
            "byte_bpe_50k.json", dict(rows).values()
        ),
    ):
        checksum = zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in token_ids)
        )
        expected.append((doc_id, offset, len(token_ids), checksum))
        offset += len(token_ids)
    assert (
        sorted(map(tuple, queries.arrow_token_files(spark, small).collect()))
        == expected
    )


def test_overlap_report_hashes_matched_item_ids(spark, small):
    items = read_table_rows(small, "benchmark")
    expected = []
    for doc_id, text in read_table_rows(small, "documents"):
        n_words, n_hit, item_ids, contaminated = compute_expected_overlap(
            text, items, 13
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, contaminated))
    assert any(row[-1] for row in expected)
    result = queries.benchmark_overlap(spark, small).drop("hit_spans")
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_fingerprints_are_reported_in_hexadecimal(spark, small):
    actual = {
        row.doc_id: row.fingerprint
        for row in queries.simhash_classes(spark, small).collect()
    }
    assert actual == {
        i: f"{reference_simhash(text):016x}"
        for i, text in read_table_rows(small, "documents")
    }


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium):
    scores = queries.recurrent_lm_scores(spark, medium).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in scores
    )
    above_baseline = [row.score > row.base_score for row in scores if row.held_out]
    assert sum(above_baseline) > 0.9 * len(above_baseline)


@pytest.mark.parametrize(
    "name",
    [
        "template_line_dedup",
        "repeated_passage_dedup",
        "license_digest_scan",
        "ordinal_quality_grades",
        "retrieval_packing",
    ],
)
@pytest.mark.usefixtures("spark")
def test_cli_output_includes_every_document(small, tmp_path, name):
    main([name, "--tables", small, "--output", str(tmp_path / "out.parquet")])
    assert (
        dict(read_table_rows(tmp_path, "out")).keys()
        == dict(read_table_rows(small, "documents")).keys()
    )
