import random
import re

import pytest
from pyspark.sql.functions import col, lit, when

from airseries.llm.passage_dedup import remove_repeats
from tests.llm import corpus
from tests.llm.corpus import make_sentence


def run_passage_dedup(spark, rows, **options):
    docs = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    return corpus.collect_and_check_passthrough(remove_repeats(docs, **options))


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(0)
    formatters = [str, str.upper, lambda line: f"  {line.replace(' ', ', ')}!"]
    lines = [make_sentence(seed, 2 + seed % 5) for seed in range(25)]
    rows = [
        (i, "\n".join(rng.choice(formatters)(rng.choice(lines)) for _ in range(6)))
        for i in range(40)
    ]
    seen, expected = set(), {}
    for doc_id, text in rows:
        expected[doc_id] = ""
        for line in text.splitlines(keepends=True):
            words = tuple(re.findall(r"\w+", line.lower()))
            expected[doc_id] += line if len(words) < 3 or words not in seen else ""
            seen.add(words)
    actual = run_passage_dedup(spark, rows, min_line_words=3, passage_words=None)
    assert {row["doc_id"]: row["text"] for row in actual} == expected


def test_removes_inline_duplicate_passage_at_original_offsets(spark):
    passages = [make_sentence(1_000 + i, 50 + 3 * i) for i in range(10)]
    rows = [
        (
            i,
            f"😀 {make_sentence(i, 5 + i)} {passages[i % 10]} {make_sentence(100 + i, 9)}",
        )
        for i in range(30)
    ]
    for row in run_passage_dedup(spark, rows):
        original = rows[row["doc_id"]][1]
        passage = passages[row["doc_id"] % 10]
        if row["doc_id"] < 10:
            assert (row["text"], row["removed_spans"]) == (original, [])
            continue
        (span,) = row["removed_spans"]
        removed = original[span["start"] : span["end"]]
        prefix, suffix = passage.split(removed)
        assert len(prefix.split()) < 12 and len(suffix.strip(".").split()) < 12
        assert row["text"] == original.replace(removed, "")
        assert (row["n_removed_spans"], row["n_removed_chars"]) == (1, len(removed))


def test_dedup_prioritizes_by_rank_then_id_with_nulls_last(spark):
    rows = [(doc_id, make_sentence(0, 25)) for doc_id in (None, 1, 2, 3, 4)]
    rank = when(col("doc_id") >= 3, 0).when(col("doc_id") == 2, 1)
    assert [row["doc_id"] for row in run_passage_dedup(spark, rows) if row["text"]] == [
        1
    ]
    assert [
        row["doc_id"]
        for row in run_passage_dedup(spark, rows, rank=rank)
        if row["text"]
    ] == [3]


@pytest.mark.parametrize("partitions", [1, 2])
def test_duplicate_row_with_different_rank_keeps_text(spark, partitions):
    crawls = spark.range(0, 2, 1, partitions).withColumns({"doc_id": lit(1)})
    result = remove_repeats(
        crawls.withColumn("text", lit(make_sentence(0, 60))), rank=col("id")
    )
    assert [row.text for row in result.collect()] == [make_sentence(0, 60)] * 2


def test_deduplicates_only_long_lines_within_document(spark):
    long_line = make_sentence(0, 25)
    short_line = make_sentence(1, 12)
    (row,) = run_passage_dedup(
        spark, [(1, f"{long_line}\n{short_line}\n{long_line}\n{short_line}")]
    )
    assert row["text"] == f"{long_line}\n{short_line}\n{short_line}"


def test_edge_case_rows_without_duplicate_passages_are_unchanged(spark):
    rows = corpus.make_edge_case_rows()
    actual = run_passage_dedup(spark, rows)
    assert corpus.sort_rows(
        (row["doc_id"], row["text"]) for row in actual
    ) == corpus.sort_rows(rows)
    assert {row["n_removed_chars"] for row in actual} == {0}


def test_handles_empty_input_and_null_text(spark):
    assert run_passage_dedup(spark, []) == []
    assert run_passage_dedup(spark, [(1, None)])[0]["removed_spans"] == []


def test_clears_text_of_later_duplicates_of_short_document(spark):
    text = f"{make_sentence(0, 4)}\n{make_sentence(1, 3)}"
    rows = [
        (3, text),
        (1, text),
        (1, text),
        (2, f" {text.upper()}!"),
        (4, f"{text} more"),
    ]
    actual = [(row["doc_id"], row["text"]) for row in run_passage_dedup(spark, rows)]
    assert sorted(actual) == [
        (1, text),
        (1, text),
        (2, ""),
        (3, ""),
        (4, f"{text} more"),
    ]
