"""Test that name collisions between input and output columns do not affect the result."""

from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from airseries.llm.decontamination import find_contamination
from airseries.llm.licenses import scan_licenses
from airseries.llm.line_templates import drop_template_lines
from airseries.llm.lm_scoring import TrainingConfig, score_documents
from airseries.llm.packing import pack_by_retrieval
from airseries.llm.passage_dedup import remove_repeats
from airseries.llm.quality_classifier import fit_grader, grade_documents
from airseries.llm.quality_rules import clean_lines
from airseries.llm.simhash import near_duplicate_classes
from tests.llm import corpus


def overlap_with_itself(docs):
    return find_contamination(docs, docs.withColumnRenamed("doc_id", "item_id"))


def grades(docs):
    return grade_documents(
        docs, fit_grader(docs, docs.withColumn("grade", col("doc_id"))), 1
    )


def pieces(docs):
    return pack_by_retrieval(docs, corpus.vocabulary("word_bpe_49k.json"), 2)


def scores(docs):
    return score_documents(docs, lit(False), TrainingConfig(averagings=0))


@pytest.mark.parametrize(
    "operator",
    [
        clean_lines,
        partial(drop_template_lines, min_documents=2),
        remove_repeats,
        near_duplicate_classes,
        scan_licenses,
        overlap_with_itself,
        grades,
        pieces,
        scores,
    ],
)
def test_output_columns_overwrite_conflicting_input_columns(spark, operator):
    rows = [
        (i, f"{corpus.make_sentence(9, 25)}\n{corpus.make_sentence(i, 9)}")
        for i in (0, 1)
    ]
    docs = corpus.make_documents_df(spark, rows)
    expected = operator(docs)
    conflicting_columns = {
        name: lit("old") for name in expected.columns if name not in docs.columns
    }
    actual = operator(docs.withColumns(conflicting_columns))
    assert actual.schema.simpleString() == expected.schema.simpleString()
    assert corpus.sort_rows(corpus.collect_records(actual)) == corpus.sort_rows(
        corpus.collect_records(expected)
    )
