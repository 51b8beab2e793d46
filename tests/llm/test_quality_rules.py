import random
import re
from collections import Counter

import duckdb

from airseries.llm import queries
from airseries.llm.quality_rules import TEXT_STATISTICS_SQL, clean_lines
from tests.compare import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import make_sentence

STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_stats(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def run_quality_rules(spark, texts):
    result_df = clean_lines(corpus.make_documents_df(spark, list(enumerate(texts))))
    return corpus.collect_records(result_df.orderBy("doc_id"))


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "A", "b", "é#", "<", " ", " ", " ", "\n", "\r\n", " "]
    rows = [
        (i, "".join(rng.choices(fragments, k=5 * i))) for i in range(80)
    ] + corpus.make_edge_case_rows()
    docs_df = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    actual = corpus.collect_and_check_passthrough(clean_lines(docs_df))
    assert corpus.sort_rows(
        (row["doc_id"], *map(row.get, STAT_COLUMNS)) for row in actual
    ) == corpus.sort_rows(
        (doc_id, *compute_expected_stats(text or "")) for doc_id, text in rows
    )
    assert not any(row["kept"] for row in actual if row["base_failed"])
    assert {row["text"] for row in actual if row["doc_id"] in (901, 902)} == {None, ""}


def test_query_matches_reference_sql(spark, small):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{small}/documents.parquet'")
        expected = connection.sql(TEXT_STATISTICS_SQL).to_arrow_table()
    result_df = queries.line_quality_rules(spark, small)
    assert_same_rows(result_df.select(expected.column_names), expected)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", corpus.get_physical_plan(result_df)
    )


def test_each_rule_removes_matching_lines(spark):
    valid_lines = [
        make_sentence(1, 200),
        "",
        "“Is it?”",
        make_sentence(2, 12)[:-1],
        f"Our privacy policy {make_sentence(3, 40)}",
    ]
    # Synthetic web page navigation and boilerplate.
    navigation = ["Home | News | Sport | About us", "» Read more «", "12 comments"]
    boilerplate = [
        "© 2020 Example. All Rights Reserved.",
        "We use cookies to track you.",
    ]
    punctuation = ["A heading without an end", "BUY!!! NOW!!! $$$ cheap ### stuff."]
    lines = navigation + valid_lines[:2] + boilerplate + valid_lines[2:] + punctuation
    (row,) = run_quality_rules(spark, ["\n".join(lines)])
    assert row["text"] == "\n".join(valid_lines)
    counts = (
        row["n_navigation_lines"],
        row["n_boilerplate_lines"],
        row["n_punctuation_lines"],
    )
    assert counts == (3, 2, 2)
    assert row["kept"]


def test_rejects_document_when_removed_fraction_exceeds_threshold(spark):
    body = make_sentence(1, 120)[:699] + "."
    at_threshold, above_threshold = run_quality_rules(
        spark, [f"{body}\n{'x' * 299}", f"{body}\n{'x' * 300}"]
    )
    assert (at_threshold["lost_share"], at_threshold["kept"]) == (0.3, True)
    assert (above_threshold["base_failed"], above_threshold["kept"]) == (False, False)


def test_empty_input_returns_no_rows(spark):
    assert run_quality_rules(spark, []) == []
