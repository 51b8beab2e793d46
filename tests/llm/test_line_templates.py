import re

import pytest

from airseries.llm.line_templates import drop_template_lines, find_recurring_lines
from tests.llm import corpus
from tests.llm.corpus import make_sentence


def run_template_removal(spark, rows, **options):
    docs = corpus.with_conflicting_columns(corpus.make_documents_df(spark, rows))
    return corpus.collect_and_check_passthrough(
        drop_template_lines(docs, min_documents=3, **options)
    )


def make_web_page(i):
    """Build a synthetic page: banner, timestamp, article and a footer with two variable fields."""
    banner = "  Welcome\tto our   site\r" if i % 2 else "Welcome to our site"
    footer = f"This page was edited by {make_sentence(100 + i, 1)} on a {'cold' if i < 3 else i} day"
    return f"{banner}\n2024-01-{i:02} posted at 10:{i:02} today\n\n{make_sentence(i, 30)}\n{footer}\n1 2 3"


def test_templates_replace_variable_fields_with_wildcards(spark):
    actual = run_template_removal(spark, [(i, make_web_page(i)) for i in range(8)])
    assert {row["doc_id"]: row["text"] for row in actual} == {
        i: f"\n{make_sentence(i, 30)}\n1 2 3" for i in range(8)
    }
    expected_templates = [
        "<*> posted at <*> today",
        "This page was edited by <*> on a <*> day",
        "Welcome to our site",
    ]
    assert all(row["templates"] == expected_templates for row in actual)
    assert {(row["n_lines"], row["n_dropped_lines"]) for row in actual} == {(6, 3)}


def test_leaf_can_contain_multiple_templates_and_unmatched_lines(spark):
    lines = [
        f"Please note that prices include tax in {make_sentence(i, 1)}"
        for i in range(4)
    ]
    lines += [
        f"Please note that {make_sentence(i, 1)} is closed on Sundays"
        for i in range(4, 8)
    ]
    lines += [f"Please note that {make_sentence(i, 5)}" for i in range(8, 12)]
    result = find_recurring_lines(
        corpus.make_documents_df(spark, list(enumerate(lines))), min_documents=3
    )
    assert sorted(
        (r.document.doc_id, r.template, r.n_documents) for r in result.collect()
    ) == [
        *((i, "Please note that prices include tax in <*>", 4) for i in range(4)),
        *((i, "Please note that <*> is closed on Sundays", 4) for i in range(4, 8)),
    ]


def test_duplicate_documents_and_repeats_within_document_are_not_boilerplate(spark):
    rows = [(i, make_sentence(0, 20)) for i in range(6)]
    rows += [(7, "Sing it again\n" * 9), (8, "Sing it again")]
    assert {
        (row["doc_id"], row["text"]) for row in run_template_removal(spark, rows)
    } == set(rows)


def test_keep_first_preserves_template_in_first_document_and_its_duplicates(spark):
    rows = [(i, f"Follow us online\n{make_sentence(i % 5, 9)}") for i in range(1, 7)]
    actual = run_template_removal(
        spark, [*rows, (None, "Follow us online")], keep_first=True
    )
    assert {row["doc_id"] for row in actual if row["text"].startswith("Follow")} == {
        1,
        6,
    }


def test_removes_only_boilerplate_from_edge_case_rows(spark):
    banner = "Accept all cookies"
    edge_cases = corpus.make_edge_case_rows()
    rows = [(i, text and f"{banner}\n{text}") for i, text in edge_cases] + [
        (1, f"{banner}\n{banner}")
    ]
    actual = run_template_removal(spark, rows)
    assert corpus.sort_rows(
        (row["doc_id"], row["text"]) for row in actual
    ) == corpus.sort_rows([*edge_cases, (1, "")])
    assert {row["n_lines"] for row in actual if row["text"] is None} == {0}


def test_handles_empty_input(spark):
    assert run_template_removal(spark, []) == []


def test_plan_has_no_python_udfs(spark):
    result = drop_template_lines(
        corpus.make_documents_df(spark, [(i, make_web_page(i)) for i in range(3)]), 3
    )
    assert not re.search("Python|Pandas|Arrow", corpus.get_physical_plan(result))


def test_rejects_invalid_min_documents(spark):
    with pytest.raises(ValueError):
        drop_template_lines(corpus.make_documents_df(spark, []), min_documents=1)
