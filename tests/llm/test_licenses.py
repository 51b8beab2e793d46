import textwrap
from importlib.resources import files

from airseries.llm import queries
from airseries.llm.license_texts import ALL_RIGHTS_RESERVED, TEXTS, iter_known_texts
from airseries.llm.licenses import scan_licenses
from tests.llm import corpus
from tests.llm.corpus import make_sentence


def collect_license_matches(spark, texts, catalog=None):
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, list(enumerate(texts)))
    )
    matches = scan_licenses(docs, catalog).orderBy("doc_id").collect()
    assert all(row.n_licenses == len(row.licenses) for row in matches)
    return [(row.licenses, row.match_scope) for row in matches]


def test_each_known_text_matches_only_its_own_license(spark):
    license_ids, texts = zip(*iter_known_texts())
    assert collect_license_matches(spark, texts) == [
        ([license_id], "text") for license_id in license_ids
    ]


def test_matching_ignores_formatting_spelling_variants_and_copyright_lines(spark):
    # The copyright holders are fictional.
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    variants = [
        f"The MIT Licence\r\n\r\nCopyright (c) 2019 Ada Example\r\n{mit.upper()}",
        textwrap.indent(f"© Example Ltd\n{textwrap.fill(mit, 37)}", " * "),
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“"),
    ]
    bulleted = (
        bsd.replace("1. ", "* ").replace("2. ", "* ").replace("HOLDER OR", "OWNER OR")
    )
    assert collect_license_matches(
        spark, [*variants, f"(C) 2001 Example\nAll rights reserved.\n{bulleted}"]
    ) == [
        *[(["MIT"], "text")] * 3,
        (["BSD-3-Clause"], "text"),
    ]


def test_modified_texts_and_license_mentions_do_not_match(spark):
    texts = [
        TEXTS["MIT"].replace("hereby granted", "hereby not granted"),
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 3.0.",
        "Copyright 2020 Example",
    ]
    assert collect_license_matches(spark, texts) == [([], None)] * 4


def test_detects_notices_embedded_in_longer_texts(spark):
    texts = [
        f"{make_sentence(1, 30)}\n{TEXTS['MPL-2.0']}\n{make_sentence(2, 30)}",
        f"Licensed under CC BY-NC 4.0.\n{make_sentence(3, 30)}\nAll rights reserved.",
    ]
    assert collect_license_matches(spark, texts) == [
        (["MPL-2.0"], "paragraph"),
        (["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED], "line"),
    ]


def test_custom_catalog_allows_duplicates_and_nulls(spark):
    entries = [("A", "Do as you like"), ("B", "do AS you like!")]
    entries += [("C", None), (None, "x"), ("D", "")]
    catalog = spark.createDataFrame(entries * 2, "license string, text string")
    assert collect_license_matches(
        spark, ["Do, as you like.", "x", "", None], catalog
    ) == [
        (["A", "B"], "text"),
        *[([], None)] * 3,
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = scan_licenses(
        corpus.make_documents_df(spark, corpus.make_edge_case_rows())
    ).collect()
    expected = [doc_id for doc_id, _ in set(corpus.make_edge_case_rows())]
    assert corpus.sort_rows(row.doc_id for row in actual) == corpus.sort_rows(expected)
    assert all(len(row.text_digest) == 64 and not row.licenses for row in actual)
    assert collect_license_matches(spark, []) == []


def test_catalog_lookup_uses_broadcast_hash_join(spark, small):
    assert "BroadcastHashJoin" in corpus.get_physical_plan(
        queries.license_digest_scan(spark, small)
    )


def test_long_licenses_match_on_full_text(spark):
    names = [
        "Apache-2.0",
        "CC-BY-SA-4.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    license_dir = files("airseries.llm") / "full_licenses"
    texts = [
        (license_dir / f"{name}.txt").read_text(encoding="utf-8") for name in names
    ]
    texts.append(texts[0].partition("APPENDIX: How to apply")[0])
    commented = [textwrap.indent(text.upper(), "# ") for text in texts]
    assert collect_license_matches(spark, commented) == [
        ([name], "text") for name in [*names, "Apache-2.0"]
    ]
