"""Detect licences by matching digests of normalised text.

Documents and catalogue entries are normalised the same way, then hash-joined on SHA-256 digests.
Matching is exact apart from formatting: a single changed word, such as an added "not", prevents a
match. Only each document's digest and matches are shuffled, never its text.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    inline_outer,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from airseries.llm.frames import bind, document_key
from airseries.llm.license_texts import iter_known_texts

# Granularities at which a document is matched, from widest to narrowest.
SCOPES = ("text", "paragraph", "line")

# Equivalent spellings, mapped to their canonical form.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
}
# Comment markers and other decoration at the start or the end of a line.
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}©\n]*+"
_COPYRIGHT_PATTERN = (
    r"(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{])|©|c\)[ \t]*\d{4}).{0,200}$"
    rf"(?:\n{_LINE_PREFIX_PATTERN}all rights reserved{_LINE_PREFIX_PATTERN}$)?"
)
_LIST_NUMBER_PATTERN = r"\d{1,2}[.)][ \t]"


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in licence catalogue with `license` and `text` columns."""
    identifiers, texts = zip(*iter_known_texts())
    return spark.createDataFrame(pa.table({"license": identifiers, "text": texts}))


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, paragraphs and lines against `catalogue`.

    The catalogue has `license` and `text` columns and defaults to the built-in one. Matching
    ignores case, punctuation, whitespace, list numbers, copyright lines and spelling variants.

    Returns `doc_id`, `text_digest`, sorted `licenses`, `n_licenses` and `match_scope` (the widest
    matching scope in `SCOPES`, or null). A full-text match overrides paragraph and line matches.

    Null and empty texts never match, on either side of the join. Long texts are not truncated.
    Rows are deduplicated by id and text, with null treated as a regular id. All licences sharing
    a matched text are listed. Empty input returns no rows.
    """
    if catalogue is None:
        catalogue = builtin_catalogue(docs.sparkSession)
    license_digests = catalogue.select(
        "license", _digest(_normalize_text(col("text"))).alias("digest")
    ).filter(col("license").isNotNull() & (col("digest") != _digest(lit(""))))
    segment_digests = docs.select(
        document_key().alias("document"),
        bind(_normalize_text(col("text")), _digests_by_scope).alias("units"),
    ).select("document", inline_outer("units"))
    is_full_text = col("scope") == 0
    is_match = col("license").isNotNull()
    doc_matches = (
        segment_digests.join(license_digests, "digest", "left")
        .groupBy("document")
        .agg(
            F.max(when(is_full_text, col("digest"))).alias("text_digest"),
            F.min(when(is_match, col("scope"))).alias("scope"),
            collect_set(when(is_full_text, col("license"))).alias("as_whole"),
            collect_set("license").alias("anywhere"),
        )
    )
    licenses = sort_array(
        when(is_full_text, col("as_whole")).otherwise(col("anywhere"))
    )
    return doc_matches.select(
        "document.doc_id",
        "text_digest",
        licenses.alias("licenses"),
        size(licenses).cast("long").alias("n_licenses"),
        get(lit(list(SCOPES)), "scope").alias("match_scope"),
    )


def _normalize_text(text: Column) -> Column:
    """Normalise text to letters, digits and newlines, so "sub-license" matches "sublicense"."""
    lowered = lower(coalesce(text, lit("")))
    stripped = regexp_replace(
        lowered,
        rf"(?md)^{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})",
        "",
    )
    normalized = regexp_replace(
        replace(stripped, lit("&"), lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )
    for variant, standard in _SPELLING_VARIANTS.items():
        normalized = replace(normalized, lit(variant), lit(standard))
    return normalized


def _digest(canonical: Column) -> Column:
    return sha2(replace(canonical, lit("\n")), 256)


def _digests_by_scope(canonical: Column) -> Column:
    def hash_segments(scope: int, segments: Column) -> Column:
        return transform(
            segments,
            lambda segment: struct(
                lit(scope).alias("scope"), _digest(segment).alias("digest")
            ),
        )

    segments_by_scope = (
        array(canonical),
        split(canonical, "\n\n"),
        split(canonical, "\n"),
    )
    return concat(
        *(
            hash_segments(scope, segments)
            for scope, segments in enumerate(segments_by_scope)
        )
    )
