"""Line-level cleaning: remove non-prose lines, then evaluate each document by how much was removed.

Runs as a single projection of DataFrame functions, so there is no shuffle and no skew. Words are
delimited by ASCII whitespace and lines by line feeds.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from airseries.llm.frames import bind, with_derived_columns

RULES = ("navigation", "boilerplate", "punctuation")

# Web page link and button labels, matched against the whole line.
_NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "sign in",
    "sign up",
    "log in",
    "log out",
    "contact us",
    "about us",
    "share",
    "print",
)
# Phrases found in legal footers, banners and placeholder text.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
)
_COUNTER_PATTERN = r"\d+ (?:likes?|shares?|comments?|views?)|page \d+ of \d+"
_NAVIGATION_PATTERN = rf"(?i)^[^\p{{L}}\d]*+(?:{'|'.join(_NAVIGATION_LABELS)}|{_COUNTER_PATTERN})[^\p{{L}}\d]*+$"
_BOILERPLATE_PATTERN = f"(?i){'|'.join(_BOILERPLATE_PHRASES)}"
_MENU_SEPARATOR_PATTERN = r"\s[|>»›•·]\s"
_SENTENCE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»)\]]?\s*$"""
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SYMBOL_RUN_PATTERN = r"[#*$%&|<>!?=~^]{2,}"

# DuckDB query that computes the text statistics over a `documents` view.
TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split
), triples AS (
    SELECT doc_id, i, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY i)
), repeated AS (
    SELECT doc_id, i FROM triples WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT j) AS n
    FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS j FROM repeated) GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level rules and the document-level filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    # Longer lines without terminal punctuation are treated as truncated prose.
    fragment_words: int = 10
    # Longer lines with a boilerplate phrase are treated as prose that mentions it.
    boilerplate_words: int = 30
    words_per_menu_item: int = 4
    max_symbol_runs_per_word: float = 0.2


def clean_lines(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove lines that fail a rule from `text` and flag whether the document is `kept`.

    Each removed line is counted in `n_<rule>_lines` for the first rule it fails:

    - navigation: a link label, a counter, or a menu of short items between separators;
    - boilerplate: a short line containing a footer or banner phrase;
    - punctuation: a short fragment without terminal punctuation, or too many symbol runs.

    These columns describe the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier one), `n_repeat_words` (words in a repeated trigram)
    and `base_failed` (the text is too short or too repetitive). A document is `kept` unless
    `base_failed` is true or `lost_share`, the fraction of characters removed, is too high.

    Each row is evaluated independently and without truncation, regardless of its id. Blank lines
    are preserved. Null and empty texts are unchanged, have zero counts and are not kept. A value
    equal to its threshold passes.
    """
    text = coalesce("text", lit(""))
    evaluated_lines = transform(
        split(text, "\n"), lambda line: _evaluate_line(line, limits)
    )

    def build_columns(report: Column) -> dict[str, Column]:
        count_names = [
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ]
        columns = {name: report[name].cast("long") for name in count_names}
        n_words = columns["n_words"]
        n_repeat_words = columns["n_repeat_words"]
        is_repetitive = 100 * n_repeat_words > limits.max_repeat_percent * n_words
        base_failed = (n_words < limits.min_words) | is_repetitive
        removed_fraction = report["lost_chars"] / greatest(length(text), lit(1))
        return columns | {
            "base_failed": base_failed,
            "kept": ~base_failed & (removed_fraction <= limits.max_lost_share),
            "lost_share": removed_fraction,
            **{f"n_{rule}_lines": report[rule].cast("long") for rule in RULES},
            "text": when(col("text").isNotNull(), report["cleaned"]),
        }

    return with_derived_columns(
        docs,
        bind(evaluated_lines, lambda lines: _build_report(text, lines)),
        build_columns,
    )


def _evaluate_line(line: Column, limits: QualityThresholds) -> Column:
    """Return a struct of the line, its words and the first rule it fails (null if none)."""

    def apply_rules(words: Column) -> Column:
        n_words = size(words)

        def has_menu_layout(n_separators: Column) -> Column:
            has_short_items = n_words - n_separators <= limits.words_per_menu_item * (
                n_separators + 1
            )
            return (n_separators >= 2) & has_short_items

        is_menu = bind(
            regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)), has_menu_layout
        )
        is_fragment = (n_words < limits.fragment_words) & ~line.rlike(
            _SENTENCE_END_PATTERN
        )
        is_noisy = (
            regexp_count(line, lit(_SYMBOL_RUN_PATTERN))
            > limits.max_symbol_runs_per_word * n_words
        )
        failed_rule = (
            when(n_words == 0, lit(None))
            .when(line.rlike(_NAVIGATION_PATTERN) | is_menu, "navigation")
            .when(
                (n_words <= limits.boilerplate_words)
                & line.rlike(_BOILERPLATE_PATTERN),
                "boilerplate",
            )
            .when(is_fragment | is_noisy, "punctuation")
        )
        return struct(
            line.alias("line"), words.alias("words"), failed_rule.alias("broken")
        )

    return bind(regexp_extract_all(line, lit(r"\S+"), 0), apply_rules)


def _build_report(text: Column, lines: Column) -> Column:
    def count_failures(rule: str) -> Column:
        return size(F.filter(lines, lambda line: line["broken"] == rule)).alias(rule)

    def compute_metrics(parts: Column) -> Column:
        words = parts["words"]
        non_blank_lines = parts["worded"]
        cleaned = parts["cleaned"]
        return struct(
            size(words).alias("n_words"),
            length(concat_ws("", words)).alias("word_chars"),
            regexp_count(text, lit(_SYMBOL_PATTERN)).alias("n_symbols"),
            (size(non_blank_lines) - size(array_distinct(non_blank_lines))).alias(
                "n_dup_lines"
            ),
            _count_repeated_trigram_words(words).alias("n_repeat_words"),
            (length(text) - length(cleaned)).alias("lost_chars"),
            cleaned.alias("cleaned"),
            *map(count_failures, RULES),
        )

    valid_lines = F.filter(lines, lambda line: line["broken"].isNull())
    parts = struct(
        flatten(lines["words"]).alias("words"),
        F.filter(lines, lambda line: size(line["words"]) > 0)["line"].alias("worded"),
        array_join(valid_lines["line"], "\n").alias("cleaned"),
    )
    return bind(parts, compute_metrics)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count words in repeated trigrams in O(n log n), sorting to make duplicates adjacent."""

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            before = get(trigrams, i - 1)
            after = get(trigrams, i + 1)
            return (trigram["words"] == before["words"]) | (
                trigram["words"] == after["words"]
            )

        starts = F.filter(trigrams, is_duplicate)["first"]
        positions = flatten(transform(starts, lambda i: array(i, i + 1, i + 2)))
        return size(array_distinct(positions))

    def build_trigram(word: Column, i: Column) -> Column:
        # The last two entries have fewer than three words, so they never match another entry.
        trigram = concat_ws(" ", word, get(words, i + 1), get(words, i + 2))
        return struct(trigram.alias("words"), i.alias("first"))

    return bind(sort_array(transform(words, build_trigram)), count_covered_words)
