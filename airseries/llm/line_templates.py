"""Remove boilerplate lines using log template mining (Drain, He et al. 2017).

Lines are routed through a fixed-depth parse tree, first by token count and then by each leading
token. Lines in the same leaf are generalised into templates, where `<*>` marks a variable field.
Unlike a sequential parser, this implementation counts the tokens at each position, so the result
is independent of row order and no leaf has to be collected in a single task.

Only DataFrame functions are used. Tokens, lines and leaves are compared by 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    get,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from airseries.llm.frames import bind, document_key, lookup, join_document_results
from airseries.sources.scratch import materialize

WILDCARD = "<*>"

# Tokens that are always masked as variables: numbers, dates, ids, email addresses and URLs.
_VARIABLE_TOKEN_PATTERN = "[0-9@]|://"
# Maximum size of the frequent-leaf bitmap in 64-bit words, regardless of corpus size.
_FILTER_WORDS = 1 << 20


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 10,
    leading_tokens: int = 3,
    similarity: float = 0.5,
    keep_first: bool = False,
) -> DataFrame:
    """Remove the lines matched by `find_recurring_lines` from `text`, leaving the rest unchanged.

    With `keep_first`, a template's lines are retained in the matching document with the lowest
    `doc_id` and in its exact duplicates, so no content is removed from the corpus entirely.

    Adds `n_lines`, `n_dropped_lines` and the sorted `templates` that were dropped. All rows are
    returned, including duplicates and null ids. Null text stays null and has zero lines; text with
    all lines removed becomes an empty string. Long lines are not truncated.
    """
    recurring_lines = find_recurring_lines(
        docs, min_documents, leading_tokens, similarity
    )
    if keep_first:
        recurring_lines = recurring_lines.filter(
            col("document.text_hash") != col("first_document.text_hash")
        )
    doc_matches = recurring_lines.groupBy("document").agg(
        collect_set("line_no").alias("line_nos"),
        collect_set("template").alias("templates"),
    )

    def build_output_columns(matches: Column) -> dict[str, Column]:
        def remove_matched_lines(lines: Column) -> Column:
            retained_line_nos = array_except(
                sequence(lit(0), size(lines) - 1), matches["line_nos"]
            )
            return array_join(
                transform(sort_array(retained_line_nos), lambda i: lines[i]), "\n"
            )

        lines = split("text", "\n")
        return {
            "text": when(matches.isNull(), col("text")).otherwise(
                bind(lines, remove_matched_lines)
            ),
            "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
            "n_dropped_lines": coalesce(array_size(matches["line_nos"]), lit(0)).cast(
                "long"
            ),
            "templates": coalesce(sort_array(matches["templates"]), array()),
        }

    return join_document_results(docs, doc_matches, build_output_columns)


def find_recurring_lines(
    docs: DataFrame,
    min_documents: int = 10,
    leading_tokens: int = 3,
    similarity: float = 0.5,
) -> DataFrame:
    """Find lines whose template occurs in at least `min_documents` distinct texts.

    Exact duplicates count once, so a widely copied article is not treated as boilerplate.
    `similarity` is the minimum fraction of tokens after the first `leading_tokens` that a template
    retains. Lines with no letters outside variable tokens, such as blank lines and rows of
    numbers, have no template.

    Returns `document` (see `document_key`), zero-based `line_no`, `template`, and the template's
    `n_documents` and `first_document`.
    """
    if min_documents < 2 or leading_tokens < 1 or not 0 <= similarity <= 1:
        raise ValueError(
            "Expected min_documents >= 2, leading_tokens >= 1, similarity in [0, 1]"
        )
    lines = _filter_frequent_leaves(_parse_lines(docs, leading_tokens), min_documents)
    lines = lines.select(
        "document", "line_no", "leaf", _tokenize_and_mask(col("line")).alias("tokens")
    )
    lines = materialize(lines.withColumn("form", xxhash64("tokens")))
    templates = _extract_templates(lines, min_documents, leading_tokens, similarity)
    matched_lines = materialize(
        lookup(lines.select("document", "line_no", "form"), templates, "form")
    )
    recurring_templates = (
        matched_lines.groupBy("template", "document.text_hash")
        .agg(F.min("document").alias("document"))
        .groupBy("template")
        .agg(count("*").alias("n_documents"), F.min("document").alias("first_document"))
        .filter(col("n_documents") >= min_documents)
    )
    return lookup(matched_lines, recurring_templates, "template").select(
        "document", "line_no", "template", "n_documents", "first_document"
    )


def _tokenize_and_mask(line: Column) -> Column:
    return transform(
        split(line, " "),
        lambda token: when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(
            token
        ),
    )


def _parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Split documents into whitespace-normalised lines and assign each to a parse tree leaf."""
    normalized_text = regexp_replace("text", r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")
    lines = docs.select(
        document_key().alias("document"), normalized_text.alias("spaced")
    ).select("document", posexplode(split("spaced", "\n")).alias("line_no", "line"))
    line = trim("line")
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    leaf_hash = xxhash64(
        n_spaces, _tokenize_and_mask(substring_index(line, " ", leading_tokens))
    )
    return lines.select(
        "document", "line_no", line.alias("line"), leaf_hash.alias("leaf")
    )


def _filter_frequent_leaves(lines: DataFrame, min_documents: int) -> DataFrame:
    """Drop lines from leaves too small to yield a template, to avoid shuffling most prose.

    Frequent leaves are stored in a fixed-size, single-hash Bloom filter. False positives only add
    work, because exact counts are computed downstream.
    """
    word_index = pmod(shiftright("leaf", 6), lit(_FILTER_WORDS))
    bit_mask = expr("shiftleft(1L, int(leaf & 63))")
    frequent_leaves = (
        lines.groupBy("leaf").count().filter(col("count") >= min_documents)
    )
    bitmap = frequent_leaves.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return lines.join(broadcast(bitmap), is_set, "left_semi")


def _extract_templates(
    lines: DataFrame, min_documents: int, leading_tokens: int, similarity: float
) -> DataFrame:
    """Extract a template for each distinct line that shares enough tokens with others in its leaf.

    A token's support is the number of lines in the leaf with that token at the same position.
    Each line retains its top-k tokens by support, with k determined by `similarity`, plus any with
    more than half the support of the k-th token. The remaining tokens become wildcards.
    """
    distinct_lines = materialize(
        lines.filter(exists("tokens", lambda token: token.rlike(r"\p{L}")))
        .groupBy("form", "leaf", "tokens")
        .agg(count_distinct("document.text_hash").alias("texts"))
    )
    token_positions = distinct_lines.select(
        "form", "leaf", "texts", size("tokens").alias("width"), posexplode("tokens")
    ).withColumn("slot", xxhash64("leaf", "pos", "col"))
    token_support = (
        token_positions.groupBy("slot")
        .agg(F.sum("texts").alias("support"))
        .filter(col("support") >= min_documents)
    )
    token_struct = struct("pos", col("col").alias("token"), "support")
    lines_with_support = (
        lookup(token_positions, token_support, "slot", "left")
        .groupBy("form", "width")
        .agg(sort_array(collect_list(token_struct)).alias("fields"))
    )
    n_leading = least("width", lit(leading_tokens))
    n_required = n_leading + ceil((col("width") - n_leading) * similarity).cast("int")
    kth_support = get(sort_array("fields.support", asc=False), n_required - 1)
    template_tokens = transform(
        "fields",
        lambda f: when(2 * f["support"] > col("weakest"), f["token"]).otherwise(
            WILDCARD
        ),
    )
    # Exploding drops lines with too few frequent tokens and evaluates `weakest` only once.
    return lines_with_support.select(
        "form", "fields", explode(array_compact(array(kth_support))).alias("weakest")
    ).select("form", array_join(template_tokens, " ").alias("template"))
