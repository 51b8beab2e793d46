"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct, transform, xxhash64

from airseries.sources.scratch import materialize

FieldBuilder = Callable[[Column], dict[str, Column]]


def select_id_and_text(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select `doc_id` (cast to long), `text` and any extra named expressions."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    return docs.select(col("doc_id").cast("long").alias("doc_id"), "text", *aliased)


def nest_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the rest in a struct so results cannot overwrite it."""
    return select_id_and_text(
        docs, row=struct("*").withField("text", lit(None).cast("string"))
    )


def unnest_columns(nested: DataFrame) -> DataFrame:
    """Restore only the columns passed to `nest_columns`, using the current `text`."""
    return nested.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def document_key(text_hash: Column | None = None) -> Column:
    """Build a document key that handles duplicate and null ids. It sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        col("doc_id").cast("long").alias("doc_id"),
        (xxhash64("text") if text_hash is None else text_hash).alias("text_hash"),
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of per element inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def with_derived_columns(
    docs: DataFrame, value: Column, build_fields: FieldBuilder
) -> DataFrame:
    """Compute `value` once per row, and add the columns that `build_fields` derives from it."""
    temp_col = _temp_column_name(docs)
    return (
        docs.withColumn(temp_col, value)
        .withColumns(build_fields(col(temp_col)))
        .drop(temp_col)
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, build_fields: FieldBuilder
) -> DataFrame:
    """Left join `results` and add the columns `build_fields` derives from the matched row or null.

    `results` must have at most one row per `document_key`, stored in its `document` column.
    """
    temp_col = _temp_column_name(docs)
    nested = results.select(struct("*").alias(temp_col))
    joined = docs.join(nested, document_key() == col(temp_col)["document"], "left")
    return joined.withColumns(build_fields(col(temp_col))).drop(temp_col)


def lookup(
    df: DataFrame, lookup_table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per key to a DataFrame whose join keys may be skewed.

    Adaptive execution splits a skewed join only when both sides come directly from a shuffle.
    An aggregate on the join key does not, so the lookup table is materialised first.
    """
    return df.join(materialize(lookup_table), on, how)


def _temp_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_work{i}") not in existing_names)
