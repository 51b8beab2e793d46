"""Helpers for adding and reshaping columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, stack


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated once, even if later filters use it.

    Catalyst inlines a projected expression into every predicate that references it, so a range
    check would parse each string several times. Wrapping it in a generator prevents the inlining.
    """
    return df.withColumn(name, explode(array(expr)))


def stack_columns(
    key_name: str, value_name: str, columns: dict[str, Column] | dict[int, Column]
) -> Column:
    """Return a generator that unpivots `columns` into one (`key_name`, `value_name`) row per entry."""
    stack_args = (arg for key, column in columns.items() for arg in (lit(key), column))
    return stack(lit(len(columns)), *stack_args).alias(key_name, value_name)
