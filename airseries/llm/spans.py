"""Utilities for spans: arrays of zero-based, half-open `(start, end)` ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from airseries.llm.frames import bind

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans.

    Starts and ends are sorted independently. There is a gap wherever an end precedes the next start.
    """

    def merge(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(SPANS_SCHEMA)

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return bind(struct(starts.alias("starts"), ends.alias("ends")), merge)


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must be disjoint."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the characters covered by sorted, disjoint spans. Null text stays null."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    segments = zip_with(
        starts, ends, lambda start, end: text.substr(start + 1, end - start)
    )
    return when(size(spans) > 0, array_join(segments, "")).otherwise(text)
