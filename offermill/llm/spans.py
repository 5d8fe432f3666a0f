"""Column expressions over per-row arrays of spans: structs of ``start`` and an exclusive ``end``.

All of them run in subquadratic time in the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    If referenced directly inside a lambda, it would be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def spans_or_empty(spans: Column) -> Column:
    """Return the spans, or an empty array if null."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, returning them in sorted order.

    Starts and ends are sorted independently. A merged span ends wherever the next start is greater
    than the current end.
    """

    def merge_boundaries(boundaries: Column) -> Column:
        starts = boundaries["starts"]
        ends = boundaries["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(pos > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    def sort_boundaries(input_spans: Column) -> Column:
        starts = F.sort_array(input_spans["start"])
        ends = F.sort_array(input_spans["end"])
        return F.struct(starts.alias("starts"), ends.alias("ends"))

    return let(let(spans, sort_boundaries), merge_boundaries)


def between(merged_spans: Column, length: Column) -> Column:
    """Return the gaps, including empty ones, before, between and after ``merge_spans`` output."""
    starts = F.concat(F.array(F.lit(0).cast("long")), merged_spans["end"])
    return F.zip_with(
        starts, F.concat(merged_spans["start"], F.array(length.cast("long"))), span
    )


def total_span_length(merged_spans: Column) -> Column:
    """Return the total length of the spans produced by ``merge_spans``."""
    return F.aggregate(
        merged_spans, F.lit(0).cast("long"), lambda acc, x: acc + span_length(x)
    )


def span_length(span_col: Column) -> Column:
    return span_col["end"] - span_col["start"]


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums of integers by adding shifted copies at doubling offsets."""

    def add_shifted(sums: Column, level: Column) -> Column:
        shift = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - shift), F.lit(0))
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(levels, values.cast("array<bigint>"), add_shifted)

    return let(numbers, scan)
