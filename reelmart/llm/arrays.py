"""Array and span column expressions that run in near-linear time in the array length.

A span is a struct of `start` and `end` that represents a zero-based, half-open interval.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if nested lambdas reference it."""
    return transform(array(value), lambda bound: func(bound))[0]


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(items: Column) -> Column:
        max_exponent = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), items, scan_step)

    return bind_once(values, scan)


def between(items: Column, start: Column, end: Column) -> Column:
    """Return `items[start:end]`. Inside a lambda, `slice` would copy the whole array per call."""
    sliced = transform(sequence(start, end - 1), lambda i: items[i])
    return when(start < end, sliced).otherwise(array())


def merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            sorted_spans, lambda s, i: (i == 0) | (s.start > get(max_ends, i - 1))
        )
        merged_ends = F.filter(
            max_ends,
            lambda end, i: coalesce(get(sorted_spans, i + 1).start > end, lit(True)),
        )
        return zip_with(first_spans, merged_ends, lambda s, end: span(s.start, end))

    def scan_and_merge(sorted_spans: Column) -> Column:
        return bind_once(
            prefix_scan(sorted_spans.end, greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        )

    return bind_once(sort_array(spans), scan_and_merge)


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of disjoint spans, returning 0 for null input."""
    zero = lit(0).cast("long")
    return coalesce(aggregate(spans, zero, lambda acc, s: acc + s.end - s.start), zero)


def split_around_spans(items: Column, spans: Column) -> Column:
    """Return the subarrays before, between and after `spans`, which must be sorted and disjoint."""
    starts = concat(array(lit(0)), spans.end)

    def slice_gaps(bound_items: Column) -> Column:
        ends = concat(spans.start, array(size(bound_items)))
        return zip_with(
            starts, ends, lambda start, end: between(bound_items, start, end)
        )

    return bind_once(items, slice_gaps)
