"""Column expressions for text spans, using only built-in functions.

A span is a struct of zero-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive).
All operations are row-local, and none is quadratic in the text length or the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.evaluation import evaluate_once


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running sum or maximum of non-negative integers, doubling the stride each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(numbers: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(numbers), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), numbers, scan_step)

    return evaluate_once(values, scan)


def find_regex_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of the leftmost, non-overlapping matches whose text satisfies ``predicate``.

    Spark has no function that returns all match offsets, so they are derived by splitting on the
    pattern and measuring the gaps. That second regex pass only runs if some match is accepted.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.array_compact(
            F.zip_with(matches, prefix_scan(lengths, lambda a, b: a + b), to_span)
        )

    def to_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.when(
            predicate(match), F.struct(start.alias("start"), end.alias("end"))
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(
            F.exists(matches, predicate), locate_matches(matches)
        ).otherwise(F.array()),
    )


def cumulative_max_ends(spans: Column) -> Column:
    """Return the running maximum ``end`` of spans sorted by start, with a leading zero."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each span, or each group of overlapping spans, with ``placeholder``."""

    def rebuild_text(row: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(row["characters"], start + 1, end - start), "")

        def get_preceding_text(span: Column, i: Column) -> Column:
            prev_max_end = row["reach"][i]
            return F.when(
                span["start"] >= prev_max_end, slice_text(prev_max_end, span["start"])
            )

        suffix = slice_text(F.element_at(row["reach"], -1), F.size(row["characters"]))
        return F.array_join(
            F.array_append(F.transform(row["spans"], get_preceding_text), suffix),
            placeholder,
        )

    def redact_sorted(sorted_spans: Column) -> Column:
        row = F.struct(
            F.split(text, "").alias("characters"),
            sorted_spans.alias("spans"),
            cumulative_max_ends(sorted_spans).alias("reach"),
        )
        return F.when(
            F.size(sorted_spans) > 0, evaluate_once(row, rebuild_text)
        ).otherwise(text)

    def select_offsets(span: Column) -> Column:
        return F.struct(span["start"].alias("start"), span["end"].alias("end"))

    return evaluate_once(
        F.sort_array(F.transform(spans, select_offsets)), redact_sorted
    )


def format_spans(spans: Column) -> Column:
    """Format spans that have a ``kind`` field as comma-separated ``kind:start:end`` entries."""
    parts = F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
    )
    return F.array_join(parts, ",")
