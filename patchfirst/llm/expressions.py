"""Column expressions for text and spans, using only built-in Spark functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def text_bytes() -> Column:
    return sanitized_text().cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression referenced inside an array function for each element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def merge_spans(spans: Column) -> Column:
    """Sort ``(start, end)`` structs and merge overlapping or adjacent ones. Ends are exclusive."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, a start after the previous end marks a gap.
        def is_gap(position: Column) -> Column:
            return F.coalesce(
                F.get(starts, position) > F.get(ends, position - 1), F.lit(True)
            )

        return F.zip_with(
            F.filter(starts, lambda _, position: is_gap(position)),
            F.filter(ends, lambda _, position: is_gap(position + 1)),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = bind(
        spans, lambda s: F.array(F.sort_array(s["start"]), F.sort_array(s["end"]))
    )
    return bind(sorted_bounds, lambda bounds: merge_sorted(bounds[0], bounds[1]))


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
