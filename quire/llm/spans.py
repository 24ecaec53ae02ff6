"""Spans of regular-expression matches, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_spans(text: Column, pattern: str, needs: str | None = None) -> Column:
    """Array of ``(begin, finish, value)`` for the leftmost non-overlapping
    matches of a Java regular expression that matches no empty text.

    Positions count code points; ``finish`` is exclusive. ``needs`` is a cheaper
    expression that every match contains; texts without it aren't searched.
    """
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,finish:int,value:string>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        finish = begin + F.char_length(pair["value"])
        span = F.struct(begin.alias("begin"), finish.alias("finish"), pair["value"].alias("value"))
        return F.struct(finish.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(gaps) - 1), values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    spans = F.aggregate(pairs, start, step, lambda s: s["spans"])
    return F.when(text.rlike(needs or pattern), spans).otherwise(start["spans"])


def spans_text(spans: Column) -> Column:
    """``kind:begin:finish`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["finish"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
