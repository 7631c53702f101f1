"""Spans of pattern matches as columns, and their compact text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_spans(text: Column, pattern: str, matches: Column) -> Column:
    """Where ``matches`` (all matches of ``pattern`` in ``text``) lie: array of (start, end, value).

    Offsets count code points and ``end`` is exclusive. The text between the
    matches gives their places: each starts where the pieces and matches
    before it end.
    """
    between = F.split(text, pattern, -1)
    placed = F.aggregate(
        F.arrays_zip(matches.alias("m"), F.slice(between, F.lit(1), F.size(matches)).alias("b")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["b"]) + F.length(x["m"])).alias("at"),
            F.array_append(
                acc["out"],
                F.struct(
                    (acc["at"] + F.length(x["b"])).alias("start"),
                    (acc["at"] + F.length(x["b"]) + F.length(x["m"])).alias("end"),
                    x["m"].alias("value"),
                ),
            ).alias("out"),
        ),
        lambda acc: acc["out"],
    )
    return F.when(F.size(matches) > 0, placed).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
