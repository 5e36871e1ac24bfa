"""Spans of regular-expression matches as plain column expressions.

A span is (start, rank, end, kind): code points from 0, end exclusive; rank orders
the kinds. Everything runs inside Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: int, rank: int, end: int, kind: string>"


@dataclass(frozen=True)
class Rule:
    """A kind of match: its pattern in the syntax that Java and Python share.

    ``group`` is handed to ``accept`` as text; matches it turns down are dropped.
    ``needs`` is a character that every match holds, if there is one.
    """

    kind: str
    pattern: str
    group: int = 0
    accept: Callable[[Column], Column] | None = None
    needs: str | None = None


def none() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def find(text: Column, rule: Rule, rank: int, pattern: Column | None = None) -> Column:
    """Spans of a rule's leftmost non-overlapping matches in a text, in order.

    Matches and the text between them alternate, so their lengths give the places.
    """
    pattern = F.lit(rule.pattern) if pattern is None else pattern
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    groups = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else hits
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.transform(hits, F.length).alias("long"), groups.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int, value: string>>").alias("out"))

    def step(state: Column, part: Column) -> Column:
        at = state["at"] + part["gap"]
        end = at + F.coalesce(part["long"], F.lit(0))
        hit = F.struct(at.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(hit)).alias("out"))

    spans = F.filter(F.aggregate(parts, start, step, lambda s: s["out"]), lambda h: h["end"] > h["start"])
    if rule.accept:
        spans = F.filter(spans, lambda h: rule.accept(h["value"]))
    spans = F.transform(spans, lambda h: F.struct(h["start"].alias("start"), F.lit(rank).alias("rank"),
                                                  h["end"].alias("end"), F.lit(rule.kind).alias("kind")))
    there = F.contains(text, F.lit(rule.needs)) if rule.needs else F.regexp_like(text, pattern)
    return F.when(there, spans).otherwise(none())


def together(spans: Sequence[Column]) -> Column:
    """All spans by start, then by rank."""
    return F.array_sort(F.concat(*spans))


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        added = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]),
                         F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(apart, added).otherwise(state["out"]).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))))
