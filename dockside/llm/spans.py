"""Places of regular expressions in texts, as built-in DataFrame expressions.

A span is a struct of start, order, kind, end and hit. Positions count code
points from 0, the end is exclusive. ``order`` ranks kinds that start at the
same place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,order:int,kind:string,end:int,hit:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def found(text: Column, pattern: Column | str, kind: Column | str, order: Column | int) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in ``text``, as spans.

    The matches and the pieces between them alternate, so their lengths give
    the positions. The text may be empty but not null, a match never is empty.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    kind = F.lit(kind) if isinstance(kind, str) else kind
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))

    def step(acc: Column, piece: Column) -> Column:
        start = acc["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), kind.alias("kind"), end.alias("end"), piece["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.when(piece["hit"].isNull(), acc["out"]).otherwise(F.concat(acc["out"], F.array(span))).alias("out"))

    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), no_spans().alias("out")), step, lambda acc: acc["out"])
    return F.when(F.regexp_like(text, pattern), walked).otherwise(no_spans())


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def replaced(text: Column, spans: Column, instead: Column) -> Column:
    """The text with each sorted span replaced by ``instead[kind]``.

    Of overlapping spans the first gives the replacement; all are covered.
    """
    def step(acc: Column, s: Column) -> Column:
        apart = s["start"] >= acc["at"]
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(apart, F.concat(acc["out"], gap, F.element_at(instead, s["kind"]))).otherwise(acc["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
