"""Finding pattern matches with their positions, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:bigint,end:bigint,value:string,before:string>"

#: Matches whose positions are summed up together. Growing an array copies it, so arrays are kept this short.
BLOCK = 256


def matches(text: Column, pattern: str) -> Column:
    """Leftmost, non-overlapping matches as an array of ``start``, ``end`` (exclusive), ``value`` and ``before``.

    Positions count code points. ``before`` holds up to 40 characters between
    the previous match and this one. The pattern must not match the empty
    string. The text is cut at the matches, so positions are running sums of
    the lengths of pieces and matches: first within blocks of matches, then each
    block is shifted by the length of those before it, so that the time grows
    with the number of matches, not with its square. An empty array stands for
    no match.
    """
    pieces = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def add(done: Column, step: Column) -> Column:
        begin = done["at"] + F.length(step["gap"])
        end = begin + F.length(step["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), step["value"].alias("value"), F.right(step["gap"], F.lit(40)).alias("before"))
        return F.struct(
            F.coalesce(end, begin).alias("at"),
            F.when(step["value"].isNull(), done["found"]).otherwise(F.array_append(done["found"], span.cast(SPAN))).alias("found"),
        )

    steps = F.zip_with(pieces, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    def block(all_steps: Column, i: Column) -> Column:
        return F.aggregate(F.slice(all_steps, i * BLOCK + 1, F.lit(BLOCK)), start, add)

    def shift(done: Column, part: Column) -> Column:
        moved = F.transform(part["found"], lambda s: F.struct((s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["value"], s["before"]).cast(SPAN))
        return F.struct((done["at"] + part["at"]).alias("at"), F.array_append(done["found"], moved).alias("found"))

    # Inside array(...), the steps are computed once and not again for every block.
    blocks = F.transform(F.array(steps), lambda own: F.transform(F.sequence(F.lit(0), F.floor((F.size(own) - 1) / BLOCK).cast("int")), lambda i: block(own, i)))[0]
    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("found"))
    found = F.flatten(F.aggregate(blocks, none, shift, lambda done: done["found"]))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
