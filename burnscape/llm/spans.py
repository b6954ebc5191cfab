"""Regular-expression matches with their positions, as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:bigint,end:bigint,value:string,before:string>"
NONE = f"array<{SPAN}>"

#: Characters kept from the text before a match, for context words.
CONTEXT_CHARS = 48
#: Values that are combined by growing one array; more of them go to further arrays.
BLOCK = 128
_AFTER_ALL = (1 << 63) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column], kind: str = "bigint") -> Column:
    """The values combined from the first up to each, such as running totals.

    ``combine`` must be associative and give null with a null on its left, or the right
    value.  Arrays can only grow by being copied, so blocks are combined on their own and
    then with what stands before them.
    """

    def grown(part: Column) -> Column:
        last = lambda seen: F.get(seen, F.size(seen) - 1)
        start = F.array().cast(f"array<{kind}>")
        return F.aggregate(part, start, lambda seen, v: F.array_append(seen, F.coalesce(combine(last(seen), v), v)))

    def joined(blocks: Column) -> Column:
        ends = F.transform(blocks, lambda b: F.get(b, F.size(b) - 1))
        raised = lambda before: lambda b, i: F.when(i == 0, b).otherwise(F.transform(b, lambda v: combine(F.get(before, i - 1), v)))
        return let(grown(ends), lambda before: F.flatten(F.transform(blocks, raised(before))))

    def split(all_: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK).cast("int"))
        return let(F.transform(blocks, lambda i: grown(F.slice(all_, i * BLOCK + 1, BLOCK))), joined)

    return let(values, lambda all_: F.when(F.size(all_) > BLOCK, split(all_)).otherwise(grown(all_)))


def find_spans(text: Column, pattern: Column | str, length: Callable[[Column], Column] = F.length) -> Column:
    """Every leftmost, non-overlapping match of ``pattern`` in ``text``.

    A span holds its start and exclusive end in code points (or what ``length`` counts), the
    matched text and the text just before it.  Spark's functions give the matches and the gaps
    between them; adding up their lengths gives the positions, in time linear in the text.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    total = lambda a, b: a + b

    def placed(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
        pieces = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
        return let(pieces, spans)

    def spans(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda p: (length(p["gap"]) + length(p["hit"])).cast("bigint"))
        return F.zip_with(
            pieces,
            running(lengths, total),
            lambda p, end: F.struct(
                (end - length(p["hit"])).alias("start"),
                end.alias("end"),
                p["hit"].alias("value"),
                F.right(p["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
            ),
        )

    none = F.array().cast(NONE)
    return let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda hits: F.when(F.size(hits) > 0, placed(hits)).otherwise(none))


def add_spans(rows: DataFrame, name: str, text: str, pattern: str, needle: str | None = None) -> DataFrame:
    """Add column ``name``: the spans of ``pattern`` in column ``text``, an empty array without any.

    ``needle`` is a literal that every match contains; rows without it skip the expression.
    """
    found = find_spans(F.col(text), pattern)
    if needle is not None:
        found = F.when(F.col(text).contains(needle), found).otherwise(F.array().cast(NONE))
    return rows.withColumn(name, found)


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, in time linear in their number but for sorting."""

    def marked(column: Column, free: bool) -> Column:
        return F.transform(column, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(free).alias("free"), s.alias("span")))

    def kept(order: Column) -> Column:
        reached = running(F.transform(order, lambda s: F.when(s["free"], F.lit(0).cast("bigint")).otherwise(s["end"])), F.greatest)
        back = F.transform(F.reverse(order), lambda s: F.when(s["free"], F.lit(_AFTER_ALL)).otherwise(s["start"]))
        limits = F.zip_with(reached, F.reverse(running(back, F.least)), lambda a, b: F.struct(a.alias("reached"), b.alias("next")))
        clear = lambda s, at: s["free"] & (at["reached"] <= s["start"]) & (at["next"] >= s["end"])
        return F.filter(F.zip_with(order, limits, lambda s, at: F.when(clear(s, at), s["span"])), lambda s: s.isNotNull())

    order = F.array_sort(F.concat(marked(others, False), marked(spans, True)))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), let(order, kept)).otherwise(spans)


def labelled(spans: Column, kind: str, rank: int) -> Column:
    """The spans as (start, rank, end, kind), which sort by start and then by rank."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def written(*groups: Column) -> Column:
    """All labelled spans as ``kind:start:end``, in order, joined by commas."""
    ordered = F.array_sort(F.concat(*groups))
    return F.concat_ws(
        ",", F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    )
