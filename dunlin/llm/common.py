"""Helpers that several corpus operators share.

``spans_of`` finds every match of a pattern with its place in the text, and
``listed`` writes spans as one string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.operators.numbering import free_names

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

SPANS = "array<struct<start:int,end:int,value:string,near:string>>"


def spans_of(df: DataFrame, text: str, patterns: dict[str, str], around: int = 0) -> DataFrame:
    """Add one array per pattern: its leftmost non-overlapping matches in ``text``.

    An element holds ``start`` and ``end`` in code points (end exclusive),
    ``value``, and ``near``: up to ``around`` characters on either side, none
    of which belong to another match of the pattern.
    """
    matches = dict(zip(patterns, free_names(df, *(f"{kind}_matches" for kind in patterns))))
    df = df.withColumns({matches[kind]: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
                         for kind, pattern in patterns.items()})
    none = F.array().cast(SPANS)

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["left"])
        end = start + F.char_length(part["value"])
        near = (F.concat_ws(" ", F.right(part["left"], F.lit(around)), F.left(part["right"], F.lit(around)))
                if around else F.lit(""))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"),
                        near.alias("near"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    def placed(kind: str, pattern: str) -> Column:
        found = F.col(matches[kind])
        # The array of one element binds the split text to a name, so it is split once.
        parts = F.transform(F.array(F.split(text, pattern, -1)), lambda gaps: F.transform(
            found, lambda value, i: F.struct(gaps[i].alias("left"), value.alias("value"),
                                             gaps[i + 1].alias("right"))))[0]
        start = F.struct(F.lit(0).alias("at"), none.alias("found"))
        return F.when(F.size(found) > 0,
                      F.aggregate(parts, start, place, lambda s: s["found"])).otherwise(none)

    df = df.withColumns({kind: placed(kind, pattern) for kind, pattern in patterns.items()})
    return df.drop(*matches.values())


def listed(spans: Column) -> Column:
    """An array of spans with a kind, start and end as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: str, kind: str) -> Column:
    """How many spans of an array column are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def row_keys(key: str, text: str) -> list[Column]:
    """Two hashes, never null, that tell rows apart by key and text."""
    return [F.xxhash64(F.col(key)), F.xxhash64(F.lit(1), F.col(text))]


def keep_counts(df: DataFrame, counts: DataFrame, key: str, text: str) -> DataFrame:
    """Rows of ``df`` as often as ``counts`` says, with the columns of ``df``.

    ``counts`` holds ``key_hash`` and ``text_hash`` (see ``row_keys``), each pair
    once, and ``copies``; other rows go. Where rows repeat key and text, one of
    them stands for all, so their copies are not multiplied. Whole rows are shuffled once.
    """
    a, b, place, copy = free_names(df, "_key_hash", "_text_hash", "_place", "_copy")
    by_key, by_text = row_keys(key, text)
    counts = counts.where(F.col("copies") > 0).select(
        F.col("key_hash").alias(a), F.col("text_hash").alias(b), F.col("copies").alias(copy))
    rows = df.withColumns({a: by_key, b: by_text}).join(counts, [a, b])
    first = Window.partitionBy(a, b).orderBy(a)
    rows = rows.withColumn(place, F.row_number().over(first)).where(F.col(place) == 1)
    rows = rows.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy).cast("int"))))
    return rows.select(*[F.col(f"`{c}`") for c in df.columns])
