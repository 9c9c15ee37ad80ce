"""Relational algebra on DataFrames.

Selections and projections are narrow (no shuffle) and push down to the scan.
Set operations compare whole rows; ``compare_sets`` tags both inputs and
groups once on the row, so union, intersection and difference come from a
single shuffle instead of one per operation. Joins are plain equi-joins that
Catalyst plans as broadcast, sort-merge or shuffled-hash joins; adaptive
execution splits skewed join keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_equal(df: DataFrame, **values) -> DataFrame:
    """Whole rows matching every ``column = value``; a null never matches.

    Plain equalities, so the scan receives them as pushed filters.
    """
    cond = F.lit(True)
    for column, value in values.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.filter(cond)


def select_below(df: DataFrame, column: str, bound) -> DataFrame:
    """Whole rows whose ``column`` is strictly below ``bound``."""
    return df.filter(F.col(column) < F.lit(bound))


def select_cases(df: DataFrame, cases: Sequence[tuple[str, Column]], label: str = "section") -> DataFrame:
    """Label each row with the first case whose predicate holds; drop rows matching none.

    All cases are evaluated in one scan.
    """
    expr = None
    for name, predicate in cases:
        expr = F.when(predicate, F.lit(name)) if expr is None else expr.when(predicate, F.lit(name))
    return df.withColumn(label, expr).filter(F.col(label).isNotNull())


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The given columns of every row; duplicates are kept (bag projection)."""
    return df.select(*columns)


def compare_sets(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of ``a`` and ``b`` with flags ``in_a`` and ``in_b``.

    Rows compare on all ``columns`` with nulls equal. One aggregation
    (partially combined map-side) gives the membership of every distinct row.
    """
    cols = list(columns or a.columns)
    tagged = (a.select(*cols, F.lit(True).alias("_a"), F.lit(False).alias("_b"))
              .unionByName(b.select(*cols, F.lit(False).alias("_a"), F.lit(True).alias("_b"))))
    return tagged.groupBy(*cols).agg(F.max("_a").alias("in_a"), F.max("_b").alias("in_b"))


def compare_tagged(rows: DataFrame, side: str, a_value: str, b_value: str,
                   columns: Sequence[str]) -> DataFrame:
    """Like ``compare_sets`` for rows of both inputs in one frame, told apart by ``side``.

    Both inputs come from one scan, and one aggregation gives the flags.
    """
    return rows.groupBy(*columns).agg(F.max(F.col(side) == a_value).alias("in_a"),
                                      F.max(F.col(side) == b_value).alias("in_b"))


def operations_from_flags(flags: DataFrame, cols: Sequence[str], op_col: str = "op") -> DataFrame:
    """Expand ``in_a``/``in_b`` flags into ``(op, row)`` rows for the three operations."""
    ops = F.array(F.lit("union"),
                  F.when(F.col("in_a") & F.col("in_b"), F.lit("intersection")),
                  F.when(F.col("in_b") & ~F.col("in_a"), F.lit("difference")))
    return flags.select(F.explode(F.filter(ops, lambda x: x.isNotNull())).alias(op_col), *cols)


def set_operations(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None,
                   op_col: str = "op") -> DataFrame:
    """``(op, row)`` for union, intersection and difference ``b - a`` in one pass.

    ``op`` is ``'union'`` for rows in either input, ``'intersection'`` for rows in
    both and ``'difference'`` for rows of ``b`` absent from ``a``.
    """
    cols = list(columns or a.columns)
    return operations_from_flags(compare_sets(a, b, cols), cols, op_col)


def set_union(a: DataFrame, b: DataFrame) -> DataFrame:
    return compare_sets(a, b).drop("in_a", "in_b")


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    return compare_sets(a, b).filter("in_a AND in_b").drop("in_a", "in_b")


def set_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that are not in ``b`` (not the bag difference)."""
    return compare_sets(a, b).filter("in_a AND NOT in_b").drop("in_a", "in_b")


def natural_join(left: DataFrame, right: DataFrame, on: Sequence[str] | None = None,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Inner equi-join on the shared (or given) columns; repeated keys give every pair."""
    keys = list(on or [c for c in left.columns if c in right.columns])
    joined = left.join(right, keys, "inner")
    return joined.select(*columns) if columns else joined


def latest_per_key(df: DataFrame, key: str, order: str, payload: Sequence[str]) -> DataFrame:
    """One row per key: the payload of the row with the largest ``order`` value.

    ``max_by`` is a plain aggregate, so the work is combined map-side and a
    key with many rows never gathers them in one place.
    """
    winner = F.max_by(F.struct(order, *payload), F.col(order)).alias("_w")
    return df.groupBy(key).agg(winner).select(key, *[F.col(f"_w.{c}").alias(c) for c in (order, *payload)])


def keyed_sides(left: DataFrame, right: DataFrame, key: str, order: str,
                left_payload: Sequence[str], right_payload: Sequence[str]) -> DataFrame:
    """Per key, the latest row of each side and each side's row count, in one aggregation.

    Both sides are tagged and grouped once on the key; ``max_by`` keeps the
    payload with the largest ``order`` per side (rows of the other side carry
    a null order and are skipped), so no join is needed and every aggregate
    is combined map-side.
    """
    tagged = (left.select(key, F.col(order).alias("_lo"), F.lit(None).cast("long").alias("_ro"),
                          F.struct(*left_payload).alias("_lp"),
                          F.lit(None).cast(right.select(F.struct(*right_payload)).schema[0].dataType).alias("_rp"))
              .unionByName(right.select(key, F.lit(None).cast("long").alias("_lo"), F.col(order).alias("_ro"),
                                        F.lit(None).cast(left.select(F.struct(*left_payload)).schema[0].dataType)
                                        .alias("_lp"), F.struct(*right_payload).alias("_rp"))))
    return tagged.groupBy(key).agg(F.max_by("_lp", "_lo").alias("left_row"), F.max_by("_rp", "_ro").alias("right_row"),
                                   F.count("_lo").alias("left_rows"), F.count("_ro").alias("right_rows"))


def merge_latest(left: DataFrame, right: DataFrame, key: str, order: str,
                 left_payload: Sequence[str], right_payload: Sequence[str],
                 unmatched: str = "drop", sides: DataFrame | None = None) -> DataFrame:
    """One row per key; on each side the row with the largest ``order`` wins.

    ``unmatched="drop"`` keeps keys present on both sides only;
    ``unmatched="error"`` fails the query when any key is on one side only.
    ``sides`` may pass a ``keyed_sides`` result computed already.
    """
    if unmatched not in ("drop", "error"):
        raise ValueError("unmatched must be 'drop' or 'error'")
    per_key = sides if sides is not None else keyed_sides(left, right, key, order, left_payload, right_payload)
    one_sided = (F.col("left_rows") == 0) | (F.col("right_rows") == 0)
    if unmatched == "error":
        check = F.when(one_sided, F.raise_error(F.concat(F.lit("key on one side only: "), F.col(key).cast("string"))))
        per_key = per_key.filter(F.coalesce(check.cast("boolean"), F.lit(True)))
    else:
        per_key = per_key.filter(~one_sided)
    return per_key.select(key, *[F.col(f"left_row.{c}").alias(c) for c in left_payload],
                          *[F.col(f"right_row.{c}").alias(c) for c in right_payload])


def one_sided_from_sides(sides: DataFrame, key: str, left_name: str = "left",
                         right_name: str = "right") -> DataFrame:
    """Keys of a ``keyed_sides`` result present on exactly one side, with the side and its rows."""
    return (sides.filter((F.col("left_rows") == 0) | (F.col("right_rows") == 0))
            .select(key, F.when(F.col("right_rows") == 0, F.lit(left_name)).otherwise(F.lit(right_name)).alias("side"),
                    F.greatest("left_rows", "right_rows").alias("lines")))


def one_sided_keys(left: DataFrame, right: DataFrame, key: str,
                   left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Keys found on exactly one side, with that side's name and row count."""
    tagged = (left.select(key, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(key, F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    counts = tagged.groupBy(key).agg(F.sum("_l").cast("long").alias("nl"), F.sum("_r").cast("long").alias("nr"))
    return (counts.filter((F.col("nl") == 0) | (F.col("nr") == 0))
            .select(key, F.when(F.col("nr") == 0, F.lit(left_name)).otherwise(F.lit(right_name)).alias("side"),
                    F.greatest("nl", "nr").alias("lines")))


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows in key order, as a global sort (range-partitioned, part files in key order)."""
    return df.orderBy(*keys)
