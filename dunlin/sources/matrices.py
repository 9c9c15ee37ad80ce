"""Parser for sparse matrices stored as coordinate text lines.

A line is valid when it is exactly ``i,j<TAB>v``: ``i`` and ``j`` one or more
ASCII digits (1-based), ``v`` a decimal number with optional sign and
fraction. Cells must lie inside the matrix bounds. A line repeated exactly
counts once; a cell given with two different values is invalid with all its
lines. Absent cells are zero.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_PATTERN = r"^([0-9]+),([0-9]+)\t([+-]?[0-9]+(\.[0-9]+)?)\z"


class ParsedCells(NamedTuple):
    cells: DataFrame      # (i, j, v): one row per distinct valid cell
    rejects: DataFrame    # (line, copies, reason): invalid lines with their copy counts
    lines: DataFrame      # (line, copies, i, j, v, ok): distinct lines, each marked valid or not


def _distinct_lines(lines: DataFrame, max_i: int | None, max_j: int | None) -> DataFrame:
    """Distinct lines with copy counts, typed fields and a format/range reason."""
    counted = lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))
    return _judged_rows(counted, max_i, max_j)


def _judged_rows(counted: DataFrame, max_i: int | None, max_j: int | None) -> DataFrame:
    """Typed fields and a format/range reason for each line (null reason when fine)."""
    if "copies" not in counted.columns:
        counted = counted.withColumn("copies", F.lit(1).cast("long"))
    ok_format = F.col("line").rlike(CELL_PATTERN)
    i = F.regexp_extract("line", CELL_PATTERN, 1).try_cast("bigint")
    j = F.regexp_extract("line", CELL_PATTERN, 2).try_cast("bigint")
    v = F.regexp_extract("line", CELL_PATTERN, 3).try_cast("double")
    typed = counted.select("line", "copies", F.when(ok_format, i).alias("i"),
                           F.when(ok_format, j).alias("j"), F.when(ok_format, v).alias("v"))
    in_range = (F.col("i") >= 1) & (F.col("j") >= 1)
    if max_i is not None:
        in_range = in_range & (F.col("i") <= max_i)
    if max_j is not None:
        in_range = in_range & (F.col("j") <= max_j)
    reason = (F.when(~ok_format, F.lit("malformed"))
              .when(F.col("i").isNull() | F.col("j").isNull() | F.col("v").isNull(), F.lit("malformed"))
              .when(~in_range, F.lit("out of range")))
    return typed.withColumn("reason", reason)


def parse_cells(lines: DataFrame, max_i: int | None = None, max_j: int | None = None) -> ParsedCells:
    """Typed cells of one matrix from its raw lines (a ``line`` column).

    The cells need one shuffle: every well-formed line in range goes straight
    to its cell, where the smallest and largest value tell a conflict apart
    (exact repeats cannot, so they need no de-duplication first). The
    distinct lines with copy counts, for rejects and reports, are a separate
    aggregation that only runs when asked for.
    """
    distinct = _distinct_lines(lines, max_i, max_j)
    per_cell = (_judged_rows(lines, max_i, max_j).filter(F.col("reason").isNull())
                .groupBy("i", "j").agg(F.min("v").alias("lo"), F.max("v").alias("hi")))
    conflicts = per_cell.filter(F.col("lo") != F.col("hi")).select("i", "j", F.lit(True).alias("conflict"))
    cells = per_cell.filter(F.col("lo") == F.col("hi")).select("i", "j", F.col("hi").alias("v"))
    judged = (distinct.join(conflicts, ["i", "j"], "left")
              .withColumn("reason", F.coalesce(
                  F.col("reason"), F.when(F.col("conflict"), F.lit("conflicting values"))))
              .drop("conflict"))
    rejects = judged.filter(F.col("reason").isNotNull()).select("line", "copies", "reason")
    marked = judged.select("line", "copies", "i", "j", "v", F.col("reason").isNull().alias("ok"))
    return ParsedCells(cells, rejects, marked)
