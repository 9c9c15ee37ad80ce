"""Parsers for raw comma-separated relation lines.

Input is a DataFrame of raw lines ``(line_id, rel, line)`` where ``rel`` names
the file a line came from. Fields are split on ``,`` with nothing trimmed or
unquoted; the field count must match exactly. Empty lines are skipped and
every other line that does not parse is set aside with a reason, so a job can
write its rejects next to its result.

Layouts:

* ``Ra``-format lines (``Ra``, ``Ra1``, ``Ra2``): ``id,name,age,weight`` with id
  ASCII digits (bigint), age ASCII digits with an optional leading ``-`` (int),
  name and weight verbatim text.
* ``Rb`` lines: ``id,gender,height`` with id ASCII digits (leading zeros
  allowed, so ``007`` is 7), gender and height verbatim text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Parsed(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^-?[0-9]+\z"

RA_FIELDS = ("id", "name", "age", "weight")
RB_FIELDS = ("id", "gender", "height")


def _classified(lines: DataFrame, rels: tuple[str, ...], n_fields: int,
                numeric: dict[int, tuple[str, str]]) -> DataFrame:
    """Split lines and attach typed fields plus a reject reason (null when fine)."""
    f = F.split(F.col("line"), ",", -1)

    def field(pos: int) -> Column:
        return F.try_element_at(f, F.lit(pos + 1))

    typed = {pos: F.when(field(pos).rlike(pattern), field(pos).try_cast(kind))
             for pos, (pattern, kind) in numeric.items()}
    reason: Column = F.when(F.size(f) != n_fields, F.lit(f"expected {n_fields} fields"))
    for pos, (pattern, kind) in numeric.items():
        reason = reason.when(~field(pos).rlike(pattern), F.lit(f"field {pos + 1} is not an integer"))
        reason = reason.when(typed[pos].isNull(), F.lit(f"field {pos + 1} is out of {kind} range"))
    out = lines.filter(F.col("rel").isin(*rels) & (F.col("line") != "")).withColumn("reason", reason)
    for pos in range(n_fields):
        out = out.withColumn(f"_{pos}", typed.get(pos, field(pos)))
    return out


def _parse(lines: DataFrame, rels: tuple[str, ...], names: tuple[str, ...],
           numeric: dict[int, tuple[str, str]], keep_rel: bool, keep_line: bool) -> Parsed:
    c = _classified(lines, rels, len(names), numeric)
    lead = ["line_id"] + (["rel"] if keep_rel else [])
    rows = c.filter(F.col("reason").isNull()).select(
        *lead, *[F.col(f"_{i}").alias(n) for i, n in enumerate(names)], *(["line"] if keep_line else []))
    rejects = c.filter(F.col("reason").isNotNull()).select("line_id", "rel", "line", "reason")
    return Parsed(rows, rejects)


def parse_ra(lines: DataFrame, rels: tuple[str, ...] = ("Ra",), keep_rel: bool = False,
             keep_line: bool = False) -> Parsed:
    """Typed ``(line_id, id, name, age, weight)`` rows of Ra-format lines."""
    return _parse(lines, rels, RA_FIELDS, {0: (DIGITS, "bigint"), 2: (SIGNED_DIGITS, "int")},
                  keep_rel, keep_line)


def parse_rb(lines: DataFrame, rels: tuple[str, ...] = ("Rb",), keep_rel: bool = False,
             keep_line: bool = False) -> Parsed:
    """Typed ``(line_id, id, gender, height)`` rows of Rb lines."""
    return _parse(lines, rels, RB_FIELDS, {0: (DIGITS, "bigint")}, keep_rel, keep_line)


def raw_lines(lines: DataFrame, rels: tuple[str, ...]) -> DataFrame:
    """Non-empty raw lines of the given files, unparsed: ``(line_id, rel, line)``."""
    return lines.filter(F.col("rel").isin(*rels) & (F.col("line") != ""))
