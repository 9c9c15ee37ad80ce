"""Text writers: one rendered line per row, in a stated order.

Ordered output is a global ``orderBy`` before ``write.text``: Spark range-
partitions on the sort key and numbers the part files in range order, so the
files read in name order form one sorted result without funnelling the data
through one task. ``mode`` is Spark's save mode: ``"error"`` (the default)
refuses an existing folder and ``"overwrite"`` replaces it when asked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, line: str | Column, path: str, order: Sequence[str | Column] = (),
                mode: str = "error") -> None:
    """Write one text line per row, sorted by ``order``."""
    col = F.col(line) if isinstance(line, str) else line
    rows = df.orderBy(*order) if order else df
    rows.select(col.alias("value")).write.mode(mode).text(path)


def delimited(*cols: str | Column, sep: str = ",") -> Column:
    """Fields joined by ``sep``; a null field renders empty, so fields never shift."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.array_join(F.array(*parts), sep, "")


def write_sections(sections: Sequence[tuple[str, DataFrame, str, Sequence[str]]], path: str,
                   mode: str = "error") -> None:
    """Write titled sections into one text output.

    Each section is ``(title, rows, line_col, order_cols)``; the output holds,
    per section in the given order, the title line, the section's lines in
    order, then a line holding one space. Sections are unioned and sorted once
    on (section number, part, order keys), so the write stays distributed.
    """
    parts = []
    for number, (title, rows, line_col, order_cols) in enumerate(sections):
        body = rows.select(F.lit(number).alias("section"), F.lit(1).alias("part"),
                           *[F.col(c) for c in order_cols], F.col(line_col).alias("value"))
        head = rows.sparkSession.createDataFrame([(number, 0, title), (number, 2, " ")],
                                                 "section int, part int, value string")
        parts.append((body, head, list(order_cols)))
    width = max((len(o) for _, _, o in parts), default=0)
    framed = []
    for body, head, order_cols in parts:
        pad = [F.col(c).alias(f"k{i}") for i, c in enumerate(order_cols)]
        pad += [F.lit(None).alias(f"k{i}") for i in range(len(order_cols), width)]
        framed.append(body.select("section", "part", *pad, "value"))
        framed.append(head.select("section", "part",
                                  *[F.lit(None).alias(f"k{i}") for i in range(width)], "value"))
    out = framed[0]
    for f in framed[1:]:
        out = out.unionByName(f, allowMissingColumns=False)
    out.orderBy("section", "part", *[f"k{i}" for i in range(width)]).select("value") \
        .write.mode(mode).text(path)


def write_marked_sections(rows: DataFrame, section: str, titles: Sequence[str], line: str, order: Sequence[str],
                          path: str, mode: str = "error") -> None:
    """``write_sections`` for rows that hold their section's title in a column, so one plan serves all sections."""
    number = F.array_position(F.array(*[F.lit(t) for t in titles]), F.col(section)).cast("int")
    keys = {f"k{i}": F.col(c) for i, c in enumerate(order)}
    body = rows.select(number.alias("number"), F.lit(1).alias("part"), F.col(line).alias("value"),
                       *[column.alias(name) for name, column in keys.items()])
    frame = rows.sparkSession.createDataFrame(
        [(n, part, text) for n, title in enumerate(titles, 1) for part, text in ((0, title), (2, " "))],
        "number int, part int, value string")
    (body.unionByName(frame, allowMissingColumns=True).orderBy("number", "part", *keys)
     .select("value").write.mode(mode).text(path))
