"""Readers and writers for plain text files.

* ``read_relation``: headerless, unquoted delimited rows with an explicit
  schema; a value that does not fit its type fails the read.
* ``read_relation_lines``: raw lines of named relation files as
  ``(line_id, rel, line)``, the input of ``dunlin.sources.relations``.
* ``read_documents``: a folder or list of text files as ``(doc, text)``, one
  row per line tagged with its file's base name.
* ``read_matrix``: coordinate lines ``i,j<TAB>v`` of one matrix, checked
  against a shape given as an argument or taken from a ``name_rows_cols``
  base name.
* ``write_relation``, ``write_matrix``, ``write_index``: the matching text
  writers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunlin.operators.numbering import number_rows
from dunlin.sources.matrices import ParsedCells, parse_cells
from dunlin.sources.text_sinks import delimited, write_lines


def read_relation(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                  sep: str = ",") -> DataFrame:
    """Delimited rows with no header, quoting or trimming.

    Lines with another number of fields fail, and so do malformed values of the columns that are read.
    """
    # Without this, a line with too few or too many fields passes when few columns are read.
    return spark.read.option("columnPruning", "false").csv(paths, schema=schema, sep=sep, quote="", escape="", header=False,
                          mode="FAILFAST", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def _file_name() -> F.Column:
    # The metadata file name is URL-encoded; a literal '+' must survive decoding.
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_relation_lines(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Raw lines of relation files, ``{rel: path}``, as ``(line_id, rel, line)``.

    ``line_id`` counts the lines from 0 in the order of file paths and, within
    a file, of position. So where ``path`` is a folder of files, later names come later.
    """
    frames = [spark.read.text(path, lineSep="\n").select(
        F.lit(rel).alias("rel"), F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block")) for rel, path in files.items()]
    lines = frames[0]
    for frame in frames[1:]:
        lines = lines.unionByName(frame)
    # Spark reads large files first, but the lines of a block one after another.
    lines = lines.withColumn("place", F.monotonically_increasing_id())
    return number_rows(lines, [], ["file", "block", "place"], "line_id", "relation-lines").select("line_id", "rel", "line")


def read_documents(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line of the given text files as ``(doc, text)``, ``doc`` the file's base name."""
    return spark.read.text(paths).select(_file_name().alias("doc"), F.col("value").alias("text"))


SHAPE_NAME = re.compile(r"_(\d+)_(\d+)$")


def shape_from_name(path: str) -> tuple[int, int] | None:
    """``(rows, cols)`` from a base name like ``M_3_4``; None when it carries no shape."""
    base = os.path.splitext(os.path.basename(path.rstrip("/")))[0]
    found = SHAPE_NAME.search(base)
    return (int(found.group(1)), int(found.group(2))) if found else None


def read_matrix(spark: SparkSession, path: str, shape: tuple[int, int] | None = None) -> ParsedCells:
    """Cells of one matrix file; cells outside the shape are rejected."""
    rows, cols = shape or shape_from_name(path) or (None, None)
    lines = spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))
    return parse_cells(lines, max_i=rows, max_j=cols)


def write_relation(df: DataFrame, path: str, order: Sequence[str] = (), sep: str = ",",
                   mode: str = "error") -> None:
    """Rows as ``sep``-joined fields; fields holding the separator or a newline are refused."""
    fields = [F.col(c).cast("string") for c in df.columns]
    bad = F.lit(False)
    for f in fields:
        bad = bad | F.coalesce(f.contains(sep) | f.contains("\n"), F.lit(False))
    checked = df.withColumn("_line", F.when(bad, F.raise_error(F.lit(f"a field holds {sep!r} or a newline")))
                            .otherwise(delimited(*df.columns, sep=sep)))
    write_lines(checked, "_line", path, order, mode)


def write_matrix(cells: DataFrame, path: str, mode: str = "error") -> None:
    """One line per cell, ``(i,j)``, a space, a tab and the value, ordered by (i, j)."""
    line = F.format_string("(%d,%d) \t%s", F.col("i"), F.col("j"), F.col("v").cast("string"))
    write_lines(cells, line, path, ["i", "j"], mode)


def write_index(index: DataFrame, path: str, mode: str = "error", order: Sequence[str] = ("term",)) -> None:
    """The rendered index lines, ordered by term."""
    write_lines(index, "line", path, order, mode)
