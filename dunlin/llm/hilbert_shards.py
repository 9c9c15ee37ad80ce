"""Shards along a Hilbert curve, so files can be skipped by any of several columns.

Each column is cut into ranges that hold about equally many rows. The ranges
of a row name a cell of a grid, and a Hilbert curve visits all cells so that
neighbours on the curve are neighbours in the grid. Rows in curve order are
cut into runs of equal length: the shards. Every shard then covers a small
range of every column, and a filter on any of them reads few files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunlin.operators.numbering import free_names, number_rows, staged
from dunlin.sources.tables import table_path

BITS = 4  # each column is cut into 2 ** BITS ranges
ACCURACY = 1000


def string_cuts(df: DataFrame, name: str, tie_break: str, ranges: int) -> list[str]:
    """The strings at which ranges of equally many rows begin, from the order of all rows."""
    row, value, place = "row", "value", "place"
    rows = df.select(F.col(name).alias(value), F.col(tie_break).alias(row)).where(F.col(value).isNotNull())
    placed = number_rows(rows, [], [value, row], place, "string-order")
    total = placed.count()
    begins = [k * total // ranges for k in range(1, ranges)]
    return [r[0] for r in placed.where(F.col(place).isin(begins)).select(value).distinct().collect()]  # fewer than the ranges


def grid_cells(df: DataFrame, dimensions: list[str], tie_break: str, bits: int = BITS) -> list[Column]:
    """Per column, the range of 0 to ``2 ** bits - 1`` that a row falls in; null falls in the first."""
    strings = [d for d in dimensions if isinstance(df.schema[d].dataType, T.StringType)]
    cuts = {d: string_cuts(df, d, tie_break, 2 ** bits) for d in strings}
    if numbers := [d for d in dimensions if d not in strings]:
        shares = [k / 2 ** bits for k in range(1, 2 ** bits)]
        bounds = df.select(*[F.percentile_approx(F.col(d).cast("double"), shares, ACCURACY) for d in numbers]).first()
        cuts |= dict(zip(numbers, bounds))
    cells = []
    for name in dimensions:
        # Equal strings are many rows as a rule, so a range begins with one; a number ends its range.
        above = [(F.col(name) >= F.lit(cut) if name in strings else F.col(name).cast("double") > F.lit(cut)).cast("int") for cut in sorted(cuts[name] or [])]
        cells.append(F.coalesce(sum(above, F.lit(0)), F.lit(0)))
    return cells


def with_curve_index(df: DataFrame, cells: list[Column], name: str, bits: int = BITS) -> DataFrame:
    """Add ``name``: the place of a grid cell on the Hilbert curve through all cells."""
    axes, gray = free_names(df, "_axes", "_gray")
    n = len(cells)
    steps = F.array(*[F.struct(F.lit(1 << level).alias("bit"), F.lit(i).alias("axis"))
                      for level in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, step: Column) -> Column:
        """Undo the rotation of one level: invert the lower bits of the first axis, or exchange them."""
        low = step["bit"] - 1
        exchanged = x[0].bitwiseXOR(x[step["axis"]]).bitwiseAND(low)
        inverted = x[step["axis"]].bitwiseAND(step["bit"]) != 0
        return F.transform(x, lambda v, i: F.when(
            inverted, F.when(i == 0, v.bitwiseXOR(low)).otherwise(v)).otherwise(
            F.when((i == 0) | (i == step["axis"]), v.bitwiseXOR(exchanged)).otherwise(v)))

    start = F.array(*[c.cast("int") for c in cells])
    df = df.withColumn(axes, F.aggregate(steps, start, turn) if bits > 1 else start)
    running = [F.col(axes)[0]]
    for i in range(1, n):
        running.append(running[-1].bitwiseXOR(F.col(axes)[i]))
    df = df.withColumn(gray, F.array(*running))
    last = F.col(gray)[n - 1]
    flip = F.lit(0)
    for shift in range(1, bits):
        flip = flip.bitwiseXOR(F.shiftright(last, shift))
    index = F.lit(0).cast("long")
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            bit = F.shiftright(F.col(gray)[i].bitwiseXOR(flip), level).bitwiseAND(F.lit(1))
            index = index * 2 + bit
    return df.withColumn(name, index).drop(axes, gray)


def assign_shards(df: DataFrame, dimensions: list[str], tie_break: str, shards: int = 16,
                  bits: int = BITS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    Shards differ by at most one row in length. Rows of one cell are ordered by
    ``tie_break``; nulls come first. Input columns named ``shard`` or ``slot``
    are replaced. Pass slim rows: they are written once to the shared folder.
    """
    df = df.drop(*[c for c in df.columns if c.lower() in ("shard", "slot")])
    curve, place = free_names(df, "_curve", "_place")
    total = df.count()
    placed = number_rows(with_curve_index(df, grid_cells(df, dimensions, tie_break, bits), curve, bits),
                         [], [curve, tie_break], place, "curve-order")
    shard = F.floor(F.col(place) * shards / F.lit(max(total, 1)))
    if total:  # whole-number division, exact at any size
        shard = F.expr(f"`{place}` * {shards} div {total}")
    begin = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", (F.col(place) - begin).cast("long")).drop(curve, place))


def write_shards(df: DataFrame, path: str) -> None:
    """Write one folder of files per shard, rows in slot order."""
    (df.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot, clustered by language, source and length.

    ``size`` is the text's UTF-8 bytes plus one. ``grown_shard`` is null: the
    runs are cut anew when their number changes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"))
    docs = staged(docs, "document-sizes")  # read several times, to find ranges and to sort
    placed = assign_shards(docs, ["lang", "source", "size"], "doc_id", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
