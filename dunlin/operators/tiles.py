"""Products of two large matrices by dense tiles.

Cells are gathered into square tiles. A tile of M meets the tiles of N whose
rows are its columns, two tiles are multiplied as a whole, and only their
product is sent on to its place in the result. So a cell of the result is
shuffled once for each tile along the inner dimension, not for each product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

TILE = 256  # rows and columns


def tiles(cells: DataFrame, size: int = TILE) -> DataFrame:
    """Cells (i, j, v) by tile: (down, across, rows, columns, values), with rows and columns from 0."""
    at = lambda c: F.floor((F.col(c) - 1) / size)
    cell = F.struct(*[F.pmod(F.col(c) - 1, F.lit(size)).cast("int").alias(c) for c in ("i", "j")], "v")
    grouped = cells.groupBy(at("i").alias("down"), at("j").alias("across")).agg(F.collect_list(cell).alias("cells"))
    return grouped.select("down", "across", F.col("cells.i").alias("rows"), F.col("cells.j").alias("columns"), F.col("cells.v").alias("values"))


def multiply_tiles(m: DataFrame, n: DataFrame, size: int = TILE) -> DataFrame:
    """``sum_t M[i,t] * N[t,j]`` for the cells that have at least one term, as ``operators.matrix.multiply``."""
    @pandas_udf("rows array<int>, columns array<int>, values array<double>")
    def product(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        def one(*parts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            left, right, given = np.zeros((size, size)), np.zeros((size, size)), []
            for tile, (rows, columns, values) in ((left, parts[:3]), (right, parts[3:])):
                tile[rows, columns] = values
                given.append(np.zeros((size, size), np.float32))
                given[-1][rows, columns] = 1
            rows, columns = np.nonzero(given[0] @ given[1])  # cells with a term, which may add up to zero
            return rows, columns, (left @ right)[rows, columns]

        return pd.DataFrame([one(*row) for row in zip(*(t[c] for t in (a, b) for c in ("rows", "columns", "values")))],
                            columns=["rows", "columns", "values"])

    tile = lambda name: F.struct("rows", "columns", "values").alias(name)
    left = tiles(m, size).select("down", F.col("across").alias("t"), tile("a"))
    right = tiles(n, size).select(F.col("down").alias("t"), "across", tile("b"))
    made = left.join(right, "t").select("down", "across", product("a", "b").alias("p"))
    made = made.select("down", "across", F.explode(F.arrays_zip("p.rows", "p.columns", "p.values")).alias("c"))
    return made.groupBy((F.col("down") * size + F.col("c.rows") + 1).alias("i"), (F.col("across") * size + F.col("c.columns") + 1).alias("j")).agg(
        F.sum("c.values").alias("v"))


def column_correlations(cells: DataFrame, columns: int, size: int = TILE) -> DataFrame:
    """Pearson's correlation of every two of ``columns`` columns over the rows that have a cell: (i, j, correlation).

    Absent cells of these rows are zero. A column with one value throughout has
    no correlation: null.
    """
    rows = float(cells.select("i").distinct().count())
    products = multiply_tiles(cells.select(F.col("j").alias("i"), F.col("i").alias("j"), "v"), cells, size)
    some_absent = F.count("*") < rows
    sums = cells.groupBy(F.col("j").alias("c")).agg(
        F.sum("v").alias("sum"), F.sum(F.col("v") * F.col("v")).alias("squares"),
        F.when(some_absent, (F.min("v") == 0) & (F.max("v") == 0)).otherwise(F.min("v") == F.max("v")).alias("constant"))
    sums = sums.where("not constant").select("c", "sum", F.sqrt(rows * F.col("squares") - F.col("sum") * F.col("sum")).alias("spread"))
    pairs = cells.sparkSession.range(1, columns).select(F.col("id").alias("i"), F.explode(F.sequence(F.col("id") + 1, F.lit(columns))).alias("j"))
    for side in ("i", "j"):
        pairs = pairs.join(sums.select(F.col("c").alias(side), F.col("sum").alias(f"{side}_sum"), F.col("spread").alias(f"{side}_spread")), side, "left")
    pairs = pairs.join(products, ["i", "j"], "left")
    exact = (rows * F.coalesce("v", F.lit(0.0)) - F.col("i_sum") * F.col("j_sum")) / (F.col("i_spread") * F.col("j_spread"))
    return pairs.select("i", "j", F.round(F.when(exact.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), exact))), 6).alias("correlation"))
