"""Matrix jobs over raw coordinate lines (``matrix_m`` and ``matrix_n``).

M has ``SIZE`` columns and N is ``SIZE`` by ``SIZE``; M's row count is open.
Lines are parsed and checked by ``dunlin.sources.matrices``; invalid lines are
written to ``quarantine_dir`` with their reason when one is given.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators.matrix import multiply, multiply_int32, power_chain
from dunlin.operators.numbering import staged
from dunlin.operators.tiles import column_correlations, multiply_tiles
from dunlin.session import run_folder
from dunlin.sources.files import read_matrix, shape_from_name, write_matrix
from dunlin.sources.matrices import CELL_PATTERN, ParsedCells, parse_cells
from dunlin.sources.tables import read_table

log = logging.getLogger(__name__)

# Columns of M, and rows and columns of the square matrix N.
SIZE = 256
SMALL = 1 << 20  # cells of a matrix that every task may hold


def parsed_m(spark: SparkSession, tables_dir: str) -> ParsedCells:
    return parse_cells(read_table(spark, tables_dir, "matrix_m"), max_j=SIZE)


def parsed_n(spark: SparkSession, tables_dir: str) -> ParsedCells:
    return parse_cells(read_table(spark, tables_dir, "matrix_n"), max_i=SIZE, max_j=SIZE)


def _quarantine(parts: dict[str, ParsedCells], quarantine_dir: str | None, mode: str) -> None:
    if quarantine_dir:
        rejects = None
        for name, parsed in parts.items():
            tagged = parsed.rejects.select(F.lit(name).alias("matrix"), "*")
            rejects = tagged if rejects is None else rejects.unionByName(tagged)
        rejects.write.mode(mode).parquet(quarantine_dir)


def parse_matrix_cells(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None,
                       mode: str = "error") -> DataFrame:
    """One row per distinct valid cell of M and N: ``(matrix, i, j, v)``."""
    m, n = parsed_m(spark, tables_dir), parsed_n(spark, tables_dir)
    _quarantine({"M": m, "N": n}, quarantine_dir, mode)
    return (m.cells.select(F.lit("M").alias("matrix"), "i", "j", "v")
            .unionByName(n.cells.select(F.lit("N").alias("matrix"), "i", "j", "v")))


_PARSE_SQL = r"""
raw AS (SELECT 'M' AS matrix, line FROM matrix_m UNION ALL SELECT 'N', line FROM matrix_n),
p AS (SELECT DISTINCT matrix, line,
        TRY_CAST(regexp_extract(line, '{pat}', 1) AS BIGINT) AS i,
        TRY_CAST(regexp_extract(line, '{pat}', 2) AS BIGINT) AS j,
        TRY_CAST(regexp_extract(line, '{pat}', 3) AS DOUBLE) AS v
      FROM raw WHERE regexp_full_match(line, '{pat}')),
ok AS (SELECT * FROM p WHERE i >= 1 AND j BETWEEN 1 AND {size} AND (matrix = 'M' OR i <= {size})),
cells AS (SELECT matrix, i, j, max(v) AS v FROM ok GROUP BY matrix, i, j HAVING min(v) = max(v))
""".format(pat=CELL_PATTERN.removeprefix("^").removesuffix(r"\z"), size=SIZE)

PARSE_MATRIX_CELLS_SQL = f"WITH {_PARSE_SQL} SELECT matrix, i, j, v FROM cells"


def matrix_multiply_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        mode: str = "error", quarantine_dir: str | None = None) -> DataFrame:
    """The product M * N in doubles; written as one line per cell ordered by (i, j)."""
    m, n = parsed_m(spark, tables_dir), parsed_n(spark, tables_dir)
    _quarantine({"M": m, "N": n}, quarantine_dir, mode)
    product = multiply(m.cells, n.cells, small_n=True)
    if out_dir:
        write_matrix(product, out_dir, mode)
    return product


MATRIX_MULTIPLY_JOB_SQL = f"""WITH {_PARSE_SQL}
SELECT m.i, n.j, sum(m.v * n.v) AS v
FROM cells m JOIN cells n ON m.j = n.i WHERE m.matrix = 'M' AND n.matrix = 'N' GROUP BY m.i, n.j"""


def matrix_multiply_int32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product with the running sum cut to a 32-bit integer after every term."""
    return multiply_int32(parsed_m(spark, tables_dir).cells, parsed_n(spark, tables_dir).cells, small_n=True)


MATRIX_MULTIPLY_INT32_SQL = f"""WITH {_PARSE_SQL}
SELECT m.i, n.j,
       CAST(list_reduce(list_prepend(0.0::DOUBLE, list(m.v * n.v ORDER BY m.j)),
            lambda s, x: greatest(-2147483648.0, least(2147483647.0, trunc(s + x)))) AS INTEGER) AS v
FROM cells m JOIN cells n ON m.j = n.i WHERE m.matrix = 'M' AND n.matrix = 'N' GROUP BY m.i, n.j"""


def multiply_text_files(spark: SparkSession, m_path: str, n_path: str, out_dir: str | None = None, mode: str = "error",
                        quarantine_dir: str | None = None, int32: bool = False) -> DataFrame:
    """The product of two coordinate text files whose base names carry their shapes, as ``M_3_4`` and ``N_4_2``.

    Fails if a name has no shape or the shapes do not chain. Every task gets all
    of N if its shape is small; otherwise both are multiplied by tiles. The product is
    written as text to ``out_dir``, and lines that are invalid or outside the
    named shape to ``quarantine_dir``, by default a folder beside it.
    """
    shapes = {path: shape_from_name(path) for path in (m_path, n_path)}
    if unnamed := [path for path, shape in shapes.items() if shape is None]:
        raise ValueError(f"no shape in the name of {unnamed[0]}")
    if shapes[m_path][1] != shapes[n_path][0]:
        raise ValueError(f"shapes do not chain: {m_path} has {shapes[m_path][1]} columns, {n_path} has {shapes[n_path][0]} rows")
    out_dir = (out_dir or run_folder(spark, "matrix_product")).rstrip("/")
    m, n = read_matrix(spark, m_path), read_matrix(spark, n_path)
    _quarantine({"M": m, "N": n}, quarantine_dir or f"{out_dir}_rejects", mode)
    small = shapes[n_path][0] * shapes[n_path][1] <= SMALL
    if int32 or small:
        product = (multiply_int32 if int32 else multiply)(m.cells, n.cells, small)
    else:
        product = multiply_tiles(m.cells, n.cells)
    product = staged(product, "matrix-product")  # computed once, for the text and for the caller
    write_matrix(product, out_dir, mode)
    return product


def matrix_power_chain(spark: SparkSession, tables_dir: str, times: int = 3) -> DataFrame:
    """M * N * N * N (N to the power ``times``), non-zero cells only."""
    return power_chain(parsed_m(spark, tables_dir).cells, parsed_n(spark, tables_dir).cells, times, small_n=True)


MATRIX_POWER_CHAIN_SQL = f"""WITH {_PARSE_SQL},
m AS (SELECT i, j, v FROM cells WHERE matrix = 'M'), n AS (SELECT i, j, v FROM cells WHERE matrix = 'N'),
p1 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM m a JOIN n b ON a.j = b.i GROUP BY a.i, b.j),
p2 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1 a JOIN n b ON a.j = b.i GROUP BY a.i, b.j),
p3 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2 a JOIN n b ON a.j = b.i GROUP BY a.i, b.j)
SELECT i, j, v FROM p3 WHERE v <> 0"""


def shape_report(name: str, parsed: ParsedCells) -> DataFrame:
    """Line counts and shape of one parsed matrix, in one aggregation over its distinct lines."""
    ok = F.col("ok")
    return parsed.lines.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(~ok, F.col("copies"))), F.lit(0)).cast("long").alias("invalid_lines"),
        F.coalesce(F.sum(F.when(ok, F.col("copies") - 1)), F.lit(0)).cast("long").alias("repeated_lines"),
        F.count_distinct(F.when(ok, F.struct("i", "j"))).alias("cells"),
        F.max(F.when(ok, F.col("i"))).alias("max_i"),
        F.max(F.when(ok, F.col("j"))).alias("max_j"),
    ).select(F.lit(name).alias("matrix"), "*")


def matrix_shape_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matrix: line counts, invalid and repeated lines, cells and largest indices.

    Logs a warning when N's largest row number differs from M's largest column.
    """
    report = shape_report("M", parsed_m(spark, tables_dir)).unionByName(
        shape_report("N", parsed_n(spark, tables_dir)))
    rows = report.collect()  # one per matrix
    dims = {r["matrix"]: r for r in rows}
    if dims.get("M") is not None and dims.get("N") is not None and dims["M"]["max_j"] != dims["N"]["max_i"]:
        log.warning("matrix shapes disagree: M has %s columns but N has %s rows",
                    dims["M"]["max_j"], dims["N"]["max_i"])
    return spark.createDataFrame(rows, report.schema)


MATRIX_SHAPE_CHECK_SQL = r"""
WITH raw AS (SELECT 'M' AS matrix, line FROM matrix_m UNION ALL SELECT 'N', line FROM matrix_n),
d AS (SELECT matrix, line, count(*) AS copies,
        TRY_CAST(regexp_extract(line, '{pat}', 1) AS BIGINT) AS i,
        TRY_CAST(regexp_extract(line, '{pat}', 2) AS BIGINT) AS j,
        TRY_CAST(regexp_extract(line, '{pat}', 3) AS DOUBLE) AS v,
        regexp_full_match(line, '{pat}') AS fmt
      FROM raw GROUP BY matrix, line),
c AS (SELECT matrix, i, j, min(v) = max(v) AS cell_ok FROM d
      WHERE fmt AND i >= 1 AND j BETWEEN 1 AND {size} AND (matrix = 'M' OR i <= {size}) GROUP BY matrix, i, j),
j AS (SELECT d.*, coalesce(c.cell_ok AND d.fmt, false) AS ok FROM d LEFT JOIN c
      ON d.matrix = c.matrix AND d.i = c.i AND d.j = c.j)
SELECT matrix, CAST(sum(copies) AS BIGINT) AS lines,
       CAST(coalesce(sum(copies) FILTER (WHERE NOT ok), 0) AS BIGINT) AS invalid_lines,
       CAST(coalesce(sum(copies - 1) FILTER (WHERE ok), 0) AS BIGINT) AS repeated_lines,
       count(DISTINCT (i, j)) FILTER (WHERE ok) AS cells,
       max(i) FILTER (WHERE ok) AS max_i, max(j) FILTER (WHERE ok) AS max_j
FROM j GROUP BY matrix""".format(pat=CELL_PATTERN.removeprefix("^").removesuffix(r"\z"), size=SIZE)


def matrix_column_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each two columns of M go together over all its rows."""
    return column_correlations(staged(parsed_m(spark, tables_dir).cells, "matrix-cells"), SIZE)


MATRIX_COLUMN_CORRELATIONS_SQL = f"""WITH {_PARSE_SQL},
m AS (SELECT i, j, v FROM cells WHERE matrix = 'M'), n AS (SELECT count(DISTINCT i) AS n FROM m),
c AS (SELECT CAST(unnest(range(1, {SIZE + 1})) AS BIGINT) AS j),
f AS (SELECT r.i, c.j, coalesce(m.v, 0) AS v FROM (SELECT DISTINCT i FROM m) r CROSS JOIN c LEFT JOIN m ON m.i = r.i AND m.j = c.j),
s AS (SELECT j, sum(v) AS s, sum(v * v) AS q, min(v) < max(v) AS varies FROM f GROUP BY j),
g AS (SELECT a.j AS i, b.j, sum(a.v * b.v) AS v FROM m a JOIN m b ON a.i = b.i AND a.j < b.j GROUP BY ALL)
SELECT a.j AS i, b.j, round(CASE WHEN x.varies AND y.varies THEN
         (n * coalesce(g.v, 0) - x.s * y.s) / (sqrt(n * x.q - x.s * x.s) * sqrt(n * y.q - y.s * y.s)) END, 6) AS correlation
FROM n, c a JOIN c b ON a.j < b.j LEFT JOIN s x ON x.j = a.j LEFT JOIN s y ON y.j = b.j LEFT JOIN g ON g.i = a.j AND g.j = b.j"""
