"""Relational-algebra jobs over the raw relation lines (``rel_lines``).

``rel_lines`` holds the lines of four comma-separated files: ``Ra``
(``id,name,age,weight``), ``Rb`` (``id,gender,height``) and the tuple files
``Ra1`` and ``Ra2`` in Ra's format. Jobs parse what they need, set malformed
lines aside (written to ``quarantine_dir`` when one is given) and, when given
``out_dir``, write their text output there with Spark's save ``mode``. What is
written is computed once and also returned.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunlin.operators.relational import (compare_tagged, keyed_sides, latest_per_key, merge_latest,
                                         natural_join, one_sided_from_sides, one_sided_keys,
                                         operations_from_flags, project, select_cases)
from dunlin.operators.numbering import staged
from dunlin.operators.versions import apply_changes, changes, differing_ranges, range_width, store_version
from dunlin.session import run_folder
from dunlin.sources.files import read_relation_lines
from dunlin.sources.relations import Parsed, parse_ra, parse_rb, raw_lines
from dunlin.sources.tables import read_table
from dunlin.sources.warehouse import load_folder
from dunlin.sources.text_sinks import delimited, write_lines, write_marked_sections, write_sections

log = logging.getLogger(__name__)


def rel_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines of the relation files, from the ``rel_lines`` table or from ``Ra.txt``, ``Rb.txt``,
    ``Ra1.txt`` and ``Ra2.txt`` in a folder without that table."""
    try:
        return read_table(spark, tables_dir, "rel_lines")
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
    return read_relation_lines(spark, {rel: f"{tables_dir.rstrip('/')}/{rel}.txt" for rel in ("Ra", "Rb", "Ra1", "Ra2")})


def _quarantine(parsed: Parsed, quarantine_dir: str | None, mode: str) -> None:
    if quarantine_dir:
        parsed.rejects.write.mode(mode).parquet(quarantine_dir)


# Ra lines are well-formed when they split into four fields with integer id and age.
RA_ROWS_SQL = """
WITH f AS (SELECT line_id, line, string_split(line, ',') AS p FROM rel_lines
           WHERE rel = 'Ra' AND line <> '')
SELECT line_id, CAST(p[1] AS BIGINT) AS id, p[2] AS name, CAST(p[3] AS INTEGER) AS age, p[4] AS weight
FROM f WHERE len(p) = 4 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[3], '-?[0-9]+')
  AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL"""

RB_ROWS_SQL = """
WITH f AS (SELECT line_id, line, string_split(line, ',') AS p FROM rel_lines
           WHERE rel = 'Rb' AND line <> '')
SELECT line_id, CAST(p[1] AS BIGINT) AS id, p[2] AS gender, p[3] AS height
FROM f WHERE len(p) = 3 AND regexp_full_match(p[1], '[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL"""


def parse_ra_lines(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None,
                   mode: str = "error") -> DataFrame:
    """Typed people rows ``(line_id, id, name, age, weight)`` of the Ra file."""
    parsed = parse_ra(rel_lines(spark, tables_dir))
    _quarantine(parsed, quarantine_dir, mode)
    return parsed.rows


PARSE_RA_LINES_SQL = RA_ROWS_SQL


def parse_rb_lines(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None,
                   mode: str = "error") -> DataFrame:
    """Typed rows ``(line_id, id, gender, height)`` of the Rb file."""
    parsed = parse_rb(rel_lines(spark, tables_dir))
    _quarantine(parsed, quarantine_dir, mode)
    return parsed.rows


PARSE_RB_LINES_SQL = RB_ROWS_SQL

SELECTION_TITLES = ("age = 18", "age < 18")


def ra_selection_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     mode: str = "error", quarantine_dir: str | None = None) -> DataFrame:
    """Ra lines aged exactly 18 and below 18, selected in one scan.

    Written as one text output: per section its title, its raw lines by
    line_id, then a line holding one space.
    """
    parsed = parse_ra(rel_lines(spark, tables_dir), keep_line=True)
    _quarantine(parsed, quarantine_dir, mode)
    selected = select_cases(parsed.rows, [(SELECTION_TITLES[0], F.col("age") == 18),
                                    (SELECTION_TITLES[1], F.col("age") < 18)])
    result = selected.select("section", "line_id", "line")
    if out_dir:
        result = staged(result, "selection")
        write_marked_sections(result, "section", SELECTION_TITLES, "line", ["line_id"], out_dir, mode)
    return result


RA_SELECTION_JOB_SQL = f"""
SELECT CASE WHEN r.age = 18 THEN 'age = 18' ELSE 'age < 18' END AS section, r.line_id, l.line
FROM ({RA_ROWS_SQL}) r JOIN rel_lines l ON r.line_id = l.line_id WHERE r.age <= 18"""

PROJECTION_TITLE = "name"


def ra_projection_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      mode: str = "error", quarantine_dir: str | None = None) -> DataFrame:
    """The name of every well-formed Ra line, duplicates kept, as a titled list."""
    parsed = parse_ra(rel_lines(spark, tables_dir))
    _quarantine(parsed, quarantine_dir, mode)
    result = project(parsed.rows, ["line_id", "name"])
    if out_dir:
        result = staged(result, "projection")
        write_sections([(PROJECTION_TITLE, result, "name", ["line_id"])], out_dir, mode)
    return result


RA_PROJECTION_JOB_SQL = f"SELECT line_id, name FROM ({RA_ROWS_SQL}) r"

SET_SECTIONS = ("intersection", "difference", "union")


def set_operations_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       mode: str = "error") -> DataFrame:
    """Intersection, difference (Ra2 - Ra1) and union of Ra1 and Ra2 as whole raw lines."""
    lines = raw_lines(rel_lines(spark, tables_dir), ("Ra1", "Ra2"))
    result = operations_from_flags(compare_tagged(lines, "rel", "Ra1", "Ra2", ["line"]), ["line"])
    if out_dir:
        result = staged(result, "set_operations")
        write_marked_sections(result, "op", SET_SECTIONS, "line", ["line"], out_dir, mode)
    return result


SET_OPERATIONS_JOB_SQL = """
WITH a AS (SELECT DISTINCT line FROM rel_lines WHERE rel = 'Ra1' AND line <> ''),
     b AS (SELECT DISTINCT line FROM rel_lines WHERE rel = 'Ra2' AND line <> '')
SELECT 'intersection' AS op, line FROM (SELECT line FROM a INTERSECT SELECT line FROM b) i
UNION ALL SELECT 'difference', line FROM (SELECT line FROM b EXCEPT SELECT line FROM a) d
UNION ALL SELECT 'union', line FROM (SELECT line FROM a UNION SELECT line FROM b) u"""

RA_COLUMNS = ["id", "name", "age", "weight"]


def typed_set_operations(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None,
                         mode: str = "error") -> DataFrame:
    """Union, intersection and difference (Ra2 - Ra1) of the tuple files as typed rows."""
    parsed = parse_ra(rel_lines(spark, tables_dir), ("Ra1", "Ra2"), keep_rel=True)
    _quarantine(parsed, quarantine_dir, mode)
    flags = compare_tagged(parsed.rows, "rel", "Ra1", "Ra2", RA_COLUMNS)
    return operations_from_flags(flags, RA_COLUMNS)


TYPED_SET_OPERATIONS_SQL = """
WITH f AS (SELECT rel, string_split(line, ',') AS p FROM rel_lines
           WHERE rel IN ('Ra1', 'Ra2') AND line <> ''),
t AS (SELECT rel, CAST(p[1] AS BIGINT) AS id, p[2] AS name, CAST(p[3] AS INTEGER) AS age, p[4] AS weight
      FROM f WHERE len(p) = 4 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[3], '-?[0-9]+')
        AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL),
a AS (SELECT DISTINCT id, name, age, weight FROM t WHERE rel = 'Ra1'),
b AS (SELECT DISTINCT id, name, age, weight FROM t WHERE rel = 'Ra2')
SELECT 'union' AS op, * FROM (SELECT * FROM a UNION SELECT * FROM b) u
UNION ALL SELECT 'intersection', * FROM (SELECT * FROM a INTERSECT SELECT * FROM b) i
UNION ALL SELECT 'difference', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a) d"""

CONNECTION_COLUMNS = ["id", "name", "age", "gender", "weight", "height"]


def connection_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   mode: str = "error", quarantine_dir: str | None = None) -> DataFrame:
    """Natural join of Ra and Rb on numeric id, rendered as ``id,name,age,gender,weight,height``."""
    lines = rel_lines(spark, tables_dir)
    ra, rb = parse_ra(lines), parse_rb(lines)
    if quarantine_dir:
        ra.rejects.unionByName(rb.rejects).write.mode(mode).parquet(quarantine_dir)
    left = ra.rows.withColumnRenamed("line_id", "ra_line_id")
    right = rb.rows.withColumnRenamed("line_id", "rb_line_id")
    joined = natural_join(left, right, ["id"])
    result = joined.select("ra_line_id", "rb_line_id", *CONNECTION_COLUMNS,
                           delimited(*CONNECTION_COLUMNS).alias("line"))
    if out_dir:
        result = staged(result, "connection")
        write_lines(result, "line", out_dir, ["id", "ra_line_id", "rb_line_id"], mode)
    return result


CONNECTION_JOB_SQL = f"""
SELECT a.line_id AS ra_line_id, b.line_id AS rb_line_id, a.id, a.name, a.age, b.gender, a.weight, b.height,
       concat_ws(',', CAST(a.id AS VARCHAR), a.name, CAST(a.age AS VARCHAR), b.gender, a.weight, b.height) AS line
FROM ({RA_ROWS_SQL}) a JOIN ({RB_ROWS_SQL}) b ON a.id = b.id"""


def merge_latest_by_id(spark: SparkSession, tables_dir: str, unmatched_dir: str | None = None,
                       mode: str = "error") -> DataFrame:
    """One row per id on both sides, from the latest well-formed line of each side.

    Ids found on one side only are reported: counted in the log and, with
    ``unmatched_dir``, written there as ``unmatched_join_keys`` rows.
    """
    lines = rel_lines(spark, tables_dir)
    ra, rb = parse_ra(lines).rows, parse_rb(lines).rows
    payload_a, payload_b = ["name", "age", "weight"], ["gender", "height"]
    sides = staged(keyed_sides(ra, rb, "id", "line_id", payload_a, payload_b), "merged_sides")  # read for each report
    one_sided = one_sided_from_sides(sides, "id", "Ra", "Rb")
    if unmatched_dir:
        one_sided.write.mode(mode).parquet(unmatched_dir)
    counts = sides.agg(F.count_if(F.col("right_rows") == 0).alias("ra"),
                       F.count_if(F.col("left_rows") == 0).alias("rb")).first()
    log.info("merge by id: %d ids only in Ra, %d only in Rb", counts["ra"], counts["rb"])
    return merge_latest(ra, rb, "id", "line_id", payload_a, payload_b, sides=sides).select(
        "id", "name", "age", "gender", "weight", "height")


MERGE_LATEST_BY_ID_SQL = f"""
WITH a AS (SELECT * FROM ({RA_ROWS_SQL}) r QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1),
     b AS (SELECT * FROM ({RB_ROWS_SQL}) r QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1)
SELECT a.id, a.name, a.age, b.gender, a.weight, b.height FROM a JOIN b ON a.id = b.id"""


def strict_merge_by_id(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       mode: str = "error", quarantine_dir: str | None = None) -> DataFrame:
    """The keyed merge of two files that must hold the same ids; fails on an id that only one has.

    The rows are written once before they are returned, so a failure shows
    here and leaves no output. With ``out_dir`` they are also written as text
    lines ordered by id; malformed lines go to ``quarantine_dir`` or a folder beside the rows.
    """
    lines = read_table(spark, tables_dir, "matched_lines")
    ra, rb = parse_ra(lines), parse_rb(lines)
    merged = merge_latest(ra.rows, rb.rows, "id", "line_id", ["name", "age", "weight"], ["gender", "height"], "error")
    root = run_folder(spark, "strict_merge")
    merged.select("id", "name", "age", "gender", "weight", "height").write.parquet(f"{root}/rows")
    ra.rejects.unionByName(rb.rejects).write.mode(mode).parquet(quarantine_dir or f"{root}/rejects")
    result = spark.read.parquet(f"{root}/rows")
    if out_dir:
        write_lines(result, delimited(*result.columns), out_dir, ["id"], mode)
    return result


STRICT_MERGE_BY_ID_SQL = MERGE_LATEST_BY_ID_SQL.replace("rel_lines", "matched_lines")


def unmatched_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with well-formed lines on one side only, with the side and its line count."""
    lines = rel_lines(spark, tables_dir)
    return one_sided_keys(parse_ra(lines).rows, parse_rb(lines).rows, "id", "Ra", "Rb")


UNMATCHED_JOIN_KEYS_SQL = f"""
WITH a AS (SELECT id, count(*) AS n FROM ({RA_ROWS_SQL}) r GROUP BY id),
     b AS (SELECT id, count(*) AS n FROM ({RB_ROWS_SQL}) r GROUP BY id)
SELECT coalesce(a.id, b.id) AS id, CASE WHEN b.id IS NULL THEN 'Ra' ELSE 'Rb' END AS side,
       coalesce(a.n, b.n) AS lines
FROM a FULL OUTER JOIN b ON a.id = b.id WHERE a.id IS NULL OR b.id IS NULL"""


VERSIONS = "_versions"
VERSIONS_SCHEMA = "version bigint, folder string"


def upsert_latest(spark: SparkSession, table_dir: str, updates: DataFrame, key: str = "id",
                  order: str = "line_id") -> DataFrame:
    """Merge ``updates`` into a keyed table stored as numbered versions under ``table_dir``.

    New keys are inserted and known keys take the row with the larger
    ``order`` value, so applying the same updates again leaves the content
    unchanged. Each merge writes a new folder, and then records it as the
    latest version; a folder whose write was cut short is never recorded or read.
    """
    current = current_version(spark, table_dir)
    payload = [c for c in updates.columns if c not in (key, order)]
    merged = updates.select(key, order, *payload)
    version = 1
    if current is not None:
        version = current[0] + 1
        merged = merged.unionByName(current[1].select(key, order, *payload))
    folder = f"version-{version:06d}-{uuid.uuid4().hex[:8]}"
    latest_per_key(merged, key, order, payload).write.mode("error").parquet(f"{table_dir}/{folder}")
    spark.createDataFrame([(version, folder)], VERSIONS_SCHEMA).write.mode("append").parquet(f"{table_dir}/{VERSIONS}")
    return current_version(spark, table_dir)[1]


def current_version(spark: SparkSession, table_dir: str):
    """``(number, rows)`` of the latest recorded version, or None for a new table."""
    try:
        newest = spark.read.parquet(f"{table_dir}/{VERSIONS}").orderBy(F.desc("version")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return None if newest is None else (newest["version"], spark.read.parquet(f"{table_dir}/{newest['folder']}"))


def rb_upsert_latest(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                     quarantine_dir: str | None = None, mode: str = "error") -> DataFrame:
    """Upsert the Rb lines into a table keyed by id; the latest line per id wins.

    Malformed lines go to ``quarantine_dir``, by default a new folder for each load beside the table.
    """
    parsed = parse_rb(rel_lines(spark, tables_dir))
    target = (table_dir or run_folder(spark, "rb_table")).rstrip("/")
    _quarantine(parsed, quarantine_dir or load_folder(f"{target}_rejects"), mode)
    table = upsert_latest(spark, target, parsed.rows)
    return table.select("id", "gender", "height", "line_id")


RB_UPSERT_LATEST_SQL = f"""
SELECT id, gender, height, line_id FROM ({RB_ROWS_SQL}) r
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1"""

RUN_JOBS = ("selection", "projection", "set_operations", "connection")
# Title and spacer lines each job writes around its data lines.
FRAME_LINES = {"selection": 2 * len(SELECTION_TITLES), "projection": 2,
               "set_operations": 2 * len(SET_SECTIONS), "connection": 0}


def relational_algebra_run(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                           mode: str = "error", quarantine_dir: str | None = None) -> DataFrame:
    """Run the selection, projection, set-operation and join jobs in order.

    Each job writes into its own folder under ``out_root`` and nothing else is
    touched. With ``mode="overwrite"`` a rerun after a stop replaces those four
    folders; with the default a rerun refuses to write over them. The first
    failure stops the run and is raised. Malformed lines go to a folder per job
    under ``quarantine_dir``, by default beside ``out_root``. Returns one row
    per job with its count of result rows.
    """
    root = (out_root or run_folder(spark, "relational_algebra")).rstrip("/")
    report = []
    for name in _run_jobs(spark, tables_dir, root, mode, quarantine_dir):
        written = spark.read.option("lineSep", "\n").text(f"{root}/{name}").count()
        report.append((name, "ok", written - FRAME_LINES[name]))
    return spark.createDataFrame(report, "job string, status string, data_lines bigint")


def _run_jobs(spark: SparkSession, tables_dir: str, root: str, mode: str, quarantine_dir: str | None) -> dict[str, DataFrame]:
    """The results of the jobs by name, each written to its folder under ``root``."""
    rejects = (quarantine_dir or f"{root}_rejects").rstrip("/")
    jobs = {
        "selection": lambda p: ra_selection_job(spark, tables_dir, p, mode, f"{rejects}/selection"),
        "projection": lambda p: ra_projection_job(spark, tables_dir, p, mode, f"{rejects}/projection"),
        "set_operations": lambda p: set_operations_job(spark, tables_dir, p, mode),
        "connection": lambda p: connection_job(spark, tables_dir, p, mode, f"{rejects}/connection"),
    }
    return {name: jobs[name](f"{root}/{name}") for name in RUN_JOBS}


def relational_sections(spark: SparkSession, tables_dir: str, out_root: str | None = None, mode: str = "error",
                        quarantine_dir: str | None = None) -> DataFrame:
    """Run all relational jobs, and return how often each section of their output holds each line.

    Sections are the two selections, the projected names, the three set
    operations and the connection. Output is written as by ``relational_algebra_run``.
    """
    root = (out_root or run_folder(spark, "relational_algebra")).rstrip("/")
    found = _run_jobs(spark, tables_dir, root, mode, quarantine_dir)
    sections = [
        found["selection"].select("section", "line"),
        found["projection"].select(F.lit(PROJECTION_TITLE), "name"),
        found["set_operations"].select("op", "line"),
        found["connection"].select(F.lit("connection"), "line"),
    ]
    return reduce(DataFrame.union, sections).groupBy("section", "line").agg(F.count("*").alias("copies"))


RELATIONAL_SECTIONS_SQL = f"""
SELECT section, line, count(*) AS copies FROM (
  SELECT section, line FROM ({RA_SELECTION_JOB_SQL}) s UNION ALL SELECT 'name', name FROM ({RA_PROJECTION_JOB_SQL}) p
  UNION ALL SELECT op, line FROM ({SET_OPERATIONS_JOB_SQL}) o UNION ALL SELECT 'connection', line FROM ({CONNECTION_JOB_SQL}) c) a
GROUP BY section, line"""


def file_version_changes_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What was added, removed or changed from the people file Ra1 to Ra2, by id; the latest line of an id counts.

    Writes under ``out_dir``: both versions, the changes, the malformed lines,
    and the old version with the changes made. Fails if that is not the new version.
    """
    root = (out_dir or run_folder(spark, "file_versions")).rstrip("/")
    parsed = parse_ra(rel_lines(spark, tables_dir), ("Ra1", "Ra2"), keep_rel=True)
    parsed.rejects.write.parquet(f"{root}/rejects")
    latest = staged(parsed.rows.groupBy("rel", "id").agg(F.max_by(F.struct("name", "age", "weight"), "line_id").alias("row"))
                    .select("rel", "id", "row.*"), "people")
    return version_changes(latest.where("rel = 'Ra1'").drop("rel"), latest.where("rel = 'Ra2'").drop("rel"), root)


PEOPLE = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("age", T.IntegerType()), T.StructField("weight", T.StringType())])


def version_changes(old: DataFrame, new: DataFrame, root: str, key: str = "id") -> DataFrame:
    """Store two tables with one row per ``key`` under ``root`` and find, write, apply and check their changes."""
    spark = old.sparkSession
    width = range_width(old.select(key).union(new.select(key)), key)
    before, after = (store_version(df, key, f"{root}/{name}", width) for name, df in (("old", old), ("new", new)))
    changes(before, after, key).write.parquet(f"{root}/changes")
    changed = spark.read.parquet(f"{root}/changes")
    updated = store_version(apply_changes(before.rows.drop("part"), changed, key), key, f"{root}/updated", width)
    if not differing_ranges(updated, after).isEmpty():
        raise ValueError(f"the old version with its changes differs from the new one, see {root}")
    return changed


FILE_VERSION_CHANGES_JOB_SQL = """
WITH f AS (SELECT rel, line_id, string_split(line, ',') AS p FROM rel_lines WHERE rel IN ('Ra1', 'Ra2') AND line <> ''),
v AS (SELECT rel, CAST(p[1] AS BIGINT) AS id, p[2] AS name, CAST(p[3] AS INTEGER) AS age, p[4] AS weight FROM f
      WHERE len(p) = 4 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[3], '-?[0-9]+')
        AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY rel, id ORDER BY line_id DESC) = 1),
o AS (SELECT * FROM v WHERE rel = 'Ra1'), n AS (SELECT * FROM v WHERE rel = 'Ra2')
SELECT coalesce(o.id, n.id) AS id, CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.name AS old_name, o.age AS old_age, o.weight AS old_weight, n.name AS new_name, n.age AS new_age, n.weight AS new_weight
FROM o FULL JOIN n ON o.id = n.id WHERE (o.name, o.age, o.weight) IS DISTINCT FROM (n.name, n.age, n.weight) OR o.id IS NULL OR n.id IS NULL"""
