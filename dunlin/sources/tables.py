"""Declared schemas of the input tables and a reader that enforces them.

Tables are stored one Parquet file or folder per table, ``<folder>/<name>.parquet``.
``read_table`` reads a table and fails when its columns or types differ from
the declared schema, so a job never silently runs on reshaped input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_LOG_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("cat_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("age_range", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("recv_time", T.TimestampType()),
])
USER_LOG_COLUMNS = [f.name for f in USER_LOG_SCHEMA.fields]

REPEAT_TRAIN_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age_range", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

REPEAT_CANDIDATES_SCHEMA = T.StructType(REPEAT_TRAIN_SCHEMA.fields[:4])

REL_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("rel", T.StringType()),
    T.StructField("line", T.StringType()),
])

MATCHED_LINES_SCHEMA = REL_LINES_SCHEMA

LANDING_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

MATRIX_LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

CORPUS_LINES_SCHEMA = T.StructType([
    T.StructField("doc", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

DECLARED_SCHEMAS = {
    "user_log": USER_LOG_SCHEMA,
    "shopper_log": USER_LOG_SCHEMA,
    "repeat_train": REPEAT_TRAIN_SCHEMA,
    "repeat_candidates": REPEAT_CANDIDATES_SCHEMA,
    "rel_lines": REL_LINES_SCHEMA,
    "matched_lines": MATCHED_LINES_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "matrix_m": MATRIX_LINES_SCHEMA,
    "matrix_n": MATRIX_LINES_SCHEMA,
    "corpus_lines": CORPUS_LINES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """Input whose columns or types differ from the declared schema."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, what: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise when names or types differ."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"{what}: expected columns {want}, found {got}")
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, checking declared tables' schemas."""
    df = spark.read.parquet(table_path(folder, name))
    expected = DECLARED_SCHEMAS.get(name)
    if expected is not None:
        check_schema(df, expected, name)
    return df
