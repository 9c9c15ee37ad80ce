"""Loading the activity log into a date-partitioned warehouse table.

Rows are validated first: the input must have the declared log schema, and
rows whose action code is not exactly one of the four actions are set aside
(quarantined) instead of loaded. Loaded rows keep all eleven columns and gain
``event_date``, the UTC date of their event time, which partitions the table.

Two ways in:

* ``load_log_table`` replaces the whole table, so a rerun over the same input
  never appends twice. Each load is written to a new folder under the table's
  location and the named table is pointed at it; earlier loads stay on disk
  until their owner removes them.
* ``merge_increment`` adds one receive-day increment. Its rows land in their
  event-date partitions (late rows in earlier, already written ones) under a
  ``recv_date`` sub-partition; writing uses dynamic partition overwrite, so
  re-merging an increment replaces exactly its own files and leaves every
  other partition untouched. A small manifest records merged increments with
  their row counts, so a day that has grown since is merged again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.actions import is_invalid_action, is_valid_action
from dunlin.functions.time import utc_date
from dunlin.sources.tables import USER_LOG_COLUMNS, USER_LOG_SCHEMA, check_schema

WAREHOUSE_COLUMNS = [*USER_LOG_COLUMNS, "event_date"]
MANIFEST = "_increments"


class Validated(NamedTuple):
    rows: DataFrame      # valid rows with event_date
    rejects: DataFrame   # rows with an invalid action code, with a reason


def validate_log(log: DataFrame) -> Validated:
    check_schema(log, USER_LOG_SCHEMA, "user_log")
    rows = log.filter(is_valid_action()).withColumn("event_date", utc_date("event_time"))
    rejects = log.filter(is_invalid_action()).withColumn("reason", F.lit("invalid action code"))
    return Validated(rows, rejects)


def load_log_table(spark: SparkSession, log: DataFrame, table: str, location: str,
                   quarantine_dir: str | None = None, buckets: int = 0) -> tuple[DataFrame, int]:
    """Replace ``table`` (stored at ``location``) with the validated log, in ``buckets`` of users if given.

    Returns the table and the number of quarantined rows; with
    ``quarantine_dir`` the rejected rows are written to a new ``load-...``
    folder under it.
    """
    checked = validate_log(log)
    rejected = checked.rejects.count()
    if quarantine_dir:
        checked.rejects.write.mode("error").parquet(load_folder(quarantine_dir))
    return load_table(checked.rows.select(*WAREHOUSE_COLUMNS), table, location, ("event_date",), ("user_id",), buckets), rejected


def _day_range(day: dt.date):
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def receive_days(log: DataFrame) -> dict[dt.date, int]:
    """The UTC receive dates present in the log, in order, with their rows (one result row per day)."""
    days = log.groupBy(utc_date("recv_time").alias("d")).count().orderBy("d").collect()
    return {r["d"]: r["count"] for r in days}


def merged_increments(spark: SparkSession, table_dir: str) -> dict[dt.date, int]:
    """The merged receive dates, with the rows that each had when it was last merged."""
    try:
        done = spark.read.parquet(f"{table_dir}/{MANIFEST}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return {}
        raise
    latest = done.groupBy("recv_date").agg(F.max_by("rows", "merged_at").alias("rows"))
    return {r["recv_date"]: r["rows"] for r in latest.collect()}


def split_by_receive_day(log: DataFrame, days: list[dt.date], folder: str) -> dict[dt.date, str]:
    """Write the rows of the given days once, each day to a folder of its own, and return those folders."""
    day = utc_date("recv_time").alias("day")
    (log.select("*", day).filter(F.col("day").isin(days)).hint("rebalance", "day")
     .write.partitionBy("day").parquet(folder))
    return {d: f"{folder}/day={d.isoformat()}" for d in days}


def merge_increment(spark: SparkSession, log: DataFrame, day: dt.date, table_dir: str,
                    quarantine_dir: str | None = None) -> None:
    """Merge the rows received on ``day`` into the table at ``table_dir``."""
    start, end = _day_range(day)
    increment = log.filter((F.col("recv_time") >= F.lit(start)) & (F.col("recv_time") < F.lit(end)))
    checked = validate_log(increment)
    if quarantine_dir:
        (checked.rejects.withColumn("recv_date", F.lit(day)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("recv_date").parquet(quarantine_dir))
    (checked.rows.select(*WAREHOUSE_COLUMNS).withColumn("recv_date", F.lit(day))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date", "recv_date").parquet(table_dir))
    marker = spark.createDataFrame([(day, increment.count(), dt.datetime.now(dt.timezone.utc))],
                                   "recv_date date, rows bigint, merged_at timestamp")
    marker.write.mode("append").parquet(f"{table_dir}/{MANIFEST}")


def read_merged_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*WAREHOUSE_COLUMNS)


def load_folder(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/load-{stamp}-{uuid.uuid4().hex[:8]}"


def load_table(df: DataFrame, table: str, location: str, partition_by: tuple[str, ...] = (),
               bucket_by: tuple[str, ...] = (), buckets: int = 0) -> DataFrame:
    """Make ``table`` hold ``df``, for SQL queries.

    The rows go to a fresh ``load-<time>-<id>`` folder under ``location`` and the
    table definition is replaced to point there, so a rerun replaces the
    table's contents without deleting any earlier folder. With ``buckets``, rows
    are dealt into so many by the hash of ``bucket_by``: tables with the same
    buckets are joined and grouped on these columns without a shuffle.
    """
    folder = load_folder(location)
    spark = df.sparkSession
    if buckets:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        (df.repartition(buckets, *bucket_by).write.partitionBy(*partition_by).bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
         .option("path", folder).saveAsTable(table))
        return spark.table(table).select(*df.columns)
    # One or a few files per partition: without this every task writes a file for each.
    (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("error").partitionBy(*partition_by).parquet(folder)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=folder, source="parquet")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table}")
    return spark.table(table).select(*df.columns)
