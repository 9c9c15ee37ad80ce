"""Warehouse jobs: full and incremental loads of the activity log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.actions import is_valid_action
from dunlin.functions.time import utc_date
from dunlin.operators.commerce import top_items_by_attention, top_items_by_sales
from dunlin.plans.commerce import LOG_COLUMNS_SQL
from dunlin.session import run_folder
from dunlin.sources.log_lines import parse_log_lines
from dunlin.sources.tables import USER_LOG_SCHEMA, read_table
from dunlin.sources.warehouse import (WAREHOUSE_COLUMNS, load_folder, load_log_table, load_table, merge_increment, merged_increments,
                                      read_merged_table, receive_days, split_by_receive_day)

log = logging.getLogger(__name__)

WAREHOUSE_TABLE = "user_log_warehouse"


def warehouse_load_log(spark: SparkSession, tables_dir: str, table: str = WAREHOUSE_TABLE,
                       location: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Load the validated log into ``table``, partitioned by event date, replacing it.

    Rejected rows go to ``quarantine_dir``, by default a folder beside the table's.
    """
    raw = read_table(spark, tables_dir, "user_log")
    location = (location or run_folder(spark, table)).rstrip("/")
    loaded, rejected = load_log_table(spark, raw, table, location, quarantine_dir or f"{location}_rejects")
    log.info("loaded %s; %d rows with an invalid action code quarantined", table, rejected)
    return loaded


WAREHOUSE_LOAD_LOG_SQL = f"""
SELECT {LOG_COLUMNS_SQL}, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM user_log
WHERE action IN ('0', '1', '2', '3')"""


def incremental_log_merge(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                          quarantine_dir: str | None = None) -> DataFrame:
    """Merge the log one receive-day increment at a time, in date order.

    Increments recorded in the table's manifest with as many rows as they have
    now are skipped, so a rerun after a stop continues where it left off. A day
    that has grown, or whose write was cut short, is merged again and replaces
    its own files. Rejected rows go to ``quarantine_dir``, by default a folder beside the table.
    """
    target = table_dir or run_folder(spark, "user_log_increments")
    raw = read_table(spark, tables_dir, "user_log")
    done = merged_increments(spark, target)
    pending = [day for day, rows in receive_days(raw).items() if done.get(day) != rows]
    if pending:
        parts = split_by_receive_day(raw, pending, run_folder(spark, "receive_days"))
        for day in pending:
            part = spark.read.schema(USER_LOG_SCHEMA).parquet(parts[day])
            merge_increment(spark, part, day, target, quarantine_dir or f"{target.rstrip('/')}_rejects")
    return read_merged_table(spark, target)


INCREMENTAL_LOG_MERGE_SQL = WAREHOUSE_LOAD_LOG_SQL


def load_log_lines(spark: SparkSession, lines: DataFrame, table: str, location: str) -> DataFrame:
    """Replace ``table`` with the log rows of text lines (``line_id``, ``line``), and rank products from them.

    Beside ``location``, each load gets a new folder under ``<location>_rejects``
    for malformed lines and invalid action codes, and one under
    ``<location>_rankings`` with the ten best products per province, by
    ``sales`` and by ``attention``.
    """
    location = location.rstrip("/")
    parsed = parse_log_lines(lines)
    reason = F.when(F.col("malformed"), "malformed").when(~F.coalesce(is_valid_action(), F.lit(False)), "invalid action code")
    judged = parsed.withColumn("reason", reason).withColumn("event_date", utc_date("event_time"))
    judged.filter("reason IS NOT NULL").select("line_id", "line", "reason").write.parquet(load_folder(f"{location}_rejects"))
    loaded = load_table(judged.filter("reason IS NULL").select("line_id", *WAREHOUSE_COLUMNS), table, location, ("event_date",))
    rankings = load_folder(f"{location}_rankings")
    top_items_by_sales(loaded).write.parquet(f"{rankings}/sales")
    top_items_by_attention(loaded).write.parquet(f"{rankings}/attention")
    return loaded


def landing_log_load(spark: SparkSession, tables_dir: str, table: str = "landed_log", location: str | None = None) -> DataFrame:
    """Load the log's landed text lines into a table partitioned by event date, and rank products from them."""
    lines = read_table(spark, tables_dir, "landing_lines")
    return load_log_lines(spark, lines, table, location or run_folder(spark, table))


LANDING_LOG_LOAD_SQL = """
WITH f AS (SELECT line_id, string_split(line, ',') AS p FROM landing_lines WHERE line <> ''),
t AS (SELECT line_id, p, TRY_CAST(p[10] AS TIMESTAMP) AS event_time, TRY_CAST(p[11] AS TIMESTAMP) AS recv_time FROM f
      WHERE len(p) = 11 AND p[6] IN ('0', '1', '2', '3')
        AND list_bool_and([regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL FOR x IN p[1:4]])
        AND (p[5] = '' OR regexp_full_match(p[5], '[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL)
        AND (p[7] = '' OR regexp_full_match(p[7], '[0-9]+') AND TRY_CAST(p[7] AS INTEGER) IS NOT NULL)
        AND list_bool_and([regexp_full_match(x, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d\\.\\d{6}') FOR x IN p[10:11]]))
SELECT line_id, CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS item_id, CAST(p[3] AS BIGINT) AS cat_id,
       CAST(p[4] AS BIGINT) AS merchant_id, TRY_CAST(p[5] AS BIGINT) AS brand_id, p[6] AS action, TRY_CAST(p[7] AS INTEGER) AS age_range,
       nullif(p[8], '') AS gender, nullif(p[9], '') AS province, event_time, recv_time, CAST(event_time AS DATE) AS event_date
FROM t WHERE event_time IS NOT NULL AND recv_time IS NOT NULL"""
