"""Reminders of products that users put in the cart a day ago and have not bought.

The log arrives in the order in which it was received. Each micro-batch stores
its cart adds and purchases under its batch id. A reminder falls due a fixed time
after the cart add, and is sent in the batch whose receive times first pass that
moment: by then, everything received up to it has arrived. Cart adds and
purchases are stored by day, so a batch reads the days that it can still change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.actions import ACTION_CART, ACTION_PURCHASE, is_action
from dunlin.functions.time import utc_date, utc_micros
from dunlin.session import run_folder
from dunlin.sources.tables import USER_LOG_SCHEMA
from dunlin.streaming.common import advance_clock, file_stream, read_batches, run_available, write_batch

WAIT = dt.timedelta(hours=24)
REMINDERS = "user_id bigint, item_id bigint, carted_at timestamp, due_at timestamp"
CARTS = f"{REMINDERS}, due_date date, batch_id int"
PURCHASES = "user_id bigint, item_id bigint, event_time timestamp, recv_time timestamp, event_date date, batch_id int"


def cart_reminders(spark: SparkSession, source_dir: str, root: str, glob: str = "shopper_log*.parquet",
                   wait: dt.timedelta = WAIT, max_files_per_trigger: int | None = None) -> DataFrame:
    """All reminders sent up to now: (user_id, item_id, carted_at, due_at). A restart goes on where it stopped."""
    stream = file_stream(spark, source_dir, USER_LOG_SCHEMA, glob, max_files_per_trigger)
    carts_dir, bought_dir, clock_dir, sent_dir = (f"{root}/{p}" for p in ("carts", "purchases", "clock", "sent"))

    def process(batch: DataFrame, batch_id: int) -> None:
        before, clock = advance_clock(spark, batch, clock_dir, batch_id)
        carts = batch.filter(is_action(ACTION_CART)).select(
            "user_id", "item_id", F.col("event_time").alias("carted_at"), (F.col("event_time") + F.lit(wait)).alias("due_at"), "recv_time")
        carts = carts.filter("recv_time <= due_at").drop("recv_time").distinct()
        write_batch(carts.withColumn("due_date", utc_date("due_at")), carts_dir, batch_id, ("due_date",))
        bought = batch.filter(is_action(ACTION_PURCHASE)).select("user_id", "item_id", "event_time", "recv_time")
        write_batch(bought.withColumn("event_date", utc_date("event_time")), bought_dir, batch_id, ("event_date",))
        if clock is None:
            return
        stored = lambda folder, schema: read_batches(spark, folder, schema).filter(F.col("batch_id") <= batch_id)
        due = stored(carts_dir, CARTS).filter((utc_micros("due_at") < clock) & (F.col("due_date") <= utc_date(F.timestamp_micros(F.lit(clock)))))
        bought = stored(bought_dir, PURCHASES)
        if before is not None:  # what fell due earlier has been sent or settled
            passed = F.timestamp_micros(F.lit(before))
            due = due.filter((F.col("due_at") >= passed) & (F.col("due_date") >= utc_date(passed)))
            bought = bought.filter(F.col("event_date") >= utc_date(passed - F.lit(wait)))
        bought = bought.select(F.col("user_id").alias("buyer"), F.col("item_id").alias("bought"), "event_time", "recv_time")
        settled = ((F.col("user_id") == F.col("buyer")) & (F.col("item_id") == F.col("bought"))
                   & (F.col("event_time") >= F.col("carted_at")) & (F.col("recv_time") <= F.col("due_at")))
        reminders = due.select("user_id", "item_id", "carted_at", "due_at").distinct().join(bought, settled, "left_anti")
        write_batch(reminders, sent_dir, batch_id)

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    run_available(query)
    return read_batches(spark, sent_dir, REMINDERS).select("user_id", "item_id", "carted_at", "due_at")


def stream_cart_reminders_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Every reminder of a product left in the cart for a day, sent while the log streams in."""
    return cart_reminders(spark, tables_dir, out_root or run_folder(spark, "cart_reminders"))


STREAM_CART_REMINDERS_JOB_SQL = """
WITH c AS (SELECT DISTINCT user_id, item_id, event_time AS carted_at, event_time + INTERVAL 24 HOUR AS due_at FROM shopper_log
           WHERE action = '1' AND recv_time <= event_time + INTERVAL 24 HOUR)
SELECT * FROM c WHERE due_at < (SELECT max(recv_time) FROM shopper_log)
  AND NOT EXISTS (SELECT 1 FROM shopper_log p WHERE p.action = '2' AND p.user_id = c.user_id AND p.item_id = c.item_id
                  AND p.event_time >= c.carted_at AND p.recv_time <= c.due_at)"""
