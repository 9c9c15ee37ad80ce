"""Counts of hourly brand views and daily buyers as they stood when each window closed.

Log lines arrive in files that each carry their landing time. A window closes
with the first file after which the stream's clock, the largest receive time so
far, has passed the last receive time that is still on time. Its count is
emitted then, once, and later rows only change the final state.

Each file is one micro-batch. A batch writes what it adds to every window and
reads back only windows that were still open before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.actions import ACTION_PURCHASE, ACTION_VIEW, is_action
from dunlin.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, day_end_micros, utc_date, utc_hour_start, utc_micros
from dunlin.operators.numbering import same
from dunlin.sources.log_lines import parse_log_lines
from dunlin.sources.tables import LANDING_LINES_SCHEMA
from dunlin.streaming.common import file_stream, read_batch, read_batches, run_available, write_batch
from dunlin.streaming.windows import ALLOWANCE

WINDOW = ["kind", "brand_id", "window_start"]
CLOCK_SCHEMA = "landed_at timestamp, before bigint, clock bigint"
ADDED_SCHEMA = ("kind string, brand_id bigint, window_start timestamp, last_on_time bigint, user_id bigint, "
                "on_time bigint, late bigint, window_date date, batch_id int")
EMITTED_SCHEMA = "kind string, brand_id bigint, window_start timestamp, emitted_count bigint, batch_id int"


def _window_rows(log: DataFrame, allowance: dt.timedelta) -> DataFrame:
    """Per window, and for days per buyer, how many rows came on time and how many late."""
    grace = int(allowance.total_seconds() * 1_000_000)
    hour = utc_hour_start("event_time")
    day = utc_date("event_time")
    hours = log.filter(is_action(ACTION_VIEW) & F.col("brand_id").isNotNull()).select(
        F.lit("hour").alias("kind"), "brand_id", hour.alias("window_start"), F.lit(None).cast("long").alias("user_id"),
        (utc_micros(hour) + MICROS_PER_HOUR + grace).alias("last_on_time"), "recv_time")
    days = log.filter(is_action(ACTION_PURCHASE)).select(
        F.lit("day").alias("kind"), F.lit(None).cast("long").alias("brand_id"), F.timestamp_micros(day_end_micros(day) - MICROS_PER_DAY).alias("window_start"),
        "user_id", (day_end_micros(day) + grace - 1).alias("last_on_time"), "recv_time")  # a day's limit itself is late
    on_time = utc_micros("recv_time") <= F.col("last_on_time")
    return hours.unionByName(days).groupBy(*WINDOW, "last_on_time", "user_id").agg(
        F.count_if(on_time).alias("on_time"), F.count_if(~on_time).alias("late"))


def _window_counts(added: DataFrame) -> DataFrame:
    """Per window: ``counted`` (on-time rows of an hour, on-time buyers of a day) and ``late_rows``."""
    per_user = added.groupBy(*WINDOW, "last_on_time", "user_id").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
    counted: Column = F.when(F.col("kind") == "hour", F.col("on_time")).otherwise((F.col("on_time") > 0).cast("long"))
    return per_user.groupBy(*WINDOW, "last_on_time").agg(F.sum(counted).alias("counted"), F.sum("late").alias("late_rows"))


def closed_windows(spark: SparkSession, source_dir: str, root: str, glob: str = "*.parquet",
                   allowance: dt.timedelta = ALLOWANCE) -> DataFrame:
    """Stream arrival files of log lines and return every window as emitted and as it stands at the end.

    ``source_dir`` holds one Parquet file per landing (``line_id``, ``landed_at``, ``line``),
    read in the order of arrival; ``root`` keeps the state, so a later call goes on
    where the last one ended. Malformed lines are ignored. ``closed_at`` and
    ``emitted_count`` are null for windows still open; the count is 0 for a
    window of which no row had landed when it closed.
    """
    stream = file_stream(spark, source_dir, LANDING_LINES_SCHEMA, glob, max_files_per_trigger=1)
    added_dir, clock_dir, emitted_dir = (f"{root}/{part}" for part in ("added", "clock", "emitted"))

    def process(batch: DataFrame, batch_id: int) -> None:
        # A file may be read by one task only, so its lines are dealt out before they are parsed, once for clock and windows.
        # Malformed ones are dropped after that: Spark would move the filter, and the parsing with it, before the dealing.
        parsed = parse_log_lines(batch.repartition(spark.sparkContext.defaultParallelism)).select(
            "user_id", "brand_id", "action", "event_time", "recv_time", "malformed").cache()
        log = parsed.filter(~F.col("malformed"))
        previous = read_batch(spark, clock_dir, batch_id - 1, CLOCK_SCHEMA).first()
        before = previous["clock"] if previous else None
        landed_at = batch.agg(F.max("landed_at")).first()[0]
        latest = log.agg(F.max(utc_micros("recv_time"))).first()[0]
        clock = max((t for t in (before, latest) if t is not None), default=None)
        write_batch(spark.createDataFrame([(landed_at, before, clock)], CLOCK_SCHEMA), clock_dir, batch_id)
        write_batch(_window_rows(log, allowance).withColumn("window_date", utc_date("window_start")), added_dir, batch_id, ("window_date",))
        parsed.unpersist()
        added = read_batches(spark, added_dir, ADDED_SCHEMA).filter((F.col("batch_id") <= batch_id) & (F.col("last_on_time") < F.lit(clock)))
        if before is not None:  # the date lets Spark skip the folders of windows closed long ago
            oldest = F.to_date(F.timestamp_micros(F.lit(before))) - (allowance.days + 2)
            added = added.filter((F.col("last_on_time") >= before) & (F.col("window_date") >= oldest))
        write_batch(_window_counts(added).select(*WINDOW, F.col("counted").alias("emitted_count")), emitted_dir, batch_id)

    run_available(stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
                  .trigger(availableNow=True).start())
    final = _window_counts(read_batches(spark, added_dir, ADDED_SCHEMA))
    emitted = read_batches(spark, emitted_dir, EMITTED_SCHEMA).select(
        F.struct(*WINDOW).alias("emitted_window"), "emitted_count")
    # One row per closing time and one per file: each closing time lies in one step of the clock at most.
    steps = read_batches(spark, clock_dir, CLOCK_SCHEMA).select("landed_at", "before", "clock")
    limits = final.select(F.col("last_on_time").alias("limit")).distinct()
    closings = limits.join(steps, (F.col("limit") < F.col("clock")) & (F.col("before").isNull() | (F.col("limit") >= F.col("before"))))
    return (final.join(closings, F.col("last_on_time") == F.col("limit"), "left")
            .join(emitted, same(F.struct(*WINDOW), F.col("emitted_window")), "left")
            .select(*WINDOW, F.col("landed_at").alias("closed_at"),
                    F.when(F.col("landed_at").isNotNull(), F.coalesce("emitted_count", F.lit(0))).alias("emitted_count"),
                    F.col("counted").alias("final_count"), "late_rows"))
