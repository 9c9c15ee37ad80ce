"""Event-time windows over the streamed log with a lateness allowance.

A row's lateness is judged by its own timestamps: it is on time when it was
received within the allowance after its window closed (recv_time against the
window end plus the allowance), else late. Late rows go to a side output and
are counted separately.

Both jobs follow one pattern inside ``foreachBatch``: each micro-batch writes,
under its batch id (so a replay rewrites rather than repeats), its late rows,
its on-time contribution per window (partial counts, or distinct (day, buyer)
pairs for the non-additive distinct count). The stream's receive clock is the
largest receive time of any log row so far; a window is emitted, into
``closed``, in the first batch whose clock passes the window's end plus the
allowance. Contributions are summed when read, so the final state is exact
whatever order the rows arrive in. An on-time row that arrives after its
window's hourly count was emitted has the corrected count emitted again.

``hourly_views_in_order`` is the native alternative for sources that arrive in
receive order: a watermarked windowed aggregation in append mode, with the
windows still open at the end read from the state store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.actions import ACTION_PURCHASE, ACTION_VIEW, is_action
from dunlin.functions.time import MICROS_PER_HOUR, day_end_micros, utc_date, utc_micros
from dunlin.session import run_folder
from dunlin.sources.tables import USER_LOG_COLUMNS, USER_LOG_SCHEMA
from dunlin.streaming.common import advance_clock, file_stream, read_batches, run_available, write_batch

ALLOWANCE = dt.timedelta(hours=2)


def _micros(delta: dt.timedelta) -> int:
    return int(delta.total_seconds() * 1_000_000)


PARTIAL_SCHEMA = "brand_id bigint, window_start timestamp, views bigint, window_date date, batch_id int"


def _hour_start(ts: str) -> Column:
    return F.timestamp_micros(utc_micros(ts) - F.pmod(utc_micros(ts), F.lit(MICROS_PER_HOUR)))


def hourly_views(spark: SparkSession, source_dir: str, root: str, glob: str = "user_log*.parquet",
                 allowance: dt.timedelta = ALLOWANCE, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = file_stream(spark, source_dir, USER_LOG_SCHEMA, glob, max_files_per_trigger)
    partial_dir, late_dir, clock_dir, closed_dir = (f"{root}/{p}" for p in ("partial", "late", "clock", "closed"))
    grace = _micros(allowance)

    def close_at(window_start: str = "window_start") -> Column:
        return utc_micros(window_start) + F.lit(MICROS_PER_HOUR + grace)

    def process(batch: DataFrame, batch_id: int) -> None:
        before, clock = advance_clock(spark, batch, clock_dir, batch_id)
        views = batch.filter(is_action(ACTION_VIEW) & F.col("brand_id").isNotNull())
        rows = views.withColumn("window_start", _hour_start("event_time"))
        rows = rows.withColumn("on_time", utc_micros("recv_time") <= close_at()).cache()
        write_batch(rows.filter(~F.col("on_time")).select(*USER_LOG_COLUMNS, "window_start"), late_dir, batch_id)
        counts = rows.filter("on_time").groupBy("brand_id", "window_start").agg(F.count(F.lit(1)).alias("views"))
        write_batch(counts.withColumn("window_date", utc_date("window_start")), partial_dir, batch_id, ("window_date",))
        rows.unpersist()
        if clock is None:
            return
        window = ["brand_id", "window_start", "window_date"]
        partial = read_batches(spark, partial_dir, PARTIAL_SCHEMA).filter(F.col("batch_id") <= batch_id)
        if before is not None:
            # Windows that closed by the previous clock were emitted then, and change only by rows of this batch.
            still_open = F.timestamp_micros(F.lit(before - grace - MICROS_PER_HOUR))
            emitted = F.col("window_start") < still_open
            corrected = partial.filter(emitted & (F.col("batch_id") == batch_id)).select(*window)
            partial = (partial.filter(~emitted & (F.col("window_date") >= F.to_date(still_open)))
                       .unionByName(partial.join(corrected, window, "left_semi").select(*partial.columns)))
        closing = (partial.filter(close_at() < F.lit(clock))
                   .groupBy("brand_id", "window_start").agg(F.sum("views").cast("long").alias("views")))
        write_batch(closing.withColumn("late_views", F.lit(0).cast("long")), closed_dir, batch_id)

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    run_available(query)
    partial = read_batches(spark, partial_dir, PARTIAL_SCHEMA)
    late = read_batches(spark, late_dir, "brand_id bigint, window_start timestamp, batch_id int")
    on_time = partial.groupBy("brand_id", "window_start").agg(F.sum("views").alias("views"))
    late_counts = late.groupBy("brand_id", "window_start").agg(F.count(F.lit(1)).alias("late_views"))
    return (on_time.join(late_counts, ["brand_id", "window_start"], "full")
            .select("brand_id", "window_start", F.coalesce("views", F.lit(0)).cast("long").alias("views"),
                    F.coalesce("late_views", F.lit(0)).cast("long").alias("late_views")))


STREAM_BRAND_VIEWS_HOURLY_SQL = """
WITH v AS (SELECT brand_id, date_trunc('hour', timezone('UTC', event_time)) AS h, recv_time, event_time
           FROM user_log WHERE action = '0' AND brand_id IS NOT NULL)
SELECT brand_id, h AS window_start,
       count(*) FILTER (WHERE epoch_us(recv_time) <= epoch_us(timezone('UTC', h)) + 3600000000 + 7200000000) AS views,
       count(*) FILTER (WHERE epoch_us(recv_time) > epoch_us(timezone('UTC', h)) + 3600000000 + 7200000000) AS late_views
FROM v GROUP BY 1, 2"""


def stream_brand_views_hourly(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Hourly on-time and late view counts per brand over the streamed log."""
    return hourly_views(spark, tables_dir, out_root or run_folder(spark, "stream_brand_views_hourly"))


DAY_SCHEMA = "event_date date, buyers bigint, late_purchases bigint"


def daily_buyers(spark: SparkSession, source_dir: str, root: str, glob: str = "user_log*.parquet",
                 allowance: dt.timedelta = ALLOWANCE, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = file_stream(spark, source_dir, USER_LOG_SCHEMA, glob, max_files_per_trigger)
    pairs_dir, late_dir, days_dir, clock_dir, closed_dir = (
        f"{root}/{p}" for p in ("pairs", "late", "days", "clock", "closed"))
    grace = _micros(allowance)

    def process(batch: DataFrame, batch_id: int) -> None:
        _, clock = advance_clock(spark, batch, clock_dir, batch_id)
        purchases = batch.filter(is_action(ACTION_PURCHASE))
        rows = purchases.withColumn("event_date", utc_date("event_time")).withColumn(
            "on_time", utc_micros("recv_time") < day_end_micros("event_date") + F.lit(grace)).cache()
        write_batch(rows.filter(~F.col("on_time")).select(*USER_LOG_COLUMNS, "event_date"), late_dir, batch_id)
        write_batch(rows.filter("on_time").select("event_date", "user_id").distinct(), pairs_dir, batch_id,
                    ("event_date",))
        write_batch(rows.select("event_date").distinct(), days_dir, batch_id)
        rows.unpersist()

        seen = read_batches(spark, days_dir)
        if seen is None:
            return
        seen = seen.filter(F.col("batch_id") <= batch_id)
        if clock is None:
            return
        closed = read_batches(spark, closed_dir, DAY_SCHEMA + ", batch_id int")
        already = closed.filter(F.col("batch_id") < batch_id).select("event_date")
        closing = (seen.select("event_date").distinct()
                   .filter(day_end_micros("event_date") + F.lit(grace) <= F.lit(clock))
                   .join(already, "event_date", "left_anti"))
        write_batch(_day_counts(spark, pairs_dir, late_dir, closing, batch_id), closed_dir, batch_id)

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    run_available(query)
    days = read_batches(spark, days_dir)
    if days is None:
        return spark.createDataFrame([], DAY_SCHEMA)
    return _day_counts(spark, pairs_dir, late_dir, days.select("event_date").distinct(), None)


def _day_counts(spark: SparkSession, pairs_dir: str, late_dir: str, days: DataFrame,
                upto: int | None) -> DataFrame:
    pairs = read_batches(spark, pairs_dir, "event_date date, user_id bigint, batch_id int")
    late = read_batches(spark, late_dir, "event_date date, batch_id int")
    if upto is not None:
        pairs = pairs.filter(F.col("batch_id") <= upto)
        late = late.filter(F.col("batch_id") <= upto)
    buyers = pairs.join(days, "event_date", "left_semi").groupBy("event_date").agg(
        F.count_distinct("user_id").alias("buyers"))
    lates = late.join(days, "event_date", "left_semi").groupBy("event_date").agg(
        F.count(F.lit(1)).alias("late_purchases"))
    return (days.join(buyers, "event_date", "left").join(lates, "event_date", "left")
            .select("event_date", F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
                    F.coalesce("late_purchases", F.lit(0)).cast("long").alias("late_purchases")))


def stream_daily_buyers(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Distinct on-time buyers and late purchase rows per event day over the streamed log."""
    return daily_buyers(spark, tables_dir, out_root or run_folder(spark, "stream_daily_buyers"))


STREAM_DAILY_BUYERS_SQL = """
WITH p AS (SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS d, recv_time FROM user_log WHERE action = '2')
SELECT d AS event_date,
       count(DISTINCT user_id) FILTER (WHERE epoch_us(recv_time) < (epoch_us(CAST(d AS TIMESTAMP)) + 86400000000 + 7200000000)) AS buyers,
       count(*) FILTER (WHERE epoch_us(recv_time) >= (epoch_us(CAST(d AS TIMESTAMP)) + 86400000000 + 7200000000)) AS late_purchases
FROM p GROUP BY d"""


# The watermark trails the largest event time by the allowance plus this margin.
WATERMARK_MARGIN = dt.timedelta(minutes=1)


def _open_windows(spark: SparkSession, checkpoint_dir: str) -> DataFrame | None:
    """Windows still held in the aggregation's state store, read with Spark's state reader."""
    try:
        state = spark.read.format("statestore").load(checkpoint_dir)
    except Exception as exc:
        if "STDS_" in str(exc) or "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    count_field = state.schema["value"].dataType.fields[0].name
    return state.select(F.col("key.brand_id").alias("brand_id"), F.col("key.window.start").alias("window_start"),
                        F.col("value").getField(count_field).alias("views"))


def hourly_views_in_order(spark: SparkSession, source_dir: str, root: str, glob: str = "user_log*.parquet",
                          allowance: dt.timedelta = ALLOWANCE, max_files_per_trigger: int | None = None) -> DataFrame:
    """``hourly_views`` for sources whose files arrive in receive order, with Spark's own state.

    On-time view rows feed a windowed count with an event-time watermark just
    above the allowance, in append mode, so Spark emits each hourly window once,
    when the allowance has passed in stream time, and evicts its state. Late
    rows go to a second query's file sink. Rows arrive no later than their
    receive order allows, so the watermark never drops an on-time row. At the
    end, windows still open are read back from the state store. When arrival
    order is not guaranteed, use ``hourly_views``.
    """
    stream = file_stream(spark, source_dir, USER_LOG_SCHEMA, glob, max_files_per_trigger)
    hour_end = utc_micros("event_time") - F.pmod(utc_micros("event_time"), F.lit(MICROS_PER_HOUR)) + MICROS_PER_HOUR
    views = (stream.filter(is_action(ACTION_VIEW) & F.col("brand_id").isNotNull())
             .withColumn("on_time", utc_micros("recv_time") <= hour_end + F.lit(_micros(allowance))))
    delay = f"{int((allowance + WATERMARK_MARGIN).total_seconds())} seconds"
    counts = (views.filter("on_time").withWatermark("event_time", delay)
              .groupBy("brand_id", F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("views"))
              .select("brand_id", F.col("window.start").alias("window_start"), "views"))
    closed = (counts.writeStream.outputMode("append").format("parquet").option("path", f"{root}/closed")
              .option("checkpointLocation", f"{root}/checkpoint_closed").trigger(availableNow=True).start())
    late = (views.filter(~F.col("on_time")).select(*USER_LOG_COLUMNS).writeStream.format("parquet")
            .option("path", f"{root}/late").option("checkpointLocation", f"{root}/checkpoint_late")
            .trigger(availableNow=True).start())
    run_available(closed)
    run_available(late)
    on_time = read_batches(spark, f"{root}/closed", "brand_id bigint, window_start timestamp, views bigint")
    still_open = _open_windows(spark, f"{root}/checkpoint_closed")
    if still_open is not None:
        on_time = on_time.unionByName(still_open)
    late_rows = read_batches(spark, f"{root}/late", "brand_id bigint, event_time timestamp")
    late_counts = (late_rows.withColumn("window_start", _hour_start("event_time"))
                   .groupBy("brand_id", "window_start").agg(F.count(F.lit(1)).alias("late_views")))
    return (on_time.join(late_counts, ["brand_id", "window_start"], "full")
            .select("brand_id", "window_start", F.coalesce("views", F.lit(0)).cast("long").alias("views"),
                    F.coalesce("late_views", F.lit(0)).cast("long").alias("late_views")))
