"""Streaming jobs: arrivals in several files, a stop and restart, and the batch answers."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dunlin.plans import commerce as Q
from dunlin.sources.tables import LANDING_LINES_SCHEMA, USER_LOG_SCHEMA
from dunlin.streaming import closing
from dunlin.streaming import ingest as SG
from dunlin.streaming import rankings as SR
from dunlin.streaming import reminders as SM
from dunlin.streaming import windows as SW
from dunlin.plans import warehouse as W
from tests.oracle import assert_same_rows, duck, rows_of_spark


def stage(spark, table_path: str, landing: str, name: str, parts: int, first: int, last: int):
    """Copy row ranges of a table into numbered arrival files ``name-<k>.parquet``, in row order."""
    table = pq.read_table(table_path)
    step = -(-table.num_rows // parts)
    for k in range(first, last + 1):
        chunk = table.slice((k - 1) * step, step)
        pq.write_table(chunk, os.path.join(landing, f"{name}-{k:03d}.parquet"))
        os.utime(os.path.join(landing, f"{name}-{k:03d}.parquet"), (k, 1_000_000 + k))


@pytest.fixture()
def landing(scratch):
    path = os.path.join(scratch, "landing")
    os.makedirs(path)
    return path


def test_ingest_survives_restart(spark, odd_dir, landing, scratch):
    src = f"{odd_dir}/user_log.parquet"
    args = (landing, f"{scratch}/table", f"{scratch}/ck", f"{scratch}/quarantine")
    stage(spark, src, landing, "user_log", 4, 1, 2)
    first = SG.ingest_log_stream(spark, *args).count()
    stage(spark, src, landing, "user_log", 4, 3, 4)
    final = SG.ingest_log_stream(spark, *args)
    assert final.count() > first
    assert_same_rows(final, duck(odd_dir), W.WAREHOUSE_LOAD_LOG_SQL)


@pytest.mark.parametrize("job,sql", [
    (SR.stream_top_items, Q.SALES_TOP_ITEMS_JOB_SQL),
])
def test_ranking_stream_equals_batch(spark, odd_dir, landing, scratch, job, sql):
    src = f"{odd_dir}/user_log.parquet"
    args = (landing, f"{scratch}/rank", f"{scratch}/ck", F.col("action") == "2")
    stage(spark, src, landing, "user_log", 5, 1, 3)
    job(spark, *args)
    stage(spark, src, landing, "user_log", 5, 4, 5)
    assert_same_rows(job(spark, *args), duck(odd_dir), sql)


def test_attention_stream_equals_batch(spark, sf001):
    assert_same_rows(SR.stream_attention_top_items(spark, sf001), duck(sf001), Q.ATTENTION_TOP_ITEMS_JOB_SQL)


def test_hourly_views_match_sql(spark, odd_dir, landing, scratch):
    stage(spark, f"{odd_dir}/user_log.parquet", landing, "user_log", 3, 1, 3)
    result = SW.hourly_views(spark, landing, f"{scratch}/hourly", max_files_per_trigger=1)
    assert_same_rows(result, duck(odd_dir), SW.STREAM_BRAND_VIEWS_HOURLY_SQL)
    emitted = spark.read.parquet(f"{scratch}/hourly/closed")
    latest = emitted.groupBy("brand_id", "window_start").agg(F.max_by("views", "batch_id").alias("emitted"))
    assert latest.join(result, ["brand_id", "window_start"]).where("emitted <> views").isEmpty()


def view_at(event: str, received: str) -> dict:
    """A made-up view row; times are of 11 November 2026."""
    at = lambda time: dt.datetime.fromisoformat(f"2026-11-11T{time}:00+00:00")
    return {"user_id": 1, "item_id": 1, "cat_id": 1, "merchant_id": 1, "brand_id": 5, "action": "0", "age_range": None, "gender": None,
            "province": None, "event_time": at(event), "recv_time": at(received)}


def test_corrected_count_is_emitted_again(spark, landing, scratch):
    for number, row in enumerate([view_at("08:10", "08:20"), view_at("12:00", "12:00"), view_at("08:30", "09:00"), view_at("12:01", "12:05")], 1):
        path = os.path.join(landing, f"user_log-{number}.parquet")
        spark.createDataFrame([row], USER_LOG_SCHEMA).coalesce(1).write.parquet(path)
        os.utime(path, (number, 1_000_000 + number))
        SW.hourly_views(spark, landing, f"{scratch}/hourly", glob="user_log-*.parquet")
    forget_last_commit(f"{scratch}/hourly/checkpoint")
    SW.hourly_views(spark, landing, f"{scratch}/hourly", glob="user_log-*.parquet")
    emitted = spark.read.parquet(f"{scratch}/hourly/closed").orderBy("batch_id").collect()
    assert [(row["batch_id"], row["views"]) for row in emitted] == [(1, 1), (2, 2)]


def test_each_reminder_is_sent_once(spark, odd_dir, landing, scratch):
    table = pq.read_table(f"{odd_dir}/shopper_log.parquet").sort_by("recv_time")
    pq.write_table(table, f"{scratch}/shopper_log.parquet")
    args = (landing, f"{scratch}/reminders")
    stage(spark, f"{scratch}/shopper_log.parquet", landing, "shopper_log", 5, 1, 3)
    first = SM.cart_reminders(spark, *args, max_files_per_trigger=1).count()
    stage(spark, f"{scratch}/shopper_log.parquet", landing, "shopper_log", 5, 4, 5)
    forget_last_commit(f"{scratch}/reminders/checkpoint")
    sent = SM.cart_reminders(spark, *args, max_files_per_trigger=1)
    assert 0 < first < sent.count()
    assert_same_rows(sent, duck(odd_dir), SM.STREAM_CART_REMINDERS_JOB_SQL)


def test_daily_buyers_match_sql(spark, odd_dir, landing, scratch):
    stage(spark, f"{odd_dir}/user_log.parquet", landing, "user_log", 4, 1, 4)
    result = SW.daily_buyers(spark, landing, f"{scratch}/daily", max_files_per_trigger=1)
    assert_same_rows(result, duck(odd_dir), SW.STREAM_DAILY_BUYERS_SQL)
    closed = spark.read.parquet(f"{scratch}/daily/closed")
    assert closed.count() == closed.select("event_date").distinct().count() > 0


def forget_last_commit(checkpoint: str) -> None:
    """Make the next start re-run the last micro-batch, as after a crash before its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_replayed_batch_is_not_written_twice(spark, odd_dir, landing, scratch):
    src = f"{odd_dir}/user_log.parquet"
    stage(spark, src, landing, "user_log", 3, 1, 3)
    args = (landing, f"{scratch}/table", f"{scratch}/ck", f"{scratch}/quarantine")
    before = SG.ingest_log_stream(spark, *args).count()
    forget_last_commit(f"{scratch}/ck")
    assert SG.ingest_log_stream(spark, *args).count() == before
    rank_args = (landing, f"{scratch}/rank", f"{scratch}/rank_ck", F.col("action") == "2")
    first = rows_of_spark(SR.stream_top_items(spark, *rank_args))
    forget_last_commit(f"{scratch}/rank_ck")
    assert rows_of_spark(SR.stream_top_items(spark, *rank_args)) == first
    assert_same_rows(SR.stream_top_items(spark, *rank_args), duck(odd_dir), Q.SALES_TOP_ITEMS_JOB_SQL)


def test_ingest_quarantines_rows_missing_fields(spark, odd_dir, landing, scratch):
    table = pq.read_table(f"{odd_dir}/user_log.parquet").slice(0, 50)
    broken = table.to_pandas()
    broken.loc[0:4, "user_id"] = None  # made-up damage for the test: five rows lose their buyer id
    import pyarrow as pa

    pq.write_table(pa.Table.from_pandas(broken, schema=table.schema, preserve_index=False),
                   os.path.join(landing, "user_log-001.parquet"))
    loaded = SG.ingest_log_stream(spark, landing, f"{scratch}/table", f"{scratch}/ck", f"{scratch}/q")
    rejected = spark.read.parquet(f"{scratch}/q")
    assert rejected.filter("reason = 'missing required field'").count() == 5
    assert loaded.filter("user_id IS NULL").count() == 0
    valid = broken["action"].isin(["0", "1", "2", "3"]) & broken["user_id"].notna()
    assert loaded.count() == int(valid.sum())


def test_windows_survive_batches_without_matching_rows(spark, odd_dir, landing, scratch):
    table = pq.read_table(f"{odd_dir}/user_log.parquet")
    frame = table.to_pandas()
    views_only = frame[frame["action"] == "0"].head(200)
    others = frame.drop(views_only.index)
    import pyarrow as pa

    for k, part in enumerate([views_only, others], start=1):
        path = os.path.join(landing, f"user_log-{k:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=table.schema, preserve_index=False), path)
        os.utime(path, (k, 1_000_000 + k))
    daily = SW.daily_buyers(spark, landing, f"{scratch}/daily", max_files_per_trigger=1)
    assert_same_rows(daily, duck(odd_dir), SW.STREAM_DAILY_BUYERS_SQL)
    no_views = frame[frame["action"] != "0"].head(100)
    rest = frame.drop(no_views.index)
    second = os.path.join(scratch, "landing2")
    os.makedirs(second)
    for k, part in enumerate([no_views, rest], start=1):
        path = os.path.join(second, f"user_log-{k:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=table.schema, preserve_index=False), path)
        os.utime(path, (k, 1_000_000 + k))
    hourly = SW.hourly_views(spark, second, f"{scratch}/hourly", max_files_per_trigger=1)
    assert_same_rows(hourly, duck(odd_dir), SW.STREAM_BRAND_VIEWS_HOURLY_SQL)


def test_watermarked_hourly_views_on_receive_ordered_files(spark, sf001, landing, scratch):
    stage(spark, f"{sf001}/user_log.parquet", landing, "user_log", 4, 1, 4)
    result = SW.hourly_views_in_order(spark, landing, f"{scratch}/ordered", max_files_per_trigger=1)
    assert_same_rows(result, duck(sf001), SW.STREAM_BRAND_VIEWS_HOURLY_SQL)
    emitted = spark.read.parquet(f"{scratch}/ordered/closed")
    assert 0 < emitted.count() == emitted.select("brand_id", "window_start").distinct().count()


@pytest.mark.parametrize("job,table,sql", [
    (SG.stream_log_ingest, "user_log", W.WAREHOUSE_LOAD_LOG_SQL),
    (SR.stream_sales_top_items, "user_log", Q.SALES_TOP_ITEMS_JOB_SQL),
    (SR.stream_attention_top_items, "user_log", Q.ATTENTION_TOP_ITEMS_JOB_SQL),
    (SW.stream_brand_views_hourly, "user_log", SW.STREAM_BRAND_VIEWS_HOURLY_SQL),
    (SW.stream_daily_buyers, "user_log", SW.STREAM_DAILY_BUYERS_SQL),
    ])
def test_tables_stored_as_folders_are_read(spark, odd_dir, scratch, job, table, sql):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        job(spark, scratch)
    spark.read.parquet(f"{odd_dir}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    assert_same_rows(job(spark, scratch), duck(odd_dir), sql)


def land(spark, landing: str, hour: int, rows: list[tuple[int, str, str, str]]) -> None:
    """Write an arrival file of (user, action, event time, receive time); the lines are made up for the test."""
    lines = [(hour * 100 + i, dt.datetime(2026, 11, 11, hour, tzinfo=dt.timezone.utc),
              f"{user},1,1,1,7,{action},,,,2026-11-{event}:00.000000,2026-11-{received}:00.000000")
             for i, (user, action, event, received) in enumerate(rows)]
    spark.createDataFrame(lines, LANDING_LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/{hour:02d}.parquet")


def test_windows_are_emitted_once_as_they_stood_when_they_closed(spark, landing, scratch):
    hour = lambda h, day=10: dt.datetime(2026, 11, day, h).isoformat()
    land(spark, landing, 1, [(1, "0", "10 08:10", "10 08:11"), (2, "0", "10 08:50", "10 11:00"), (1, "2", "10 09:00", "10 09:00")])
    first = rows_of_spark(closing.closed_windows(spark, landing, f"{scratch}/state"))
    assert set(first) == {("hour", 7, hour(8), None, None, 2, 0), ("day", None, hour(0), None, None, 1, 0)}
    # The clock passes 11:00 with this file, which also brings an on-time and a late view of the window.
    land(spark, landing, 2, [(3, "0", "10 08:20", "10 10:00"), (3, "0", "10 08:20", "10 11:01"), (4, "1", "10 11:05", "10 11:05")])
    closing.closed_windows(spark, landing, f"{scratch}/state")
    # Both the old window and one never seen before get on-time rows after they closed.
    land(spark, landing, 3, [(5, "0", "10 08:30", "10 08:30"), (5, "0", "10 07:30", "10 07:30"), (1, "2", "10 10:00", "10 10:00")])
    last = rows_of_spark(closing.closed_windows(spark, landing, f"{scratch}/state"))
    assert set(last) == {
        ("hour", 7, hour(8), hour(2, 11), 3, 4, 1), ("hour", 7, hour(7), hour(1, 11), 0, 1, 0),
        ("day", None, hour(0), None, None, 1, 0)}


def test_lines_of_one_file_are_parsed_once_by_many_tasks(spark, landing, scratch, monkeypatch):
    parts = []
    parse = closing.parse_log_lines
    monkeypatch.setattr(closing, "parse_log_lines", lambda lines: parts.append(lines.rdd.getNumPartitions()) or parse(lines))
    land(spark, landing, 1, [(user, "0", "10 08:10", "10 08:11") for user in range(50)])
    closing.closed_windows(spark, landing, f"{scratch}/state")
    assert parts == [spark.sparkContext.defaultParallelism]
