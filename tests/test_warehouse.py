"""Warehouse loads: contents, reruns and increments."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dunlin.plans import warehouse as W
from dunlin.sources.tables import SchemaMismatch, read_table
from dunlin.sources.warehouse import load_log_table, merge_increment, read_merged_table, receive_days
from tests.oracle import assert_same_rows, duck


def test_load_matches_sql_and_rerun_replaces(spark, odd_dir, scratch):
    first = W.warehouse_load_log(spark, odd_dir, table="wh_test", location=f"{scratch}/wh")
    n = first.count()
    again = W.warehouse_load_log(spark, odd_dir, table="wh_test", location=f"{scratch}/wh")
    assert again.count() == n
    assert_same_rows(again, duck(odd_dir), W.WAREHOUSE_LOAD_LOG_SQL)


def test_load_rejects_other_schema(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "user_log").withColumn("user_id", F.col("user_id").cast("string"))
    with pytest.raises(SchemaMismatch):
        load_log_table(spark, raw, "wh_bad", f"{scratch}/bad")


def test_increments_merge_once_and_late_rows_land_in_event_day(spark, odd_dir, scratch):
    table = f"{scratch}/inc"
    raw = read_table(spark, odd_dir, "user_log")
    days = list(receive_days(raw))
    merge_increment(spark, raw, days[0], table)
    merge_increment(spark, raw, days[0], table)
    first = read_merged_table(spark, table).count()
    assert first == raw.filter(F.to_date("recv_time") == F.lit(days[0])).filter(
        F.col("action").isin("0", "1", "2", "3")).count()
    result = W.incremental_log_merge(spark, odd_dir, table_dir=table)
    assert_same_rows(result, duck(odd_dir), W.INCREMENTAL_LOG_MERGE_SQL)
    assert W.incremental_log_merge(spark, odd_dir, table_dir=table).count() == result.count()
    late = result.filter(F.col("event_date") < F.to_date("recv_time"))
    assert late.count() > 0
    assert isinstance(days[0], dt.date)


def test_rerun_after_a_stop_merges_only_missing_increments(spark, odd_dir, scratch):
    from dunlin.sources.warehouse import merged_increments

    table = f"{scratch}/stopped"
    raw = read_table(spark, odd_dir, "user_log")
    days = list(receive_days(raw))
    for day in days[:3]:
        merge_increment(spark, raw, day, table)
    assert set(merged_increments(spark, table)) == set(days[:3])
    result = W.incremental_log_merge(spark, odd_dir, table_dir=table)
    assert set(merged_increments(spark, table)) == set(days)
    assert_same_rows(result, duck(odd_dir), W.INCREMENTAL_LOG_MERGE_SQL)


def test_a_day_that_has_grown_is_merged_again(spark, odd_dir, scratch):
    log = spark.read.parquet(f"{odd_dir}/user_log.parquet")
    half, table = f"{scratch}/half", f"{scratch}/grown"
    log.limit(log.count() // 2).write.parquet(f"{half}/user_log.parquet")
    W.incremental_log_merge(spark, half, table_dir=table)
    whole = W.incremental_log_merge(spark, odd_dir, table_dir=table)
    assert_same_rows(whole, duck(odd_dir), W.WAREHOUSE_LOAD_LOG_SQL)
    valid = F.coalesce(F.col("action"), F.lit("")).isin("0", "1", "2", "3")
    assert spark.read.parquet(f"{table}_rejects").count() == log.filter(~valid).count()


def test_log_lines_are_loaded_ranked_and_rejected(spark, odd_dir, sf0001, scratch):
    for tables in (odd_dir, sf0001):
        loaded = W.landing_log_load(spark, tables, table="landed_test", location=f"{scratch}/landed")
        assert_same_rows(loaded, duck(tables), W.LANDING_LOG_LOAD_SQL)
    lines = read_table(spark, sf0001, "landing_lines").filter("line <> ''").count()
    folders = sorted(os.listdir(f"{scratch}/landed_rejects"))
    assert len(folders) == 2
    counts = [spark.read.parquet(f"{scratch}/landed_rejects/{name}").count() for name in folders]
    assert lines - loaded.count() in counts


def test_log_files_load_from_the_command_line(spark, sf0001, scratch):
    from argparse import Namespace

    from dunlin.cli import _load_log

    read_table(spark, sf0001, "landing_lines").select("line").write.text(f"{scratch}/files")
    _load_log(spark, Namespace(files=f"{scratch}/files", table="landed_cli", out=f"{scratch}/out"))
    count = duck(sf0001).execute(f"SELECT count(*) FROM ({W.LANDING_LOG_LOAD_SQL})").fetchone()[0]
    assert spark.table("landed_cli").count() == count
