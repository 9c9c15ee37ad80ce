"""Jobs that answer from stored indexes, summaries and versions, and matrix tiles, against their SQL statements."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from dunlin.operators import day_ranges, matrix, search, tiles, versions
from dunlin.plans import commerce as C
from dunlin.sources.warehouse import load_table
from tests.oracle import  rows_of_spark


def test_searches_skip_blocks_that_cannot_win(spark, scratch):
    """Long documents hold the words once, a few short ones often."""
    lines = [(f"long{i:03d}", 1, "a b " + "x " * 200) for i in range(300)] + [(f"short{i:02d}", 1, "a b a b") for i in range(12)]
    corpus = spark.createDataFrame(lines, "doc string, line_no int, text string")
    search.store_index(corpus, f"{scratch}/index", block=10)
    chunks = spark.read.parquet(f"{scratch}/index/chunks").where("term IN ('a', 'b')").count()
    needed = search.needed_blocks(spark, f"{scratch}/index", ["a b"])
    assert 0 < needed.count() < chunks / 4
    assert [row["doc"] for row in search.ranked_search(spark, f"{scratch}/index", ["a b", "a b"]).orderBy("rank").collect()] == [
        f"short{i:02d}" for i in range(10)]


def test_phrases_run_over_lines_and_overlap(spark, scratch):
    lines = [("d", 1, "b a"), ("d", 2, ""), ("d", 3, "a a"), ("e", 1, "a")]
    search.store_index(spark.createDataFrame(lines, "doc string, line_no int, text string"), f"{scratch}/index")
    found = search.phrase_search(spark, f"{scratch}/index", ["a a", "a  a", "", "a b"])
    assert sorted(map(tuple, found.collect())) == [("a  a", "d", 2, 1), ("a a", "d", 2, 1)]


def test_frequent_terms_are_stored_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(search, "TOKENS_PER_TASK", 500)
    lines = [(f"d{i:03d}", 1, "a " * 9 + "b") for i in range(300)]
    search.store_index(spark.createDataFrame(lines, "doc string, line_no int, text string"), f"{scratch}/index", block=10)
    places = spark.read.parquet(f"{scratch}/index/places").where("term = 'a'")
    rows = [row["count"] for row in places.groupBy(F.input_file_name()).count().collect()]
    assert sum(rows) == 2700 and max(rows) < 2700 / 2
    assert search.phrase_search(spark, f"{scratch}/index", ["a b"]).count() == 300


def test_searches_read_only_their_words(spark, scratch):
    lines = [(f"d{i}", 1, "a b c d") for i in range(20)]
    search.store_index(spark.createDataFrame(lines, "doc string, line_no int, text string"), f"{scratch}/index")
    for found in (search.phrase_search(spark, f"{scratch}/index", ["b c"]), search.ranked_search(spark, f"{scratch}/index", ["c b"])):
        plan = found._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.split("\n") if "FileScan" in line and "term#" in line and "places" in line]
        assert scans and all(re.search(r"In\(term, \[[bc],[bc]\]\)", line) for line in scans)


def test_searches_over_odd_lines(spark, scratch):
    """Lines without text or number, a line that comes twice, and documents without a word."""
    lines = [("d", 1, "a b"), ("d", 1, "a b"), ("d", 2, None), ("e", 1, " "), ("f", None, "b a"), ("g", 1, None)]
    search.store_index(spark.createDataFrame(lines, "doc string, line_no int, text string"), f"{scratch}/index")
    found = search.phrase_search(spark, f"{scratch}/index", ["b a", "a b"]).collect()
    assert {tuple(row) for row in found} == {("a b", "d", 2, 1), ("b a", "d", 1, 1), ("b a", "f", 1, None)}
    score = lambda tf, length: round(math.log(1 + 2.5 / 2.5) * 2.2 * tf / (tf + 0.3 + 0.9 * length / 1.5), 6)
    assert list(map(tuple, search.ranked_search(spark, f"{scratch}/index", ["a"]).orderBy("rank").collect())) == [
        ("a", 1, "d", score(2, 4)), ("a", 2, "f", score(1, 2))]


@pytest.mark.parametrize("lines", [[], [("d", 1, ""), ("e", 1, None)]], ids=["no lines", "no words"])
def test_searches_over_nothing(spark, scratch, lines):
    search.store_index(spark.createDataFrame(lines, "doc string, line_no int, text string"), f"{scratch}/index")
    assert search.phrase_search(spark, f"{scratch}/index", ["a b", ""]).isEmpty()
    assert search.ranked_search(spark, f"{scratch}/index", ["a b", ""]).isEmpty()


def test_best_of_a_range_may_lead_no_day(spark, scratch):
    """Product 0 is bought a little every day, so it is best over all days and far down the list of each."""
    rows = [(day, day * 100 + item, n) for day in range(1, 6) for item in range(1, 20) for n in range(4)]
    rows += [(day, 0, n) for day in range(1, 6) for n in range(3)]
    log = spark.createDataFrame([(f"2026-11-0{d} 12:00:00", i, u, "2") for d, i, u in rows], "t string, item_id long, user_id long, action string")
    day_ranges.store_days(log.withColumn("event_time", F.to_timestamp("t")), f"{scratch}/days")
    asked = spark.createDataFrame([(dt.date(2026, 11, 1), dt.date(2026, 11, 5))], "from_date date, to_date date")
    days = asked.withColumn("day", F.explode(F.sequence("from_date", "to_date")))
    best = day_ranges.best_items(spark, f"{scratch}/days", days, top=2).orderBy("rank").collect()
    assert [(row["item_id"], row["purchases"]) for row in best] == [(0, 15)] + [(100 + item, 4) for item in range(1, 10)]


def test_tiles_give_the_same_product(spark):
    draw = random.Random(3)
    cells = lambda rows, columns: spark.createDataFrame(
        [(i, j, float(draw.randint(-2, 2))) for i in range(1, rows + 1) for j in range(1, columns + 1) if draw.random() < 0.4],
        "i long, j long, v double")
    m, n = cells(13, 9), cells(9, 11)
    assert rows_of_spark(tiles.multiply_tiles(m, n, size=4)) == rows_of_spark(matrix.multiply(m, n))


def test_only_ranges_that_differ_are_compared(spark, scratch):
    old = spark.range(1000).select("id", F.lit("a").alias("name"))
    new = old.where("id <> 7").withColumn("name", F.when(F.col("id") == 990, None).otherwise(F.col("name")))
    stored = [versions.store_version(df, "id", f"{scratch}/{name}", 100) for name, df in (("old", old), ("new", new))]
    assert sorted(row["part"] for row in versions.differing_ranges(*stored).collect()) == [0, 9]
    changed = versions.changes(*stored, "id")
    assert sorted(map(tuple, changed.collect())) == [(7, "removed", "a", None), (990, "changed", "a", None)]
    assert rows_of_spark(versions.apply_changes(old, changed, "id")) == rows_of_spark(new)


def test_bucketed_tables_join_without_a_shuffle(spark, scratch):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = [load_table(spark.range(100).select(F.col("id").alias("user_id"), F.lit(1).alias(name)), f"bucketed_{name}",
                             f"{scratch}/{name}", bucket_by=("user_id",), buckets=4) for name in ("a", "b")]
        joined = tables[0].join(tables[1], "user_id")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_forecast_ignores_what_came_later(spark, sf0001, scratch):
    log = spark.read.parquet(f"{sf0001}/shopper_log.parquet")
    log.where("recv_time < timestamp'2026-11-11 00:00:00+00:00'").write.parquet(f"{scratch}/known/shopper_log.parquet")
    whole, known = (C.sale_day_forecast_job(spark, folder) for folder in (sf0001, f"{scratch}/known"))
    key = lambda df: sorted((row["user_id"], row["item_id"]) for row in df.collect())
    assert key(whole) == key(known) and whole.where("probability NOT BETWEEN 0 AND 1").isEmpty()
