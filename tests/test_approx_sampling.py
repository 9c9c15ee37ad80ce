"""Approximate aggregates against exact answers, sampling bounds, and the shop rankings."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dunlin.plans import commerce as Q
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_approx_buyers_within_bound(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact = {r[0]: r[1] for r in duck(tables).execute(Q.DISTINCT_BUYERS_BY_PROVINCE_SQL).fetchall()}
    got = {r["province"]: r["buyers_estimate"] for r in Q.approx_distinct_buyers_by_province(spark, tables).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_brand_views(spark, sf001):
    want = duck(sf001).execute(Q.WAREHOUSE_TOP_BRAND_VIEWS_SQL).fetchall()
    got = Q.approx_top_brand_views(spark, sf001).orderBy("rank").collect()
    assert [(r["rank"], r["brand_id"]) for r in got] == [(w[0], w[1]) for w in want]
    assert all(abs(r["views_estimate"] - w[2]) <= 0.01 * w[2] for r, w in zip(got, want))


def test_activity_quantiles_rank_bounds(spark, odd_dir):
    counts = [r[0] for r in duck(odd_dir).execute(
        "SELECT count(*) FROM user_log WHERE action IN ('0','1','2','3') GROUP BY user_id").fetchall()]
    u = len(counts)
    for row in Q.approx_user_activity_quantiles(spark, odd_dir).collect():
        q, v = row["q"], row["value"]
        assert sum(a < v for a in counts) <= (q + 0.01) * u
        assert sum(a <= v for a in counts) >= (q - 0.01) * u


def test_sample_bounds_and_repeatability(spark, sf001):
    a = Q.sample_log_by_action(spark, sf001, seed=5)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        b = Q.sample_log_by_action(spark, sf001, seed=5)
        assert b.rdd.getNumPartitions() > 1
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert Q.sample_log_by_action(spark, sf001, seed=6).exceptAll(a).count() > 0
    eligible = dict(duck(sf001).execute(
        "SELECT action, count(*) FROM user_log WHERE action IN ('0','1','2','3') GROUP BY action").fetchall())
    kept = {r["action"]: r["count"] for r in a.groupBy("action").count().collect()}
    for action, n in eligible.items():
        assert abs(kept.get(action, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert a.exceptAll(spark.read.parquet(f"{sf001}/user_log.parquet")).count() == 0


def test_shop_rankings_match_sql(spark, odd_dir, scratch):
    rows = Q.shop_rankings_job(spark, odd_dir, out_dir=f"{scratch}/shop")
    assert_same_rows(rows, duck(odd_dir), Q.SHOP_RANKINGS_JOB_SQL)
    assert spark.read.parquet(f"{scratch}/shop/differences").count() == 0
    assert rows.filter(F.col("ranking") == "brand_views").filter(F.col("province").isNotNull()).count() == 0


def test_all_brands_are_ranked_without_a_limit(spark, sf0001):
    from dunlin.operators.commerce import top_brands_by_views
    from tests.oracle import duck

    log = spark.read.parquet(f"{sf0001}/user_log.parquet")
    ranked = [(r["rank"], r["brand_id"], r["n"]) for r in top_brands_by_views(log, None).orderBy("rank").collect()]
    expected = duck(sf0001).execute("""SELECT row_number() OVER (ORDER BY count(*) DESC, brand_id), brand_id, count(*) FROM user_log
        WHERE action = '0' AND brand_id IS NOT NULL GROUP BY brand_id ORDER BY 1""").fetchall()
    assert ranked == expected
