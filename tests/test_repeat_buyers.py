"""Repeat-buyer split, thinning, features and classifiers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from dunlin.plans import repeat_buyers as R
from tests.oracle import assert_same_rows, duck


def test_merchant_repeat_rate_matches_sql(spark, sf001):
    assert_same_rows(R.merchant_repeat_rate(spark, sf001), duck(sf001), R.MERCHANT_REPEAT_RATE_SQL)


def test_split_dedups_exact_repeats(spark, odd_dir):
    split = R.train_test_split(spark, odd_dir)
    assert split.count() == split.select("user_id", "merchant_id").distinct().count()


def test_repeat_buyer_job_outputs(spark, sf0001, scratch):
    from pyspark.ml import PipelineModel

    out = f"{scratch}/job"
    scored = R.repeat_buyer_job(spark, sf0001, out_dir=out)
    distinct = spark.read.parquet(f"{sf0001}/repeat_candidates.parquet").distinct()
    assert scored.count() == distinct.count()
    assert scored.select("user_id", "merchant_id").distinct().count() == distinct.count()
    assert spark.read.parquet(f"{out}/accuracy").count() == 40
    lines = spark.read.text(f"{out}/predictions").collect()
    assert len(lines) == distinct.count() and all(len(r.value.split(",")) == 3 for r in lines)
    PipelineModel.load(f"{out}/model")
    per_features = scored.groupBy("age_range", "gender", "merchant_id").agg(F.countDistinct("prediction").alias("k"))
    assert per_features.filter("k > 1").count() == 0
