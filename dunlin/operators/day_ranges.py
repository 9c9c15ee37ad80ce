"""Exact buyers and best-selling products of any range of days, from summaries per day.

The buyers of a day are bitmaps, which can be united: the bits of a range are
those set on any of its days. Products are ranked per day. To find the best of a
range, only the tops of its days' lists are read at first; what a product further
down can reach at most is the sum of the counts at which reading stopped. As
long as that could change a result, reading goes on further down.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.time import utc_date
from dunlin.operators.commerce import purchases
from dunlin.operators.numbering import number_rows, staged
from dunlin.operators.ranking import top_k

BEST = 10
TOP = 64  # products per day that are read at first


def store_days(log: DataFrame, folder: str) -> None:
    """Write the purchases of each day by product, most bought first, and the bitmaps of its buyers."""
    bought = purchases(log).select(utc_date("event_time").alias("day"), "item_id", "user_id")
    items = staged(bought.groupBy("day", "item_id").agg(F.count("*").alias("purchases")), "daily-items")
    (number_rows(items, ["day"], [F.desc("purchases"), "item_id"], "place", "daily-ranking")
     .repartitionByRange("day", "place").sortWithinPartitions("day", "place").write.parquet(f"{folder}/items"))
    (bought.groupBy("day", F.bitmap_bucket_number("user_id").alias("bucket"))
     .agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users")).write.parquet(f"{folder}/buyers"))


def best_items(spark: SparkSession, folder: str, days: DataFrame, top: int = TOP) -> DataFrame:
    """Per range of ``days`` (from_date, to_date, day), its ten products with most purchases, ranked."""
    key, done = ["from_date", "to_date"], None
    items = spark.read.parquet(f"{folder}/items")
    while True:
        read = days.join(items.where(F.col("place") < top), "day")
        # The count at which each day's list was left; a list that was read to its end has nothing below.
        below = F.max(F.when(F.col("place") == top - 1, F.col("purchases")))
        unseen = read.groupBy(*key, "day").agg(below.alias("below")).groupBy(*key).agg(F.coalesce(F.sum("below"), F.lit(0)).alias("unseen"))
        totals = (days.join(items, "day").join(read.select(*key, "item_id").distinct(), [*key, "item_id"])
                  .groupBy(*key, "item_id").agg(F.sum("purchases").alias("purchases")))
        best = top_k(totals, key, [F.desc("purchases"), F.asc("item_id")], BEST)
        last = best.groupBy(*key).agg(F.max("rank").alias("found"), F.min("purchases").alias("least"))
        sure = (F.col("unseen") == 0) | (F.col("found") == BEST) & (F.col("least") > F.col("unseen"))
        settled = staged(last.join(unseen, key).select(*key, sure.alias("sure")), "settled-ranges")
        found = staged(best.join(settled.where("sure").drop("sure"), key), "best-items")
        done = found if done is None else done.unionByName(found)
        open_ranges = settled.where("not sure").drop("sure")
        if open_ranges.isEmpty():
            return done
        days, top = days.join(open_ranges, key), top * 8


def sales_by_range(spark: SparkSession, folder: str, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Buyers and the ten best-selling products of each range, both days included, from stored days."""
    asked = spark.createDataFrame(list(dict.fromkeys(r for r in ranges if r[0] <= r[1])), "from_date date, to_date date")
    days = asked.withColumn("day", F.explode(F.sequence("from_date", "to_date")))
    key = ["from_date", "to_date"]
    buyers = (days.join(spark.read.parquet(f"{folder}/buyers"), "day").groupBy(*key, "bucket")
              .agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("users")).groupBy(*key).agg(F.sum("users").alias("buyers")))
    return best_items(spark, folder, days).join(buyers, key).select(*key, "rank", "item_id", "purchases", "buyers")
