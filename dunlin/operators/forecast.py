"""Which products that users have looked at they will buy on a given day.

A day is forecast from what was known when it began. The model learns from
earlier days in the same way: how each of them looked from its eve, and what was
bought on it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.actions import ACTION_CART, ACTION_FOLLOW, ACTION_PURCHASE, ACTION_VIEW, is_action, is_valid_action
from dunlin.operators.commerce import count_if, on_utc_day, purchases

PAIR = ["user_id", "item_id"]
FEATURES = ["views", "carts", "follows", "days_quiet", "item_buyers", "item_rate", "user_purchases", "user_rate"]


def eve_of(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)


def open_interest(log: DataFrame, day: dt.date) -> DataFrame:
    """Users and products they had seen but not bought by what was received before ``day``, with ``FEATURES``."""
    eve = F.lit(eve_of(day))
    known = log.filter((F.col("recv_time") < eve) & is_valid_action())
    pairs = known.groupBy(*PAIR).agg(
        count_if(is_action(ACTION_VIEW)).alias("v"), count_if(is_action(ACTION_CART)).alias("c"),
        count_if(is_action(ACTION_FOLLOW)).alias("f"), count_if(is_action(ACTION_PURCHASE)).alias("p"), F.max("event_time").alias("latest"))
    rate = F.sum(F.signum("p")) / F.count("*")
    items = pairs.groupBy("item_id").agg(F.log1p(F.sum(F.signum("p"))).alias("item_buyers"), rate.alias("item_rate"))
    users = pairs.groupBy("user_id").agg(F.log1p(F.sum("p")).alias("user_purchases"), rate.alias("user_rate"))
    quiet = (F.unix_seconds(eve) - F.unix_seconds("latest")) / 86_400
    found = pairs.filter("p = 0").join(items, "item_id").join(users, "user_id")
    return found.select(*PAIR, F.log1p("v").alias("views"), F.log1p("c").alias("carts"), F.log1p("f").alias("follows"),
                        F.log1p(F.greatest(quiet, F.lit(0.0))).alias("days_quiet"), *FEATURES[4:])


def with_outcome(interest: DataFrame, log: DataFrame, day: dt.date) -> DataFrame:
    """Add ``label``: whether the user bought the product on ``day``, as far as the log tells."""
    bought = on_utc_day(purchases(log), day).select(*PAIR).distinct().withColumn("label", F.lit(1.0))
    return interest.join(bought, PAIR, "left").fillna(0.0, ["label"])


def fit_forecast(log: DataFrame, days: list[dt.date]) -> PipelineModel:
    """A model of the purchases on each of ``days``."""
    rows = reduce(DataFrame.unionByName, [with_outcome(open_interest(log, day), log, day) for day in days])
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=42)]).fit(rows)


def forecast(model: PipelineModel, interest: DataFrame) -> DataFrame:
    """(user_id, item_id, probability) for open interest."""
    return model.transform(interest).select(*PAIR, vector_to_array("probability")[1].alias("probability"))


def hit_share(rows: DataFrame, score: str) -> float | None:
    """Of as many rows with the highest score as there are purchases (``label``), the share that are purchases."""
    hits = int(rows.agg(F.sum("label")).first()[0] or 0)
    return rows.orderBy(F.desc(score), *PAIR).limit(hits).agg(F.avg("label")).first()[0] if hits else None
