"""Products that suit a user, learned from what all users looked at and bought.

How likely a user is to buy a product goes by its number of buyers, times a
lift for products the user already looked at, or put in the cart or followed.
The lifts are learned: purchases of such products against those expected from
the popularity of the product and the activity of the buyer.

All other products stand in the same order for everyone, so the best of all
products for a user lie among those the user knows and as many best sellers
plus ten. That keeps the work in line with the log, not with users times products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.actions import ACTION_CART, ACTION_FOLLOW, ACTION_PURCHASE, ACTION_VIEW, is_action, is_valid_action
from dunlin.operators.numbering import staged
from dunlin.operators.ranking import top_k


def known_products(log: DataFrame) -> DataFrame:
    """Per user and product: whether ``bought``, and ``interest`` (0 none but the purchase, 1 viewed, 2 carted or followed)."""
    interest = F.when(is_action(ACTION_VIEW), 1).when(is_action(ACTION_CART) | is_action(ACTION_FOLLOW), 2).otherwise(0)
    return log.filter(is_valid_action()).groupBy("user_id", "item_id").agg(
        F.max(is_action(ACTION_PURCHASE)).alias("bought"), F.max(interest).alias("interest"))


def interest_lifts(known: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Per kind of interest, purchases over those expected without it: ``interest`` and ``lift``."""
    total = items.agg(F.sum("buyers").alias("total"))  # one row
    expected = F.sum(F.col("buyers") * F.col("purchases"))
    return (known.filter("interest > 0").join(users, "user_id").join(items, "item_id").groupBy("interest")
            .agg(F.count_if("bought").alias("seen"), expected.alias("expected")).join(F.broadcast(total))
            .select("interest", F.when(F.col("expected") > 0, F.col("seen") * F.col("total") / F.col("expected")).otherwise(1.0).alias("lift")))


def recommend_products(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products that suit each user best and that the user has not bought: user_id, rank, item_id, score.

    Fewer only for users who have bought all but fewer products. Ties go to the smaller item.
    """
    known = staged(known_products(log), "known-products")
    users = known.groupBy("user_id").agg(F.count_if("bought").alias("purchases"), F.count("*").alias("known"))
    items = staged(known.groupBy("item_id").agg(F.count_if("bought").alias("buyers")), "product-buyers")
    lifts = interest_lifts(known, users, items)
    familiar = (known.filter(~F.col("bought")).join(items, "item_id").join(F.broadcast(lifts), "interest")
                .select("user_id", "item_id", (F.col("buyers") * F.col("lift")).alias("score")))
    best = top_k(items, [], [F.desc("buyers"), F.asc("item_id")], None, "place")
    # Everyone needs the first places, so their rows are many: adaptive execution splits them.
    places = users.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("known") + k)).alias("place"))
    new = (places.join(best, "place").join(known, ["user_id", "item_id"], "left_anti")
           .select("user_id", "item_id", F.col("buyers").cast("double").alias("score")))
    return top_k(familiar.unionByName(new), ["user_id"], [F.desc("score"), F.asc("item_id")], k).select("user_id", "rank", "item_id", "score")
