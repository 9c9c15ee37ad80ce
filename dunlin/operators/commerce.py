"""Shopping-log analytics: rankings, buyer counts and activity summaries.

All operators take the raw log (the declared ``user_log`` schema) and compare
action codes exactly. Rows are counted as they are, re-deliveries included;
``dedup_with_copies`` is the operator that collapses them.

Distinct counts use Spark's two-phase distinct aggregation (a partial
aggregate on the group and user first), and every count is combined map-side,
so a hot product, brand or province does not gather its raw rows in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.actions import (ACTION_CART, ACTION_FOLLOW, ACTION_PURCHASE, ACTION_VIEW,
                                      is_action, is_invalid_action, is_valid_action)
from dunlin.functions.numeric import ratio
from dunlin.functions.time import utc_date, utc_hour_start, utc_micros
from dunlin.operators.numbering import staged
from dunlin.operators.ranking import rank_by_count, top_k
from dunlin.sources.tables import USER_LOG_COLUMNS

UTC = dt.timezone.utc
# The sale day of the log, 11 November 2026 (UTC).
SALE_DAY = dt.date(2026, 11, 11)
# A row is late when it was received more than this long after its event.
LATE_AFTER = dt.timedelta(hours=2)
# Of products bought by the same user: how many one part holds, and how many pairs one task makes.
PRODUCTS_PER_PART = 1000
PAIRS_PER_TASK = 4_000_000


def count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def on_utc_day(log: DataFrame, day: dt.date, ts_col: str = "event_time") -> DataFrame:
    """Rows whose timestamp falls on ``day`` (UTC), as a range the scan can prune on."""
    start = dt.datetime.combine(day, dt.time(), tzinfo=UTC)
    end = start + dt.timedelta(days=1)
    return log.filter((F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end)))


def with_province(log: DataFrame) -> DataFrame:
    """Rows with a stored province; spelling is kept exactly as written."""
    return log.filter(F.col("province").isNotNull())


def purchases(log: DataFrame) -> DataFrame:
    return log.filter(is_action(ACTION_PURCHASE))


def views(log: DataFrame) -> DataFrame:
    return log.filter(is_action(ACTION_VIEW))


def top_items_by_sales(log: DataFrame, k: int = 10) -> DataFrame:
    """Per province, the ``k`` products with most purchase rows."""
    return rank_by_count(purchases(with_province(log)), ["province"], "item_id", k)


def top_items_by_attention(log: DataFrame, k: int = 10) -> DataFrame:
    """Per province, the ``k`` products with most view, cart, purchase and follow rows."""
    return rank_by_count(with_province(log).filter(is_valid_action()), ["province"], "item_id", k)


def top_categories_by_sales(log: DataFrame, k: int = 10) -> DataFrame:
    """Per province, the ``k`` categories with most purchase rows."""
    return rank_by_count(purchases(with_province(log)), ["province"], "cat_id", k)


def top_brands_by_views(log: DataFrame, k: int | None = 10) -> DataFrame:
    """The ``k`` brands with most view rows; ``k=None`` ranks every brand."""
    return rank_by_count(views(log), [], "brand_id", k)


def top_brands_by_views_per_province(log: DataFrame, k: int = 10) -> DataFrame:
    return rank_by_count(views(with_province(log)), ["province"], "brand_id", k)


def distinct_buyers(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct users with a purchase row, overall or per group."""
    rows = purchases(log)
    agg = F.count_distinct("user_id").alias("buyers")
    return rows.groupBy(*by).agg(agg) if by else rows.agg(agg)


def gender_purchase_counts(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Purchase rows of gender '0' and '1' buyers and their ratio (null if no '1')."""
    rows = purchases(log)
    aggs = [count_if(F.col("gender") == "0").alias("gender0_rows"),
            count_if(F.col("gender") == "1").alias("gender1_rows")]
    out = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
    return out.withColumn("ratio", ratio("gender0_rows", "gender1_rows"))


def purchase_summary(log: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group with a purchase: purchase rows and distinct buyers."""
    return (purchases(log).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers")))


def daily_activity(log: DataFrame) -> DataFrame:
    """Per UTC event day: view rows, purchase rows, distinct buyers and all rows."""
    purchase = is_action(ACTION_PURCHASE)
    return (log.withColumn("event_date", utc_date("event_time"))
            .groupBy("event_date")
            .agg(count_if(is_action(ACTION_VIEW)).alias("views"),
                 count_if(purchase).alias("purchases"),
                 F.count_distinct(F.when(purchase, F.col("user_id"))).alias("buyers"),
                 F.count(F.lit(1)).alias("all_rows")))


def item_action_funnel(log: DataFrame) -> DataFrame:
    """Per product with a valid action: counts per action, buyers, purchases per view."""
    purchase = is_action(ACTION_PURCHASE)
    return (log.filter(is_valid_action()).groupBy("item_id")
            .agg(count_if(is_action(ACTION_VIEW)).alias("views"),
                 count_if(is_action(ACTION_CART)).alias("carts"),
                 count_if(purchase).alias("purchases"),
                 count_if(is_action(ACTION_FOLLOW)).alias("follows"),
                 F.count_distinct(F.when(purchase, F.col("user_id"))).alias("buyers"))
            .withColumn("purchase_per_view", ratio("purchases", "views")))


def hourly_action_counts(log: DataFrame) -> DataFrame:
    """Rows per UTC event hour and stored action code, invalid codes included."""
    return (log.withColumn("hour_start", utc_hour_start("event_time"))
            .groupBy("hour_start", "action").agg(F.count(F.lit(1)).alias("row_count")))


def cart_without_purchase(log: DataFrame) -> DataFrame:
    """Per carted product: users who carted it, those who also bought it, and the rest."""
    per_user = (log.filter(is_action(ACTION_CART) | is_action(ACTION_PURCHASE))
                .groupBy("item_id", "user_id")
                .agg(F.max(is_action(ACTION_CART)).alias("carted"),
                     F.max(is_action(ACTION_PURCHASE)).alias("bought")))
    return (per_user.filter("carted").groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("carted_users"), count_if(F.col("bought")).alias("converted_users"))
            .withColumn("abandoned_users", F.col("carted_users") - F.col("converted_users")))


def delay_micros() -> Column:
    return utc_micros("recv_time") - utc_micros("event_time")


def late_arrivals(log: DataFrame, allowance: dt.timedelta = LATE_AFTER) -> DataFrame:
    """Per UTC event day: rows, rows received after the allowance, longest delay in seconds."""
    limit = int(allowance.total_seconds() * 1_000_000)
    return (log.withColumn("event_date", utc_date("event_time"))
            .withColumn("delay", delay_micros())
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("all_rows"),
                 count_if(F.col("delay") > limit).alias("late_rows"),
                 F.floor(F.max("delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds")))


def dedup_with_copies(log: DataFrame) -> DataFrame:
    """One row per distinct log row (nulls equal) with the number of its copies."""
    return log.groupBy(*USER_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def quality_report(log: DataFrame, allowance: dt.timedelta = LATE_AFTER) -> DataFrame:
    """Counts of dirty rows by kind, one row per metric.

    One shuffle: the log is grouped on all eleven columns (needed anyway to
    count re-deliveries), and every other metric is a sum of copies over the
    groups, since the copies of a row share all their values.
    """
    limit = int(allowance.total_seconds() * 1_000_000)
    delay = delay_micros()

    def copies_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).cast("long")

    counts = dedup_with_copies(log).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("total"),
        F.count(F.lit(1)).alias("distinct_rows"),
        copies_where(is_invalid_action()).alias("invalid_action"),
        copies_where(F.col("brand_id").isNull()).alias("null_brand"),
        copies_where(F.col("age_range").isNull()).alias("null_age_range"),
        copies_where(F.col("gender").isNull()).alias("null_gender"),
        copies_where(F.col("province").isNull()).alias("null_province"),
        copies_where(delay > limit).alias("late"),
        copies_where(delay < 0).alias("received_before_event"))
    counts = counts.withColumn("redelivered", F.col("total") - F.col("distinct_rows"))
    metrics = ["total", "invalid_action", "null_brand", "null_age_range", "null_gender",
               "null_province", "redelivered", "late", "received_before_event"]
    stack = ", ".join(f"'{m}', `{m}`" for m in metrics)
    return counts.selectExpr(f"stack({len(metrics)}, {stack}) AS (metric, row_count)")


def with_event_date(log: DataFrame) -> DataFrame:
    """The log with ``event_date``, the UTC date of each row's event time."""
    return log.withColumn("event_date", utc_date("event_time"))


def province_spellings(log: DataFrame) -> DataFrame:
    """Stored province spellings grouped by their case- and space-folded form.

    One row per stored spelling: its folded form, rows, and how many stored
    spellings share that form (more than one means the log spells it several
    ways). The window runs over one row per spelling, not over log rows.
    """
    counts = (with_province(log).groupBy("province").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("canonical", F.lower(F.trim("province"))))
    return counts.select("canonical", "province", "rows",
                         F.count(F.lit(1)).over(Window.partitionBy("canonical")).alias("variants"))


def user_sessions(log: DataFrame, quiet: str = "30 minutes") -> DataFrame:
    """Each user's valid actions in visits that end with more than ``quiet`` without an action."""
    # A session window ends just before its gap is over, so a row exactly that much later needs the extra microsecond.
    visit = F.session_window("event_time", f"{quiet} 1 microsecond")
    return log.filter(is_valid_action()).groupBy("user_id", visit.alias("visit")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count("*").alias("actions"), F.size(F.collect_set("item_id")).cast("long").alias("items"),
        count_if(is_action(ACTION_PURCHASE)).alias("purchases")).drop("visit")


def bought_together(log: DataFrame, k: int = 10) -> DataFrame:
    """Per product, the ``k`` others that most of its buyers bought too.

    Pairs are counted among products with several buyers only, and kept if they have several
    buyers themselves. A pair with one buyer can only be listed if it is among that buyer's
    lowest products, so these few are added without counting.
    """
    bought = staged(purchases(log).select("user_id", "item_id").dropna().distinct(), "bought")
    several = bought.groupBy("item_id").agg(F.count("*").alias("buyers")).filter("buyers > 1")
    counted = _pair_buyers(bought.join(several, "item_id", "left_semi")).filter("buyers > 1")
    ways = F.array(F.struct("item_id", "other_item_id"), F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")))
    counted = staged(counted.select(F.explode(ways).alias("way"), "buyers").select("way.*", "buyers"), "bought-together")
    complete = counted.groupBy("item_id").agg(F.count("*").alias("others")).filter(F.col("others") >= k)
    lowest = top_k(bought, ["user_id"], [F.asc("item_id")], k + 1).select("user_id", F.col("item_id").alias("other_item_id"))
    once = (bought.join(complete, "item_id", "left_anti").join(lowest, "user_id").filter("item_id <> other_item_id")
            .select("item_id", "other_item_id", F.lit(1).cast("long").alias("buyers")))
    both = counted.unionByName(once).groupBy("item_id", "other_item_id").agg(F.max("buyers").alias("buyers"))
    return top_k(both, ["item_id"], [F.desc("buyers"), F.asc("other_item_id")], k).select("item_id", "rank", "other_item_id", "buyers")


def _pair_buyers(bought: DataFrame) -> DataFrame:
    """How many users bought both products of each pair, the lower id first.

    The pairs of a user with many products are made by several tasks: each takes a
    part of the products and pairs it with all of them.
    """
    sizes = bought.groupBy("user_id").agg(F.count("*").alias("products")).filter("products > 1")
    pairs = sizes.agg(F.sum(F.col("products") * F.col("products"))).first()[0] or 0
    tasks = pairs // PAIRS_PER_TASK + 1
    parts = F.ceil(F.col("products") / PRODUCTS_PER_PART).cast("int")
    rows = bought.join(sizes.select("user_id", parts.alias("parts")), "user_id")
    left = rows.select("user_id", "item_id", F.pmod(F.hash("item_id"), "parts").alias("part"))
    right = rows.select("user_id", F.col("item_id").alias("other_item_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return (left.repartition(tasks, "user_id", "part").join(right.repartition(tasks, "user_id", "part"), ["user_id", "part"])
            .filter("item_id < other_item_id").groupBy("item_id", "other_item_id").agg(F.count("*").alias("buyers")))


def pair_behaviour(pairs: DataFrame, log: DataFrame) -> DataFrame:
    """Add to each (``user_id``, ``merchant_id``) what the log tells of the user there, of the user, and of the merchant.

    The log is shuffled once; totals per user and per merchant come from the counts per pair.
    """
    actions = {"views": ACTION_VIEW, "carts": ACTION_CART, "purchases": ACTION_PURCHASE, "follows": ACTION_FOLLOW}
    counts = staged(log.filter(is_valid_action()).groupBy("user_id", "merchant_id").agg(
        *[count_if(is_action(code)).alias(name) for name, code in actions.items()],
        F.count_distinct(utc_date("event_time")).alias("active_days")), "pair-behaviour")
    users = counts.groupBy("user_id").agg(F.sum("purchases").alias("user_purchases"))
    merchants = counts.groupBy("merchant_id").agg(count_if(F.col("purchases") > 0).alias("merchant_buyers"))
    joined = pairs.join(counts, ["user_id", "merchant_id"], "left").join(users, "user_id", "left").join(merchants, "merchant_id", "left")
    return joined.select(*pairs.columns, *[F.coalesce(name, F.lit(0)).alias(name) for name in (
        *actions, "active_days", "user_purchases", "merchant_buyers")])


def purchase_paths(log: DataFrame) -> DataFrame:
    """Per purchase, the buyer's views, cart adds and follows of the product since the purchase before it.

    Repeats of an action at the same moment count once. Read backwards in time,
    an action belongs to the purchase seen last; at one moment the actions come
    before the purchase, which only later ones lead to.
    """
    key = ["user_id", "item_id"]
    actions = (log.filter(is_valid_action()).select(*key, "action", "event_time")
               .repartition(*key).distinct())  # one shuffle for all that follows
    bought = is_action(ACTION_PURCHASE)
    backwards = (Window.partitionBy(*key).orderBy(F.desc("event_time"), bought)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    led_to = F.last(F.when(bought, F.col("event_time")), ignorenulls=True).over(backwards)
    return (actions.withColumn("bought_at", led_to).filter("bought_at is not null").groupBy(*key, "bought_at")
            .agg(F.min(F.when(~bought, F.col("event_time"))).alias("started_at"), count_if(is_action(ACTION_VIEW)).alias("views"),
                 count_if(is_action(ACTION_CART)).alias("carts"), count_if(is_action(ACTION_FOLLOW)).alias("follows")))
