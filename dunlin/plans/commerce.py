"""Queries over the shopping log (``user_log``).

Rankings, buyer statistics and activity summaries. Each function reads the
raw log with its declared schema and applies the operators of
``dunlin.operators.commerce``. The ``*_SQL`` constants state the same answers
in SQL over a view named ``user_log``.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators import commerce as C
from dunlin.operators.approx import activity_quantiles, approx_distinct_buyers, top_brand_views_estimate
from dunlin.operators.day_ranges import sales_by_range, store_days
from dunlin.operators.forecast import eve_of, fit_forecast, forecast, hit_share, open_interest, with_outcome
from dunlin.operators.numbering import staged
from dunlin.operators.recommend import recommend_products
from dunlin.operators.sampling import sample_by_action
from dunlin.operators.relational import select_equal
from dunlin.session import run_folder
from dunlin.sources.tables import read_table
from dunlin.sources.text_sinks import delimited, write_lines


def user_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_log")


def write_ranking(ranking: DataFrame, group_col: str | None, key_col: str, path: str,
                  mode: str = "error") -> None:
    """Write a ranking as tab-separated text, one line per row, grouped by its group."""
    cols = ([group_col] if group_col else []) + ["rank", key_col, "n"]
    order = ([group_col] if group_col else []) + ["rank"]
    write_lines(ranking, delimited(*cols, sep="\t"), path, order, mode)


def _ranking_sql(rows_where: str, group: str | None, key: str, k: int = 10) -> str:
    part = f"PARTITION BY {group} " if group else ""
    lead = f"{group}, " if group else ""
    return f"""
SELECT {lead}CAST(rank AS INTEGER) AS rank, {key}, n FROM (
  SELECT {lead}{key}, count(*) AS n,
         row_number() OVER ({part}ORDER BY count(*) DESC, {key}) AS rank
  FROM user_log WHERE {rows_where} AND {key} IS NOT NULL
  GROUP BY {lead}{key}) t
WHERE rank <= {k}"""


# The log's columns with timestamps as naive UTC values, as Spark returns them in a UTC process.
LOG_COLUMNS_SQL = ("user_id, item_id, cat_id, merchant_id, brand_id, action, age_range, gender, province, "
                   "timezone('UTC', event_time) AS event_time, timezone('UTC', recv_time) AS recv_time")
SALE_DAY_SQL = ("event_time >= TIMESTAMPTZ '2026-11-11 00:00:00+00' "
                "AND event_time < TIMESTAMPTZ '2026-11-12 00:00:00+00'")
UTC_DATE_SQL = "CAST(timezone('UTC', event_time) AS DATE)"


def sales_top_items_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        mode: str = "error", k: int = 10) -> DataFrame:
    """Per province, the ten most purchased products; optionally written as text."""
    ranking = C.top_items_by_sales(user_log(spark, tables_dir), k)
    if out_dir:
        write_ranking(ranking, "province", "item_id", out_dir, mode)
    return ranking


SALES_TOP_ITEMS_JOB_SQL = _ranking_sql("action = '2' AND province IS NOT NULL", "province", "item_id")


def attention_top_items_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            mode: str = "error", k: int = 10) -> DataFrame:
    """Per province, the ten products with most views, cart adds, purchases and follows."""
    ranking = C.top_items_by_attention(user_log(spark, tables_dir), k)
    if out_dir:
        write_ranking(ranking, "province", "item_id", out_dir, mode)
    return ranking


ATTENTION_TOP_ITEMS_JOB_SQL = _ranking_sql(
    "action IN ('0', '1', '2', '3') AND province IS NOT NULL", "province", "item_id")


def category_sales_top10(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per province, the ten categories with most purchase rows."""
    return C.top_categories_by_sales(user_log(spark, tables_dir), k)


CATEGORY_SALES_TOP10_SQL = _ranking_sql("action = '2' AND province IS NOT NULL", "province", "cat_id")


def double11_sales_top_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per province, the ten most purchased products on 11 November (UTC event time)."""
    return C.top_items_by_sales(C.on_utc_day(user_log(spark, tables_dir), C.SALE_DAY), k)


DOUBLE11_SALES_TOP_ITEMS_SQL = _ranking_sql(
    f"action = '2' AND province IS NOT NULL AND {SALE_DAY_SQL}", "province", "item_id")


def double11_top_brand_views(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten brands with most view rows on 11 November (UTC event time)."""
    return C.top_brands_by_views(C.on_utc_day(user_log(spark, tables_dir), C.SALE_DAY), k)


DOUBLE11_TOP_BRAND_VIEWS_SQL = _ranking_sql(f"action = '0' AND {SALE_DAY_SQL}", None, "brand_id")


def top_brands_by_views_per_province(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per province, the ten brands with most view rows."""
    return C.top_brands_by_views_per_province(user_log(spark, tables_dir), k)


TOP_BRANDS_BY_VIEWS_PER_PROVINCE_SQL = _ranking_sql(
    "action = '0' AND province IS NOT NULL", "province", "brand_id")


def warehouse_top_brand_views(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most viewed brands over the whole log (no date filter)."""
    return C.top_brands_by_views(user_log(spark, tables_dir), k)


WAREHOUSE_TOP_BRAND_VIEWS_SQL = _ranking_sql("action = '0'", None, "brand_id")


def warehouse_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users with at least one purchase row, over the whole log."""
    return C.distinct_buyers(user_log(spark, tables_dir))


WAREHOUSE_DISTINCT_BUYERS_SQL = "SELECT count(DISTINCT user_id) AS buyers FROM user_log WHERE action = '2'"


def double11_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users with a purchase on 11 November (UTC event time), however late received."""
    return C.distinct_buyers(C.on_utc_day(user_log(spark, tables_dir), C.SALE_DAY))


DOUBLE11_DISTINCT_BUYERS_SQL = (
    f"SELECT count(DISTINCT user_id) AS buyers FROM user_log WHERE action = '2' AND {SALE_DAY_SQL}")


def distinct_buyers_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province as stored, the distinct users with a purchase row there."""
    return C.distinct_buyers(C.with_province(user_log(spark, tables_dir)), ["province"])


DISTINCT_BUYERS_BY_PROVINCE_SQL = """
SELECT province, count(DISTINCT user_id) AS buyers FROM user_log
WHERE action = '2' AND province IS NOT NULL GROUP BY province"""


def warehouse_gender_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows of gender '0' and '1' buyers and their ratio, over the whole log."""
    return C.gender_purchase_counts(user_log(spark, tables_dir))


WAREHOUSE_GENDER_PURCHASES_SQL = """
SELECT g0 AS gender0_rows, g1 AS gender1_rows, CASE WHEN g1 = 0 THEN NULL ELSE g0 / g1 END AS ratio
FROM (SELECT CAST(count(*) FILTER (WHERE gender = '0') AS BIGINT) AS g0,
             CAST(count(*) FILTER (WHERE gender = '1') AS BIGINT) AS g1
      FROM user_log WHERE action = '2') t"""


def gender_purchase_ratio_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province, purchase rows of gender '0' and '1' buyers and their ratio."""
    return C.gender_purchase_counts(C.with_province(user_log(spark, tables_dir)), ["province"])


GENDER_PURCHASE_RATIO_BY_PROVINCE_SQL = """
SELECT province, g0 AS gender0_rows, g1 AS gender1_rows,
       CASE WHEN g1 = 0 THEN NULL ELSE g0 / g1 END AS ratio
FROM (SELECT province, CAST(count(*) FILTER (WHERE gender = '0') AS BIGINT) AS g0,
             CAST(count(*) FILTER (WHERE gender = '1') AS BIGINT) AS g1
      FROM user_log WHERE action = '2' AND province IS NOT NULL GROUP BY province) t"""


def daily_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day: view rows, purchase rows, distinct buyers and all rows."""
    return C.daily_activity(user_log(spark, tables_dir))


DAILY_ACTIVITY_SUMMARY_SQL = f"""
SELECT {UTC_DATE_SQL} AS event_date,
       count(*) FILTER (WHERE action = '0') AS views,
       count(*) FILTER (WHERE action = '2') AS purchases,
       count(DISTINCT CASE WHEN action = '2' THEN user_id END) AS buyers,
       count(*) AS all_rows
FROM user_log GROUP BY 1"""


def item_action_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: rows per action, distinct buyers and purchases per view."""
    return C.item_action_funnel(user_log(spark, tables_dir))


ITEM_ACTION_FUNNEL_SQL = """
SELECT item_id, v AS views, c AS carts, p AS purchases, f AS follows, buyers,
       CASE WHEN v = 0 THEN NULL ELSE p / v END AS purchase_per_view
FROM (SELECT item_id,
             count(*) FILTER (WHERE action = '0') AS v, count(*) FILTER (WHERE action = '1') AS c,
             count(*) FILTER (WHERE action = '2') AS p, count(*) FILTER (WHERE action = '3') AS f,
             count(DISTINCT CASE WHEN action = '2' THEN user_id END) AS buyers
      FROM user_log WHERE action IN ('0', '1', '2', '3') GROUP BY item_id) t"""


def brand_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand with a purchase: purchase rows and distinct buyers."""
    log = user_log(spark, tables_dir).filter(F.col("brand_id").isNotNull())
    return C.purchase_summary(log, ["brand_id"])


BRAND_BUYERS_SQL = """
SELECT brand_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers
FROM user_log WHERE action = '2' AND brand_id IS NOT NULL GROUP BY brand_id"""


def purchases_by_age_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (age band, gender) among purchases, nulls as their own group: rows and buyers."""
    return C.purchase_summary(user_log(spark, tables_dir), ["age_range", "gender"])


PURCHASES_BY_AGE_GENDER_SQL = """
SELECT age_range, gender, count(*) AS purchases, count(DISTINCT user_id) AS buyers
FROM user_log WHERE action = '2' GROUP BY age_range, gender"""


def merchant_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant and UTC event day with purchases: purchase rows and distinct buyers."""
    return C.purchase_summary(C.with_event_date(user_log(spark, tables_dir)), ["merchant_id", "event_date"])


MERCHANT_DAILY_SALES_SQL = f"""
SELECT merchant_id, {UTC_DATE_SQL} AS event_date, count(*) AS purchases,
       count(DISTINCT user_id) AS buyers
FROM user_log WHERE action = '2' GROUP BY 1, 2"""


def hourly_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per UTC event hour and stored action code, invalid codes included."""
    return C.hourly_action_counts(user_log(spark, tables_dir))


HOURLY_ACTION_COUNTS_SQL = """
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour_start, action,
       count(*) AS row_count
FROM user_log GROUP BY 1, 2"""


def cart_without_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carted product: users who carted it, those who bought it, and those who did not."""
    return C.cart_without_purchase(user_log(spark, tables_dir))


CART_WITHOUT_PURCHASE_SQL = """
WITH carted AS (SELECT DISTINCT item_id, user_id FROM user_log WHERE action = '1'),
     bought AS (SELECT DISTINCT item_id, user_id FROM user_log WHERE action = '2')
SELECT c.item_id, count(*) AS carted_users, count(b.user_id) AS converted_users,
       count(*) - count(b.user_id) AS abandoned_users
FROM carted c LEFT JOIN bought b ON c.item_id = b.item_id AND c.user_id = b.user_id
GROUP BY c.item_id"""


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day: rows, rows received over two hours late, and the longest delay."""
    return C.late_arrivals(user_log(spark, tables_dir))


LATE_ARRIVALS_REPORT_SQL = f"""
SELECT {UTC_DATE_SQL} AS event_date, count(*) AS all_rows,
       count(*) FILTER (WHERE epoch_us(recv_time) - epoch_us(event_time) > 7200000000) AS late_rows,
       CAST(floor(max(epoch_us(recv_time) - epoch_us(event_time)) / 1000000) AS BIGINT)
         AS max_delay_seconds
FROM user_log GROUP BY 1"""


def log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of dirty log rows by kind (invalid codes, nulls, re-deliveries, lateness)."""
    return C.quality_report(user_log(spark, tables_dir))


LOG_QUALITY_REPORT_SQL = """
WITH s AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE action IS NULL OR action NOT IN ('0', '1', '2', '3')) AS invalid_action,
         count(*) FILTER (WHERE brand_id IS NULL) AS null_brand,
         count(*) FILTER (WHERE age_range IS NULL) AS null_age_range,
         count(*) FILTER (WHERE gender IS NULL) AS null_gender,
         count(*) FILTER (WHERE province IS NULL) AS null_province,
         count(*) FILTER (WHERE epoch_us(recv_time) - epoch_us(event_time) > 7200000000) AS late,
         count(*) FILTER (WHERE recv_time < event_time) AS received_before_event
  FROM user_log),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM user_log) x)
SELECT metric, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'total' AS metric, total AS row_count FROM s
  UNION ALL SELECT 'invalid_action', invalid_action FROM s
  UNION ALL SELECT 'null_brand', null_brand FROM s
  UNION ALL SELECT 'null_age_range', null_age_range FROM s
  UNION ALL SELECT 'null_gender', null_gender FROM s
  UNION ALL SELECT 'null_province', null_province FROM s
  UNION ALL SELECT 'redelivered', total - n FROM s, d
  UNION ALL SELECT 'late', late FROM s
  UNION ALL SELECT 'received_before_event', received_before_event FROM s) t"""


def log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct log row, nulls equal, with the number of its copies."""
    return C.dedup_with_copies(user_log(spark, tables_dir))


LOG_DEDUP_SQL = f"""
SELECT {LOG_COLUMNS_SQL}, count(*) AS copies
FROM user_log GROUP BY ALL"""


def select_purchase_rows(spark: SparkSession, tables_dir: str, **equalities) -> DataFrame:
    """Whole log rows matching every equality; by default purchases by gender '0'."""
    return select_equal(user_log(spark, tables_dir), **(equalities or {"action": "2", "gender": "0"}))


SELECT_PURCHASE_ROWS_SQL = f"SELECT {LOG_COLUMNS_SQL} FROM user_log WHERE action = '2' AND gender = '0'"


def approx_distinct_buyers_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers per province (HyperLogLog++, 1% standard error)."""
    return approx_distinct_buyers(user_log(spark, tables_dir), ["province"])


def approx_top_brand_views(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most viewed brands with their view counts as estimates."""
    return top_brand_views_estimate(user_log(spark, tables_dir), k)


def approx_user_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid-action rows per user."""
    return activity_quantiles(user_log(spark, tables_dir))


def sample_log_by_action(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                         seed: int = 42) -> DataFrame:
    """A repeatable one-percent sample of valid-action rows, stratified by action."""
    return sample_by_action(user_log(spark, tables_dir), fraction, seed)


RANKINGS = ("category_sales", "item_sales", "brand_views")

# The warehouse brand query, run as SQL over the loaded log as a cross-check.
BRAND_VIEWS_WAREHOUSE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, brand_id) AS INT) AS rank, brand_id, count(*) AS n
FROM {table} WHERE action = '0' AND brand_id IS NOT NULL
GROUP BY brand_id ORDER BY n DESC, brand_id LIMIT {k}"""


def _differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that one ranking holds more often than the other, with the ``side`` that does."""
    both = a.withColumn("side", F.lit("job")).unionByName(b.withColumn("side", F.lit("check")))
    counts = both.groupBy(*a.columns).agg(F.count_if(F.col("side") == "job").alias("job"), F.count_if(F.col("side") == "check").alias("check"))
    return counts.filter("job <> check").select(*a.columns, F.when(F.col("job") > F.col("check"), "job").otherwise("check").alias("side"))


ITEM_SALES_CHECK_SQL = """
SELECT province, rank, item_id, n FROM (
  SELECT province, item_id, n, row_number() OVER (PARTITION BY province ORDER BY n DESC, item_id) AS rank FROM (
    SELECT province, item_id, count(*) AS n FROM {table} WHERE action = '2' AND province IS NOT NULL GROUP BY province, item_id))
WHERE rank <= {k}"""


def shop_rankings_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      mode: str = "error", k: int = 10) -> DataFrame:
    """Per-province top categories and products by purchases, and top viewed brands.

    The product and brand rankings are compared with SQL over a view of the log;
    differing rows are logged and, with ``out_dir``, written to
    ``<out_dir>/differences``. The rankings go to ``<out_dir>/rankings``.
    """
    events = user_log(spark, tables_dir)
    items = C.top_items_by_sales(events, k)
    cats = C.top_categories_by_sales(events, k)
    brands = C.top_brands_by_views(events, k)
    rows = (cats.select(F.lit("category_sales").alias("ranking"), "province", "rank", F.col("cat_id").alias("id"), "n")
            .unionByName(items.select(F.lit("item_sales").alias("ranking"), "province", "rank",
                                      F.col("item_id").alias("id"), "n"))
            .unionByName(brands.select(F.lit("brand_views").alias("ranking"), F.lit(None).cast("string").alias("province"),
                                       "rank", F.col("brand_id").alias("id"), "n")))
    view = f"shop_log_{uuid.uuid4().hex[:12]}"
    events.createOrReplaceTempView(view)
    checked_brands = spark.sql(BRAND_VIEWS_WAREHOUSE_SQL.format(table=view, k=k))
    checked_items = spark.sql(ITEM_SALES_CHECK_SQL.format(table=view, k=k))
    diffs = (_differences(items, checked_items).withColumn("check", F.lit("item_sales"))
             .unionByName(_differences(brands.select("rank", "brand_id", "n"), checked_brands)
                          .withColumn("check", F.lit("brand_views")), allowMissingColumns=True))
    for row in diffs.collect():  # two rankings of k rows per province at most
        logging.getLogger(__name__).warning("shop rankings disagree with their cross-check: %s", row.asDict())
    if out_dir:
        rows.write.mode(mode).parquet(f"{out_dir}/rankings")
        diffs.write.mode(mode).parquet(f"{out_dir}/differences")
    spark.catalog.dropTempView(view)
    return rows


SHOP_RANKINGS_JOB_SQL = (
    "SELECT 'category_sales' AS ranking, province, rank, cat_id AS id, n FROM (" + CATEGORY_SALES_TOP10_SQL + ") a"
    " UNION ALL SELECT 'item_sales', province, rank, item_id, n FROM (" + SALES_TOP_ITEMS_JOB_SQL + ") b"
    " UNION ALL SELECT 'brand_views', NULL, rank, brand_id, n FROM (" + WAREHOUSE_TOP_BRAND_VIEWS_SQL + ") c")


def province_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored province spelling with its rows and the number of spellings of the same name."""
    return C.province_spellings(user_log(spark, tables_dir))


PROVINCE_SPELLING_REPORT_SQL = """
WITH c AS (SELECT province, count(*) AS rows FROM user_log WHERE province IS NOT NULL GROUP BY province)
SELECT lower(trim(province)) AS canonical, province, rows,
       count(*) OVER (PARTITION BY lower(trim(province))) AS variants
FROM c"""


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, parted by half an hour of quiet, with what each led to."""
    return C.user_sessions(user_log(spark, tables_dir))


USER_SESSIONS_SQL = """
WITH a AS (SELECT user_id, item_id, action, timezone('UTC', event_time) AS t FROM user_log WHERE action IN ('0', '1', '2', '3')),
b AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE, true) AS new FROM a),
s AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM b)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS actions, count(DISTINCT item_id) AS items,
       count(*) FILTER (WHERE action = '2') AS purchases FROM s GROUP BY user_id, visit"""


def bought_together_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the ten others most often bought by the same users."""
    return C.bought_together(user_log(spark, tables_dir))


BOUGHT_TOGETHER_ITEMS_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_log WHERE action = '2')
SELECT a.item_id, CAST(row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, o.item_id) AS INTEGER) AS rank,
       o.item_id AS other_item_id, count(*) AS buyers
FROM b a JOIN b o ON a.user_id = o.user_id AND a.item_id <> o.item_id GROUP BY a.item_id, o.item_id QUALIFY rank <= 10"""


def recommend_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each user of the log that suit them and that they have not bought."""
    return recommend_products(user_log(spark, tables_dir))


# The same scores for every user and every product, which only small logs allow.
RECOMMEND_PRODUCTS_JOB_SQL = """
WITH p AS (SELECT user_id, item_id, bool_or(action = '2') AS bought,
                  max(CASE action WHEN '0' THEN 1 WHEN '2' THEN 0 ELSE 2 END) AS interest
           FROM user_log WHERE action IN ('0', '1', '2', '3') GROUP BY user_id, item_id),
u AS (SELECT user_id, count(*) FILTER (WHERE bought) AS purchases FROM p GROUP BY user_id),
i AS (SELECT item_id, count(*) FILTER (WHERE bought) AS buyers FROM p GROUP BY item_id),
l AS (SELECT interest, CASE WHEN sum(buyers * purchases) > 0 THEN
             CAST(count(*) FILTER (WHERE bought) * (SELECT sum(buyers) FROM i) AS DOUBLE) / sum(buyers * purchases) ELSE 1.0 END AS lift
      FROM p JOIN u ON p.user_id = u.user_id JOIN i ON p.item_id = i.item_id WHERE interest > 0 GROUP BY interest),
s AS (SELECT u.user_id, i.item_id, buyers * coalesce(lift, 1.0) AS score
      FROM u CROSS JOIN i LEFT JOIN p ON p.user_id = u.user_id AND p.item_id = i.item_id LEFT JOIN l ON l.interest = p.interest
      WHERE NOT coalesce(bought, false))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank, item_id, score
FROM s QUALIFY rank <= 10"""


def purchase_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each buyer did with a product before buying it, and since when."""
    return C.purchase_paths(read_table(spark, tables_dir, "shopper_log"))


PURCHASE_PATHS_JOB_SQL = """
WITH a AS (SELECT DISTINCT user_id, item_id, action, event_time FROM shopper_log WHERE action IN ('0', '1', '2', '3')),
b AS (SELECT a.user_id, a.item_id, a.action, a.event_time, min(p.event_time) AS bought_at FROM a JOIN a p
      ON a.user_id = p.user_id AND a.item_id = p.item_id AND p.action = '2' AND p.event_time > a.event_time WHERE a.action <> '2' GROUP BY ALL)
SELECT p.user_id, p.item_id, p.event_time AS bought_at, min(b.event_time) AS started_at, count(*) FILTER (WHERE b.action = '0') AS views,
       count(*) FILTER (WHERE b.action = '1') AS carts, count(*) FILTER (WHERE b.action = '3') AS follows
FROM a p LEFT JOIN b ON b.user_id = p.user_id AND b.item_id = p.item_id AND b.bought_at = p.event_time WHERE p.action = '2' GROUP BY ALL"""

FIRST_DAY, LAST_DAY = dt.date(2026, 11, 1), dt.date(2026, 11, 12)  # of the log


def sales_by_day_range_job(spark: SparkSession, tables_dir: str, ranges: Sequence[tuple[dt.date, dt.date]] | None = None,
                           summary_dir: str | None = None) -> DataFrame:
    """Exact buyers and the ten best-selling products of ranges of days, by default of all ranges in the log.

    Stores summaries per day in ``summary_dir`` and answers from these.
    """
    if ranges is None:
        days = [FIRST_DAY + dt.timedelta(days=n) for n in range((LAST_DAY - FIRST_DAY).days + 1)]
        ranges = [(a, b) for a in days for b in days if a <= b]
    folder = summary_dir or run_folder(spark, "day-summaries")
    store_days(user_log(spark, tables_dir), folder)
    return sales_by_range(spark, folder, ranges)


SALES_BY_DAY_RANGE_JOB_SQL = """
WITH p AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS d, item_id, user_id FROM user_log WHERE action = '2'),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-11-01', DATE '2026-11-12', INTERVAL 1 DAY)) AS DATE) AS d),
r AS (SELECT a.d AS from_date, b.d AS to_date FROM days a JOIN days b ON a.d <= b.d),
i AS (SELECT from_date, to_date, item_id, count(*) AS purchases FROM r JOIN p ON d BETWEEN from_date AND to_date GROUP BY ALL),
u AS (SELECT from_date, to_date, count(DISTINCT user_id) AS buyers FROM r JOIN p ON d BETWEEN from_date AND to_date GROUP BY ALL)
SELECT from_date, to_date, row_number() OVER (PARTITION BY from_date, to_date ORDER BY purchases DESC, item_id) AS rank, item_id, purchases, buyers
FROM i JOIN u USING (from_date, to_date) QUALIFY rank <= 10"""


def sale_day_forecast_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """On the eve of the sale, how likely each user is to buy each product they have seen but not bought.

    Writes the fitted ``model`` and ``hit_share`` under ``out_dir``. The latter
    tells, for the last day before the sale and a model of the days before that,
    how many of the likeliest purchases were made, beside those of best sellers.
    """
    root = (out_dir or run_folder(spark, "sale_day_forecast")).rstrip("/")
    log_rows = read_table(spark, tables_dir, "shopper_log").filter(F.col("recv_time") < F.lit(eve_of(C.SALE_DAY)))
    known = staged(log_rows.select("user_id", "item_id", "action", "event_time", "recv_time"), "known-log")
    days = [C.SALE_DAY - dt.timedelta(days=n) for n in range(5, 0, -1)]
    interest = open_interest(known, days[-1])
    outcome = with_outcome(interest, known, days[-1])
    tried = staged(outcome.join(forecast(fit_forecast(known, days[:-1]), interest), ["user_id", "item_id"]), "forecast-trial")
    report = [(name, hit_share(tried, column)) for name, column in (("forecast", "probability"), ("best sellers", "item_buyers"))]
    spark.createDataFrame(report, "ranking string, hit_share double").write.json(f"{root}/hit_share")
    logging.getLogger(__name__).info("hit shares on %s: %s", days[-1], dict(report))
    model = fit_forecast(known, days)
    model.save(f"{root}/model")
    return forecast(model, open_interest(known, C.SALE_DAY))
