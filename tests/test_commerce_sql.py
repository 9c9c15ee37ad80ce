"""Shopping-log queries against their SQL statements, at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from dunlin.plans import commerce as Q
from dunlin.plans import repeat_buyers as R
from tests.oracle import assert_same_rows, duck

CASES = [
    (Q.sales_top_items_job, Q.SALES_TOP_ITEMS_JOB_SQL),
    (Q.user_sessions, Q.USER_SESSIONS_SQL),
    (Q.bought_together_items, Q.BOUGHT_TOGETHER_ITEMS_SQL),
    (Q.recommend_products_job, Q.RECOMMEND_PRODUCTS_JOB_SQL),
    (R.pair_behaviour, R.PAIR_BEHAVIOUR_SQL),
    (Q.attention_top_items_job, Q.ATTENTION_TOP_ITEMS_JOB_SQL),
    (Q.category_sales_top10, Q.CATEGORY_SALES_TOP10_SQL),
    (Q.double11_sales_top_items, Q.DOUBLE11_SALES_TOP_ITEMS_SQL),
    (Q.double11_top_brand_views, Q.DOUBLE11_TOP_BRAND_VIEWS_SQL),
    (Q.top_brands_by_views_per_province, Q.TOP_BRANDS_BY_VIEWS_PER_PROVINCE_SQL),
    (Q.warehouse_top_brand_views, Q.WAREHOUSE_TOP_BRAND_VIEWS_SQL),
    (Q.warehouse_distinct_buyers, Q.WAREHOUSE_DISTINCT_BUYERS_SQL),
    (Q.double11_distinct_buyers, Q.DOUBLE11_DISTINCT_BUYERS_SQL),
    (Q.distinct_buyers_by_province, Q.DISTINCT_BUYERS_BY_PROVINCE_SQL),
    (Q.warehouse_gender_purchases, Q.WAREHOUSE_GENDER_PURCHASES_SQL),
    (Q.gender_purchase_ratio_by_province, Q.GENDER_PURCHASE_RATIO_BY_PROVINCE_SQL),
    (Q.daily_activity_summary, Q.DAILY_ACTIVITY_SUMMARY_SQL),
    (Q.item_action_funnel, Q.ITEM_ACTION_FUNNEL_SQL),
    (Q.brand_buyers, Q.BRAND_BUYERS_SQL),
    (Q.purchases_by_age_gender, Q.PURCHASES_BY_AGE_GENDER_SQL),
    (Q.merchant_daily_sales, Q.MERCHANT_DAILY_SALES_SQL),
    (Q.hourly_action_counts, Q.HOURLY_ACTION_COUNTS_SQL),
    (Q.cart_without_purchase, Q.CART_WITHOUT_PURCHASE_SQL),
    (Q.late_arrivals_report, Q.LATE_ARRIVALS_REPORT_SQL),
    (Q.log_quality_report, Q.LOG_QUALITY_REPORT_SQL),
    (Q.log_dedup, Q.LOG_DEDUP_SQL),
    (Q.select_purchase_rows, Q.SELECT_PURCHASE_ROWS_SQL),
    (Q.province_spelling_report, Q.PROVINCE_SPELLING_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), duck(tables), sql)
