"""Physical plans: no Python evaluation, no global window over unbounded input, pruned scans."""

from __future__ import annotations

import re

import pytest


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_scan_reads_only_needed_columns(spark, sf0001):
    from dunlin.plans import commerce

    plan = plan_of(commerce.sales_top_items_job(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["action", "item_id", "province"]
    assert "EqualTo(action,2)" in plan
