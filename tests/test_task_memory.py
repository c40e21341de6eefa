"""Tasks sort order lines only after these have been dealt evenly, by order."""

from __future__ import annotations

import re

import pytest

from retailstar import jobs
from retailstar.plans import segments
from tests.test_plans import plan_text

PER_ORDER_JOBS = [
    "fact_grain_loss",
    "approx_top_products",
    "order_summary",
    "half_year_product_sales",
    "product_revenue_by_day_type",
    "seasonal_product_sales",
    "monthly_revenue_volatility",
    "customer_cohort_retention",
    "daily_sales_spikes",
    "fact_sales_basket",
    "fact_sales",
    "top_products_by_day_type",
]


@pytest.mark.parametrize("name", PER_ORDER_JOBS)
def test_lines_are_dealt_by_order_before_they_are_sorted(spark, small_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir))
    dealt, before = plan.split("Exchange hashpartitioning(order_id", 1)
    assert "Sort [order_id" in dealt
    assert not re.search(r"\bSort \[", before)
    assert "ShuffledHashJoin" in before  # the customers, without sorting the lines of the busiest


@pytest.mark.parametrize("name", [
    "dim_supplier",
    "dim_store",
])
def test_customers_are_joined_without_sorting_the_lines(spark, small_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir))
    joined = plan.split("ShuffledHashJoin", 1)[1]
    assert not re.search(r"\bSort \[", joined)


def test_customer_scores_deal_lines_by_order_before_sorting(spark, small_dir, monkeypatch):
    plans, stored = [], segments.stored
    monkeypatch.setattr(segments, "stored", lambda df, name: plans.append(plan_text(df)) or stored(df, name))
    jobs.customer_rfm_scores(spark, small_dir)
    dealt, before = plans[0].split("Exchange hashpartitioning(order_id", 1)
    assert "Sort [order_id" in dealt
    assert not re.search(r"\bSort \[", before)
