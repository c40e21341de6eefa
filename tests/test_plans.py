"""Physical plans: built-in operators only, no Cartesian products, pushdown and pruning."""

from __future__ import annotations

import pytest

from retailstar import jobs
from retailstar.plans import load, reports
from retailstar.sources.feeds import read_feeds
from retailstar.sources.warehouse import Warehouse
from tests.conftest import data_dir

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
PAIRWISE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")

# Jobs that are pure DataFrame plans (the heavy-hitter summary is the one job
# that runs pandas inside its tasks, and basket mining runs FP-growth).
PLAN_JOBS = [
    "parse_transactions", "feed_rejects", "feed_row_counts", "assign_time_ids", "enrich_transactions",
    "orphan_transactions", "order_summary", "master_name_conflicts", "customer_duplicate_ids",
    "dim_store", "dim_supplier", "dim_date", "fact_sales", "fact_sales_basket", "fact_grain_loss",
    "top_products_by_day_type", "store_quarterly_growth", "supplier_contribution", "seasonal_product_sales",
    "monthly_revenue_volatility", "product_pair_counts", "revenue_rollup", "half_year_product_sales",
    "daily_sales_spikes", "sales_star_view", "approx_distinct_customers_by_store_quarter",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_uses_builtin_operators_only(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in PYTHON_OPERATORS + PAIRWISE_OPERATORS:
        assert op not in plan, f"{name} plans {op}"


def test_year_filter_and_columns_reach_the_stored_fact_scan(spark, scratch):
    wh = Warehouse(spark, scratch).init()
    products, customers, tx = read_feeds(spark, data_dir("sf0.001"))
    load.load_product_master(wh, products, "run")
    load.load_customer_master(wh, customers, "run")
    load.load_sales_warehouse(wh, tx, "run")
    star = load.stored_star(wh)
    plan = plan_text(reports.store_quarterly_growth(star, 2019))
    fact_scan = [line for line in plan.splitlines() if "fact_sales" in line and "FileScan" in line]
    assert fact_scan, plan
    assert "GreaterThanOrEqual(order_date,2019-01-01)" in fact_scan[0]
    assert "LessThan(order_date,2020-01-01" in fact_scan[0]
    assert "ReadSchema: struct<store_id:bigint,total_sale:decimal(20,2),order_date:date>" in fact_scan[0]


def test_small_dimensions_are_broadcast(spark):
    plan = plan_text(jobs.supplier_contribution(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
