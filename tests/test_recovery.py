"""Orphaned lines load after their products arrive; a warehouse can be rebuilt."""

from __future__ import annotations

import pytest

from retailstar import jobs, schemas
from retailstar.plans import load, recovery
from retailstar.sources.warehouse import Warehouse
from tests.golden import CUSTOMERS, PRODUCTS, TRANSACTIONS


def _feed(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_late_products_recover_orders_without_a_fact_row(spark, scratch):
    wh = Warehouse(spark, scratch).init()
    early = [row for row in PRODUCTS if row[0] != 1]  # the kettle arrives late
    late = _feed(spark, [row for row in PRODUCTS if row[0] == 1], schemas.PRODUCT_FEED)
    load.load_product_master(wh, _feed(spark, early, schemas.PRODUCT_FEED), "first")
    load.load_customer_master(wh, _feed(spark, CUSTOMERS, schemas.CUSTOMER_FEED), "first")
    before = recovery.load_with_orphans(wh, _feed(spark, TRANSACTIONS, schemas.TRANSACTION_FEED), "first")
    assert {(r.order_id, r.product_id) for r in before.collect()} == {(100, 2), (105, 3), (111, 6)}
    expected = {(100, 2), (101, 1), (102, 1), (103, 1), (105, 3), (111, 6)}
    for tag in ("second", "third"):  # the repeated recovery adds nothing
        after = recovery.recover_orphans(wh, late, tag)
        assert sorted((r.order_id, r.product_id) for r in after.collect()) == sorted(expected)
        assert wh.read("dim_product").count() == 4


def test_reset_only_drops_its_own_tables(spark, scratch):
    made = Warehouse(spark, f"{scratch}/warehouse").create()
    load.load_product_master(made, _feed(spark, PRODUCTS, schemas.PRODUCT_FEED), "first")
    with pytest.raises(ValueError):
        Warehouse(spark, f"{scratch}/warehouse").init().reset()
    assert made.read("products").count() > 0
    assert made.reset().read("products").count() == 0


def test_rebuilt_warehouse_lists_its_columns(spark, small_dir):
    rows = jobs.rebuild_warehouse(spark, small_dir).collect()
    assert len({r.table_name for r in rows}) == 8
    assert ("products", 3, "product_price", "decimal(10,2)") in {tuple(r)[:4] for r in rows}
    assert {r.row_count for r in rows if r.table_name == "fact_sales"} == {jobs.fact_sales(spark, small_dir).count()}
