"""Warehouse storage: reload safety, key rules and the integrity report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.operators.checks import integrity_report
from retailstar.plans import load
from retailstar.sources.feeds import read_feeds
from retailstar.sources.masters import DuplicateKeyError
from retailstar.sources.quarantine import feed_rejects
from retailstar.sources.warehouse import Warehouse


def snapshot(wh: Warehouse) -> dict[str, list]:
    return {t: sorted(map(tuple, wh.read(t).collect()), key=repr) for t in schemas.TABLES}


def load_all(wh, spark, feed_dir, tag, transactions=None):
    products, customers, tx = read_feeds(spark, feed_dir)
    load.load_product_master(wh, products, tag)
    load.load_customer_master(wh, customers, tag)
    load.load_sales_warehouse(wh, tx if transactions is None else transactions, tag)


def test_rerun_and_replay_change_nothing(spark, scratch, small_dir):
    wh = Warehouse(spark, scratch).init()
    load_all(wh, spark, small_dir, "run-a")
    first = snapshot(wh)
    assert len(first["rejects"]) == feed_rejects(*read_feeds(spark, small_dir)).count()
    assert all(first[t] for t in ("products", "customers", "fact_sales", "dim_date", "rejects"))
    load_all(wh, spark, small_dir, "run-b")  # a rerun on loaded input
    assert snapshot(wh) == first
    load_all(wh, spark, small_dir, "run-a")  # a replay of the first load
    assert snapshot(wh) == first


def test_stored_rows_win_over_later_versions(spark, scratch):
    wh = Warehouse(spark, scratch).init(["dim_store"])
    wh.insert_if_absent("dim_store", spark.createDataFrame([(1, "Harbour")], schemas.DIM_STORE), "one")
    wh.insert_if_absent(
        "dim_store", spark.createDataFrame([(1, "HARBOUR"), (2, "Uptown")], schemas.DIM_STORE), "two"
    )
    assert sorted(map(tuple, wh.read("dim_store").collect())) == [(1, "Harbour"), (2, "Uptown")]


def test_duplicate_product_ids_fail_before_writing(spark, scratch):
    wh = Warehouse(spark, scratch).init(["products", "rejects"])
    # Made-up rows: two accepted products share id 7.
    feed = spark.createDataFrame(
        [(7, "A", "1.00$", 1, "S", 1, "T"), (7, "B", "2.00$", 1, "S", 1, "T")], schemas.PRODUCT_FEED
    )
    with pytest.raises(DuplicateKeyError):
        load.load_product_master(wh, feed, "run")
    assert wh.read("products").count() == 0 and wh.read("rejects").count() == 0


def test_integrity_report_counts_planted_violations(spark, scratch, small_dir):
    wh = Warehouse(spark, scratch).init()
    load_all(wh, spark, small_dir, "run")
    clean = integrity_report(wh.tables()).collect()
    assert len(clean) == 12 and all(r.violations == 0 for r in clean)
    tables = wh.tables()
    fact = tables["fact_sales"]
    some = fact.limit(3)
    # Planted faults: three repeated order ids and one fact row with an unknown store.
    bad_store = fact.limit(1).withColumn("order_id", F.lit(-1).cast("bigint")).withColumn("store_id", F.lit(-5).cast("bigint"))
    tables["fact_sales"] = fact.unionByName(some).unionByName(bad_store)
    report = {(r.table_name, r.constraint_name): r.violations for r in integrity_report(tables).collect()}
    assert report[("fact_sales", "primary_key")] == 6
    assert report[("fact_sales", "fk_store")] == 1
    assert report[("dim_store", "primary_key")] == 0


def test_increment_equals_single_load(spark, scratch, small_dir):
    from retailstar.jobs import files_up_to

    one = Warehouse(spark, f"{scratch}/one").init()
    load_all(one, spark, small_dir, "full")
    two = Warehouse(spark, f"{scratch}/two").init()
    tx = read_feeds(spark, small_dir)[2]
    load_all(two, spark, small_dir, "first", files_up_to(tx, "2021-06-30"))
    assert two.read("fact_sales").count() < one.read("fact_sales").count()
    load_all(two, spark, small_dir, "second")
    a, b = snapshot(one), snapshot(two)
    for table in schemas.TABLES:
        assert a[table] == b[table], table


def test_view_reflects_later_loads(spark, scratch, small_dir):
    from retailstar.jobs import files_up_to
    from retailstar.plans.views import register_store_quarterly_sales

    wh = Warehouse(spark, scratch).init()
    tx = read_feeds(spark, small_dir)[2]
    load_all(wh, spark, small_dir, "first", files_up_to(tx, "2020-12-31"))
    view = register_store_quarterly_sales(spark, wh, "sq_sales_test")
    before = view.agg(F.sum("total_sales")).first()[0]
    load_all(wh, spark, small_dir, "second")
    after = spark.table("sq_sales_test").agg(F.sum("total_sales")).first()[0]
    stored = wh.read("fact_sales").agg(F.sum("total_sale")).first()[0]
    assert before < after == stored


def test_refresh_twice_gives_the_same_counts_and_tables(spark, scratch, small_dir):
    from retailstar.plans.refresh import refresh_warehouse

    wh = Warehouse(spark, scratch).init()
    first = sorted(map(tuple, refresh_warehouse(spark, wh, small_dir).collect()))
    tables = snapshot(wh)
    second = sorted(map(tuple, refresh_warehouse(spark, wh, small_dir).collect()))
    assert first == second and len(first) == 19
    assert snapshot(wh) == tables
    reports = spark.read.parquet(f"{scratch}/reports/revenue_rollup")
    assert reports.count() == dict(first)["revenue_rollup"]


def test_incomplete_and_replaced_generations(spark, scratch):
    wh = Warehouse(spark, scratch).init(["dim_store"])
    rows = lambda *stores: spark.createDataFrame(list(stores), schemas.DIM_STORE)
    for i in range(4):
        wh.insert_if_absent("dim_store", rows((i, f"Store {i}")), f"load-{i}")
    # A merge that stopped before it was complete: its rows have no list of loads.
    wh.read("dim_store").limit(1).withColumn("load", F.lit("load-0")).write.parquet(f"{scratch}/generations/dim_store/rows/generation=1")
    wh.compact("dim_store")
    assert wh.data_files("dim_store") == 1
    wh.insert_if_absent("dim_store", rows((2, "Store 2")), "load-2")  # a replay of a merged load
    wh.insert_if_absent("dim_store", rows((1, "Other name"), (9, "Store 9")), "load-9")
    expected = [(0, "Store 0"), (1, "Store 1"), (2, "Store 2"), (3, "Store 3"), (9, "Store 9")]
    for reader in (wh, Warehouse(spark, scratch)):
        assert sorted(map(tuple, reader.read("dim_store").collect())) == expected


def test_every_reason_of_a_rejected_product_is_kept(spark, scratch):
    wh = Warehouse(spark, scratch).init(["rejects"])
    rejects = lambda *rows: spark.createDataFrame([("products", reason, key, None, None) for key, reason in rows], schemas.REJECTS)
    wh.quarantine(rejects((7, "bad_price"), (7, "bad_price"), (None, "missing_id")), "one", "products")
    wh.quarantine(rejects((7, "missing_name"), (7, "bad_price"), (None, "missing_id")), "two", "products")
    stored = sorted((r.record_key or 0, r.reason) for r in wh.read("rejects").collect())
    assert stored == [(0, "missing_id"), (7, "bad_price"), (7, "bad_price"), (7, "missing_name")]
