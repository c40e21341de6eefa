"""Loads move and store the order lines as seldom as possible."""

from __future__ import annotations

import re

import pytest

from retailstar import schemas
from retailstar.operators import star
from retailstar.operators.enrich import enrich_transactions
from retailstar.plans import load
from retailstar.sources import warehouse
from retailstar.sources.transactions import parse_transactions
from retailstar.sources.warehouse import Warehouse
from retailstar.streaming import pipelines
from tests.test_plans import plan_text

FACTS = {"fact_sales": star.fact_sales, "fact_sales_basket": star.fact_sales_basket}


@pytest.fixture
def masters(spark):
    """Made-up masters; the customers 8 and 9 are unknown."""
    products = [(i, f"Cup {i}", "2.50$", i % 2, f"Maker {i % 2}", i % 3, f"Shop {i % 3}") for i in range(1, 6)]
    customers = [(i, f"Buyer {i}", "F", "c.csv", i) for i in range(1, 8)]
    return spark.createDataFrame(products, schemas.PRODUCT_FEED), spark.createDataFrame(customers, schemas.CUSTOMER_FEED)


@pytest.fixture
def feed(spark):
    """Made-up order lines: orders with a product twice, unknown products and customers, and lines sent again."""
    lines = [(i // 4, "2023-05-01", i * 7 % 6 + 1, str(i % 5), i // 4 % 9 + 1, None, f"pos/2023/05/0{i % 3 + 1}/b.csv", i) for i in range(120)]
    return spark.createDataFrame(lines + lines[:20], schemas.TRANSACTION_FEED)


@pytest.fixture
def wh(spark, scratch, masters):
    out = Warehouse(spark, f"{scratch}/wh").init()
    load.load_product_master(out, masters[0], "m")
    load.load_customer_master(out, masters[1], "m")
    return out


@pytest.fixture
def kept(monkeypatch):
    """The names of what is stored on the way."""
    names, real = [], warehouse.stored
    for module in (warehouse, load):
        monkeypatch.setattr(module, "stored", lambda df, name: names.append(name) or real(df, name))
    return names


def check_facts(wh, feed):
    enriched = enrich_transactions(parse_transactions(feed), wh.read("products"), wh.read("customers"))
    for table, rows in FACTS.items():
        found = wh.read(table)
        assert sorted(found.collect()) == sorted(rows(enriched).select(*found.columns).collect())


def test_one_shuffle_by_order_gives_both_facts(wh, feed, kept):
    facts = star.fact_rows(parse_transactions(feed), wh.read("products"))
    assert len(re.findall(r"Exchange hashpartitioning\(order_id", plan_text(facts))) == 1
    load.load_sales_warehouse(wh, feed, "a")
    assert [name for name in kept if name in ("lines", "fact-rows") or name.startswith("incoming-fact")] == ["lines", "fact-rows"]
    check_facts(wh, feed)


def test_streams_store_no_lines_on_the_way(spark, wh, feed, kept, scratch):
    feed.repartition(2).write.parquet(f"{scratch}/landing")
    stream = pipelines.order_line_stream(spark, f"{scratch}/landing", 1)
    pipelines.load_star_stream(stream, wh, wh.read("products"), wh.read("customers"), f"{scratch}/checkpoint")
    assert not [name for name in kept if name == "lines" or name.startswith("incoming-fact")]
    assert wh.read("fact_sales_basket").count() > wh.read("fact_sales").count() > 0


def test_later_loads_store_incoming_facts_once(wh, feed, kept):
    load.load_sales_warehouse(wh, feed.where("line_no < 50"), "a")
    kept.clear()
    load.load_sales_warehouse(wh, feed, "b")
    assert not [name for name in kept if name.startswith("incoming-fact")]
    assert wh.read("fact_sales").count() == wh.read("fact_sales").select("order_id").distinct().count()


def test_merged_files_are_well_compressed(wh, feed):
    for day in (1, 2):
        load.load_sales_warehouse(wh, feed.where(f"file_name like '%/0{day}/%'"), f"day-{day}")
    rows = sorted(wh.read("fact_sales").collect())
    wh.compact("fact_sales")
    assert all(".zstd." in file for file in wh.read("fact_sales").inputFiles() if "load=init" not in file)
    assert sorted(wh.read("fact_sales").collect()) == rows


def test_live_store_sales_equal_the_streamed_fact(spark, wh, feed, kept, scratch):
    feed.repartition(2).write.parquet(f"{scratch}/landing")
    stream = pipelines.order_line_stream(spark, f"{scratch}/landing", 1)
    pipelines.load_star_stream(stream, wh, wh.read("products"), wh.read("customers"), f"{scratch}/checkpoint", pipelines.update_store_quarter_parts)
    assert not [name for name in kept if name == "lines" or name.startswith("incoming-fact")]
    live = pipelines.current_store_quarterly_sales(wh).agg({"total_sales": "sum"}).first()[0]
    assert live == wh.read("fact_sales").agg({"total_sale": "sum"}).first()[0]


def test_later_loads_move_lines_and_stored_keys_once(spark, wh, feed, monkeypatch):
    load.load_sales_warehouse(wh, feed.where("line_no < 50"), "a")
    plans, real = {}, load.stored
    monkeypatch.setattr(load, "stored", lambda df, name: plans.setdefault(name, plan_text(df)) and real(df, name))
    monkeypatch.setattr(wh.__class__, "new_rows", lambda self, table, rows, tag, real=Warehouse.new_rows: table.startswith("fact") and pytest.fail(table) or real(self, table, rows, tag))
    load.load_sales_warehouse(wh, feed, "b")
    assert len(re.findall(r"Exchange hashpartitioning\(order_id", plans["fact-rows"])) == 1
    check_facts(wh, feed)


def test_stored_sales_of_other_orders_are_dropped_where_they_are_read(wh, feed):
    load.load_sales_warehouse(wh, feed.where("order_id < 20"), "a")
    lines = parse_transactions(feed)
    assert load._known_sales(wh, lines.where("order_id >= 20"), "b").count() == 0
    known = load._known_sales(wh, lines.where("order_id >= 15"), "b")
    found = wh.read("fact_sales_basket").where("order_id >= 15")
    assert known.where("in_basket").count() == found.count() > 0


def test_an_order_stored_in_one_fact_only_is_added_to_the_other(wh, feed):
    load.load_sales_warehouse(wh, feed, "a")
    # As after a stop between the two writes.
    wh.write_load("fact_sales", wh.read("fact_sales").limit(0), "a")
    load.load_sales_warehouse(wh, feed, "b")
    check_facts(wh, feed)


def test_names_are_looked_for_only_where_none_is_stored(wh, feed, monkeypatch):
    load.load_sales_warehouse(wh, feed, "a")
    looked, real = [], star._first_names
    monkeypatch.setattr(star, "_first_names", lambda lines, *names: looked.append(lines.count()) or real(lines, *names))
    load.load_sales_warehouse(wh, feed, "b")
    assert looked == [0, 0]


def test_streamed_batches_do_not_move_fact_rows_to_compare_them(spark, wh, feed, scratch, monkeypatch):
    compared, real = [], Warehouse.new_rows
    monkeypatch.setattr(Warehouse, "new_rows", lambda self, table, *rest: compared.append(table) or real(self, table, *rest))
    feed.repartition(2).write.parquet(f"{scratch}/landing")
    stream = pipelines.order_line_stream(spark, f"{scratch}/landing", 1)
    pipelines.load_star_stream(stream, wh, wh.read("products"), wh.read("customers"), f"{scratch}/checkpoint")
    assert "dim_store" in compared
    assert not [table for table in compared if table.startswith("fact")]
    pairs = wh.read("fact_sales_basket").select("order_id", "product_id")
    assert pairs.count() == pairs.distinct().count() == star.fact_rows(parse_transactions(feed), wh.read("products")).where("new_pair").join(wh.read("customers"), "customer_id", "left_semi").count()
