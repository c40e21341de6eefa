"""Invariants that hold on any input: row accounting, partitioning, totals, symmetry."""

from __future__ import annotations

from pyspark.sql import functions as F

from retailstar import jobs
from retailstar.operators import enrich, star as star_ops
from retailstar.sources import masters, transactions
from retailstar.sources.feeds import read_feeds
from tests.conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_outcomes_add_up_to_input_rows(spark):
    feed_dir = data_dir("odd")
    counts = {r.feed: 0 for r in jobs.feed_row_counts(spark, feed_dir).collect()}
    for r in jobs.feed_row_counts(spark, feed_dir).collect():
        counts[r.feed] += r.rows
    products, customers, lines = read_feeds(spark, feed_dir)
    assert counts == {"products": products.count(), "customers": customers.count(), "transactions": lines.count()}
    accepted = jobs.parse_transactions(spark, feed_dir).count()
    assert accepted == jobs.enrich_transactions(spark, feed_dir).count() + jobs.orphan_transactions(spark, feed_dir).count()


def test_first_wins_rules_do_not_depend_on_partitioning(spark):
    products, customers, lines = read_feeds(spark, data_dir("odd"))
    results = []
    for n in (1, 5, 13):
        p = masters.accepted_products(products.repartition(n))
        c = masters.customer_master(customers.repartition(n))
        parsed = transactions.parse_transactions(lines.repartition(n))
        enriched = enrich.enrich_transactions(parsed, p, c)
        results.append((
            rows(c),
            rows(star_ops.fact_sales(enriched)),
            rows(star_ops.dim_store(enriched)),
            rows(star_ops.dim_supplier(enriched)),
            rows(enrich.order_summary(enriched)),
        ))
    assert results[0] == results[1] == results[2]


def test_reports_add_up_to_the_fact(spark):
    assert all(r.matches_fact for r in jobs.report_reconciliation(spark, data_dir("odd")).collect())


def test_pair_counts_are_symmetric(spark):
    pairs = {(r.product_1, r.product_2): r.purchase_count for r in jobs.product_pair_counts(spark, data_dir("sf0.01")).collect()}
    assert pairs and all(pairs[(b, a)] == n for (a, b), n in pairs.items())


def test_half_years_add_up(spark):
    df = jobs.half_year_product_sales(spark, data_dir("odd"))
    bad = df.filter(
        (F.col("h1_revenue") + F.col("h2_revenue") != F.col("yearly_revenue"))
        | (F.col("h1_quantity") + F.col("h2_quantity") != F.col("yearly_quantity"))
    )
    assert bad.count() == 0
