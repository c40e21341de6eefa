"""Approximate counts, basket mining and forecasting against exact or held-out answers."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailstar import jobs
from retailstar.plans import analytics
from retailstar.plans.star import Star
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def star(spark):
    return jobs._star(spark, data_dir("sf0.01"))


def test_approx_distinct_customers_within_five_percent(spark, star):
    approx = analytics.approx_distinct_customers_by_store_quarter(star)
    exact = (
        star.fact.join(star.dim_store, "store_id")
        .groupBy("store_name", F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"))
        .agg(F.countDistinct("customer_id").alias("exact"))
    )
    joined = approx.join(exact, ["store_name", "year", "quarter"], "full").collect()
    assert joined and all(r.exact is not None and r.approx_customers is not None for r in joined)
    assert all(abs(r.approx_customers - r.exact) <= 0.05 * r.exact for r in joined)


def test_approx_top_products_bounds(spark, star):
    top = analytics.approx_top_products(star).collect()
    sold = star.fact.filter(F.col("quantity_ordered") > 0)
    exact = {r.product_id: r.q for r in sold.groupBy("product_id").agg(F.sum("quantity_ordered").alias("q")).collect()}
    total = sum(exact.values())
    assert [r["rank"] for r in top] == list(range(1, 11))
    for r in top:
        assert exact[r.product_id] - 0.001 * total <= r.est_quantity <= exact[r.product_id] + 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {p for p, q in exact.items() if q > tenth + 0.002 * total}
    assert must <= {r.product_id for r in top}


def test_equally_sold_products_fill_the_list(spark):
    fact = spark.range(2000).selectExpr("id AS product_id", "3 AS quantity_ordered").coalesce(1)
    top = analytics.approx_top_products(Star(fact, *[None] * 5)).collect()
    assert [(r["rank"], r.product_id, r.est_quantity) for r in top] == [(i + 1, i, 3.0) for i in range(10)]


def test_cohort_retention(spark):
    rows = [(1, "2023-01-05", 10), (1, "2023-01-09", 5), (1, "2023-03-01", 7), (2, "2023-01-31", 1), (3, "2023-03-02", -2)]
    fact = spark.createDataFrame(rows, "customer_id long, order_date string, total_sale int")
    fact = fact.selectExpr("customer_id", "DATE(order_date) AS order_date", "CAST(total_sale AS DECIMAL(20,2)) AS total_sale")
    found = {tuple(r)[:5]: int(r.revenue) for r in analytics.customer_cohort_retention(Star(fact, *[None] * 5)).collect()}
    assert found == {("2023-01", 0, 2, 2, 1.0): 16, ("2023-01", 2, 2, 1, 0.5): 7, ("2023-03", 0, 1, 1, 1.0): -2}


def apriori(baskets: list[frozenset], min_count: int) -> dict[frozenset, int]:
    """Brute-force level-wise search, counting every candidate over every basket."""
    counts = Counter(item for b in baskets for item in b)
    level = {frozenset([i]): c for i, c in counts.items() if c >= min_count}
    found = dict(level)
    size = 1
    while level:
        size += 1
        items = sorted({i for s in level for i in s})
        candidates = {frozenset(c) for s in level for c in itertools.combinations(items, size) if s <= frozenset(c)}
        candidates = {c for c in candidates if all(frozenset(x) in level for x in itertools.combinations(c, size - 1))}
        level = {}
        for c in candidates:
            n = sum(1 for b in baskets if c <= b)
            if n >= min_count:
                level[c] = n
        found.update(level)
    return found


def basket_star(spark, orders):
    fact = spark.createDataFrame(
        [(o, p) for o, items in orders.items() for p in items], "order_id bigint, product_id bigint"
    )
    empty = spark.createDataFrame([], "x int")
    return Star(fact, empty, empty, empty, empty, empty, basket=fact)


def test_frequent_sets_match_brute_force_on_made_up_baskets(spark):
    # Made-up baskets: 1-2-3 bought together often, 4 with 1 sometimes.
    orders = {i: [1, 2, 3] for i in range(6)}
    orders.update({10 + i: [1, 4] for i in range(3)})
    orders.update({20 + i: [5 + i] for i in range(991)})
    got = {frozenset(r["items"]): r.support_count for r in analytics.frequent_product_sets(basket_star(spark, orders)).collect()}
    want = {s: n for s, n in apriori([frozenset(v) for v in orders.values()], 2).items() if len(s) >= 2}
    assert got == want and frozenset([1, 2, 3]) in got


def test_frequent_sets_match_brute_force_on_sample(spark):
    star = jobs._star(spark, data_dir("sf0.001"))
    got = {frozenset(r["items"]): r.support_count for r in analytics.frequent_product_sets(star).collect()}
    baskets = [frozenset(r["items"]) for r in analytics.baskets(star.basket).collect()]
    min_count = -(-len(baskets) // 1000)
    want = {s: n for s, n in apriori(baskets, min_count).items() if len(s) >= 2}
    assert got == want


def test_association_rules_are_symmetric_in_support(spark):
    orders = {i: [1, 2] for i in range(25)}
    orders.update({100 + i: [1] for i in range(25)})
    rules = {(r.antecedent, r.consequent): r for r in analytics.product_association_rules(basket_star(spark, orders)).collect()}
    assert set(rules) == {(1, 2), (2, 1)}
    assert rules[(1, 2)].support == rules[(2, 1)].support == 25 / 50
    assert rules[(1, 2)].confidence == 0.5 and rules[(2, 1)].confidence == 1.0
    assert rules[(1, 2)].lift == pytest.approx(0.5 * 50 / 25)


def test_forecast_beats_recent_mean_on_held_out_weeks(spark):
    # The largest sample has enough weekly sales per store for a held-out check.
    star = jobs._star(spark, data_dir("sf0.1"))
    as_of = "2023-10-29"
    forecast = analytics.weekly_demand_forecast(star, horizon=4, as_of=as_of)
    first = forecast.agg(F.min("week_start")).first()[0]
    weekly = analytics.weekly_quantities(star.basket)
    actual = weekly.filter((F.col("week_start") >= F.lit(first)) & (F.col("week_start") < F.date_add(F.lit(first), 28)))
    recent = (
        weekly.filter((F.col("week_start") < F.lit(first)) & (F.col("week_start") >= F.date_sub(F.lit(first), 56)))
        .groupBy("product_id", "store_id")
        .agg((F.sum("quantity") / 8).alias("naive"))
    )
    joined = (
        forecast.join(actual, ["product_id", "store_id", "week_start"], "full")
        .join(recent, ["product_id", "store_id"], "left")
        .fillna(0, ["forecast_quantity", "quantity", "naive"])
    )
    per_store_week = joined.groupBy("store_id", "week_start").agg(
        F.sum("forecast_quantity").alias("f"), F.sum("quantity").alias("a"), F.sum("naive").alias("n")
    )
    err = per_store_week.agg(
        (F.sum(F.abs(F.col("f") - F.col("a"))) / F.sum("a")).alias("ours"),
        (F.sum(F.abs(F.col("n") - F.col("a"))) / F.sum("a")).alias("naive"),
    ).first()
    assert err.ours < err.naive
    assert err.ours < 0.6
    assert forecast.filter(F.col("forecast_quantity") < 0).count() == 0
