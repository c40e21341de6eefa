"""The most frequent product pairs, against a count of every pair."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations
from types import SimpleNamespace

import pytest

from retailstar.plans import reports


def star_of(spark, names, orders):
    """A star with the two tables that pair counts read."""
    products = spark.createDataFrame(list(names.items()), "product_id bigint, product_name string")
    lines = [(order, product) for order, basket in enumerate(orders) for product in basket]
    basket = spark.createDataFrame(lines, "order_id bigint, product_id bigint")
    return SimpleNamespace(basket=basket, lookup=lambda table: products)


def every_pair(names, orders):
    counts = Counter((names[a], names[b]) for basket in orders for a, b in permutations(basket, 2))
    return sorted(((a, b, n) for (a, b), n in counts.items()), key=lambda row: (-row[2], row[0], row[1]))


@pytest.mark.parametrize("leading", [1, 3, 64])
def test_leading_pairs_equal_the_full_count(spark, leading):
    # Made-up baskets: few frequent products, many rare ones, and names shared by several ids.
    chance = random.Random(leading)
    names = {product: f"name {product // 3 if product < 12 else product}" for product in range(40)}
    orders = [{min(int(chance.expovariate(0.15)), 39) for _ in range(chance.randint(1, 6))} for _ in range(150)]
    got = [tuple(row) for row in reports.product_affinity(star_of(spark, names, orders), 5, leading).collect()]
    assert got == every_pair(names, orders)[:5]


def test_a_rare_name_with_many_ids_in_one_order_leads(spark):
    # Six ids of two names meet in one order and make nine pairs; the frequent names meet seven times.
    names = {1: "Cup", 2: "Jug"} | {i: "Bead" for i in (3, 4, 5)} | {i: "Bolt" for i in (6, 7, 8)}
    orders = [{1, 2}] * 7 + [{1}] * 20 + [{3, 4, 5, 6, 7, 8}]
    got = [tuple(row) for row in reports.product_affinity(star_of(spark, names, orders), 2, 2).collect()]
    assert got == [("Bead", "Bolt", 9), ("Bolt", "Bead", 9)]


def test_ties_and_few_pairs(spark):
    names = {1: "D", 2: "C", 3: "B", 4: "A"}
    tied = [{1, 2}, {3, 4}, {1}, {2}]
    assert [tuple(row) for row in reports.product_affinity(star_of(spark, names, tied), 1, 2).collect()] == [("A", "B", 1)]
    assert reports.product_affinity(star_of(spark, names, [{1}, {2}]), 5).count() == 0
    assert reports.product_affinity(star_of(spark, names, [set()]), 5).count() == 0


def test_names_below_the_bound_are_not_paired(spark):
    names = {product: f"name {product}" for product in range(30)}
    orders = [{0, 1}] * 9 + [{product, product + 1} for product in range(2, 28)]
    per_name = reports._names_per_order(star_of(spark, names, orders))
    bounds = {row.product_name: row.most for row in reports.pair_bounds(per_name).collect()}
    assert [name for name, most in sorted(bounds.items()) if most >= 9] == ["name 0", "name 1"]
