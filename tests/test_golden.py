"""Known answers on the hand-made feeds of ``tests.golden``."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from retailstar import jobs
from tests import golden


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return golden.write_feeds(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def D(x):
    return Decimal(x)


def test_product_master(spark, feeds):
    got = rows(jobs.load_product_master(spark, feeds), "product_id")
    assert [r[0] for r in got] == [1, 2, 3, 6, 9]
    assert got[2] == (3, "Rug", D("5.50"), 2, "Loom, Ltd.", 2, "Uptown")
    assert got[4][2] == D("2.68")  # half away from zero
    assert got[4][6] == "Depot "  # names are not trimmed


def test_customer_master(spark, feeds):
    got = rows(jobs.load_customer_master(spark, feeds), "customer_id")
    assert got == [(1, "Ada", "F"), (2, "Bo", "m"), (5, "", "F"), (6, "Eve", "")]


def test_rejects_and_counts(spark, feeds):
    rej = rows(jobs.feed_rejects(spark, feeds).select("feed", "record_key", "reason"), "feed", "record_key")
    assert rej == [
        ("customers", 3, "missing_columns"),
        ("customers", 4, "missing_columns"),
        ("products", 4, "bad_number"),
        ("products", 5, "missing_columns"),
        ("products", 7, "bad_number"),
        ("products", 8, "bad_number"),
        ("transactions", 106, "missing_columns"),
        ("transactions", 107, "bad_number"),
        ("transactions", 108, "bad_date"),
        ("transactions", 109, "bad_date"),
        ("transactions", 110, "bad_date"),
    ]
    counts = dict(((f, o), n) for f, o, n in rows(jobs.feed_row_counts(spark, feeds)))
    assert counts == {
        ("products", "accepted"): 5,
        ("products", "bad_number"): 3,
        ("products", "missing_columns"): 1,
        ("customers", "accepted"): 4,
        ("customers", "superseded"): 2,
        ("customers", "missing_columns"): 2,
        ("transactions", "accepted"): 9,
        ("transactions", "missing_columns"): 1,
        ("transactions", "bad_number"): 1,
        ("transactions", "bad_date"): 3,
    }


def test_parse_and_time_ids(spark, feeds):
    parsed = rows(jobs.parse_transactions(spark, feeds), "file_name", "line_no")
    assert len(parsed) == 9
    clock = [r for r in parsed if r[0] == 111][0]
    assert clock[1] == dt.date(2091, 1, 1) and clock[3] == 3
    ids = rows(jobs.assign_time_ids(spark, feeds).select("order_id", "time_id"), "file_name", "line_no")
    assert ids == [(100, 2), (100, 2), (101, 77), (104, 3), (111, 4), (102, 5), (105, 6), (105, 6), (103, 7)]


def test_enrichment_and_orphans(spark, feeds):
    enriched = jobs.enrich_transactions(spark, feeds)
    assert enriched.count() == 7
    assert enriched.groupBy().sum("total_sale").first()[0] == D("198.00")
    orphans = rows(jobs.orphan_transactions(spark, feeds).select("order_id", "reason"), "order_id")
    assert orphans == [(104, "missing_product"), (105, "missing_customer")]
    summary = dict((r[0], r[2]) for r in rows(jobs.order_summary(spark, feeds)))
    assert summary[100] == "Lamp"


def test_star(spark, feeds):
    fact = rows(jobs.fact_sales(spark, feeds), "order_id")
    assert [(r[0], r[1], r[6]) for r in fact] == [
        (100, 1, D("10.00")),
        (101, 1, D("10.00")),
        (102, 1, D("100.00")),
        (103, 1, D("20.00")),
        (105, 3, D("11.00")),
        (111, 6, D("27.00")),
    ]
    assert jobs.fact_sales_basket(spark, feeds).count() == 7
    assert rows(jobs.dim_supplier(spark, feeds), "supplier_id") == [(1, "Alder"), (2, "Loom, Ltd."), (3, "Tick")]
    assert rows(jobs.dim_store(spark, feeds), "store_id") == [(1, "Harbour"), (2, "Uptown"), (3, "Depot")]
    assert [r[0] for r in rows(jobs.dim_product(spark, feeds), "product_id")] == [1, 2, 3, 6]
    dates = rows(jobs.dim_date(spark, feeds), "order_date")
    assert len(dates) == 7
    assert dates[0] == (4134981, dt.date(2019, 1, 5), "SATURDAY", "JANUARY", 2019, 1, 0)
    loss = rows(jobs.fact_grain_loss(spark, feeds))
    assert loss == [(100, 2, 1, D("20.00"))]


def test_reports(spark, feeds):
    assert rows(jobs.top_products_by_day_type(spark, feeds)) == [
        ("2019-01", "Weekday", "Kettle", D("10.00")),
        ("2019-01", "Weekend", "Kettle", D("10.00")),
        ("2019-07", "Weekday", "Kettle", D("100.00")),
        ("2019-10", "Weekend", "Rug", D("11.00")),
    ]
    assert rows(jobs.store_quarterly_growth(spark, feeds), "store_id", "quarter") == [
        (1, "Harbour", 1, D("20.00"), None),
        (1, "Harbour", 3, D("100.00"), D("400.000000")),
        (2, "Uptown", 4, D("11.00"), None),
    ]
    assert rows(jobs.supplier_contribution(spark, feeds), "store_name") == [
        ("Depot", "Tick", "Clock", D("27.00")),
        ("Harbour", "Alder", "Kettle", D("140.00")),
        ("Uptown", "Loom, Ltd.", "Rug", D("11.00")),
    ]
    assert rows(jobs.monthly_revenue_volatility(spark, feeds), "store_id", "year", "month") == [
        (1, 1, 2019, 1, D("20.00"), None, None),
        (1, 1, 2019, 7, D("100.00"), D("20.00"), D("400.00")),
        (1, 1, 2020, 1, D("20.00"), D("100.00"), D("-80.00")),
        (2, 2, 2019, 10, D("11.00"), None, None),
        (3, 3, 2091, 1, D("27.00"), None, None),
    ]
    assert rows(jobs.half_year_product_sales(spark, feeds), "product_name") == [
        ("Clock", D("27.00"), D("0.00"), 3, 0, D("27.00"), 3),
        ("Kettle", D("40.00"), D("100.00"), 4, 10, D("140.00"), 14),
        ("Rug", D("0.00"), D("11.00"), 0, 2, D("11.00"), 2),
    ]
    spikes = rows(jobs.daily_sales_spikes(spark, feeds), "product_id", "order_date")
    assert [r for r in spikes if r[4] == "Spike"] == [(1, dt.date(2019, 7, 1), D("100.00"), D("35.000000"), "Spike")]
    assert len(spikes) == 6
    assert rows(jobs.product_pair_counts(spark, feeds), "product_1") == [("Kettle", "Lamp", 1), ("Lamp", "Kettle", 1)]
    rollup = rows(jobs.revenue_rollup(spark, feeds))
    assert len(rollup) == 3 + 3 + 3 + 1
    assert [r for r in rollup if r[0] is None] == [(None, None, None, D("178.00"))]
    assert rows(jobs.store_quarterly_sales(spark, feeds), "store_name", "quarter") == [
        ("Depot", 1, D("27.00")),
        ("Harbour", 1, D("40.00")),
        ("Harbour", 3, D("100.00")),
        ("Uptown", 4, D("11.00")),
    ]
    assert all(r[2] for r in rows(jobs.report_reconciliation(spark, feeds)))


def test_quality_checks(spark, feeds):
    conflicts = rows(jobs.master_name_conflicts(spark, feeds), "kind")
    assert conflicts == [("store", 3, ["Depot", "Depot "]), ("supplier", 1, ["Alder", "Birch"])]
    dups = rows(jobs.customer_duplicate_ids(spark, feeds), "customer_id")
    assert dups == [(1, 2, 2, "Ada", "F"), (2, 2, 1, "Bo", "m")]


def test_matched_lines_and_buyers(spark, feeds):
    audit = rows(jobs.match_audit_log(spark, feeds), "order_id", "line_no")
    assert [r[:6] for r in audit] == [
        (100, dt.date(2019, 1, 5), 1, 1, 1, D("10.00")),
        (100, dt.date(2019, 1, 5), 2, 1, 1, D("20.00")),
        (101, dt.date(2019, 1, 7), 1, 1, 2, D("10.00")),
        (102, dt.date(2019, 7, 1), 1, 10, 1, D("100.00")),
        (103, dt.date(2020, 1, 6), 1, 2, 2, D("20.00")),
        (105, dt.date(2019, 10, 5), 3, 2, 2, D("11.00")),
        (111, dt.date(2091, 1, 1), 6, 3, 5, D("27.00")),
    ]
    assert audit[5][6:] == ("pos/2019/10/05/batch_0.csv", 3)
    # Eve is in the master but never bought; unknown customer 99 has no row.
    assert rows(jobs.dim_customer(spark, feeds), "customer_id") == [(1, "Ada", "F"), (2, "Bo", "m"), (5, "", "F")]


def test_sales_by_season_day_type_and_pair(spark, feeds):
    assert rows(jobs.seasonal_product_sales(spark, feeds), "product_name", "season") == [
        ("Clock", "Winter", D("27.00")),
        ("Kettle", "Summer", D("100.00")),
        ("Kettle", "Winter", D("40.00")),  # January of 2019 and of 2020
        ("Rug", "Fall", D("11.00")),
    ]
    assert rows(jobs.product_revenue_by_day_type(spark, feeds), "month", "day_type") == [
        ("2019-01", "Weekday", "Kettle", D("10.00")),
        ("2019-01", "Weekend", "Kettle", D("10.00")),
        ("2019-07", "Weekday", "Kettle", D("100.00")),
        ("2019-10", "Weekend", "Rug", D("11.00")),
    ]
    assert rows(jobs.product_affinity(spark, feeds)) == [("Kettle", "Lamp", 1), ("Lamp", "Kettle", 1)]


def test_star_view(spark, feeds):
    view = {r.order_id: r.asDict() for r in jobs.sales_star_view(spark, feeds).collect()}
    assert sorted(view) == [100, 101, 102, 103, 105, 111]
    expected = {
        "product_name": "Rug", "customer_name": "Bo", "store_name": "Uptown", "supplier_name": "Loom, Ltd.",
        "total_sale": D("11.00"), "order_date": dt.date(2019, 10, 5), "quarter": 4,
    }
    assert {name: view[105][name] for name in expected} == expected


def test_customer_scores_and_delays(spark, feeds):
    # Of three customers, the lowest value scores 1, the next 1 + 5 // 3 and the highest 1 + 10 // 3.
    assert rows(jobs.customer_rfm_scores(spark, feeds), "customer_id") == [
        (1, dt.date(2019, 7, 1), 2, D("110.00"), 1, 2, 4),
        (2, dt.date(2020, 1, 6), 3, D("41.00"), 2, 4, 2),
        (5, dt.date(2091, 1, 1), 1, D("27.00"), 4, 1, 1),
    ]
    early = (dt.date(2019, 5, 6) - dt.date(2091, 1, 1)).days
    assert rows(jobs.arrival_delay_profile(spark, feeds), "delay_days") == [(early, 1, 1 / 9), (0, 8, 1.0)]
