"""Split deliveries, killed starts and other cases in which rows could get lost."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailstar.functions.arrival import delivery_day
from retailstar.operators import star as star_ops
from retailstar.operators.enrich import enrich_transactions
from retailstar.plans import reports
from retailstar.plans.star import Star
from retailstar.sources.warehouse import Warehouse, stored
from retailstar.streaming.pipelines import snapshot_masters

REJECTS = "feed string, reason string, record_key long, file_name string, line_no long"


def test_batches_of_one_file_keep_all_rejects(spark, scratch):
    wh = Warehouse(spark, scratch).init(["rejects"])
    line = lambda n: spark.createDataFrame([("transactions", "bad_date", n, "pos/a.csv", n)], REJECTS)
    for batch in (1, 2, 2):  # the last batch is replayed
        wh.quarantine(line(batch), f"stream-x-{batch}", "transactions", "stream-x-")
    wh.quarantine(line(1).union(line(3)), "run-later", "transactions")  # a reload with one new line
    assert sorted(r.line_no for r in wh.read("rejects").collect()) == [1, 2, 3]


def test_half_written_snapshot_is_written_again(spark, scratch):
    products = spark.createDataFrame([(1, "Lamp", Decimal("2.00"), 1, "S", 1, "T")],
                                     "product_id long, product_name string, product_price decimal(10,2), supplier_id long, supplier_name string, store_id long, store_name string")
    customers = spark.createDataFrame([(7, "Ann", "F")], "customer_id long, customer_name string, gender string")
    products.limit(0).write.parquet(f"{scratch}/masters/products")  # what a killed start left
    for source in (products, products.limit(0)):  # a restart keeps the first complete snapshot
        found, buyers = snapshot_masters(spark, scratch, source, customers)
        assert (found.count(), buyers.count()) == (1, 1)


def test_percent_change_is_rounded_once(spark):
    rows = [(1, "2024-01-01", "1000.01"), (1, "2024-02-01", "1000.06"), (1, "2024-03-01", "1000.01"), (1, "2024-04-01", "0.00"), (1, "2024-05-01", "5.00"),
            (2, "2024-01-01", "-200.00"), (2, "2024-02-01", "-199.99"), (2, "2024-03-01", "-300.00")]
    fact = spark.createDataFrame([(s, 1, dt.date.fromisoformat(d), Decimal(v)) for s, d, v in rows],
                                 "store_id long, supplier_id long, order_date date, total_sale decimal(20,2)")
    found = reports.monthly_revenue_volatility(Star(fact, *[None] * 5)).orderBy("store_id", "year", "month").collect()
    changes = [None if r.revenue_volatility_percentage is None else str(r.revenue_volatility_percentage) for r in found]
    # -200.00 to -199.99 is a rise of 0.01, which is -0.005 % of the negative base.
    assert changes == [None, "0.00", "0.00", "-100.00", None, None, "-0.01", "50.01"]


def test_undated_files_have_no_delivery_day(spark):
    names = [("pos/2024/02/29/batch_1.csv",), ("pos/2023/02/29/batch_1.csv",), ("manual.csv",), (None,)]
    found = spark.createDataFrame(names, "file_name string").select(delivery_day()).collect()
    assert [r[0] for r in found] == [dt.date(2024, 2, 29), None, None, None]


def test_busy_customer_is_split_over_tasks(spark):
    lines = spark.range(200_000).selectExpr("id AS order_id", "DATE'2024-01-01' AS order_date", "1L AS product_id", "1 AS quantity_ordered",
                                            "IF(id % 2 = 0, 0L, id) AS customer_id", "CONCAT('f', id) AS file_name", "id AS line_no")
    products = spark.range(1, 2).selectExpr("id AS product_id", "'p' AS product_name", "CAST(1 AS DECIMAL(10,2)) AS product_price",
                                            "1L AS supplier_id", "'s' AS supplier_name", "1L AS store_id", "'t' AS store_name")
    customers = spark.range(200_000).groupBy(F.col("id").alias("customer_id")).agg(F.lit("n").alias("customer_name"), F.lit("F").alias("gender"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        fact = star_ops.fact_sales(enrich_transactions(lines, F.broadcast(products), stored(customers, "customers")))
        assert len(fact.collect()) == 200_000
        assert "skew=true" in fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
