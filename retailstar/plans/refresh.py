"""The full warehouse refresh: masters, star and the ten reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.plans import load, reports, views
from retailstar.sources.feeds import read_feeds
from retailstar.sources.warehouse import Warehouse, new_load_tag

# Reports the refresh writes, by output name.
REPORTS = {
    "top_products_by_day_type": lambda star: reports.top_products_by_day_type(star, 2019, 5),
    "store_quarterly_growth": lambda star: reports.store_quarterly_growth(star, 2019),
    "supplier_contribution": reports.supplier_contribution,
    "seasonal_product_sales": reports.seasonal_product_sales,
    "monthly_revenue_volatility": reports.monthly_revenue_volatility,
    "revenue_rollup": reports.revenue_rollup,
    "half_year_product_sales": reports.half_year_product_sales,
    "daily_sales_spikes": reports.daily_sales_spikes,
}

TABLE_OUTPUTS = (
    "products",
    "customers",
    "rejects",
    "dim_product",
    "dim_customer",
    "dim_store",
    "dim_supplier",
    "dim_date",
    "fact_sales",
)


def refresh_warehouse(spark: SparkSession, wh: Warehouse, feed_dir: str) -> DataFrame:
    """Load both masters, then the star, then write every report.

    Reports read only the committed warehouse tables (product affinity reads
    the stored basket-grain fact).  Each report is written with overwrite, so a rerun
    over the same input leaves every output as it was.  Returns one row per
    output with its row count.
    """
    products, customers, transactions = read_feeds(spark, feed_dir)
    tag = new_load_tag()
    load.load_product_master(wh, products, tag)
    load.load_customer_master(wh, customers, tag)
    batch = load.prepare_batch(transactions, wh.read("products"), wh.read("customers"))
    load.merge_batch(wh, batch, tag)

    star = load.stored_star(wh)
    outputs: dict[str, DataFrame] = {name: fn(star) for name, fn in REPORTS.items()}
    outputs["product_affinity"] = reports.product_affinity(star, 5)
    outputs["store_quarterly_sales"] = views.register_store_quarterly_sales(spark, wh)

    counts = []
    for name, df in outputs.items():
        path = f"{wh.location}/reports/{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    for table in TABLE_OUTPUTS:
        counts.append((table, wh.read(table).count()))
    return spark.createDataFrame(counts, "output_name string, row_count bigint")
