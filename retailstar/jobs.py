"""Named jobs of the warehouse, each taking ``(spark, feed_dir)``.

``feed_dir`` holds the three feed tables (``product_feed``, ``customer_feed``
and ``transaction_feed`` as Parquet).  Reporting jobs build the star from the
feeds in one lazily-evaluated plan and return it; loading jobs write the
warehouse under a fresh folder of the shared checkpoint root and return what
they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions.arrival import delivery_day
from retailstar.operators import checks, enrich, star as star_ops, time_ids
from retailstar.plans import analytics, load, refresh, reports, segments, views
from retailstar.plans.star import Star
from retailstar.sources import exports, masters, quarantine, transactions
from retailstar.sources.feeds import read_feed, read_feeds
from retailstar.sources.warehouse import Warehouse, new_load_tag, new_location, stored


# --- masters and parsing -------------------------------------------------------------

def _products(spark: SparkSession, feed_dir: str) -> DataFrame:
    return masters.accepted_products(read_feed(spark, feed_dir, "product_feed"))


def _customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The customer master, stored before it is joined.

    Spark splits the lines of a very busy customer over several tasks only if the other
    side of the join is a plain table, not an aggregation.
    """
    return stored(masters.customer_master(read_feed(spark, feed_dir, "customer_feed")), "customer-master")


def _parsed(spark: SparkSession, feed_dir: str) -> DataFrame:
    return transactions.parse_transactions(read_feed(spark, feed_dir, "transaction_feed"))


def _enriched(spark: SparkSession, feed_dir: str) -> DataFrame:
    return enrich.enrich_transactions(
        _parsed(spark, feed_dir), _products(spark, feed_dir), _customers(spark, feed_dir)
    )


def _star(spark: SparkSession, feed_dir: str, parsed: DataFrame | None = None, store: bool = False) -> Star:
    """The star built from the feeds.

    With ``store`` the enriched lines are stored first, for reports that read them for the fact
    and again for store or supplier names, or more than once.
    """
    parsed = parsed if parsed is not None else _parsed(spark, feed_dir)
    products = _products(spark, feed_dir)
    customers = _customers(spark, feed_dir)
    enriched = enrich.enrich_transactions(parsed, products, customers)
    if store:
        enriched = stored(enriched, "enriched-lines")
    return Star.for_reports(enriched, parsed, products, customers)


def load_product_master(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Validate and store the product master; returns the stored table."""
    wh = Warehouse(spark, new_location(spark, "products")).init(["products", "rejects"])
    return load.load_product_master(wh, read_feed(spark, feed_dir, "product_feed"), new_load_tag())


def load_customer_master(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Validate and store the customer master; returns the stored table."""
    wh = Warehouse(spark, new_location(spark, "customers")).init(["customers", "rejects"])
    return load.load_customer_master(wh, read_feed(spark, feed_dir, "customer_feed"), new_load_tag())


def parse_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Accepted, typed order lines with their arrival position; the rejected ones are quarantined."""
    feed = read_feed(spark, feed_dir, "transaction_feed")
    wh = Warehouse(spark, new_location(spark, "transactions")).init(["rejects"])
    wh.quarantine(transactions.transaction_rejects(feed), new_load_tag(), "transactions")
    return transactions.parse_transactions(feed)


def load_csv_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the CSV export files into typed tables; returns every line's outcome and values."""
    return exports.load_exports(spark.read.parquet(f"{feed_dir}/export_files.parquet"), new_location(spark, "exports"))


def feed_rejects(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rejected rows of the three feeds with the first rule each failed."""
    return quarantine.feed_rejects(*read_feeds(spark, feed_dir))


def feed_row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Input rows per feed and load outcome."""
    return quarantine.feed_row_counts(*read_feeds(spark, feed_dir))


def assign_time_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Time ids for every accepted order line."""
    return time_ids.assign_time_ids(_parsed(spark, feed_dir))


# --- enrichment and audit -------------------------------------------------------------

def enrich_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Accepted order lines joined to both masters and priced."""
    return _enriched(spark, feed_dir)


def orphan_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Accepted order lines that enrichment drops, with the missing master."""
    return enrich.orphan_transactions(
        _parsed(spark, feed_dir), _products(spark, feed_dir), _customers(spark, feed_dir)
    )


def match_audit_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One audit record per matched order line."""
    return enrich.match_audit_log(_enriched(spark, feed_dir))


def order_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per order, its last matched line's customer, product, price and amount."""
    return enrich.order_summary(_enriched(spark, feed_dir))


def master_name_conflicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Supplier and store ids carrying several names in the product master."""
    return checks.master_name_conflicts(_products(spark, feed_dir))


def customer_duplicate_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer ids delivered on several accepted rows."""
    return checks.customer_duplicate_ids(
        masters.accepted_customer_rows(read_feed(spark, feed_dir, "customer_feed"))
    )


# --- star ---------------------------------------------------------------------------

def dim_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product dimension: one row per product sold on a matched line, with name and price."""
    return star_ops.dim_product(_enriched(spark, feed_dir))


def dim_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer dimension: one row per customer with a matched line, with name and gender."""
    return star_ops.buying_customers(_parsed(spark, feed_dir), _products(spark, feed_dir), _customers(spark, feed_dir))


def dim_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store dimension: one row per store with sales, named by its first line in arrival order."""
    return star_ops.dim_store(_enriched(spark, feed_dir))


def dim_supplier(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Supplier dimension: one row per supplier with sales, named by its first line in arrival order."""
    return star_ops.dim_supplier(_enriched(spark, feed_dir))


def dim_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Date dimension: one row per order date of accepted lines, matched or not."""
    return star_ops.dim_date(_parsed(spark, feed_dir))


def fact_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales fact: one row per order, from its first matched line in arrival order."""
    return star_ops.fact_sales(_enriched(spark, feed_dir))


def fact_sales_basket(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales fact at basket grain: one row per order and product."""
    return star_ops.fact_sales_basket(_enriched(spark, feed_dir))


def fact_grain_loss(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per order with several matched lines, the lines and revenue the one-row fact leaves out."""
    return star_ops.fact_grain_loss(_enriched(spark, feed_dir))


# --- reports ------------------------------------------------------------------------

def top_products_by_day_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Top five 2019 product revenues by month and day type, in one global order."""
    return reports.top_products_by_day_type(_star(spark, feed_dir), year=2019, limit=5)


def product_revenue_by_day_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    """2019 revenue per month, day type and product name, every group."""
    return reports.product_revenue_by_day_type(_star(spark, feed_dir), year=2019)


def store_quarterly_growth(spark: SparkSession, feed_dir: str) -> DataFrame:
    """2019 revenue per store and quarter with growth on the store's previous quarter with sales."""
    return reports.store_quarterly_growth(_star(spark, feed_dir, store=True), year=2019)


def supplier_contribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All-time revenue by store name, supplier name and product name."""
    return reports.supplier_contribution(_star(spark, feed_dir, store=True))


def seasonal_product_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue by product name and season, all years pooled."""
    return reports.seasonal_product_sales(_star(spark, feed_dir))


def monthly_revenue_volatility(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly revenue per store and supplier with the change from the previous month with sales."""
    return reports.monthly_revenue_volatility(_star(spark, feed_dir))


def product_affinity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The five most frequent pairs of product names bought in one order."""
    return reports.product_affinity(_star(spark, feed_dir), limit=5)


def product_pair_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Counts of every pair of product names bought in one order, at basket grain."""
    return reports.product_pair_counts(_star(spark, feed_dir))


def revenue_rollup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Supplier contribution with store-and-supplier, store and grand-total subtotals."""
    return reports.revenue_rollup(_star(spark, feed_dir, store=True))


def half_year_product_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per product name, revenue and quantity in each half of the year and in total."""
    return reports.half_year_product_sales(_star(spark, feed_dir))


def daily_sales_spikes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Daily revenue per product flagged when above twice the product's mean day."""
    return reports.daily_sales_spikes(_star(spark, feed_dir))


def sales_star_view(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each fact row with its product, customer, store, supplier and date attributes."""
    return reports.sales_star_view(_star(spark, feed_dir, store=True))


def report_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each revenue report's total compared with the fact's total revenue."""
    return reports.report_reconciliation(_star(spark, feed_dir, store=True))


# --- warehouse loads ----------------------------------------------------------------

def _new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, new_location(spark, name)).init()


def _load_all(wh: Warehouse, spark: SparkSession, feed_dir: str, transaction_feed: DataFrame | None = None) -> DataFrame:
    products, customers, tx = read_feeds(spark, feed_dir)
    tag = new_load_tag()
    load.load_product_master(wh, products, tag)
    load.load_customer_master(wh, customers, tag)
    return load.load_sales_warehouse(wh, tx if transaction_feed is None else transaction_feed, tag)


def load_sales_warehouse(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load masters and the star into a new warehouse; returns the stored fact."""
    return _load_all(_new_warehouse(spark, "warehouse"), spark, feed_dir)


def files_up_to(transaction_feed: DataFrame, last_day: str) -> DataFrame:
    """Order lines delivered in files dated (``pos/yyyy/MM/dd/...``) on or before ``last_day``."""
    return transaction_feed.filter(delivery_day() <= F.lit(last_day).cast("date"))


def reload_sales_increment(spark: SparkSession, feed_dir: str, cutoff: str = "2022-12-31") -> DataFrame:
    """Load files up to ``cutoff``, then the whole feed into the same warehouse.

    The second run adds only unseen keys; returns the final stored fact.
    """
    wh = _new_warehouse(spark, "warehouse")
    tx = read_feed(spark, feed_dir, "transaction_feed")
    _load_all(wh, spark, feed_dir, files_up_to(tx, cutoff))
    return _load_all(wh, spark, feed_dir, tx)


def rebuild_warehouse(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load a warehouse, drop it, load it afresh, and list its columns and row counts."""
    wh = Warehouse(spark, new_location(spark, "warehouse")).create()
    _load_all(wh, spark, feed_dir)
    _load_all(wh.reset(), spark, feed_dir)
    return checks.table_columns({name: table for name, table in wh.tables().items() if name not in ("rejects", "fact_sales_basket")})


def warehouse_integrity_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load a warehouse from the feeds and check its keys."""
    wh = _new_warehouse(spark, "warehouse")
    _load_all(wh, spark, feed_dir)
    return checks.integrity_report(wh.tables())


def store_quarterly_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load a warehouse and read the store-by-quarter view registered over it."""
    wh = _new_warehouse(spark, "warehouse")
    _load_all(wh, spark, feed_dir)
    return views.register_store_quarterly_sales(spark, wh)


def warehouse_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run the whole refresh into a new warehouse; rows written per output."""
    return refresh.refresh_warehouse(spark, _new_warehouse(spark, "warehouse"), feed_dir)


# --- analytics ----------------------------------------------------------------------

def approx_distinct_customers_by_store_quarter(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated distinct buying customers per store, year and quarter."""
    return analytics.approx_distinct_customers_by_store_quarter(_star(spark, feed_dir, store=True))


def approx_top_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The ten best-selling products by quantity, each estimate within 0.1% of all units."""
    return analytics.approx_top_products(_star(spark, feed_dir))


def frequent_product_sets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every product set bought together in at least 0.1% of orders."""
    return analytics.frequent_product_sets(_star(spark, feed_dir, store=True))


def product_association_rules(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rules a -> b for product pairs in at least 20 orders, with support, confidence and lift."""
    return analytics.product_association_rules(_star(spark, feed_dir, store=True))


def weekly_demand_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Quantity forecast per product and store for the next four weeks.

    Lines dated after their own delivery are mistyped and are no history.
    """
    lines = _parsed(spark, feed_dir)
    past = lines.filter(F.coalesce(F.col("order_date") <= delivery_day(), F.lit(True)))
    return analytics.weekly_demand_forecast(_star(spark, feed_dir, past, store=True))


def customer_cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers who come back, by month of first purchase and months since."""
    return analytics.customer_cohort_retention(_star(spark, feed_dir))


def customer_rfm_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every buying customer scored from 1 to 5 by recency, frequency and value of orders."""
    return segments.customer_rfm_scores(_star(spark, feed_dir))


def arrival_delay_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Accepted order lines by days between order date and delivery."""
    return checks.arrival_delay_profile(_parsed(spark, feed_dir))
