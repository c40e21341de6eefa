"""Dimensions and facts of the sales star.

The product, customer, store and supplier dimensions and the fact are built
from enriched order lines, so they reflect activity: a product never sold on a
matched line has no dimension row.  The date dimension is built from every
accepted line, matched or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailstar.functions import ARRIVAL_COLUMNS, date_key, day_name, month_name, weekday_flag
from retailstar.operators.dedup import by_order, keep_first
from retailstar.operators.enrich import total_sale

FACT_COLUMNS = (
    "order_id",
    "product_id",
    "customer_id",
    "store_id",
    "supplier_id",
    "quantity_ordered",
    "total_sale",
    "order_date",
)


def dim_product(enriched: DataFrame) -> DataFrame:
    """One row per product sold, with its master name and price.

    All lines of one product carry the same master attributes, so the distinct
    combinations are the products; tasks reduce their lines before the shuffle.
    """
    return enriched.select("product_id", "product_name", "product_price").distinct()


def dim_customer(enriched: DataFrame) -> DataFrame:
    """One row per customer who bought, with name and normalised gender."""
    return enriched.select("customer_id", "customer_name", "gender").distinct()


def buying_customers(transactions: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """``dim_customer`` straight from order lines: distinct buyers first, then their attributes.

    Each task sends a customer's id once, however many lines the customer has.
    """
    sold = transactions.join(products.select("product_id"), "product_id", "left_semi")
    buyers = sold.select("customer_id").distinct()
    return customers.select("customer_id", "customer_name", "gender").join(buyers, "customer_id", "left_semi")


def _first_names(enriched: DataFrame, key: str, name: str) -> DataFrame:
    """The name on the first line of each key, in arrival order.

    The order lines are first reduced to the first line number of each name in a delivery
    file.  That is a single number, so Spark aggregates the lines by hash and need not sort
    them; only the few rows left are compared by file and line.
    """
    in_file = enriched.groupBy(key, name, "file_name").agg(F.min("line_no").alias("line_no"))
    return keep_first(in_file, [key], [key, name])


def dim_store(enriched: DataFrame) -> DataFrame:
    """One row per store with sales; the name on its first line by arrival wins."""
    return _first_names(enriched, "store_id", "store_name")


def dim_supplier(enriched: DataFrame) -> DataFrame:
    """One row per supplier with sales; the name on its first line by arrival wins."""
    return _first_names(enriched, "supplier_id", "supplier_name")


def calendar_rows(dates: DataFrame) -> DataFrame:
    """Date dimension rows for a DataFrame of distinct ``order_date`` values."""
    d = F.col("order_date")
    return dates.select(
        date_key(d).alias("date_id"),
        d.alias("order_date"),
        day_name(d).alias("day_of_week"),
        month_name(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        weekday_flag(d).alias("weekday_weekend"),
    )


def dim_date(transactions: DataFrame) -> DataFrame:
    """One row per order date of accepted lines, matched or not."""
    return calendar_rows(transactions.select("order_date").distinct())


def fact_sales(enriched: DataFrame, keys: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """Sales fact: per key, the first matched line in arrival order.

    ``keys=("order_id",)`` is the warehouse's one-row-per-order grain;
    ``("order_id", "product_id")`` is the basket grain.  Lines that match no
    master never reach this step, so they do not claim an order id.
    """
    return keep_first(by_order(enriched, *FACT_COLUMNS, *ARRIVAL_COLUMNS), list(keys), list(FACT_COLUMNS))


def fact_sales_basket(enriched: DataFrame) -> DataFrame:
    """Sales fact at basket grain: one row per order and product."""
    return fact_sales(enriched, ("order_id", "product_id"))


def fact_rows(matched: DataFrame, products: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The rows of both sales facts that matched order lines add, from one shuffle.

    Where ``new_pair`` is true, a row belongs to ``fact_sales_basket``; where ``opens_order`` is
    true, to ``fact_sales``, since an order's first line is the first one with its product.
    ``known`` has (order_id, product_id, in_basket, in_sales) for rows that the facts hold already.
    They are dealt out by order together with the lines, so neither is moved again to compare them.
    Store, supplier and amount follow from the product, so they are added to the rows left.
    """
    columns = ("customer_id", "quantity_ordered", "order_date")
    lines = matched.select("order_id", "product_id", F.struct(*ARRIVAL_COLUMNS, *columns).alias("line"))
    no = F.lit(False)
    lines = lines.select("*", no.alias("in_basket"), no.alias("in_sales"))
    if known is not None:
        lines = lines.unionByName(known, allowMissingColumns=True)
    pairs = by_order(lines, "product_id", "line", "in_basket", "in_sales").groupBy("order_id", "product_id").agg(
        F.min("line").alias("line"), F.max("in_basket").alias("in_basket"), F.max("in_sales").alias("in_sales")
    )
    order = Window.partitionBy("order_id")
    place = F.when(F.col("line").isNotNull(), F.struct(*(f"line.{name}" for name in ARRIVAL_COLUMNS), "product_id"))
    opens_order = (place == F.min(place).over(order)) & ~F.max("in_sales").over(order)
    marked = pairs.select("order_id", "product_id", "line", (~F.col("in_basket")).alias("new_pair"), opens_order.alias("opens_order"))
    added = marked.where("line is not null and (new_pair or opens_order)").select("order_id", "product_id", "line.*", "new_pair", "opens_order")
    # A master may list a product twice.
    listed = products.groupBy("product_id").agg(F.min(F.struct("store_id", "supplier_id", "product_price")).alias("listed"))
    priced = added.join(listed.select("product_id", "listed.*"), "product_id")
    return priced.withColumn("total_sale", total_sale()).select(*FACT_COLUMNS, "new_pair", "opens_order")


def fact_grain_loss(enriched: DataFrame) -> DataFrame:
    """Per order with several matched lines, what the one-row fact leaves out.

    One aggregation per order: the line count, the revenue of all lines, and
    the first line's amount (the one the fact keeps).
    """
    agg = (
        by_order(enriched, *ARRIVAL_COLUMNS, "total_sale")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("matched_lines"),
            F.sum("total_sale").alias("all_revenue"),
            F.min(F.struct("file_name", "line_no", "total_sale")).alias("kept"),
        )
        .filter(F.col("matched_lines") > 1)
    )
    return agg.select(
        "order_id",
        F.col("matched_lines").cast("bigint").alias("matched_lines"),
        (F.col("matched_lines") - 1).cast("bigint").alias("ignored_lines"),
        (F.col("all_revenue") - F.col("kept.total_sale")).cast("decimal(38,2)").alias("ignored_revenue"),
    )
