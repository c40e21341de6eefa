"""Enrichment of order lines with the product and customer masters.

This is the stream-to-master equi-join of the warehouse: each accepted order
line is matched once to its product (which also names the store and supplier)
and to its customer, and priced.  Spark chooses the join strategy: the product
master is small and becomes a broadcast when adaptive execution measures it;
the customer master grows with the business and is shuffle-joined by hash: tasks hold
their share of the customers, and the order lines pass by unsorted, so the lines of a
very busy customer (such as a shared guest account) take no memory.  Adaptive execution
splits them if the customer master is a stored table rather than an aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators.dedup import by_order
from retailstar.schemas import AMOUNT

ENRICHED_COLUMNS = (
    "order_id",
    "order_date",
    "product_id",
    "quantity_ordered",
    "customer_id",
    "file_name",
    "line_no",
    "product_name",
    "product_price",
    "supplier_id",
    "supplier_name",
    "store_id",
    "store_name",
    "customer_name",
    "gender",
    "total_sale",
)

AUDIT_COLUMNS = (
    "order_id",
    "order_date",
    "product_id",
    "quantity_ordered",
    "customer_id",
    "total_sale",
    "file_name",
    "line_no",
)


def total_sale(price: str = "product_price", quantity: str = "quantity_ordered"):
    """Line amount: master price times quantity, exact (no rounding or clamping)."""
    return (F.col(price) * F.col(quantity)).cast(AMOUNT)


def enrich_transactions(transactions: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner-join parsed order lines to both masters and price each match.

    Lines whose product or customer has no master row are dropped; repeated
    lines stay, each matching once (the masters have unique keys).
    """
    joined = transactions.join(products, "product_id", "inner").join(
        customers.hint("shuffle_hash"), "customer_id", "inner"
    )
    return joined.withColumn("total_sale", total_sale()).select(*ENRICHED_COLUMNS)


def orphan_transactions(transactions: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Accepted order lines that enrichment drops, with the missing master named.

    Left joins against the key columns of the masters mark which side matched;
    a line is an orphan when either side is missing.
    """
    product_keys = products.select("product_id", F.lit(True).alias("_has_product"))
    customer_keys = customers.select("customer_id", F.lit(True).alias("_has_customer"))
    marked = transactions.join(product_keys, "product_id", "left").join(
        customer_keys.hint("shuffle_hash"), "customer_id", "left"
    )
    has_p = F.col("_has_product").isNotNull()
    has_c = F.col("_has_customer").isNotNull()
    reason = (
        F.when(~has_p & ~has_c, F.lit("missing_both"))
        .when(~has_p, F.lit("missing_product"))
        .when(~has_c, F.lit("missing_customer"))
    )
    return marked.filter(~(has_p & has_c)).select(
        "file_name", "line_no", "order_id", "product_id", "customer_id", reason.alias("reason")
    )


def match_audit_log(enriched: DataFrame) -> DataFrame:
    """One audit record per matched order line, including lines the fact ignores."""
    return enriched.select(*AUDIT_COLUMNS)


def order_summary(enriched: DataFrame) -> DataFrame:
    """Per order: customer, product, price and amount of its last matched line.

    The last line in arrival order wins (a resent line in a later file counts
    as later).
    """
    columns = ("file_name", "line_no", "customer_name", "product_name", "product_price", "total_sale")
    last = F.max(F.struct(*columns)).alias("last")
    return by_order(enriched, *columns).groupBy("order_id").agg(last).select(
        "order_id", "last.customer_name", "last.product_name", "last.product_price", "last.total_sale"
    )
