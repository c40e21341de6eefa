"""Order lines that match no master row are kept and tried again when the masters grow.

``load_with_orphans`` loads order lines and keeps the unmatched ones in the warehouse's
``orphans`` folder.  ``recover_orphans`` adds late products and merges the kept lines that
match now.  Both only insert absent keys: an order that already has a fact row keeps it, and
a repeated recovery adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.plans import load
from retailstar.sources.warehouse import LOAD_COLUMN, Warehouse


def _orphans_path(wh: Warehouse) -> str:
    return f"{wh.location}/orphans"


def unmatched_lines(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The whole order lines whose product or customer has no master row."""
    product_keys = products.select("product_id", F.lit(True).alias("has_product"))
    customer_keys = customers.select("customer_id", F.lit(True).alias("has_customer"))
    marked = lines.join(product_keys, "product_id", "left").join(customer_keys, "customer_id", "left")
    return marked.where("has_product is null or has_customer is null").select(*schemas.TRANSACTIONS.fieldNames())


def load_with_orphans(wh: Warehouse, transaction_feed: DataFrame, tag: str) -> DataFrame:
    """Load order lines into the star and keep the unmatched ones; returns the stored fact."""
    products, customers = wh.read("products"), wh.read("customers")
    batch = load.prepare_batch(transaction_feed, products, customers)
    unmatched_lines(batch.parsed, products, customers).write.mode("overwrite").parquet(f"{_orphans_path(wh)}/{LOAD_COLUMN}={tag}")
    load.merge_batch(wh, batch, tag)
    return wh.read("fact_sales")


def recover_orphans(wh: Warehouse, late_products: DataFrame, tag: str) -> DataFrame:
    """Add late products to the master and load the kept lines that match now; returns the fact.

    Of several newly matched lines of an order the first in arrival order wins.  Lines that
    still match nothing stay for a later recovery.
    """
    load.load_product_master(wh, late_products, tag)
    kept = wh.spark.read.schema(schemas.TRANSACTIONS).parquet(_orphans_path(wh))
    load.merge_lines(wh, kept, wh.read("products"), wh.read("customers"), tag)
    return wh.read("fact_sales")
