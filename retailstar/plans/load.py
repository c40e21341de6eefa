"""Batch loads of the masters and the sales star.

Each load is a sequence of insert-if-absent merges into the warehouse (see
``retailstar.sources.warehouse``): rejected rows go to quarantine, the
dimensions are merged, and the fact is merged last.  Intermediate results that
several writes share are stored in the shared scratch folder, which
cuts their lineage and means each input is parsed once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators import star as star_ops
from retailstar.plans.star import Star
from retailstar.sources import masters as master_src
from retailstar.sources.transactions import TRANSACTION_COLUMNS, validate_transactions
from retailstar.sources.warehouse import Warehouse, stored
from retailstar.schemas import DIMENSIONS


def load_product_master(wh: Warehouse, product_feed: DataFrame, tag: str) -> DataFrame:
    """Validate the product feed, quarantine rejects and store the accepted rows.

    Fails with ``DuplicateKeyError`` before writing anything when accepted rows
    share a product id.  Products already stored keep their stored row.
    """
    accepted = master_src.accepted_products(product_feed)
    master_src.check_unique_products(accepted)
    wh.quarantine(master_src.product_rejects(product_feed), tag, "products")
    wh.insert_if_absent("products", accepted, tag)
    return wh.read("products")


def load_customer_master(wh: Warehouse, customer_feed: DataFrame, tag: str) -> DataFrame:
    """Validate the customer feed, quarantine rejects and store one row per id.

    The first accepted row of an id in arrival order wins; ids already stored
    keep their stored row, also on a rerun.
    """
    wh.quarantine(master_src.customer_rejects(customer_feed), tag, "customers")
    wh.insert_if_absent("customers", master_src.customer_master(customer_feed), tag)
    return wh.read("customers")


@dataclass(frozen=True)
class StarBatch:
    """A batch of order lines prepared for merging into the star."""

    parsed: DataFrame
    rejects: DataFrame
    validated: DataFrame
    products: DataFrame
    customers: DataFrame

    def release(self) -> None:
        """Drop the batch's persisted lines from executor storage."""
        self.validated.unpersist()


def _materialize(df: DataFrame, how: str) -> DataFrame:
    if how == "store":
        return stored(df, "lines")
    if how == "persist":
        return df.persist()
    return df


def prepare_batch(transaction_feed: DataFrame, products: DataFrame, customers: DataFrame,
                  materialize: str = "store") -> StarBatch:
    """Validate a batch of order lines.

    The validated lines feed seven merges, so they are computed
    once: ``"store"`` writes them as Parquet to the shared scratch folder, which
    cuts the lineage of a long batch load and lets each merge read only its own
    columns; ``"persist"`` keeps them in executor
    storage, enough for a stream micro-batch whose input files can be re-read
    if an executor is lost; ``"none"`` leaves the plans lazy.
    """
    validated = _materialize(validate_transactions(transaction_feed), materialize)
    parsed = validated.filter(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS)
    rejects = validated.filter(F.col("reason").isNotNull()).select(
        F.lit("transactions").alias("feed"),
        "reason",
        F.col("order_id").alias("record_key"),
        "file_name",
        "line_no",
    )
    return StarBatch(parsed, rejects, validated, products, customers)


#: Numbers of 64 bits in the filter of order ids; it takes 8 MB, whatever it holds.
FILTER_WORDS = 20


def _may_share_orders(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``rows`` whose order may be among ``lines``: all that are, and a few others.

    The order ids of ``lines`` set bits in a filter of bounded size that every task knows, so rows
    of other orders are dropped where they are read.
    """
    hashed = F.xxhash64("order_id")
    word = F.shiftrightunsigned(hashed, 64 - FILTER_WORDS).alias("word")
    bit = F.expr("shiftleft(1L, cast(xxhash64(order_id) & 63 as int))")
    asked = lines.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    met = rows.select("*", word, bit.alias("bit")).join(F.broadcast(asked), "word")
    return met.where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select(*rows.columns)


def _known_sales(wh: Warehouse, lines: DataFrame, tag: str) -> DataFrame | None:
    """What other loads have stored of the orders of ``lines``, for ``fact_rows``; None if there are none."""
    if not wh.has_other_loads("fact_sales_basket", tag) and not wh.has_other_loads("fact_sales", tag):
        return None
    yes, no = F.lit(True), F.lit(False)
    pairs = wh.stored_except("fact_sales_basket", tag).select("order_id", "product_id", yes.alias("in_basket"), no.alias("in_sales"))
    orders = wh.stored_except("fact_sales", tag).select("order_id", "product_id", no.alias("in_basket"), yes.alias("in_sales"))
    return _may_share_orders(pairs.unionByName(orders), lines)


def merge_lines(wh: Warehouse, parsed: DataFrame, products: DataFrame, customers: DataFrame, tag: str) -> None:
    """Insert the absent dimension rows of accepted order lines, then the absent fact rows.

    Lines are matched without moving them: only the distinct customer ids are compared with the
    customer master, and the few unknown ones are taken out of the lines.  One shuffle by order
    then gives both facts and compares them with the stored ones.  The basket-grain fact (one row
    per order and product) is stored beside the one-row-per-order fact, so basket analyses read
    committed data too.  Dates come from all accepted lines, matched or not.
    """
    sold = parsed.join(products.select("product_id"), "product_id", "left_semi")
    buyers = stored(sold.select("customer_id").distinct(), "buyers")
    unknown = stored(buyers.join(customers.select("customer_id"), "customer_id", "left_anti"), "unknown-customers")
    matched = sold.join(unknown, "customer_id", "left_anti")

    def named(table: str) -> DataFrame:
        """The lines whose product, store or supplier has no stored row yet."""
        key = wh.keys(table)[0]
        absent = products.join(wh.stored_except(table, tag).select(key), key, "left_anti")
        return matched.join(absent, "product_id")

    rows = {
        "dim_product": star_ops.dim_product(named("dim_product")),
        "dim_customer": star_ops.dim_customer(customers.join(buyers, "customer_id", "left_semi")),
        "dim_store": star_ops.dim_store(named("dim_store")),
        "dim_supplier": star_ops.dim_supplier(named("dim_supplier")),
        "dim_date": star_ops.dim_date(parsed),
    }
    for table in DIMENSIONS:
        wh.insert_if_absent(table, rows[table], tag)
    # Read back from files, a small batch gives few files in the warehouse.
    facts = stored(star_ops.fact_rows(matched, products, _known_sales(wh, parsed, tag)), "fact-rows")
    wh.write_load("fact_sales_basket", facts.where("new_pair"), tag)
    wh.write_load("fact_sales", facts.where("opens_order"), tag)


def merge_batch(wh: Warehouse, batch: StarBatch, tag: str, family: str | None = None) -> DataFrame:
    """Merge one prepared batch: quarantine, dimensions, then the facts.

    ``family`` starts the tags of all batches of one stream (see
    ``Warehouse.quarantine``).  Returns the order-grain fact rows this load added, as stored.
    """
    wh.quarantine(batch.rejects, tag, "transactions", family)
    merge_lines(wh, batch.parsed, batch.products, batch.customers, tag)
    return wh.read_load("fact_sales", tag)


def load_sales_warehouse(wh: Warehouse, transaction_feed: DataFrame, tag: str,
                         products: DataFrame | None = None,
                         customers: DataFrame | None = None) -> DataFrame:
    """Load order lines into the star; returns the stored fact.

    Masters default to the ones stored in the warehouse.  Rerunning on lines
    already loaded adds and changes nothing.
    """
    products = products if products is not None else wh.read("products")
    customers = customers if customers is not None else wh.read("customers")
    batch = prepare_batch(transaction_feed, products, customers)
    merge_batch(wh, batch, tag)
    return wh.read("fact_sales")


def stored_star(wh: Warehouse) -> Star:
    """The committed warehouse as a ``Star`` for the reports."""
    return Star(
        fact=wh.read("fact_sales"),
        dim_product=wh.read("dim_product"),
        dim_customer=wh.read("dim_customer"),
        dim_store=wh.read("dim_store"),
        dim_supplier=wh.read("dim_supplier"),
        dim_date=wh.read("dim_date"),
        basket=wh.read("fact_sales_basket"),
    ).with_size_check(wh.read("products"))
