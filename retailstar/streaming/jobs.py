"""Streaming jobs over a landing folder of order-line files.

Each function takes the session, the feed folder (for the two masters), the
landing folder where order-line files arrive, and a working folder for its
checkpoint and outputs.  It runs the stream until the files present at start
are processed and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar import schemas
from retailstar.operators.enrich import AUDIT_COLUMNS
from retailstar.sources.feeds import read_feed
from retailstar.sources.masters import accepted_products, customer_master
from retailstar.sources.warehouse import Warehouse
from retailstar.streaming import pipelines as sp


def _masters(spark: SparkSession, feed_dir: str, work: str):
    products = accepted_products(read_feed(spark, feed_dir, "product_feed"))
    customers = customer_master(read_feed(spark, feed_dir, "customer_feed"))
    return sp.snapshot_masters(spark, f"{work}/checkpoint", products, customers)


def parse(spark: SparkSession, landing_dir: str, work: str, files_per_batch: int) -> DataFrame:
    """Accepted order lines of every landed file, parsed batch by batch."""
    stream = sp.order_line_stream(spark, landing_dir, files_per_batch)
    sp.parse_stream(stream, f"{work}/parsed", f"{work}/rejects", f"{work}/checkpoint")
    return sp.read_batches(spark, f"{work}/parsed", schemas.TRANSACTIONS)


def rejects(spark: SparkSession, landing_dir: str, work: str, files_per_batch: int) -> DataFrame:
    """Rejected order lines of every landed file, with their reasons."""
    stream = sp.order_line_stream(spark, landing_dir, files_per_batch)
    sp.parse_stream(stream, f"{work}/parsed", f"{work}/rejects", f"{work}/checkpoint")
    return sp.read_batches(spark, f"{work}/rejects", schemas.REJECTS)


def enrich(spark: SparkSession, feed_dir: str, landing_dir: str, work: str, files_per_batch: int,
           audit_only: bool = False) -> DataFrame:
    """Enriched order lines (or their audit records) of every landed file."""
    products, customers = _masters(spark, feed_dir, work)
    stream = sp.order_line_stream(spark, landing_dir, files_per_batch)
    sp.write_enriched_stream(
        stream, products, customers, f"{work}/enriched", f"{work}/checkpoint/enrich", audit_only
    )
    enriched = sp.enrich_stream(stream, products, customers)
    return sp.read_appended(enriched.select(*AUDIT_COLUMNS) if audit_only else enriched, f"{work}/enriched")


def orphans(spark: SparkSession, feed_dir: str, landing_dir: str, work: str,
            files_per_batch: int) -> DataFrame:
    """Accepted order lines of every landed file that match no master row."""
    products, customers = _masters(spark, feed_dir, work)
    stream = sp.order_line_stream(spark, landing_dir, files_per_batch)
    sp.write_orphan_stream(stream, products, customers, f"{work}/orphans", f"{work}/checkpoint/orphans")
    return sp.read_appended(sp.orphan_stream(stream, products, customers), f"{work}/orphans")


def warehouse(spark: SparkSession, feed_dir: str, landing_dir: str, work: str, files_per_batch: int,
              after_batch: sp.BatchHook | None = None) -> Warehouse:
    """Load the star from every landed file, one merge per micro-batch."""
    wh = Warehouse(spark, f"{work}/warehouse").init()
    products, customers = _masters(spark, feed_dir, work)
    stream = sp.order_line_stream(spark, landing_dir, files_per_batch)
    sp.load_star_stream(stream, wh, products, customers, f"{work}/checkpoint/star", after_batch)
    return wh


def sales_warehouse(spark: SparkSession, feed_dir: str, landing_dir: str, work: str,
                    files_per_batch: int) -> DataFrame:
    """The final fact of a streamed star load."""
    return warehouse(spark, feed_dir, landing_dir, work, files_per_batch).read("fact_sales")


def compacted_warehouse(spark: SparkSession, feed_dir: str, landing_dir: str, work: str,
                        files_per_batch: int) -> DataFrame:
    """Load the star from every landed file, then merge the small files that the micro-batches left.

    One row per dimension and for the fact, with its rows and the files that a read of it opens
    before and after.
    """
    wh = warehouse(spark, feed_dir, landing_dir, work, files_per_batch)
    rows = []
    for table in (*schemas.DIMENSIONS, "fact_sales"):
        before = wh.data_files(table)
        wh.compact(table)
        rows.append((table, wh.read(table).count(), before, wh.data_files(table)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, files_before bigint, files_after bigint")


def store_quarterly_sales(spark: SparkSession, feed_dir: str, landing_dir: str, work: str,
                          files_per_batch: int) -> DataFrame:
    """Store-by-quarter revenue, kept current after each micro-batch."""
    wh = warehouse(spark, feed_dir, landing_dir, work, files_per_batch, sp.update_store_quarter_parts)
    return sp.current_store_quarterly_sales(wh)


def read_current(wh: Warehouse, name: str) -> DataFrame:
    """The result a stream last refreshed after a micro-batch."""
    return wh.spark.read.parquet(sp.current_path(wh, name))


def daily_sales_spikes(spark: SparkSession, feed_dir: str, landing_dir: str, work: str,
                       files_per_batch: int) -> DataFrame:
    """Daily product revenue and spike flags, kept current after each micro-batch."""
    wh = warehouse(spark, feed_dir, landing_dir, work, files_per_batch, sp.update_product_day_parts)
    return sp.current_daily_sales_spikes(wh)
