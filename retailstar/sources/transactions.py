"""Parsing and validation of point-of-sale order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions import parse_order_date, parse_quantity
from retailstar.sources.masters import BAD_DATE, BAD_NUMBER, MISSING_COLUMNS

TRANSACTION_COLUMNS = (
    "order_id",
    "order_date",
    "product_id",
    "quantity_ordered",
    "customer_id",
    "time_id",
    "file_name",
    "line_no",
)

REQUIRED = ("order_id", "order_date", "product_id", "quantity_ordered", "customer_id")


def validate_transactions(feed: DataFrame) -> DataFrame:
    """Order lines with typed ``order_date`` and ``quantity_ordered`` and a ``reason``.

    Rules, first failure wins: a NULL required field is ``missing_columns``; a
    quantity that is not a 32-bit integer is ``bad_number``; an order time whose
    text before the first space is not a valid ``yyyy-MM-dd`` date is
    ``bad_date``.  Zero and negative quantities pass.
    """
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    quantity = parse_quantity("quantity_ordered")
    order_date = parse_order_date("order_date")
    reason = (
        F.when(missing, F.lit(MISSING_COLUMNS))
        .when(quantity.isNull(), F.lit(BAD_NUMBER))
        .when(order_date.isNull(), F.lit(BAD_DATE))
    )
    return feed.select(
        "order_id",
        order_date.alias("order_date"),
        "product_id",
        quantity.alias("quantity_ordered"),
        "customer_id",
        "time_id",
        "file_name",
        "line_no",
        reason.alias("reason"),
    )


def parse_transactions(feed: DataFrame) -> DataFrame:
    """Accepted order lines, typed, in the feed's own rows (repeats stay)."""
    return (
        validate_transactions(feed)
        .filter(F.col("reason").isNull())
        .select(*TRANSACTION_COLUMNS)
    )


def transaction_rejects(feed: DataFrame) -> DataFrame:
    """Rejected order lines as quarantine records."""
    return (
        validate_transactions(feed)
        .filter(F.col("reason").isNotNull())
        .select(
            F.lit("transactions").alias("feed"),
            "reason",
            F.col("order_id").alias("record_key"),
            "file_name",
            "line_no",
        )
    )
