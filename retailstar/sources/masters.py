"""Validation and cleaning of the product and customer master feeds.

Each validator returns the feed with the cleaned columns and a ``reason``
column: NULL for an accepted row, else the first rule the row fails.  The
accepted and rejected branches are two filters over one plan, so a row is
always in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions import normalize_gender, parse_price, arrival_struct

MISSING_COLUMNS = "missing_columns"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"

PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "product_price",
    "supplier_id",
    "supplier_name",
    "store_id",
    "store_name",
)
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "gender")


class DuplicateKeyError(ValueError):
    """Accepted master rows share a key that must be unique."""


def validate_products(feed: DataFrame) -> DataFrame:
    """Product feed with ``product_price`` parsed and a ``reason`` column.

    A row needs all seven columns; a NULL one rejects it as
    ``missing_columns``.  The price text must parse (see ``parse_price``), else
    ``bad_number``.  Names are copied unchanged, case and padding kept.
    """
    any_null = F.lit(False)
    for c in PRODUCT_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    price = parse_price("product_price")
    reason = F.when(any_null, F.lit(MISSING_COLUMNS)).when(price.isNull(), F.lit(BAD_NUMBER))
    return feed.select(
        *[price.alias(c) if c == "product_price" else F.col(c) for c in PRODUCT_COLUMNS],
        reason.alias("reason"),
    )


def accepted_products(feed: DataFrame) -> DataFrame:
    """Accepted product rows, with the products master's columns."""
    return validate_products(feed).filter(F.col("reason").isNull()).select(*PRODUCT_COLUMNS)


def product_rejects(feed: DataFrame) -> DataFrame:
    """Rejected product rows as quarantine records."""
    return (
        validate_products(feed)
        .filter(F.col("reason").isNotNull())
        .select(
            F.lit("products").alias("feed"),
            "reason",
            F.col("product_id").alias("record_key"),
            F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("bigint").alias("line_no"),
        )
    )


def duplicate_product_ids(products: DataFrame) -> DataFrame:
    """Product ids shared by several accepted rows (empty on a valid feed)."""
    return products.groupBy("product_id").count().filter(F.col("count") > 1)


def check_unique_products(products: DataFrame) -> None:
    """Raise ``DuplicateKeyError`` if accepted product rows share an id.

    Runs one aggregation over the key column only; call it before writing.
    """
    dupes = duplicate_product_ids(products).select("product_id").limit(5).collect()
    if dupes:
        ids = ", ".join(str(r.product_id) for r in dupes)
        raise DuplicateKeyError(f"product_id is not unique among accepted rows: {ids}")


def validate_customers(feed: DataFrame) -> DataFrame:
    """Customer feed with gender normalised and a ``reason`` column.

    A row needs an id, a name (an empty name is fine) and a gender that is
    neither NULL nor empty; otherwise it is rejected as ``missing_columns``.
    """
    missing = (
        F.col("customer_id").isNull()
        | F.col("customer_name").isNull()
        | F.col("gender").isNull()
        | (F.col("gender") == "")
    )
    return feed.select(
        "customer_id",
        "customer_name",
        normalize_gender("gender").alias("gender"),
        "file_name",
        "line_no",
        F.when(missing, F.lit(MISSING_COLUMNS)).alias("reason"),
    )


def accepted_customer_rows(feed: DataFrame) -> DataFrame:
    """Every accepted customer row, repeats and later versions included."""
    return (
        validate_customers(feed)
        .filter(F.col("reason").isNull())
        .select(*CUSTOMER_COLUMNS, "file_name", "line_no")
    )


def customer_master(feed: DataFrame) -> DataFrame:
    """One row per customer id: its first accepted row in arrival order wins whole.

    A single aggregation keyed by the id; partial aggregation runs before the
    shuffle, so a customer delivered on many rows costs one row per task.
    """
    first = F.min(arrival_struct("customer_name", "gender")).alias("first")
    return (
        accepted_customer_rows(feed)
        .groupBy("customer_id")
        .agg(first)
        .select("customer_id", "first.customer_name", "first.gender")
    )


def customer_rejects(feed: DataFrame) -> DataFrame:
    """Rejected customer rows as quarantine records."""
    return (
        validate_customers(feed)
        .filter(F.col("reason").isNotNull())
        .select(
            F.lit("customers").alias("feed"),
            "reason",
            F.col("customer_id").alias("record_key"),
            "file_name",
            "line_no",
        )
    )
