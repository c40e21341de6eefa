"""The quarantine of rejected feed rows and the per-feed outcome counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.sources.masters import (
    customer_rejects,
    product_rejects,
    validate_customers,
    validate_products,
)
from retailstar.sources.transactions import transaction_rejects, validate_transactions


def feed_rejects(products: DataFrame, customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every rejected row of the three feeds with the first rule it failed."""
    return (
        product_rejects(products)
        .unionByName(customer_rejects(customers))
        .unionByName(transaction_rejects(transactions))
    )


def _customer_outcomes(customers: DataFrame) -> DataFrame:
    """Customer rows per outcome: accepted, superseded or a reject reason.

    Per customer id, one accepted row is kept and the others (later versions
    and exact repeats) are superseded.  Counting rows per id is an aggregation
    with map-side combining, so a customer delivered on very many rows never
    gathers those rows in one task.
    """
    validated = validate_customers(customers)
    per_id = (
        validated.filter(F.col("reason").isNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.explode(
                F.array(
                    F.struct(F.lit("accepted").alias("outcome"), F.lit(1).cast("bigint").alias("rows")),
                    F.struct(F.lit("superseded").alias("outcome"), (F.col("n") - 1).alias("rows")),
                )
            ).alias("o")
        )
        .select("o.outcome", "o.rows")
    )
    rejected = validated.filter(F.col("reason").isNotNull()).select(
        F.col("reason").alias("outcome"), F.lit(1).cast("bigint").alias("rows")
    )
    return per_id.unionByName(rejected)


def feed_row_counts(products: DataFrame, customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Input rows per feed and load outcome; outcomes with no rows are absent."""
    one = F.lit(1).cast("bigint").alias("rows")
    product_outcomes = validate_products(products).select(
        F.lit("products").alias("feed"),
        F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"),
        one,
    )
    customer_outcomes = _customer_outcomes(customers).select(
        F.lit("customers").alias("feed"), "outcome", "rows"
    )
    transaction_outcomes = validate_transactions(transactions).select(
        F.lit("transactions").alias("feed"),
        F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"),
        one,
    )
    return (
        product_outcomes.unionByName(customer_outcomes)
        .unionByName(transaction_outcomes)
        .groupBy("feed", "outcome")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
        .filter(F.col("rows") > 0)
    )
