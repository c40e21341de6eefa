"""The set of star tables that reports read."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators import star as ops

# Product dimension rows up to which the product, store and supplier dimensions
# are broadcast to the fact instead of shuffle-joined.  All three hold at most
# one row per product master row, so the product master's size bounds them.
BROADCAST_PRODUCT_ROWS = 50_000

# Dimensions whose size the product master bounds.
PRODUCT_BOUNDED = ("dim_product", "dim_store", "dim_supplier")


@dataclass(frozen=True)
class Star:
    """Fact and dimensions of the sales warehouse.

    ``basket`` is the fact at (order, product) grain, used by the basket
    analyses.  ``broadcast_dimensions`` is set once the
    product master has been counted and found small enough to broadcast the
    dimensions it bounds; otherwise joins are left to the planner and adaptive
    execution.
    """

    fact: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    dim_store: DataFrame
    dim_supplier: DataFrame
    dim_date: DataFrame
    basket: DataFrame | None = None
    broadcast_dimensions: bool = False

    def lookup(self, name: str) -> DataFrame:
        """A dimension for joining to the fact, broadcast when its bound allows."""
        df = getattr(self, name)
        if self.broadcast_dimensions and name in PRODUCT_BOUNDED:
            return F.broadcast(df)
        return df

    def with_size_check(self, products: DataFrame, limit: int = BROADCAST_PRODUCT_ROWS) -> "Star":
        """Count the product master (one small job) and allow broadcasts if it fits."""
        return replace(self, broadcast_dimensions=products.count() <= limit)

    @classmethod
    def from_enriched(cls, enriched: DataFrame, transactions: DataFrame) -> "Star":
        """Build every star table from enriched lines and parsed lines."""
        return cls(
            fact=ops.fact_sales(enriched),
            dim_product=ops.dim_product(enriched),
            dim_customer=ops.dim_customer(enriched),
            dim_store=ops.dim_store(enriched),
            dim_supplier=ops.dim_supplier(enriched),
            dim_date=ops.dim_date(transactions),
            basket=ops.fact_sales_basket(enriched),
        )

    @classmethod
    def for_reports(cls, enriched: DataFrame, transactions: DataFrame, products: DataFrame,
                    customers: DataFrame) -> "Star":
        """A star for reporting straight from the feeds.

        Every fact row's product and customer has exactly one row in the
        masters, equal to its dimension row, so the masters stand in for the
        product and customer dimensions in the fact's joins: the result is the
        same and the enriched lines are not aggregated twice more.  Store and
        supplier names keep their first-seen rule and come from the enriched
        lines.
        """
        star = cls(
            fact=ops.fact_sales(enriched),
            dim_product=products.select("product_id", "product_name", "product_price"),
            dim_customer=customers,
            dim_store=ops.dim_store(enriched),
            dim_supplier=ops.dim_supplier(enriched),
            dim_date=ops.dim_date(transactions),
            basket=ops.fact_sales_basket(enriched),
        )
        return star.with_size_check(products)
