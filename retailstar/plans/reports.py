"""The warehouse's analytical reports over the sales star.

Every report is a DataFrame plan: joins of the fact to the small dimensions
(which adaptive execution broadcasts once it has measured them), aggregation
with map-side combining, and windows partitioned by a report key over data
already aggregated to (key, period), never over raw lines.  Revenue is summed
exactly in ``decimal(38,2)``.  Year filters are written as date ranges so that
they reach the Parquet scan of a stored fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailstar.functions import day_type, season, year_month
from retailstar.plans.star import Star
from retailstar.schemas import TOTAL
from retailstar.sources.warehouse import stored


def _sum_total(col: str = "total_sale", alias: str = "total_sales"):
    return F.sum(col).cast(TOTAL).alias(alias)


def in_year(col: str, year: int):
    """``col`` falls in calendar ``year``, as a range the scan can push down."""
    start = dt.date(year, 1, 1)
    end = dt.date(year + 1, 1, 1)
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def _with_product_name(star: Star, fact: DataFrame) -> DataFrame:
    return fact.join(star.lookup("dim_product").select("product_id", "product_name"), "product_id")


def _with_store_name(star: Star, fact: DataFrame) -> DataFrame:
    return fact.join(star.lookup("dim_store").select("store_id", "store_name"), "store_id")


def _with_supplier_name(star: Star, fact: DataFrame) -> DataFrame:
    return fact.join(star.lookup("dim_supplier").select("supplier_id", "supplier_name"), "supplier_id")


def product_revenue_by_day_type(star: Star, year: int = 2019) -> DataFrame:
    """Revenue of one year per month (``yyyy-MM``), day type and product name."""
    sales = star.fact.filter(in_year("order_date", year)).select(
        "product_id", "order_date", "total_sale"
    )
    named = _with_product_name(star, sales)
    return named.groupBy(
        year_month("order_date").alias("month"),
        day_type("order_date").alias("day_type"),
        "product_name",
    ).agg(_sum_total(alias="total_revenue"))


def top_products_by_day_type(star: Star, year: int = 2019, limit: int | None = 5) -> DataFrame:
    """Top product revenues of one year, in one global order.

    Ordered by month, day type (Weekday first), revenue descending and product
    name; the limit is global, not per month.  ``limit=None`` keeps every row.
    """
    out = product_revenue_by_day_type(star, year).orderBy(
        F.col("month").asc(),
        F.col("day_type").asc(),
        F.col("total_revenue").desc(),
        F.col("product_name").asc(),
    )
    return out.limit(limit) if limit is not None else out


def store_quarterly_growth(star: Star, year: int = 2019) -> DataFrame:
    """Revenue per store and quarter of a year, with growth on the previous
    quarter of that store that had sales (NULL first, and on a zero base)."""
    sales = star.fact.filter(in_year("order_date", year)).select(
        "store_id", F.quarter("order_date").alias("quarter"), "total_sale"
    )
    per_quarter = sales.groupBy("store_id", "quarter").agg(_sum_total())
    prev = F.lag("total_sales").over(Window.partitionBy("store_id").orderBy("quarter"))
    growth = F.round(F.try_divide((F.col("total_sales") - prev) * F.lit(100), prev), 6)
    return _with_store_name(star, per_quarter).select(
        "store_id",
        "store_name",
        F.col("quarter").cast("int").alias("quarter"),
        "total_sales",
        growth.cast("decimal(38,6)").alias("growth_rate"),
    )


def _named_fact(star: Star) -> DataFrame:
    """Revenue per product, store and supplier with their names.

    Summing by id first leaves a few rows per product to name and group by text.
    """
    ids = ("product_id", "store_id", "supplier_id")
    fact = star.fact.groupBy(*ids).agg(F.sum("total_sale").cast(TOTAL).alias("total_sale"))
    return _with_supplier_name(star, _with_store_name(star, _with_product_name(star, fact)))


def supplier_contribution(star: Star) -> DataFrame:
    """All-time revenue by store name, supplier name and product name."""
    return _named_fact(star).groupBy("store_name", "supplier_name", "product_name").agg(_sum_total())


def seasonal_product_sales(star: Star) -> DataFrame:
    """Revenue by product name and season, all years pooled."""
    fact = star.fact.select("product_id", "order_date", "total_sale")
    return (
        _with_product_name(star, fact)
        .groupBy("product_name", season("order_date").alias("season"))
        .agg(_sum_total())
    )


def _percent_change(value: Column, base: Column) -> Column:
    """The change in percent, rounded once, half away from zero, to 2 decimals; null on a zero base.

    Decimal division already rounds, so the half is decided in whole numbers.
    """
    cents = lambda amount: (amount * 100).cast("decimal(25,0)")
    above, below = (cents(value) - cents(base)) * 10_000, F.nullif(F.abs(cents(base)), F.lit(0))
    doubled = F.abs(above) * 2 + below
    hundredths = ((doubled - doubled % (below * 2)) / (below * 2)).cast("decimal(30,0)")
    sign = F.when((above < 0) != (base < 0), -1).otherwise(1)
    return (hundredths * sign / 100).cast("decimal(38,2)")


def monthly_revenue_volatility(star: Star) -> DataFrame:
    """Monthly revenue per (store id, supplier id) and the signed percent change
    from that pair's previous month with sales, across year ends."""
    monthly = (
        star.fact.select(
            "store_id",
            "supplier_id",
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
            "total_sale",
        )
        .groupBy("store_id", "supplier_id", "year", "month")
        .agg(_sum_total(alias="total_revenue"))
    )
    w = Window.partitionBy("store_id", "supplier_id").orderBy("year", "month")
    prev = F.lag("total_revenue").over(w)
    return monthly.select(
        "store_id",
        "supplier_id",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "total_revenue",
        prev.cast(TOTAL).alias("prev_month_revenue"),
        _percent_change(F.col("total_revenue"), prev).alias("revenue_volatility_percentage"),
    )


def _names_per_order(star: Star) -> DataFrame:
    """(order_id, product_name, n): how many product ids of a name each order holds."""
    if star.basket is None:
        raise ValueError("product pair counts need the basket-grain fact")
    named = _with_product_name(star, star.basket.select("order_id", "product_id"))
    return named.groupBy("order_id", "product_name").agg(F.count(F.lit(1)).alias("n"))


def _pair_counts(per_name: DataFrame) -> DataFrame:
    left = per_name.select("order_id", F.col("product_name").alias("product_1"), F.col("n").alias("n1"))
    right = per_name.select("order_id", F.col("product_name").alias("product_2"), F.col("n").alias("n2"))
    pairs = left.join(right, "order_id")
    count = F.when(
        F.col("product_1") == F.col("product_2"), F.col("n1") * (F.col("n1") - 1)
    ).otherwise(F.col("n1") * F.col("n2"))
    return (
        pairs.select("product_1", "product_2", count.alias("c"))
        .filter(F.col("c") > 0)
        .groupBy("product_1", "product_2")
        .agg(F.sum("c").cast("bigint").alias("purchase_count"))
    )


def product_pair_counts(star: Star) -> DataFrame:
    """Ordered pairs of product names bought in one order, at basket grain.

    Every ordered pair of two basket rows with the same order and different
    product ids counts once for (first name, second name).  The basket rows are
    first collapsed to (order, name, number of ids): with ``c_A`` ids named A
    in an order, the order contributes ``c_A * c_B`` to (A, B) and
    ``c_A * (c_A - 1)`` to (A, A).  The join on the order therefore pairs names,
    not lines, and its output is combined per name pair inside each task before
    the final shuffle.
    """
    return _pair_counts(_names_per_order(star))


#: Names whose pairs are counted first, to learn how frequent a leading pair must be.
LEADING_NAMES = 64


def pair_bounds(per_name: DataFrame) -> DataFrame:
    """(product_name, most): no pair with this name can be counted more often than ``most``.

    In an order that holds ``n`` ids of the name, each pairs with at most as many ids of one
    other name as the order's most repeated name has.
    """
    widest = per_name.groupBy("order_id").agg(F.max("n").alias("widest"))
    repeated = widest.filter(F.col("widest") > 1)
    reach = F.col("n") * F.coalesce("widest", F.lit(1))
    return per_name.join(repeated, "order_id", "left").groupBy("product_name").agg(F.sum(reach).alias("most"))


def product_affinity(star: Star, limit: int = 5, leading_names: int = LEADING_NAMES) -> DataFrame:
    """The most frequent pairs of product names bought in one order.

    Not all pairs are counted.  The pairs of the ``leading_names`` most frequent names show how
    often a pair must be bought to be among the first ``limit``.  Then only names whose bound
    reaches that count can be part of such a pair, ties included, and only their pairs are
    counted.  The result is that of counting every pair.
    """
    per_name = stored(_names_per_order(star), "names-per-order")
    bounds = stored(pair_bounds(per_name), "pair-bounds")  # one row per product name

    def leaders(names: DataFrame) -> DataFrame:
        counted = _pair_counts(per_name.join(names.select("product_name"), "product_name", "left_semi"))
        return counted.orderBy(F.col("purchase_count").desc(), F.col("product_1").asc(), F.col("product_2").asc()).limit(limit)

    first = leaders(bounds.orderBy(F.desc("most"), "product_name").limit(leading_names)).collect()  # ``limit`` rows
    needed = min(row.purchase_count for row in first) if first and len(first) == limit else 0
    return leaders(bounds.filter(F.col("most") >= needed))


def revenue_rollup(star: Star) -> DataFrame:
    """Supplier contribution with subtotals per (store, supplier), per store and
    overall; NULL names mark subtotal rows.  No rows on an empty fact."""
    return _named_fact(star).rollup("store_name", "supplier_name", "product_name").agg(_sum_total())


def half_year_product_sales(star: Star) -> DataFrame:
    """Per product name: revenue and quantity in months 1-6, 7-12 and in total."""
    fact = star.fact.select("product_id", "order_date", "total_sale", "quantity_ordered")
    first_half = F.month("order_date") <= 6
    zero_amount = F.lit(0).cast("decimal(20,2)")
    return (
        _with_product_name(star, fact)
        .groupBy("product_name")
        .agg(
            F.sum(F.when(first_half, F.col("total_sale")).otherwise(zero_amount)).cast(TOTAL).alias("h1_revenue"),
            F.sum(F.when(~first_half, F.col("total_sale")).otherwise(zero_amount)).cast(TOTAL).alias("h2_revenue"),
            F.sum(F.when(first_half, F.col("quantity_ordered")).otherwise(F.lit(0))).cast("bigint").alias("h1_quantity"),
            F.sum(F.when(~first_half, F.col("quantity_ordered")).otherwise(F.lit(0))).cast("bigint").alias("h2_quantity"),
            F.sum("total_sale").cast(TOTAL).alias("yearly_revenue"),
            F.sum("quantity_ordered").cast("bigint").alias("yearly_quantity"),
        )
    )


def daily_product_sales(fact: DataFrame) -> DataFrame:
    """Revenue per (product id, order date)."""
    return fact.groupBy("product_id", "order_date").agg(_sum_total(alias="daily_sales"))


def flag_spikes(daily: DataFrame) -> DataFrame:
    """Add the product's mean daily revenue and a Spike or Normal flag.

    The mean is over the product's days with sales.  The flag compares
    ``daily * days > 2 * total``, so it does not depend on how the shown mean is
    rounded; a day at exactly twice the mean is Normal.
    """
    w = Window.partitionBy("product_id")
    total = F.sum("daily_sales").over(w)
    days = F.count(F.lit(1)).over(w)
    mean = F.round(total / days, 6).cast("decimal(38,6)")
    spike = F.col("daily_sales") * days > total * F.lit(2)
    return daily.select(
        "product_id",
        "order_date",
        "daily_sales",
        mean.alias("avg_daily_sales"),
        F.when(spike, F.lit("Spike")).otherwise(F.lit("Normal")).alias("sales_flag"),
    )


def daily_sales_spikes(star: Star) -> DataFrame:
    """Daily revenue per product flagged against twice the product's mean."""
    return flag_spikes(daily_product_sales(star.fact))


def store_quarterly_sales(star: Star) -> DataFrame:
    """Revenue by store name and quarter number, all years pooled."""
    fact = star.fact.select("store_id", F.quarter("order_date").alias("quarter"), "total_sale")
    return (
        _with_store_name(star, fact)
        .groupBy("store_name", F.col("quarter").cast("int").alias("quarter"))
        .agg(_sum_total())
    )


def sales_star_view(star: Star) -> DataFrame:
    """Each fact row with its product, customer, store, supplier and date attributes."""
    dates = star.dim_date.select(
        "order_date",
        "day_of_week",
        F.col("month").alias("month_name"),
        "year",
        "quarter",
        "weekday_weekend",
    )
    joined = (
        star.fact.join(star.lookup("dim_product"), "product_id")
        .join(star.lookup("dim_customer"), "customer_id")
        .join(star.lookup("dim_store"), "store_id")
        .join(star.lookup("dim_supplier"), "supplier_id")
        .join(dates, "order_date")
    )
    return joined.select(
        "order_id",
        "product_id",
        "customer_id",
        "store_id",
        "supplier_id",
        "quantity_ordered",
        "total_sale",
        "order_date",
        "product_name",
        "product_price",
        "customer_name",
        "gender",
        "store_name",
        "supplier_name",
        "day_of_week",
        "month_name",
        "year",
        "quarter",
        "weekday_weekend",
    )


def report_reconciliation(star: Star) -> DataFrame:
    """Each revenue report's total against the fact's total revenue."""
    def total(df: DataFrame, col: str, source: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast(TOTAL).alias("total_sales")).select(
            F.lit(source).alias("source"), "total_sales"
        )

    rollup = revenue_rollup(star).filter(
        F.col("store_name").isNull() & F.col("supplier_name").isNull() & F.col("product_name").isNull()
    )
    half = half_year_product_sales(star)
    parts = [
        total(star.fact, "total_sale", "fact_sales"),
        total(supplier_contribution(star), "total_sales", "supplier_contribution"),
        total(seasonal_product_sales(star), "total_sales", "seasonal_product_sales"),
        total(store_quarterly_sales(star), "total_sales", "store_quarterly_sales"),
        total(rollup, "total_sales", "revenue_rollup"),
        total(half, "yearly_revenue", "half_year_product_sales"),
        total(half.select((F.col("h1_revenue") + F.col("h2_revenue")).alias("h")), "h", "half_year_split"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Seven one-row totals: the window spans them all to read the fact's value.
    fact_total = F.max(F.when(F.col("source") == "fact_sales", F.col("total_sales"))).over(
        Window.partitionBy(F.lit(0))
    )
    return out.select("source", "total_sales", (F.col("total_sales") == fact_total).alias("matches_fact"))
