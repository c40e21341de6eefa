"""Analyses beyond the fixed reports: approximate counts, basket mining and
demand forecasting, all over the star's fact tables."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailstar.plans.star import Star
from retailstar.schemas import TOTAL

# --- approximate distinct customers ---------------------------------------------------

# log2 of the number of HyperLogLog buckets: relative standard error about 0.8%.
DISTINCT_LG_K = 14


def approx_distinct_customers_by_store_quarter(star: Star, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct buying customers per store name, year and quarter.

    Each task folds its rows into a HyperLogLog sketch per group and only the
    sketches are shuffled and merged, so the cost does not grow with the number
    of distinct customers.  Sketches keep exact hash lists while a group is
    small, so small groups are counted (almost surely) exactly; with
    ``lg_k=14`` a large group's estimate has a relative standard error of about
    0.8%, keeping it within 5% of the exact count with overwhelming
    probability.
    """
    fact = star.fact.select("store_id", "customer_id", "order_date")
    named = fact.join(star.dim_store.select("store_id", "store_name"), "store_id")
    return named.groupBy(
        "store_name",
        F.year("order_date").cast("int").alias("year"),
        F.quarter("order_date").cast("int").alias("quarter"),
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("approx_customers"))


# --- top products ----------------------------------------------------------------------------


def approx_top_products(star: Star, top: int = 10) -> DataFrame:
    """The best-selling products by quantity, with ``rank`` 1.. by quantity, then product id.

    Only positive quantities count.  Tasks sum their rows per product before the shuffle, which
    then carries at most one row per task and product of the master, so the exact sums cost
    no more than a sketch with an error would.
    """
    sold = star.fact.filter(F.col("quantity_ordered") > 0)
    sums = sold.groupBy("product_id").agg(F.sum("quantity_ordered").cast("double").alias("est_quantity"))
    leaders = sums.orderBy(F.col("est_quantity").desc(), F.col("product_id").asc()).limit(top)
    # The window spans the ``top`` rows that survive the limit.
    rank = F.row_number().over(Window.orderBy(F.col("est_quantity").desc(), F.col("product_id").asc()))
    return leaders.select(rank.cast("int").alias("rank"), "product_id", "est_quantity")


# --- customer retention ----------------------------------------------------------------------


def customer_cohort_retention(star: Star) -> DataFrame:
    """Returning customers per month of first purchase and months since.

    Lines are first reduced to one row per customer and month, which bounds what a very busy
    customer adds to the joins behind it.
    """
    month = F.trunc("order_date", "month").alias("month")
    active = star.fact.groupBy("customer_id", month).agg(F.sum("total_sale").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort")
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    cells = active.select("month", "revenue", first).groupBy("cohort", since).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(TOTAL).alias("revenue")
    )
    # In month 0 every customer of the cohort is active.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"),
        "revenue",
    )


# --- basket mining -----------------------------------------------------------------------

def baskets(basket_fact: DataFrame) -> DataFrame:
    """One row per order: the set of distinct product ids bought in it."""
    return basket_fact.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def _threshold(basket_count: int, fraction_num: int, fraction_den: int) -> int:
    """Smallest integer count n with n >= basket_count * num / den, exactly."""
    return -((-basket_count * fraction_num) // fraction_den)


def _frequent_itemsets(basket_df: DataFrame, basket_count: int, min_count: int) -> DataFrame:
    """Every itemset in at least ``min_count`` baskets, by parallel FP-growth.

    FP-growth partitions the conditional pattern bases by item, so no task
    enumerates the item pairs of the baskets.  The support fraction is set half
    a basket below ``min_count`` so floating-point rounding cannot move the
    cut; the exact integer filter follows.
    """
    if basket_count == 0:
        return basket_df.sparkSession.createDataFrame([], "items array<bigint>, freq bigint")
    min_support = max(min_count - 0.5, 0.5) / basket_count
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.0).fit(basket_df)
    return model.freqItemsets.filter(F.col("freq") >= min_count)


def frequent_product_sets(star: Star, min_share_num: int = 1, min_share_den: int = 1000) -> DataFrame:
    """Every set of two or more products in at least the given share of baskets.

    The default share is 0.1% of orders at basket grain.  The result is exact.
    """
    if star.basket is None:
        raise ValueError("frequent product sets need the basket-grain fact")
    basket_df = baskets(star.basket)
    count = basket_df.count()
    sets = _frequent_itemsets(basket_df, count, _threshold(count, min_share_num, min_share_den))
    return sets.filter(F.size("items") >= 2).select(
        F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("support_count")
    )


def product_association_rules(star: Star, min_pair_count: int = 20) -> DataFrame:
    """Rules a -> b for product pairs bought together in at least ``min_pair_count`` baskets.

    support = n(a,b)/B, confidence = n(a,b)/n(a), lift = confidence * B / n(b);
    both directions are returned.

    Only pairs are needed, so pairs are counted directly rather than mined as
    itemsets of every size (whose number explodes once an absolute count
    threshold is small against millions of baskets).  A pair can reach the
    threshold only if both of its products do, so each basket is first reduced
    to its products with n >= ``min_pair_count`` (the list of such products is
    bounded by the product master).  Each basket then contributes one row per
    unordered pair of its distinct qualifying products, at most the square of
    the number of products, and pair rows are combined inside each task before
    the shuffle.
    """
    if star.basket is None:
        raise ValueError("association rules need the basket-grain fact")
    items = star.basket.select("order_id", "product_id").distinct()
    basket_count = items.select("order_id").distinct().count()
    singles = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = singles.filter(F.col("n") >= min_pair_count)
    kept = items.join(frequent.select("product_id"), "product_id", "left_semi")
    left = kept.select("order_id", F.col("product_id").alias("a"))
    right = kept.select("order_id", F.col("product_id").alias("b"))
    pairs = (
        left.join(right, "order_id")
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("pair_count"))
        .filter(F.col("pair_count") >= min_pair_count)
    )
    rules = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("a"), F.col("b").alias("b")),
                F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
            )
        ).alias("rule"),
        "pair_count",
    ).select("rule.a", "rule.b", "pair_count")
    n_a = frequent.select(F.col("product_id").alias("a"), F.col("n").alias("n_a"))
    n_b = frequent.select(F.col("product_id").alias("b"), F.col("n").alias("n_b"))
    total = F.lit(float(basket_count))
    pc = F.col("pair_count").cast("double")
    confidence = pc / F.col("n_a").cast("double")
    return rules.join(n_a, "a").join(n_b, "b").select(
        F.col("a").alias("antecedent"),
        F.col("b").alias("consequent"),
        F.col("pair_count").cast("bigint").alias("pair_count"),
        (pc / total).alias("support"),
        confidence.alias("confidence"),
        (confidence * total / F.col("n_b").cast("double")).alias("lift"),
    )


# --- weekly demand forecast -----------------------------------------------------------------

# Smoothing factor of the exponentially weighted level (weight of the latest week).
LEVEL_ALPHA = 0.05


def weekly_quantities(basket_fact: DataFrame) -> DataFrame:
    """Quantity sold per product, store and week (weeks start on Monday).

    Only lines with a positive quantity count: zero and negative lines
    (corrections and returns) are not demand.
    """
    return basket_fact.filter(F.col("quantity_ordered") > 0).groupBy(
        "product_id", "store_id", F.date_trunc("week", "order_date").cast("date").alias("week_start")
    ).agg(F.sum("quantity_ordered").cast("double").alias("quantity"))


def _season_key(week_start: F.Column) -> F.Column:
    # Calendar month of the week's Thursday, which fixes the month a week
    # spanning two months belongs to, as ISO week numbering does for years.
    return F.month(F.date_add(week_start, 3))


def seasonal_index(weekly: DataFrame) -> DataFrame:
    """Per calendar month: mean weekly quantity of all sales relative to the mean week.

    Pooled over every product and store so that the index is stable even where
    one product's sales are sparse; demand peaks such as November and December
    are shared across the business.
    """
    totals = weekly.groupBy("week_start").agg(F.sum("quantity").alias("q"))
    # One row per calendar week: the window over all of them stays small.
    with_mean = totals.withColumn("overall_mean", F.avg("q").over(Window.partitionBy(F.lit(0))))
    return with_mean.groupBy(_season_key(F.col("week_start")).alias("season_key")).agg(
        (F.avg("q") / F.first("overall_mean")).alias("index")
    )


def _week_of(value: str | None) -> F.Column:
    return F.date_trunc("week", F.lit(value).cast("date")).cast("date")


def weekly_demand_forecast(star: Star, horizon: int = 4, as_of: str | None = None,
                           alpha: float = LEVEL_ALPHA) -> DataFrame:
    """Forecast each product's quantity at its store for the next ``horizon`` weeks.

    History is the basket-grain fact, up to the week of ``as_of`` if one is
    given; its last week with sales is T.  Each week's quantity is divided by the
    seasonal index of its month; the deseasonalised series
    is smoothed into a level, an exponentially weighted mean in which weeks
    without sales count as zero:

        level = sum_t w_t * x_t / sum_t w_t,   w_t = (1 - alpha) ** (T - t)

    over the weeks from the series' first sale to T.  Weeks without sales add
    nothing to the numerator and the denominator has a closed form, so the
    level is one aggregation per series, with no gap filling and no per-series
    Python.  The forecast for week T + h is ``level * index(month of T + h)``.

    Columns: product_id, store_id, week_start (Monday of the forecast week),
    horizon (1..horizon) and forecast_quantity.
    """
    if star.basket is None:
        raise ValueError("the demand forecast needs the basket-grain fact")
    weekly = weekly_quantities(star.basket)
    if as_of is not None:
        weekly = weekly.filter(F.col("week_start") <= _week_of(as_of))
    last = weekly.agg(F.max("week_start")).first()[0]
    if last is None:
        return star.basket.sparkSession.createDataFrame(
            [], "product_id bigint, store_id bigint, week_start date, horizon int, forecast_quantity double"
        )
    last_week = F.lit(last).cast("date")
    index = seasonal_index(weekly)
    safe_index = F.when(F.col("index") > 0, F.col("index")).otherwise(F.lit(1.0))
    decay = 1.0 - alpha
    age = (F.datediff(last_week, F.col("week_start")) / 7).cast("int")
    rows = weekly.withColumn("season_key", _season_key(F.col("week_start"))).join(index, "season_key", "left")
    series = rows.groupBy("product_id", "store_id").agg(
        F.sum(F.pow(F.lit(decay), age) * F.col("quantity") / F.coalesce(safe_index, F.lit(1.0))).alias("num"),
        F.min("week_start").alias("first_week"),
    )
    weeks = (F.datediff(last_week, F.col("first_week")) / 7).cast("int") + 1
    denominator = (F.lit(1.0) - F.pow(F.lit(decay), weeks)) / F.lit(alpha)
    levels = series.select("product_id", "store_id", (F.col("num") / denominator).alias("level"))
    ahead = levels.select(
        "product_id", "store_id", "level", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    ).withColumn("week_start", F.date_add(last_week, F.col("horizon") * 7))
    ahead = ahead.withColumn("season_key", _season_key(F.col("week_start"))).join(index, "season_key", "left")
    return ahead.select(
        "product_id",
        "store_id",
        "week_start",
        F.col("horizon").cast("int").alias("horizon"),
        (F.col("level") * F.coalesce(safe_index, F.lit(1.0))).alias("forecast_quantity"),
    )
