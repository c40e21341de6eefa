"""Customer segments by recency, frequency and value of their orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailstar.plans.star import Star
from retailstar.schemas import TOTAL
from retailstar.sources.warehouse import stored

#: Scores run from 1 to this number.
SCORES = 5


def score_limits(rows: DataFrame, column: str, total: int, scores: int = SCORES) -> list:
    """The values that a row must exceed for each score above 1, in ascending order.

    A row has score ``1 + floor(scores * w / total)`` if w rows have a smaller value, so it
    reaches score k + 1 if it exceeds the value at place ``ceil(k * total / scores)``.
    Equal values are counted first.  The values are then range-partitioned and numbered
    within each partition, so no task sees them all.
    """
    values = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranges = stored(values.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "value-ranges")
    sizes = ranges.groupBy("part").agg(F.sum("n").alias("size"))  # one row per partition
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    placed = ranges.withColumn("inside", inside).join(F.broadcast(before), "part").withColumn("last", F.col("before") + F.col("inside"))
    places = F.array(*(F.lit(-(-k * total // scores)) for k in range(1, scores)))
    holds = placed.select("value", F.explode(F.filter(places, lambda at: (at <= F.col("last")) & (at > F.col("last") - F.col("n")))).alias("at"))
    return [row.value for row in holds.orderBy("at").collect()]  # scores - 1 rows


def _score(column: str, limits: list) -> Column:
    kind = {"last_order_date": "date", "order_count": "bigint", "total_spent": TOTAL}[column]
    score = F.lit(1)
    for limit in limits:
        score += (F.col(column) > F.lit(str(limit)).cast(kind)).cast("int")
    return score.cast("int")


def customer_rfm_scores(star: Star) -> DataFrame:
    """Every buying customer with scores from 1 (worst) to 5 for recency, frequency and value.

    The scores split the customers into fifths by the date of the last order, the number
    of orders and the exact sum spent; equal values always get equal scores.
    """
    customers = star.fact.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_sale").cast(TOTAL).alias("total_spent"),
    )
    customers = stored(customers, "customer-orders")
    total = customers.count()
    measures = {"recency_score": "last_order_date", "frequency_score": "order_count", "monetary_score": "total_spent"}
    return customers.select("*", *(_score(own, score_limits(customers, own, total)).alias(name) for name, own in measures.items()))
