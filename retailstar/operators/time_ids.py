"""Time ids of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Numbering of generated time ids starts here.
FIRST_TIME_ID = 2


def assign_time_ids(transactions: DataFrame) -> DataFrame:
    """Give every parsed order line a time id.

    A supplied ``time_id`` is kept.  Lines without one share an id per order
    date; the distinct dates of such lines are numbered 2, 3, 4, ... in the
    order of each date's first line by arrival.  The numbering runs over the
    distinct dates only (one row per calendar day), which stays small however
    many lines there are; it is sent to every task, so the lines are not shuffled.
    """
    lacking = transactions.filter(F.col("time_id").isNull())
    first_seen = lacking.groupBy("order_date").agg(
        F.min(F.struct("file_name", "line_no")).alias("first_seen")
    )
    numbered = first_seen.select(
        "order_date",
        (F.row_number().over(Window.orderBy("first_seen")) + F.lit(FIRST_TIME_ID - 1))
        .cast("int")
        .alias("generated_time_id"),
    )
    return (
        transactions.join(F.broadcast(numbered), "order_date", "left")
        .select(
            "file_name",
            "line_no",
            "order_id",
            "order_date",
            F.coalesce(F.col("time_id"), F.col("generated_time_id")).alias("time_id"),
        )
    )
