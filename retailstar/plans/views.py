"""Standing views over the stored warehouse.

Views are defined in SQL text over the table folders, so each read of a view
re-plans it against the files the warehouse holds at that moment: a view
registered once reflects every later load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.sources.warehouse import Warehouse

STORE_QUARTERLY_SALES = """
CREATE OR REPLACE TEMPORARY VIEW {view} AS
SELECT s.store_name,
       CAST(quarter(f.order_date) AS INT) AS quarter,
       CAST(SUM(f.total_sale) AS DECIMAL(38,2)) AS total_sales
FROM parquet.`{fact}` AS f
JOIN parquet.`{dim_store}` AS s ON f.store_id = s.store_id
GROUP BY s.store_name, quarter(f.order_date)
"""


def register_store_quarterly_sales(spark: SparkSession, wh: Warehouse,
                                   view: str = "store_quarterly_sales") -> DataFrame:
    """Register the store-by-quarter revenue view (all years pooled) and read it."""
    spark.sql(
        STORE_QUARTERLY_SALES.format(
            view=view, fact=wh.path("fact_sales"), dim_store=wh.path("dim_store")
        )
    )
    return spark.table(view)
