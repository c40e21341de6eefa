"""Readers for the three raw feeds.

Feeds arrive as Parquet tables (``<feed_dir>/<name>.parquet``).  Columns are
selected and cast to the declared schema, so a file with extra or reordered
columns still binds by name and nothing is inferred downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import schemas

FEED_SCHEMAS = {
    "product_feed": schemas.PRODUCT_FEED,
    "customer_feed": schemas.CUSTOMER_FEED,
    "transaction_feed": schemas.TRANSACTION_FEED,
}


def feed_path(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


#: Splits up to which a scan is small enough (about 1 GB) to deal its rows out again.
SMALL_SCAN_SPLITS = 8


def spread(df: DataFrame) -> DataFrame:
    """Spread a small scan that yields fewer splits than the cluster has cores.

    A feed written as one large row group is read by a single task, which would then
    also run all the per-row parsing and the join probes alone.  In that case the rows
    are redistributed round-robin over the default parallelism.  A scan of more than
    ``SMALL_SCAN_SPLITS`` splits is left as it is, so a large feed is never shuffled for it.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(parallelism, SMALL_SCAN_SPLITS + 1):
        return df.repartition(parallelism)
    return df


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Read one feed table from ``feed_dir`` with its declared schema."""
    schema = FEED_SCHEMAS[name]
    df = spark.read.parquet(feed_path(feed_dir, name))
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return spread(df) if name == "transaction_feed" else df


def read_feeds(spark: SparkSession, feed_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The product, customer and transaction feeds of ``feed_dir``."""
    return (
        read_feed(spark, feed_dir, "product_feed"),
        read_feed(spark, feed_dir, "customer_feed"),
        read_feed(spark, feed_dir, "transaction_feed"),
    )
