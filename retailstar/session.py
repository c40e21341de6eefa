"""Session settings the warehouse jobs are designed for.

``tune`` sets each SQL option only where the session has no value of its own, so
a cluster's settings always win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Re-plan at runtime: broadcast small join sides once measured, split skewed
    # partitions (a guest account or a top product), coalesce small partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Scan splits of about 128 MB keep a task's input and its shuffle output in memory.
    "spark.sql.files.maxPartitionBytes": "128m",
    # Dates and times are read and written without a local time zone shift.
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Apply the recommended SQL options that the session has not set."""
    for key, value in {**RECOMMENDED, **(overrides or {})}.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark
