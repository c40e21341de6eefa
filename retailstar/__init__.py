"""Retail sales warehouse on Apache Spark.

Cleans product, customer and point-of-sale feeds, enriches order lines with
the master data, loads a star schema (five dimensions and a sales fact) that is
safe to reload, keeps it current with Structured Streaming, and answers the
warehouse's analytical reports.  Everything is expressed with DataFrame and
Spark SQL operators so that Catalyst plans it and the work is spread over the
cluster.

Layout:

* ``functions``  - column expressions: text cleaning, number and date parsing,
  calendar attributes.
* ``sources``    - feed readers, master and transaction validation, the
  quarantine, and the warehouse storage layer (Parquet tables, JDBC export).
* ``operators``  - enrichment join, keep-first deduplication, dimensions, facts,
  integrity and data-quality checks.
* ``plans``      - the analytical reports and the batch load and refresh jobs.
* ``streaming``  - micro-batch loading of arriving order-line files.
* ``jobs``       - one entry point per named job, taking ``(spark, feed_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
