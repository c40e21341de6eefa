"""Export of the warehouse to an external relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from retailstar.sources.warehouse import Warehouse

# Tables copied, masters first and the fact last, so that a reader of the
# database never sees a fact row before its dimension rows.
PUBLISHED_TABLES = (
    "products",
    "customers",
    "dim_product",
    "dim_customer",
    "dim_store",
    "dim_supplier",
    "dim_date",
    "fact_sales",
)


def publish_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                  mode: str = "overwrite", partitions: int | None = None) -> None:
    """Write one DataFrame to a database table.

    Rows are sent by the executors in batches (``batchsize`` in
    ``properties``), one connection per partition; ``partitions`` bounds the
    number of concurrent connections the database receives.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.jdbc(url=url, table=table, mode=mode, properties=dict(properties))


def publish_star(wh: Warehouse, url: str, properties: Mapping[str, str],
                 tables: Sequence[str] = PUBLISHED_TABLES, prefix: str = "",
                 mode: str = "overwrite", partitions: int | None = None) -> dict[str, int]:
    """Copy the masters, dimensions and fact to ``url``; returns rows sent per table."""
    sent = {}
    for name in tables:
        df = wh.read(name)
        publish_table(df, url, f"{prefix}{name}", properties, mode, partitions)
        sent[name] = df.count()
    return sent
