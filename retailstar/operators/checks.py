"""Data-quality checks over the masters and the loaded warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailstar.functions.arrival import delivery_day

# Primary key of each checked table, in report order.
PRIMARY_KEYS = (
    ("products", "product_id"),
    ("customers", "customer_id"),
    ("dim_product", "product_id"),
    ("dim_customer", "customer_id"),
    ("dim_supplier", "supplier_id"),
    ("dim_store", "store_id"),
    ("dim_date", "date_id"),
    ("fact_sales", "order_id"),
)

# Foreign keys of the fact: (constraint, column, dimension table).
FOREIGN_KEYS = (
    ("fk_product", "product_id", "dim_product"),
    ("fk_customer", "customer_id", "dim_customer"),
    ("fk_store", "store_id", "dim_store"),
    ("fk_supplier", "supplier_id", "dim_supplier"),
)


def primary_key_violations(table: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row, as one count."""
    per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(F.lit(0))
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"))


def foreign_key_violations(fact: DataFrame, column: str, dimension: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL foreign key has no dimension row, as one count."""
    orphans = fact.select(column).filter(F.col(column).isNotNull()).join(
        dimension.select(column), column, "left_anti"
    )
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))


def integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Twelve checks: eight primary keys and the fact's four foreign keys."""
    parts = []
    for name, key in PRIMARY_KEYS:
        parts.append(
            primary_key_violations(tables[name], key).select(
                F.lit(name).alias("table_name"), F.lit("primary_key").alias("constraint_name"), "violations"
            )
        )
    for constraint, column, dim in FOREIGN_KEYS:
        parts.append(
            foreign_key_violations(tables["fact_sales"], column, tables[dim]).select(
                F.lit("fact_sales").alias("table_name"), F.lit(constraint).alias("constraint_name"), "violations"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of every table: its position from 1, name, type and the table's row count."""
    rows = []
    for name, table in tables.items():
        count = table.count()
        rows += [(name, at, f.name, f.dataType.simpleString(), count) for at, f in enumerate(table.schema.fields, 1)]
    schema = "table_name string, position int, column_name string, column_type string, row_count bigint"
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, schema)


def master_name_conflicts(products: DataFrame) -> DataFrame:
    """Supplier and store ids whose accepted product rows carry several names.

    Names are compared exactly.  Distinct (id, name) pairs are formed first, so
    the lists gathered per id hold only distinct names.
    """
    def conflicts(kind: str, id_col: str, name_col: str) -> DataFrame:
        pairs = products.select(F.col(id_col).alias("entity_id"), F.col(name_col).alias("name")).distinct()
        return (
            pairs.groupBy("entity_id")
            .agg(F.array_sort(F.collect_list("name")).alias("names"))
            .filter(F.size("names") > 1)
            .select(F.lit(kind).alias("kind"), "entity_id", "names")
        )

    return conflicts("supplier", "supplier_id", "supplier_name").unionByName(
        conflicts("store", "store_id", "store_name")
    )


def customer_duplicate_ids(accepted_rows: DataFrame) -> DataFrame:
    """Customer ids delivered on two or more accepted rows.

    First each (id, name, gender) version is counted and its first arrival
    found; then versions are combined per id.  Both steps aggregate with
    map-side combining, so repeats of one customer never pile up in one task.
    """
    versions = accepted_rows.groupBy("customer_id", "customer_name", "gender").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("file_name", "line_no")).alias("first")
    )
    per_id = versions.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("version_count"),
        F.min(F.struct("first", "customer_name", "gender")).alias("kept"),
    )
    return per_id.filter(F.col("row_count") >= 2).select(
        "customer_id",
        "row_count",
        "version_count",
        F.col("kept.customer_name").alias("kept_name"),
        F.col("kept.gender").alias("kept_gender"),
    )


def arrival_delay_profile(transactions: DataFrame) -> DataFrame:
    """Accepted order lines by delivery delay: days from order date to delivery day.

    The delivery day is the date in the delivery file's name
    (``pos/yyyy/MM/dd/...``).  ``cumulative_share`` is the share of lines that
    arrived within that many days, which tells how long a stream would have to
    wait for late lines (a watermark) to keep a given share of them.  Lines of
    files without a dated name have a NULL delay.
    """
    delays = (
        transactions.select(F.datediff(delivery_day(), F.col("order_date")).alias("delay_days"))
        .groupBy("delay_days")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    # One row per distinct delay, a few hundred at most: the window runs over that small set.
    running = F.sum("lines").over(
        Window.orderBy(F.col("delay_days").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum("lines").over(Window.partitionBy(F.lit(0)))
    return delays.select(
        F.col("delay_days").cast("int").alias("delay_days"),
        F.col("lines").cast("bigint").alias("lines"),
        (running / total).alias("cumulative_share"),
    )
