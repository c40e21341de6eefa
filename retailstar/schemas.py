"""Schemas of the feeds, the masters and the star tables, with their keys."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(20, 2)
TOTAL = T.DecimalType(38, 2)

# Raw feeds as delivered: ids typed, every other field unparsed text.
PRODUCT_FEED = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_price", T.StringType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
    ]
)

CUSTOMER_FEED = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

TRANSACTION_FEED = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity_ordered", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("time_id", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_price", PRICE),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity_ordered", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("time_id", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("record_key", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_price", PRICE),
    ]
)

DIM_CUSTOMER = CUSTOMERS

DIM_STORE = T.StructType(
    [T.StructField("store_id", T.LongType()), T.StructField("store_name", T.StringType())]
)

DIM_SUPPLIER = T.StructType(
    [
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("weekday_weekend", T.IntegerType()),
    ]
)

FACT_SALES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("quantity_ordered", T.IntegerType()),
        T.StructField("total_sale", AMOUNT),
        T.StructField("order_date", T.DateType()),
    ]
)

# Warehouse tables: schema and the key that insert-if-absent merges on.
# ``rejects`` has no key; it is merged per delivered file (see sources.warehouse).
TABLES: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "products": (PRODUCTS, ("product_id",)),
    "customers": (CUSTOMERS, ("customer_id",)),
    "rejects": (REJECTS, ()),
    "dim_product": (DIM_PRODUCT, ("product_id",)),
    "dim_customer": (DIM_CUSTOMER, ("customer_id",)),
    "dim_store": (DIM_STORE, ("store_id",)),
    "dim_supplier": (DIM_SUPPLIER, ("supplier_id",)),
    "dim_date": (DIM_DATE, ("order_date",)),
    "fact_sales": (FACT_SALES, ("order_id",)),
    "fact_sales_basket": (FACT_SALES, ("order_id", "product_id")),
}

DIMENSIONS = ("dim_product", "dim_customer", "dim_store", "dim_supplier", "dim_date")
