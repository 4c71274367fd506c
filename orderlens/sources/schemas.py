"""Declared schemas of the raw tables, the category fixes and the landing lines.

Each raw table is declared once, in the column order of its CSV export. ``REQUIRED`` lists the
columns the source declares NOT NULL; Spark does not enforce nullability on read, so loaders and
quality checks test them explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("country", T.StringType()),
    ]),
    "raw_products": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", MONEY),
    ]),
    "raw_orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("canceled_at", T.DateType()),
    ]),
    "raw_order_items": T.StructType([
        T.StructField("order_item_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", MONEY),
    ]),
    "raw_payments": T.StructType([
        T.StructField("payment_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("amount", MONEY),
    ]),
    "raw_refunds": T.StructType([
        T.StructField("refund_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("refund_date", T.DateType()),
        T.StructField("amount", MONEY),
        T.StructField("reason", T.StringType()),
    ]),
}

# Columns the source declares NOT NULL, per raw table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "raw_customers": ("customer_id",),
    "raw_products": ("product_id",),
    "raw_orders": ("order_id", "customer_id", "order_date"),
    "raw_order_items": ("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
    "raw_payments": ("payment_id", "order_id"),
    "raw_refunds": ("refund_id", "order_id"),
}

CATEGORY_OVERRIDES = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

CATEGORY_OVERRIDE_REMOVALS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("removed_at", T.TimestampType()),
])

LANDING_ROWS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Delivered CSV files name their entity first; each entity feeds one raw table.
ENTITY_TABLES: dict[str, str] = {
    "customers": "raw_customers",
    "orders": "raw_orders",
    "order_items": "raw_order_items",
    "payments": "raw_payments",
    "refunds": "raw_refunds",
    "products": "raw_products",
}
