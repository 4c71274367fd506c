"""Data-quality checks on the raw tables.

Each finding check returns the offending rows with a constant ``issue`` text. The checks read the
raw tables (exact copies counted once), so they also cover orders that are not valid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import CANCELED, is_blank, money, sorted_distinct_list
from orderlens.operators.staging import Staging
from orderlens.sources.schemas import RAW_SCHEMAS, REQUIRED
from orderlens.sources.tables import RawTables

# One fixed sentence per check.
ISSUES = {
    "dq_duplicate_payments": "same amount captured more than once for the order",
    "dq_mixed_payment_status": "order has payments with different statuses",
    "dq_products_no_category": "product has no category",
    "dq_price_divergence": "item sold at a price different from the list price",
    "dq_canceled_with_capture": "canceled order has a captured payment",
    "dq_refunds_on_canceled": "refund recorded on a canceled order",
}

# Severity and affected table of each finding check, in report order.
CHECKS = (
    ("dq_duplicate_payments", "high", "raw_payments"),
    ("dq_mixed_payment_status", "medium", "raw_payments"),
    ("dq_products_no_category", "medium", "raw_products"),
    ("dq_price_divergence", "medium", "raw_order_items"),
    ("dq_canceled_with_capture", "low", "raw_payments"),
    ("dq_refunds_on_canceled", "low", "raw_refunds"),
)


def _issue(name: str):
    return F.lit(ISSUES[name]).alias("issue")


def dq_duplicate_payments(stg: Staging) -> DataFrame:
    """(order, amount) pairs captured on more than one distinct payment row; NULL amounts group."""
    return (
        stg.captured_payments.groupBy("order_id", "amount")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select("order_id", "amount", "occurrences", _issue("dq_duplicate_payments"))
    )


def dq_mixed_payment_status(stg: Staging) -> DataFrame:
    """Orders whose payment rows hold two or more distinct non-NULL statuses."""
    per_order = stg.raw.distinct("raw_payments").groupBy("order_id").agg(
        F.countDistinct("payment_status").alias("_statuses"),
        sorted_distinct_list("payment_status").alias("payment_statuses"),
        F.count(F.lit(1)).alias("payment_count"),
    )
    return per_order.where(F.col("_statuses") > 1).select(
        "order_id", "payment_statuses", "payment_count", _issue("dq_mixed_payment_status")
    )


def dq_products_no_category(stg: Staging) -> DataFrame:
    """Distinct catalogue rows whose category is NULL, empty or whitespace only."""
    return stg.raw.distinct("raw_products").where(is_blank("category")).select(
        "product_id", "product_name", "category", _issue("dq_products_no_category")
    )


def price_divergence_pairs(stg: Staging) -> DataFrame:
    """Distinct lines joined to catalogue rows with a list price different from the sold price."""
    products = stg.raw.distinct("raw_products").select("product_id", "list_price").where(
        F.col("list_price").isNotNull()
    )
    lines = stg.raw.distinct("raw_order_items")
    return lines.join(products, "product_id", "inner").where(F.col("unit_price") != F.col("list_price"))


def dq_price_divergence(stg: Staging) -> DataFrame:
    """Lines sold away from list price, with sold minus list."""
    return price_divergence_pairs(stg).select(
        "order_item_id",
        "order_id",
        "product_id",
        F.col("unit_price").alias("sold_price"),
        "list_price",
        money(F.col("unit_price") - F.col("list_price")).alias("price_diff"),
        _issue("dq_price_divergence"),
    )


def canceled_orders(stg: Staging) -> DataFrame:
    return stg.raw.distinct("raw_orders").where(F.col("status") == F.lit(CANCELED))


def dq_canceled_with_capture(stg: Staging) -> DataFrame:
    """One row per captured payment row of each canceled order row."""
    orders = canceled_orders(stg).select("order_id", "status", "canceled_at")
    return orders.join(stg.captured_payments, "order_id", "inner").select(
        "order_id", "status", "canceled_at", "payment_status", "amount", _issue("dq_canceled_with_capture")
    )


def dq_refunds_on_canceled(stg: Staging) -> DataFrame:
    """One row per refund row of each canceled order row."""
    orders = canceled_orders(stg).select("order_id", "status")
    return stg.raw.distinct("raw_refunds").join(orders, "order_id", "inner").select(
        "refund_id", "order_id", "amount", "reason", "status", _issue("dq_refunds_on_canceled")
    )


FINDING_CHECKS = {
    "dq_duplicate_payments": dq_duplicate_payments,
    "dq_mixed_payment_status": dq_mixed_payment_status,
    "dq_products_no_category": dq_products_no_category,
    "dq_price_divergence": dq_price_divergence,
    "dq_canceled_with_capture": dq_canceled_with_capture,
    "dq_refunds_on_canceled": dq_refunds_on_canceled,
}


def dq_summary(stg: Staging, written: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per finding check with severity, table and number of findings (0 included).

    The checks run unless ``written`` has their rows by name.
    """
    findings = written or {name: check(stg) for name, check in FINDING_CHECKS.items()}
    rows = [
        findings[name].agg(
            F.lit(name).alias("check_name"),
            F.lit(severity).alias("severity"),
            F.lit(table).alias("source_table"),
            F.count(F.lit(1)).alias("findings"),
        )
        for name, severity, table in CHECKS
    ]
    return reduce(DataFrame.unionByName, rows)


def dq_refund_exceeds_gross(ledger: DataFrame) -> DataFrame:
    """Valid orders whose refunds exceed their gross item revenue."""
    return ledger.where(F.col("total_refunds") > F.col("gross_revenue")).select(
        "order_id",
        "order_month",
        "gross_revenue",
        "total_refunds",
        money(F.col("total_refunds") - F.col("gross_revenue")).alias("excess"),
    )


def range_checks(table: str) -> dict:
    """Range checks beyond the required columns, per table."""
    checks = {
        "raw_order_items": {
            "quantity_not_positive": F.col("quantity") <= 0,
            "price_not_positive": F.col("unit_price") <= 0,
        },
        "raw_payments": {"amount_negative": F.col("amount") < 0, "amount_null": F.col("amount").isNull()},
        "raw_refunds": {"amount_negative": F.col("amount") < 0, "amount_null": F.col("amount").isNull()},
    }
    return checks.get(table, {})


def _measure(df: DataFrame, table: str, metric: str, value) -> DataFrame:
    """One row (table_name, metric, value) from a global aggregate."""
    return df.agg(F.lit(table).alias("table_name"), F.lit(metric).alias("metric"),
                  value.cast("bigint").alias("value"))


def _table_measures(raw: RawTables, name: str) -> list[DataFrame]:
    """Rows, distinct rows and conflicting first-column ids of a raw table, in long form."""
    id_column = RAW_SCHEMAS[name].fields[0].name
    per_id = raw.distinct(name).groupBy(id_column).agg(F.count(F.lit(1)).alias("_n"))
    return [
        _measure(raw.raw(name), name, "rows", F.count(F.lit(1))),
        _measure(raw.distinct(name), name, "distinct_rows", F.count(F.lit(1))),
        _measure(per_id, name, "conflicting_ids", F.count_if(F.col("_n") > 1)),
    ]


def table_counts(raw: RawTables, names=None) -> DataFrame:
    """Per raw table: rows, distinct rows, removed copies and ids with differing rows.

    The measures are single-row aggregates stacked by a union and folded by one grouping, so no
    relation is joined without a key.
    """
    measures = [m for name in (names or RAW_SCHEMAS) for m in _table_measures(raw, name)]
    long = reduce(DataFrame.unionByName, measures)

    def pick(metric):
        return F.sum(F.when(F.col("metric") == metric, F.col("value"))).cast("bigint")

    wide = long.groupBy("table_name").agg(
        pick("rows").alias("rows"),
        pick("distinct_rows").alias("distinct_rows"),
        pick("conflicting_ids").alias("conflicting_ids"),
    )
    return wide.select(
        "table_name",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("removed_rows"),
        "conflicting_ids",
    )


def dq_required_columns(raw: RawTables) -> DataFrame:
    """Violation counts per (table, check): required NULLs, copies, id conflicts and ranges.

    Counts run over all stored rows except ``id_conflicts``, which looks at distinct rows. Each table is
    read once: its rows are reduced to distinct ones with their number of copies, and these to ids.
    """
    parts = []
    for name, schema in RAW_SCHEMAS.items():
        required_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[name]])
        checks = {"required_null": required_null, **range_checks(name)}
        distinct = raw.raw(name).groupBy(*schema.names).agg(F.count(F.lit(1)).alias("_copies"))
        per_id = distinct.groupBy(schema.names[0]).agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum(F.col("_copies") - 1).alias("duplicate_rows"),
            *[F.sum(F.when(cond, F.col("_copies"))).alias(check) for check, cond in checks.items()],
        )
        found = {"id_conflicts": F.count_if(F.col("_rows") > 1)}
        found |= {check: F.coalesce(F.sum(check), F.lit(0)) for check in ("duplicate_rows", *checks)}
        counts = [F.struct(F.lit(name).alias("table_name"), F.lit(check).alias("check_name"),
                           value.cast("bigint").alias("violations")) for check, value in found.items()]
        parts.append(per_id.agg(F.array(*counts).alias("counts")).select(F.inline("counts")))
    return reduce(DataFrame.unionByName, parts)


# Reference columns checked for orphans: (child table, child column, parent table, parent column).
REFERENCES = (
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_payments", "order_id", "raw_orders", "order_id"),
    ("raw_refunds", "order_id", "raw_orders", "order_id"),
)


def dq_orphan_references(raw: RawTables) -> DataFrame:
    """Per reference: distinct child rows and distinct values that match no parent id."""
    frames = []
    for child, column, parent, parent_column in REFERENCES:
        parents = raw.raw(parent).select(F.col(parent_column).alias(column)).distinct()
        orphans = raw.distinct(child).join(parents, column, "left_anti")
        frames.append(
            orphans.agg(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.count(F.lit(1)).alias("orphan_rows"),
                F.countDistinct(column).alias("orphan_ids"),
            )
        )
    return reduce(DataFrame.unionByName, frames)
