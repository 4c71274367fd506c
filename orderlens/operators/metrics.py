"""Business questions over the ledger: revenue by month, acquisition, category mix, ticket.

Every function takes staging relations and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import exact_ratio, money, zero_money


def net_revenue_by_month(ledger: DataFrame) -> DataFrame:
    """Gross, refunds and net per order month; refunds belong to their order's month."""
    return ledger.groupBy("order_month").agg(
        money(F.sum("gross_revenue")).alias("gross_revenue"),
        money(F.sum("total_refunds")).alias("total_refunds"),
        money(F.sum("net_revenue")).alias("net_revenue"),
    )


def new_customers_by_month(first_valid_order: DataFrame) -> DataFrame:
    """Customers counted once, in the month of their first valid order."""
    return first_valid_order.groupBy(F.col("first_order_month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


def gross_revenue_by_category(category_lines: DataFrame) -> DataFrame:
    """Item revenue of valid orders per cleaned category; unknown products are not counted."""
    return category_lines.groupBy("category").agg(money(F.sum("line_revenue")).alias("gross_revenue"))


def avg_ticket(order_gross_revenue: DataFrame) -> DataFrame:
    """One row: valid orders with lines, their gross, and gross per order rounded exactly."""
    totals = order_gross_revenue.agg(
        F.count(F.lit(1)).alias("total_valid_orders"),
        money(F.sum("gross_revenue")).alias("total_gross_revenue"),
    )
    return totals.select(
        "total_valid_orders",
        "total_gross_revenue",
        exact_ratio("total_gross_revenue", "total_valid_orders", 2).alias("avg_ticket"),
    )


def report_totals(net_by_month: DataFrame, new_by_month: DataFrame) -> DataFrame:
    """Monthly revenue and new customers, plus one grand-total row (present even when empty)."""
    months = net_by_month.join(new_by_month, "order_month", "full").select(
        "order_month",
        F.lit(False).alias("is_total"),
        F.coalesce("gross_revenue", zero_money()).alias("gross_revenue"),
        F.coalesce("total_refunds", zero_money()).alias("total_refunds"),
        F.coalesce("net_revenue", zero_money()).alias("net_revenue"),
        F.coalesce("new_customers", F.lit(0).cast("bigint")).alias("new_customers"),
    )
    total = months.agg(
        F.lit(None).cast("string").alias("order_month"),
        F.lit(True).alias("is_total"),
        F.coalesce(money(F.sum("gross_revenue")), zero_money()).alias("gross_revenue"),
        F.coalesce(money(F.sum("total_refunds")), zero_money()).alias("total_refunds"),
        F.coalesce(money(F.sum("net_revenue")), zero_money()).alias("net_revenue"),
        F.coalesce(F.sum("new_customers"), F.lit(0)).cast("bigint").alias("new_customers"),
    )
    return months.unionByName(total)


def category_share(by_category: DataFrame) -> DataFrame:
    """Each category's percentage of gross, one decimal; the grand total is a scalar subquery."""
    total = by_category.agg(F.sum("gross_revenue")).scalar()
    return by_category.select(
        "category",
        "gross_revenue",
        exact_ratio("gross_revenue", total, 1, num_scale=2, den_scale=2, factor=100).alias("share_pct"),
    )


def refund_ratio_by_month(net_by_month: DataFrame) -> DataFrame:
    """Refunds as a percentage of gross per order month, one decimal."""
    return net_by_month.select(
        "order_month",
        "gross_revenue",
        "total_refunds",
        exact_ratio("total_refunds", "gross_revenue", 1, num_scale=2, den_scale=2, factor=100).alias("refund_pct"),
    )


def customer_conversion(customers: DataFrame, first_valid_order: DataFrame) -> DataFrame:
    """Registered customers, how many ever bought, and the conversion rate."""
    registered = customers.select("customer_id").distinct()
    buyers = first_valid_order.select("customer_id", F.lit(True).alias("bought"))
    flagged = registered.join(buyers, "customer_id", "left")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("registered_customers"),
        F.count_if(F.col("bought").isNotNull()).alias("buyers"),
    )
    return counts.select(
        "registered_customers",
        "buyers",
        (F.col("registered_customers") - F.col("buyers")).alias("non_buyers"),
        exact_ratio("buyers", "registered_customers", 1, num_scale=0, factor=100).alias("conversion_pct"),
    )


def order_value_range(order_gross_revenue: DataFrame) -> DataFrame:
    """Smallest and largest gross order value."""
    return order_gross_revenue.agg(
        F.min("gross_revenue").alias("min_order_value"),
        F.max("gross_revenue").alias("max_order_value"),
    )


def category_breadth(category_lines: DataFrame) -> DataFrame:
    """Per category: distinct orders, distinct products and units."""
    return category_lines.groupBy("category").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
