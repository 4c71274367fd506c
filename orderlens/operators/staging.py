"""Staging relations: the cleaned catalogue, order-level money and the shared order ledger.

Payments, lines and refunds are each reduced to one row per order before they meet, so no join
multiplies money. ``Staging`` builds every relation once per bundle and hands out the same
DataFrame objects, so a report that uses a relation twice gets one plan with shared exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import (
    CANCELED,
    CAPTURED,
    FALLBACK_CATEGORY,
    best_label,
    clean_category,
    is_blank,
    money,
    month_key,
    sorted_distinct_list,
    zero_money,
)
from orderlens.sources.tables import RawTables


def is_valid_status(status) -> "F.Column":
    """Known status that is not exactly 'canceled' ('Canceled' and 'canceled ' stay live)."""
    return F.col(status).isNotNull() & (F.col(status) != F.lit(CANCELED))


class Staging:
    """Staging relations over one bundle of raw tables."""

    def __init__(self, raw: RawTables, fallback_category: str = FALLBACK_CATEGORY):
        self.raw = raw
        self.fallback_category = fallback_category

    # Catalogue -------------------------------------------------------------------------------

    @cached_property
    def dim_products(self) -> DataFrame:
        """Distinct catalogue rows; a blank or missing category gets the fallback label."""
        return self.raw.distinct("raw_products").select(
            "product_id",
            "product_name",
            clean_category("category", self.fallback_category).alias("category"),
            "list_price",
        )

    # Payments --------------------------------------------------------------------------------

    @cached_property
    def captured_payments(self) -> DataFrame:
        """Distinct payment rows whose status is exactly 'captured'."""
        return self.raw.distinct("raw_payments").where(F.col("payment_status") == F.lit(CAPTURED))

    @cached_property
    def payments_captured(self) -> DataFrame:
        """Captured amount per order with at least one capture (NULL when every amount is NULL)."""
        return self.captured_payments.groupBy("order_id").agg(money(F.sum("amount")).alias("total_captured"))

    @cached_property
    def payment_methods_by_order(self) -> DataFrame:
        """Sorted distinct methods of each order's captured payments."""
        return self.captured_payments.groupBy("order_id").agg(
            sorted_distinct_list("payment_method").alias("payment_methods")
        )

    # Orders ----------------------------------------------------------------------------------

    @cached_property
    def live_orders(self) -> DataFrame:
        """One row per order_id whose status is known and not canceled.

        Grouping by order_id also drops exact copies. When an id has several differing rows the
        smallest (customer_id, order_date, status) is kept, so every report sees the same row.
        """
        picked = (
            self.raw.orders.where(is_valid_status("status"))
            .groupBy("order_id")
            .agg(F.min(F.struct("customer_id", "order_date", "status")).alias("o"))
        )
        return picked.select("order_id", "o.customer_id", "o.order_date", "o.status")

    @cached_property
    def valid_orders(self) -> DataFrame:
        """Orders that count for revenue: live status and at least one captured payment."""
        return self.live_orders.join(self.payments_captured, "order_id", "inner").select(
            "order_id",
            "customer_id",
            "order_date",
            "status",
            month_key("order_date").alias("order_month"),
            "total_captured",
        )

    @cached_property
    def first_valid_order(self) -> DataFrame:
        """Each buyer's earliest valid order date, counting valid orders without lines."""
        return (
            self.valid_orders.groupBy("customer_id")
            .agg(F.min("order_date").alias("first_order_date"))
            .withColumn("first_order_month", month_key("first_order_date"))
        )

    @cached_property
    def canceled_orders_by_customer(self) -> DataFrame:
        """Distinct canceled order ids per customer, paid or not."""
        return (
            self.raw.orders.where(F.col("status") == F.lit(CANCELED))
            .select("customer_id", "order_id")
            .distinct()
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("canceled_orders"))
        )

    # Lines and refunds -----------------------------------------------------------------------

    @cached_property
    def item_totals(self) -> DataFrame:
        """Per order with lines (any order): gross, units and distinct products over distinct lines."""
        return self.raw.distinct("raw_order_items").groupBy("order_id").agg(
            money(F.sum(F.col("quantity") * F.col("unit_price"))).alias("gross_revenue"),
            F.sum("quantity").cast("bigint").alias("total_items"),
            F.countDistinct("product_id").cast("bigint").alias("distinct_products"),
        )

    @cached_property
    def order_gross_revenue(self) -> DataFrame:
        """Gross item revenue per valid order with at least one line."""
        return self.item_totals.join(self.valid_orders.select("order_id"), "order_id", "left_semi").select(
            "order_id", "gross_revenue"
        )

    @cached_property
    def order_refunds(self) -> DataFrame:
        """Refunded amount per order with refunds, whether the order is valid or not."""
        return (
            self.raw.distinct("raw_refunds")
            .groupBy("order_id")
            .agg(money(F.sum("amount")).alias("total_refunded"))
        )

    # Shared frames ---------------------------------------------------------------------------

    @cached_property
    def order_ledger(self) -> DataFrame:
        """One row per valid order with lines: revenue, refunds, units and first-day flag."""
        return self.ledger_full.drop("status")

    @cached_property
    def ledger_full(self) -> DataFrame:
        """The ledger plus the order status, for the order fact table."""
        refunds = self.order_refunds
        orders = self.valid_orders.join(self.item_totals, "order_id", "inner").join(refunds, "order_id", "left")
        total_refunds = F.coalesce(F.col("total_refunded"), zero_money())
        ledger = orders.join(self.first_valid_order.select("customer_id", "first_order_date"), "customer_id", "left")
        return ledger.select(
            "order_id",
            "customer_id",
            "order_date",
            "order_month",
            "total_captured",
            "gross_revenue",
            money(total_refunds).alias("total_refunds"),
            money(F.col("gross_revenue") - total_refunds).alias("net_revenue"),
            "total_items",
            "distinct_products",
            "first_order_date",
            F.coalesce(F.col("order_date") == F.col("first_order_date"), F.lit(False)).alias("is_new_customer"),
            "status",
        )

    @cached_property
    def category_lines(self) -> DataFrame:
        """Distinct lines of valid orders whose product is in the catalogue, with cleaned category."""
        return self.lines_with_category(self.dim_products)

    def lines_with_category(self, products: DataFrame) -> DataFrame:
        """Distinct lines of valid orders whose product is in ``products``, with its category.

        The catalogue does not grow with order volume, so Spark broadcasts it when its measured
        size is under the broadcast threshold; otherwise the join shuffles and adaptive execution
        splits the partition of the best-selling product.
        """
        orders = self.valid_orders.select("order_id", "customer_id", "order_month")
        lines = self.raw.distinct("raw_order_items").join(orders, "order_id", "inner")
        lines = lines.join(products.select("product_id", "category"), "product_id", "inner")
        return lines.select(
            "order_item_id",
            "order_id",
            "customer_id",
            "order_month",
            "product_id",
            "category",
            "quantity",
            "unit_price",
            money(F.col("quantity") * F.col("unit_price")).alias("line_revenue"),
        )

    @cached_property
    def primary_category_by_order(self) -> DataFrame:
        """Per order, the category with the largest line revenue within the order."""
        return top_label_per_key(
            self.category_lines, ["order_id"], "category", "line_revenue", "primary_category", "category_revenue"
        )

    @cached_property
    def customer_profile(self) -> DataFrame:
        """One row per registered customer_id; of differing rows, the last by (name, signup,
        country) ascending with NULLs first."""
        picked = self.raw.customers.groupBy("customer_id").agg(
            F.max(F.struct("customer_name", "signup_date", "country")).alias("c")
        )
        return picked.select("customer_id", "c.customer_name", "c.signup_date", "c.country")

    @cached_property
    def customer_country(self) -> DataFrame:
        """The country used for geographic splits: the greatest non-NULL stored value."""
        return self.raw.customers.groupBy("customer_id").agg(F.max("country").alias("country"))


def apply_category_overrides(products: DataFrame, overrides: DataFrame,
                             fallback: str = FALLBACK_CATEGORY) -> DataFrame:
    """Catalogue with manual category fixes: the latest fix per product wins, then the blank rule.

    The fix in force is the latest ``updated_at``, ties by category ascending with NULL last. A fix
    whose category is NULL or blank leaves the catalogue value in place.
    """
    in_force = overrides.groupBy("product_id").agg(
        F.min(
            F.struct(
                (-F.unix_micros("updated_at")).alias("newest"),
                F.col("category").isNull().alias("null_last"),
                F.col("category").alias("category"),
            )
        ).alias("fix")
    ).select("product_id", F.col("fix.category").alias("fix_category"))
    joined = products.distinct().join(in_force, "product_id", "left")
    use_fix = F.col("fix_category").isNotNull() & ~is_blank("fix_category")
    return joined.select(
        "product_id",
        "product_name",
        F.when(use_fix, F.col("fix_category")).otherwise(clean_category("category", fallback)).alias("category"),
        "list_price",
        F.when(use_fix, F.lit("override")).otherwise(F.lit("catalogue")).alias("category_source"),
    )


def top_label_per_key(df: DataFrame, keys: list[str], label: str, measure: str,
                      label_out: str, measure_out: str) -> DataFrame:
    """Per key, the label with the largest summed measure (ties by label ascending, NULL last)."""
    sums = df.groupBy(*keys, label).agg(F.sum(measure).alias("_m"))
    best = sums.groupBy(*keys).agg(best_label(label, "_m").alias("_b"))
    return best.select(
        *keys,
        F.col("_b.label").alias(label_out),
        (-F.col("_b.neg_measure")).alias(measure_out),
    )


def category_reports(lines: DataFrame) -> DataFrame:
    """Revenue by category, each month's top category and each order's main one, told apart by ``report``.

    Lines are summed once per order and category; the three reports share these sums.
    """
    sums = lines.groupBy("order_id", "order_month", "category").agg(money(F.sum("line_revenue")).alias("revenue"))

    def report(name: str, item: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(name).alias("report"), F.col(item).alias("item"), "category", money("revenue").alias("revenue"))

    total = sums.groupBy("category").agg(F.sum("revenue").alias("revenue"))
    by_month = top_label_per_key(sums, ["order_month"], "category", "revenue", "category", "revenue")
    by_order = top_label_per_key(sums, ["order_id"], "category", "revenue", "category", "revenue")
    return (
        report("gross_revenue_by_category", "category", total)
        .union(report("top_category_by_month", "order_month", by_month))
        .union(report("primary_category_by_order", "order_id", by_order))
    )
