"""Marts: daily and monthly sales, the customer summary and the order fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import (
    best_label,
    calendar_week_label,
    day_name,
    exact_ratio,
    money,
    month_key,
    month_name,
    zero_money,
)
from orderlens.operators.staging import Staging, top_label_per_key


def _sales_measures():
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_items").cast("bigint").alias("total_items_sold"),
        money(F.sum("gross_revenue")).alias("gross_revenue"),
        money(F.sum("total_refunds")).alias("total_refunds"),
        money(F.sum("net_revenue")).alias("net_revenue"),
    ]


def daily_revenue(ledger: DataFrame) -> DataFrame:
    """Per sales day: calendar labels, orders, units, money, buyers, first-day orders, ticket.

    ``new_customers`` sums the per-order first-day flag, so two first-day orders of one buyer
    count twice.
    """
    days = ledger.groupBy("order_date").agg(
        *_sales_measures(),
        F.countDistinct("customer_id").alias("total_customers"),
        F.count_if("is_new_customer").alias("new_customers"),
    )
    return days.select(
        "order_date",
        F.year("order_date").cast("bigint").alias("order_year"),
        month_key("order_date").alias("order_month"),
        calendar_week_label("order_date").alias("order_week"),
        day_name("order_date").alias("day_of_week"),
        "total_orders",
        "total_items_sold",
        "gross_revenue",
        "total_refunds",
        "net_revenue",
        "total_customers",
        "new_customers",
        exact_ratio("gross_revenue", "total_orders", 2).alias("avg_ticket"),
    )


def top_category_by_month(category_lines: DataFrame) -> DataFrame:
    """Per month, the category with the largest line revenue (ties by category ascending)."""
    return top_label_per_key(
        category_lines, ["order_month"], "category", "line_revenue", "top_category", "top_category_revenue"
    )


def monthly_revenue(ledger: DataFrame, category_lines: DataFrame) -> DataFrame:
    """Per sales month: the daily measures, change against the previous sales month, top category.

    ``new_customers`` counts buyers once per month, when their first valid order falls in it. The
    month-over-month lag runs over one row per month, a relation bounded by the calendar.
    """
    months = ledger.groupBy("order_month").agg(*_sales_measures())
    buyers = (
        ledger.groupBy("order_month", "customer_id")
        .agg(F.min("first_order_date").alias("first_order_date"))
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.count_if(month_key("first_order_date") == F.col("order_month")).alias("new_customers"),
        )
    )
    top = top_category_by_month(category_lines).select("order_month", "top_category")
    month_start = F.to_date(F.col("order_month"), "yyyy-MM")
    prev = F.lag("net_revenue").over(Window.orderBy("order_month"))
    joined = months.join(buyers, "order_month", "inner").join(top, "order_month", "left")
    with_prev = joined.withColumn("prev_month_net_revenue", prev)
    diff = money(F.col("net_revenue") - F.col("prev_month_net_revenue"))
    return with_prev.select(
        "order_month",
        F.year(month_start).cast("bigint").alias("order_year"),
        F.month(month_start).cast("bigint").alias("month_number"),
        month_name(month_start).alias("month_name"),
        "total_orders",
        "total_items_sold",
        "gross_revenue",
        "total_refunds",
        "net_revenue",
        "prev_month_net_revenue",
        diff.alias("mom_revenue_diff"),
        exact_ratio(diff, "prev_month_net_revenue", 2, num_scale=2, den_scale=2, factor=100).alias(
            "mom_revenue_pct"
        ),
        "total_customers",
        "new_customers",
        exact_ratio("gross_revenue", "total_orders", 2).alias("avg_ticket"),
        "top_category",
    )


def favorite_category_by_customer(category_lines: DataFrame) -> DataFrame:
    """Per buyer, the category with the largest line revenue."""
    return top_label_per_key(
        category_lines, ["customer_id"], "category", "line_revenue", "favorite_category", "category_revenue"
    )


def favorite_payment_method_by_customer(stg: Staging) -> DataFrame:
    """Per buyer, the method with most captured payment rows over valid orders (NULL a method)."""
    rows = stg.captured_payments.select("order_id", "payment_method").join(
        stg.valid_orders.select("order_id", "customer_id"), "order_id", "inner"
    )
    counts = rows.groupBy("customer_id", "payment_method").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("customer_id").agg(best_label("payment_method", "_n").alias("_b"))
    return best.select(
        "customer_id",
        F.col("_b.label").alias("favorite_payment_method"),
        (-F.col("_b.neg_measure")).cast("bigint").alias("payments"),
    )


def customer_orders_summary(stg: Staging, as_of: dt.date | None = None) -> DataFrame:
    """One row per registered customer: orders, cancellations, tenure, money, favorites, RFM.

    ``as_of`` fixes the day counts (default: today); it filters nothing.
    """
    as_of_col = F.lit(as_of) if as_of is not None else F.current_date()
    per_customer = stg.order_ledger.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_valid"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        money(F.sum("gross_revenue")).alias("_gross"),
        money(F.sum("total_refunds")).alias("_refunds"),
        money(F.sum("net_revenue")).alias("_net"),
    )
    fav_category = favorite_category_by_customer(stg.category_lines).select("customer_id", "favorite_category")
    fav_method = favorite_payment_method_by_customer(stg).select("customer_id", "favorite_payment_method")
    joined = (
        stg.customer_profile.join(per_customer, "customer_id", "left")
        .join(stg.canceled_orders_by_customer, "customer_id", "left")
        .join(fav_category, "customer_id", "left")
        .join(fav_method, "customer_id", "left")
    )
    valid = F.coalesce(F.col("_valid"), F.lit(0)).cast("bigint")
    canceled = F.coalesce(F.col("canceled_orders"), F.lit(0)).cast("bigint")
    gross = F.coalesce(F.col("_gross"), zero_money())
    net = F.coalesce(F.col("_net"), zero_money())
    recency = F.datediff(as_of_col, F.col("last_order_date")).cast("bigint")
    return joined.select(
        "customer_id",
        "customer_name",
        "country",
        "signup_date",
        valid.alias("total_valid_orders"),
        canceled.alias("total_canceled_orders"),
        exact_ratio(canceled, valid + canceled, 2, num_scale=0, factor=100).alias("cancel_rate"),
        "first_order_date",
        "last_order_date",
        recency.alias("days_since_last_order"),
        F.datediff(as_of_col, F.col("signup_date")).cast("bigint").alias("days_as_customer"),
        gross.alias("gross_revenue"),
        F.coalesce(F.col("_refunds"), zero_money()).alias("total_refunds"),
        net.alias("net_revenue"),
        F.coalesce(exact_ratio(gross, valid, 2), zero_money()).alias("avg_ticket"),
        "favorite_category",
        "favorite_payment_method",
        recency.alias("rfm_recency_days"),
        valid.alias("rfm_frequency"),
        net.alias("rfm_monetary"),
    )


def fact_orders(stg: Staging) -> DataFrame:
    """One row per ledger order with calendar, customer, basket, payment and refund attributes."""
    primary = stg.primary_category_by_order.select("order_id", "primary_category")
    joined = (
        stg.ledger_full.join(primary, "order_id", "left")
        .join(stg.payment_methods_by_order, "order_id", "left")
        .join(stg.customer_profile, "customer_id", "left")
    )
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_month",
        F.year("order_date").cast("bigint").alias("order_year"),
        calendar_week_label("order_date").alias("order_week"),
        day_name("order_date").alias("day_of_week"),
        "customer_name",
        "country",
        "signup_date",
        "is_new_customer",
        F.col("status").alias("order_status"),
        "total_items",
        "distinct_products",
        "primary_category",
        "payment_methods",
        (F.col("total_refunds") > 0).alias("has_refund"),
        "gross_revenue",
        "total_refunds",
        "net_revenue",
        "total_captured",
    )
