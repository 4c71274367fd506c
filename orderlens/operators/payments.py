"""Payment reports: method mix, capture reconciliation, duplicate captures, cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import CANCELED, CAPTURED, exact_ratio, money, month_key, zero_money
from orderlens.operators.staging import Staging


def _captures_of_valid_orders(stg: Staging) -> DataFrame:
    """Distinct captured payment rows of valid orders, with the order's month."""
    return stg.captured_payments.join(stg.valid_orders.select("order_id", "order_month"), "order_id", "inner")


def payment_method_mix_by_month(stg: Staging) -> DataFrame:
    """Captured payments of valid orders per month and method, with each method's share of the
    month's captured amount. The share window holds one row per method of a month."""
    per_method = _captures_of_valid_orders(stg).groupBy("order_month", "payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(money(F.sum("amount")), zero_money()).alias("captured_amount"),
    )
    month_total = F.sum("captured_amount").over(Window.partitionBy("order_month"))
    return per_method.select(
        "order_month",
        "payment_method",
        "payments",
        "captured_amount",
        exact_ratio("captured_amount", month_total, 1, num_scale=2, den_scale=2, factor=100).alias("share_pct"),
    )


def reconcile_captured_vs_gross(ledger: DataFrame) -> DataFrame:
    """Per month, how each order's captured total compares with its item revenue."""
    cap, gross = F.col("total_captured"), F.col("gross_revenue")
    per_month = ledger.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(cap == gross).alias("matched"),
        F.count_if(cap > gross).alias("over_captured"),
        F.count_if(cap < gross).alias("under_captured"),
        F.count_if(cap.isNull()).alias("null_captured"),
        money(F.sum("total_captured")).alias("captured_total"),
        money(F.sum("gross_revenue")).alias("gross_total"),
    )
    return per_month.withColumn("difference", money(F.col("captured_total") - F.col("gross_total")))


def captured_without_duplicates(stg: Staging) -> DataFrame:
    """Valid orders whose captured total drops once likely duplicate captures are removed.

    A likely duplicate repeats another capture of the order in amount, date and method (NULLs
    equal); each such group keeps one row. Revenue figures are not affected.
    """
    captures = stg.captured_payments.join(stg.valid_orders.select("order_id"), "order_id", "left_semi")
    kept = captures.groupBy("order_id", "amount", "payment_date", "payment_method").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    dedup = kept.groupBy("order_id").agg(
        money(F.sum("amount")).alias("deduplicated_captured"),
        F.max("_copies").alias("_max_copies"),
    )
    joined = dedup.where(F.col("_max_copies") > 1).join(
        stg.valid_orders.select("order_id", "total_captured"), "order_id", "inner"
    )
    changed = joined.where(~F.col("total_captured").eqNullSafe(F.col("deduplicated_captured")))
    return changed.select(
        "order_id",
        "total_captured",
        "deduplicated_captured",
        money(F.col("total_captured") - F.col("deduplicated_captured")).alias("removed_amount"),
    )


def cancel_rate_by_month(stg: Staging) -> DataFrame:
    """Orders placed, canceled, valid and other per order month, with the cancel rate."""
    valid = stg.valid_orders.select("order_id", F.lit(True).alias("_valid"))
    orders = stg.raw.orders.select(
        "order_id", month_key("order_date").alias("order_month"), (F.col("status") == CANCELED).alias("_canceled")
    )
    per_order = orders.groupBy("order_month", "order_id").agg(
        F.max(F.coalesce("_canceled", F.lit(False))).alias("_canceled")
    ).join(valid, "order_id", "left")
    counts = per_order.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("_canceled").alias("canceled"),
        F.count_if(F.col("_valid").isNotNull()).alias("valid"),
    )
    return counts.select(
        "order_month",
        "orders",
        "canceled",
        "valid",
        (F.col("orders") - F.col("canceled") - F.col("valid")).alias("other"),
        exact_ratio("canceled", "orders", 2, num_scale=0, factor=100).alias("cancel_pct"),
    )


def payment_failure_rate_by_method(stg: Staging) -> DataFrame:
    """Payment attempts per payment month and method by outcome, with the failure rate.

    Counts distinct payment rows of any order (valid or not); NULL dates and methods are groups.
    Statuses compare exactly, so 'Captured' counts as other.
    """
    status = F.col("payment_status")
    per_method = stg.raw.distinct("raw_payments").groupBy(
        month_key("payment_date").alias("payment_month"), "payment_method"
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status == CAPTURED).alias("captured"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(status == "authorized").alias("authorized"),
    )
    return per_method.select(
        "payment_month", "payment_method", "attempts", "captured", "failed", "authorized",
        (F.col("attempts") - F.col("captured") - F.col("failed") - F.col("authorized")).alias("other"),
        exact_ratio("failed", "attempts", 1, num_scale=0, factor=100).alias("failure_pct"),
    )


def settle_canceled_orders(stg: Staging) -> DataFrame:
    """Canceled orders that were paid: captured and refunded totals, what is owed, the status due.

    An order is settled ('refunded') once it has a refund and nothing is owed any more; until then its
    payment stays 'captured'. Likely duplicate captures count, since that money was taken too. Of
    differing rows of one order, the smallest (customer_id, canceled_at) is kept.
    """
    canceled = (
        stg.raw.orders.where(F.col("status") == F.lit(CANCELED))
        .groupBy("order_id")
        .agg(F.min(F.struct("customer_id", "canceled_at")).alias("o"))
        .select("order_id", "o.customer_id", "o.canceled_at")
    )
    refunds = stg.order_refunds.withColumn("_refunded", F.lit(True))
    paid = canceled.join(stg.payments_captured, "order_id", "inner").join(refunds, "order_id", "left")
    totals = paid.select(
        "order_id",
        "customer_id",
        "canceled_at",
        F.coalesce("total_captured", zero_money()).alias("total_captured"),
        F.coalesce("total_refunded", zero_money()).alias("total_refunded"),
        "_refunded",
    ).withColumn("amount_due", money(F.col("total_captured") - F.col("total_refunded")))
    settled = F.col("_refunded").isNotNull() & (F.col("amount_due") <= 0)
    due = F.when(settled, F.lit("refunded")).otherwise(F.lit(CAPTURED))
    return totals.withColumn("payment_status_due", due).drop("_refunded")
