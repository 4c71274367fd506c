"""Time-based reports: weeks, running and rolling totals, purchase rhythm, late refunds, medians.

Windows without a partition key only run over one row per sales day, a relation bounded by the
calendar, never over orders.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import (
    exact_ratio,
    iso_week_label,
    iso_week_start,
    money,
    month_key,
    zero_money,
)


def weekly_revenue(ledger: DataFrame) -> DataFrame:
    """Sales per ISO week (Monday to Sunday), labelled with the ISO week-year."""
    weeks = ledger.groupBy(iso_week_start("order_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        money(F.sum("gross_revenue")).alias("gross_revenue"),
        money(F.sum("total_refunds")).alias("total_refunds"),
        money(F.sum("net_revenue")).alias("net_revenue"),
        F.countDistinct("customer_id").alias("total_customers"),
    )
    return weeks.select(
        "week_start",
        iso_week_label("week_start").alias("iso_week"),
        "total_orders",
        "gross_revenue",
        "total_refunds",
        "net_revenue",
        "total_customers",
        exact_ratio("gross_revenue", "total_orders", 2).alias("avg_ticket"),
    )


def running_net_revenue(daily: DataFrame) -> DataFrame:
    """Cumulative gross and net by sales day."""
    upto = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "order_date",
        "gross_revenue",
        "net_revenue",
        money(F.sum("gross_revenue").over(upto)).alias("cumulative_gross"),
        money(F.sum("net_revenue").over(upto)).alias("cumulative_net"),
    )


def rolling_7_day_revenue(daily: DataFrame) -> DataFrame:
    """Trailing seven calendar days (d-6 to d) of orders and gross for each sales day."""
    day_number = F.datediff(F.col("order_date"), F.lit("1970-01-01").cast("date"))
    week = Window.orderBy(day_number).rangeBetween(-6, 0)
    rolled = daily.select(
        "order_date",
        F.sum("total_orders").over(week).cast("bigint").alias("orders_7d"),
        money(F.sum("gross_revenue").over(week)).alias("gross_7d"),
    )
    return rolled.withColumn("avg_daily_gross_7d", exact_ratio("gross_7d", F.lit(7), 2))


def days_between_orders(valid_orders: DataFrame) -> DataFrame:
    """Gaps in days between a buyer's consecutive distinct valid order dates.

    Each window partition holds one buyer's distinct order days, bounded by the calendar even for
    the busiest buyer.
    """
    days = valid_orders.select("customer_id", "order_date").distinct()
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(by_day)))
    per_customer = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("_gap").cast("bigint").alias("min_gap_days"),
        F.max("_gap").cast("bigint").alias("max_gap_days"),
        F.datediff(F.max("order_date"), F.min("order_date")).alias("_span"),
    )
    return per_customer.where(F.col("order_days") >= 2).select(
        "customer_id",
        "order_days",
        "min_gap_days",
        "max_gap_days",
        exact_ratio("_span", F.col("order_days") - 1, 2, num_scale=0).alias("avg_gap_days"),
    )


def late_refund_restatements(refunds: DataFrame, ledger: DataFrame) -> DataFrame:
    """Refunds of ledger orders dated after the order's month (or undated), per month pair."""
    joined = refunds.join(ledger.select("order_id", "order_month"), "order_id", "inner").withColumn(
        "refund_month", month_key("refund_date")
    )
    late = joined.where(F.col("refund_month").isNull() | (F.col("refund_month") > F.col("order_month")))
    return late.groupBy("order_month", "refund_month").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.countDistinct("order_id").alias("orders"),
        F.coalesce(money(F.sum("amount")), zero_money()).alias("amount"),
    )


def median_ticket_by_month(ledger: DataFrame) -> DataFrame:
    """Exact median gross order value per month, beside the mean ticket.

    Orders are first counted per (month, value), so a value shared by many orders is one row; a
    running count over each month's distinct values then finds the middle one or two values.
    """
    values = ledger.groupBy("order_month", "gross_revenue").agg(F.count(F.lit(1)).alias("_n"))
    in_month = Window.partitionBy("order_month")
    running = Window.partitionBy("order_month").orderBy("gross_revenue").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = values.select(
        "order_month",
        "gross_revenue",
        "_n",
        F.sum("_n").over(in_month).alias("orders"),
        F.sum("_n").over(running).alias("_upto"),
    )
    # 1-based ranks of the lower and upper middle values
    low = F.floor((F.col("orders") + 1) / 2)
    high = F.ceil((F.col("orders") + 1) / 2)
    first_rank = F.col("_upto") - F.col("_n") + 1

    def covers(k):
        return (first_rank <= k) & (F.col("_upto") >= k)

    picked = ranked.groupBy("order_month").agg(
        F.first("orders").alias("orders"),
        F.max(F.when(covers(low), F.col("gross_revenue"))).alias("_low"),
        F.max(F.when(covers(high), F.col("gross_revenue"))).alias("_high"),
        money(F.sum(F.col("gross_revenue") * F.col("_n"))).alias("_gross"),
    )
    return picked.select(
        "order_month",
        F.col("orders").cast("bigint").alias("orders"),
        exact_ratio(F.col("_low") + F.col("_high"), F.lit(2), 2).alias("median_ticket"),
        exact_ratio("_gross", "orders", 2).alias("avg_ticket"),
    )


# Refund age buckets in days after the order date: (label, upper bound inclusive).
REFUND_AGE_BUCKETS = (("within_30_days", 30), ("within_60_days", 60), ("within_90_days", 90))


def refund_aging_by_month(refunds: DataFrame, ledger: DataFrame) -> DataFrame:
    """How long after the order its refunds arrive, per order month of ledger orders.

    Over distinct refund rows: refunds, refunded amount (NULL skipped, 0 when none), mean age in
    days (exact, 2 decimals), cumulative counts within 30, 60 and 90 days, later ones and undated.
    """
    joined = refunds.join(ledger.select("order_id", "order_month", "order_date"), "order_id", "inner")
    age = F.datediff("refund_date", "order_date")
    per_month = joined.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.coalesce(money(F.sum("amount")), zero_money()).alias("refunded_amount"),
        F.sum(age).alias("_age_sum"),
        F.count(age).alias("_dated"),
        *[F.count_if(age <= bound).alias(label) for label, bound in REFUND_AGE_BUCKETS],
        F.count_if(age > REFUND_AGE_BUCKETS[-1][1]).alias("later"),
        F.count_if(F.col("refund_date").isNull()).alias("undated"),
    )
    return per_month.select(
        "order_month", "refunds", "refunded_amount",
        exact_ratio("_age_sum", "_dated", 2, num_scale=0).alias("avg_age_days"),
        *[label for label, _ in REFUND_AGE_BUCKETS], "later", "undated",
    )


def daily_revenue_anomalies(daily: DataFrame, threshold_pct: int | float = 50) -> DataFrame:
    """Days whose gross revenue lies more than ``threshold_pct`` percent off what their weekday brings.

    Every calendar day from the first to the last sales day has a row; days without sales count as 0.
    The expected revenue is the median of the same weekday in the eight weeks before. Days without
    eight such weeks, or with an expected revenue of 0 or less, have no deviation and are no anomaly.
    """
    span = daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    days = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("order_date"))
    filled = days.join(daily, "order_date", "left").select(
        "order_date",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("gross_revenue", zero_money()).alias("gross_revenue"),
    )
    weeks_before = Window.partitionBy(F.dayofweek("order_date")).orderBy("order_date").rowsBetween(-8, -1)
    past = filled.withColumn("_past", F.array_sort(F.collect_list("gross_revenue").over(weeks_before)))
    # Twice the median and twice the revenue keep two decimals, so the comparison is exact.
    middle = F.when(F.size("_past") == 8, money(F.col("_past")[3] + F.col("_past")[4]))
    doubled = past.withColumn("_expected", middle).withColumn("_off", money(F.col("gross_revenue") * 2 - middle))
    known = F.col("_expected") > 0
    beyond = F.abs("_off") * 100 > F.col("_expected") * F.lit(Decimal(str(threshold_pct)))
    return doubled.select(
        "order_date",
        "total_orders",
        "gross_revenue",
        exact_ratio("_expected", F.lit(2), 3).alias("expected_revenue"),
        F.when(known, exact_ratio("_off", "_expected", 1, den_scale=2, factor=100)).alias("deviation_pct"),
        F.coalesce(known & beyond, F.lit(False)).alias("is_anomaly"),
    )


def explain_revenue_restatements(before: DataFrame, after: DataFrame, known_orders: DataFrame) -> DataFrame:
    """Why each month's net revenue differs between two states of the ledger, by reason.

    ``known_orders`` holds the order ids of the earlier state, in the ledger or not. Reasons: ``new``,
    ``gained`` (known, but did not count before), ``lost``, ``moved`` to another month, and else a change
    of ``items`` or ``refunds``. Unchanged orders drop out right after the join.
    """
    columns = ["order_month", "gross_revenue", "total_refunds", "net_revenue"]

    def side(ledger: DataFrame, name: str) -> DataFrame:
        return ledger.select("order_id", F.struct(*columns).alias(name))

    both = side(before, "old").join(side(after, "new"), "order_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    known = known_orders.select("order_id", F.lit(True).alias("known")).distinct()
    both = both.join(known, "order_id", "left")

    def entry(month: str, reason: str, change, when) -> Column:
        return F.when(when, F.struct(F.col(month).alias("order_month"), F.lit(reason).alias("reason"), money(change).alias("change")))

    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    moved = old & new & (F.col("old.order_month") != F.col("new.order_month"))
    stayed = old & new & ~moved
    entries = F.array(
        entry("new.order_month", "new", F.col("new.net_revenue"), ~old & F.col("known").isNull()),
        entry("new.order_month", "gained", F.col("new.net_revenue"), ~old & F.col("known").isNotNull()),
        entry("old.order_month", "lost", -F.col("old.net_revenue"), ~new),
        entry("old.order_month", "moved", -F.col("old.net_revenue"), moved),
        entry("new.order_month", "moved", F.col("new.net_revenue"), moved),
        entry("new.order_month", "items", F.col("new.gross_revenue") - F.col("old.gross_revenue"),
              stayed & (F.col("old.gross_revenue") != F.col("new.gross_revenue"))),
        entry("new.order_month", "refunds", F.col("old.total_refunds") - F.col("new.total_refunds"),
              stayed & (F.col("old.total_refunds") != F.col("new.total_refunds"))),
    )
    return both.select(F.inline(F.array_compact(entries))).groupBy("order_month", "reason").agg(
        F.count(F.lit(1)).alias("orders"), money(F.sum("change")).alias("revenue_change")
    )
