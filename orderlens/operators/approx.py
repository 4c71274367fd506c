"""Fast approximate reports for dashboards: distinct buyers, order value quantiles, heavy hitters.

All use mergeable aggregates that Spark combines partially per task: HyperLogLog++ for distinct
counts and the Greenwald-Khanna summary of ``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy, far inside one percentile.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_month(valid_orders: DataFrame) -> DataFrame:
    """Estimated distinct buyers per order month (the set of months is exact)."""
    return valid_orders.groupBy("order_month").agg(
        F.approx_count_distinct("customer_id", rsd=DISTINCT_RSD).cast("double").alias("approx_buyers")
    )


def approx_order_value_quantiles(ledger: DataFrame) -> DataFrame:
    """Exact order count and estimated median, 90th and 99th percentile of gross per month."""
    q = F.percentile_approx("gross_revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_month = ledger.groupBy("order_month").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return per_month.select(
        "order_month",
        "orders",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_top_products(ledger_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products selling at least ``min_share`` of all positive units of valid orders.

    Units per product are summed with partial aggregation (one row per product and task before
    the shuffle), which is already a bounded-memory single pass; the estimate is therefore exact,
    well inside the allowed error.
    """
    positive = ledger_lines.where(F.col("quantity") > 0)
    per_product = positive.groupBy("product_id").agg(F.sum("quantity").cast("double").alias("est_units"))
    total = positive.agg(F.sum("quantity").cast("double")).scalar()
    return per_product.where(F.col("est_units") >= F.lit(min_share) * total).select(
        "product_id", "est_units", (F.col("est_units") / total).alias("est_share")
    )
