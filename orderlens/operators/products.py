"""Product reports: discounts, refund rates, best sellers, daily sales, value bands, basket pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import exact_ratio, money, zero_money
from orderlens.operators.quality import price_divergence_pairs
from orderlens.operators.staging import Staging


def discount_by_item(stg: Staging) -> DataFrame:
    """Discount amount of each line sold away from list price (negative for a markup)."""
    return price_divergence_pairs(stg).select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        money(F.col("quantity") * (F.col("list_price") - F.col("unit_price"))).alias("discount_amount"),
    )


def refund_rate_by_category(category_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per category, the share of its valid orders that received any refund."""
    orders = category_lines.select("category", "order_id").distinct()
    refunded = ledger.select("order_id", (F.col("total_refunds") > 0).alias("_refunded"))
    counts = orders.join(refunded, "order_id", "inner").groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("_refunded").alias("refunded_orders"),
    )
    return counts.withColumn(
        "refunded_pct", exact_ratio("refunded_orders", "orders", 1, num_scale=0, factor=100)
    )


def top_products_by_category(category_lines: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products of each category by item revenue (ties by product id).

    Lines are summed per (category, product) first, so each window partition holds at most the
    category's products; Spark keeps only the top rows per partition before the window.
    """
    sums = category_lines.groupBy("category", "product_id").agg(
        money(F.sum("line_revenue")).alias("gross_revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc("gross_revenue"), F.asc("product_id"))
    )
    ranked = sums.withColumn("product_rank", rank.cast("bigint"))
    return ranked.where(F.col("product_rank") <= top).select(
        "category", "product_rank", "product_id", "gross_revenue", "units"
    )


def ledger_lines(stg: Staging) -> DataFrame:
    """Distinct lines of ledger orders, any product id."""
    return stg.raw.distinct("raw_order_items").join(
        stg.order_ledger.select("order_id", "order_date"), "order_id", "inner"
    )


def product_daily_revenue(stg: Staging) -> DataFrame:
    """Units and item revenue per product per day over valid orders."""
    return ledger_lines(stg).groupBy("product_id", "order_date").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        money(F.sum(F.col("quantity") * F.col("unit_price"))).alias("gross_revenue"),
    )


# Gross order value bands: (label, lower bound); each band runs up to the next bound.
VALUE_BANDS = (
    ("below_0", None),
    ("0_50", 0),
    ("50_100", 50),
    ("100_200", 100),
    ("200_500", 200),
    ("500_plus", 500),
)


def order_value_bands(order_gross_revenue: DataFrame) -> DataFrame:
    """Distribution of valid orders over gross value bands."""
    g = F.col("gross_revenue")
    band = F.lit(VALUE_BANDS[0][0])
    lower = F.lit(None).cast("decimal(38,2)")
    for label, bound in VALUE_BANDS[1:]:
        band = F.when(g >= bound, F.lit(label)).otherwise(band)
        lower = F.when(g >= bound, F.lit(bound).cast("decimal(38,2)")).otherwise(lower)
    per_band = order_gross_revenue.groupBy(band.alias("band"), lower.alias("lower_bound")).agg(
        F.count(F.lit(1)).alias("orders"),
        money(F.sum("gross_revenue")).alias("gross_revenue"),
    )
    total = order_gross_revenue.agg(F.count(F.lit(1))).scalar()
    return per_band.withColumn("pct_orders", exact_ratio("orders", total, 1, num_scale=0, factor=100))


def basket_pairs(stg: Staging, min_orders: int = 20, block_size: int = 256) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` ledger orders, with lift.

    Exact and skew-safe:
    - a pair can only reach ``min_orders`` if both products do, so rarer products are dropped first;
    - an order with many products is cut into blocks of ``block_size`` products and its pairs are
      formed block against block, each block pair under its own join key, so a huge order spreads
      over many tasks instead of building all its pairs in one;
    - pair counts are summed with partial aggregation.
    """
    baskets = ledger_lines(stg).select("order_id", "product_id").distinct()
    n_orders = stg.order_ledger.agg(F.count(F.lit(1))).scalar()
    product_orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    frequent = baskets.join(product_orders.where(F.col("_orders") >= min_orders), "product_id", "inner")
    sizes = frequent.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size"))
    sized = frequent.join(sizes, "order_id", "inner")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(block_size))).cast("int")
    placed = sized.withColumn("_blocks", blocks).withColumn(
        "_block", F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int")
    )
    # each product meets every block of its order once: as the lower block against higher or
    # equal ones on the left, as the higher block on the right
    left = placed.select(
        "order_id",
        F.col("product_id").alias("_pa"),
        F.col("_block").alias("_bl"),
        F.explode(F.sequence(F.col("_block"), F.col("_blocks") - 1)).alias("_br"),
    )
    right = placed.select(
        "order_id",
        F.col("product_id").alias("_pb"),
        F.explode(F.sequence(F.lit(0), F.col("_block"))).alias("_bl"),
        F.col("_block").alias("_br"),
    )
    pairs = left.join(right, ["order_id", "_bl", "_br"], "inner").where(
        (F.col("_bl") < F.col("_br")) | (F.col("_pa") < F.col("_pb"))
    )
    ordered = pairs.select(
        F.least("_pa", "_pb").alias("product_a"), F.greatest("_pa", "_pb").alias("product_b")
    )
    counts = ordered.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    kept = counts.where(F.col("orders_together") >= min_orders)
    pa = product_orders.select(F.col("product_id").alias("product_a"), F.col("_orders").alias("orders_a"))
    pb = product_orders.select(F.col("product_id").alias("product_b"), F.col("_orders").alias("orders_b"))
    result = kept.join(pa, "product_a", "inner").join(pb, "product_b", "inner")
    return result.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (F.col("orders_together") * F.lit(n_orders).cast("double")
         / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def net_revenue_by_category(stg: Staging) -> DataFrame:
    """Net revenue per month and category, with each order's refunds shared out over its categories.

    Refunds are shared in proportion to revenue (negative revenue counts as 0), cut to whole cents; what
    is left goes to the category with the largest revenue. The window spans one order's categories.
    """
    products = stg.dim_products.groupBy("product_id").agg(F.min("category").alias("category"))
    orders = stg.order_ledger.select("order_id", "order_month", "total_refunds")
    lines = stg.raw.distinct("raw_order_items").groupBy("order_id", "product_id").agg(
        money(F.sum(F.col("quantity") * F.col("unit_price"))).alias("revenue"))
    parts = lines.join(products, "product_id", "left").groupBy("order_id", "category").agg(money(F.sum("revenue")).alias("revenue"))
    parts = parts.join(orders, "order_id", "inner")

    def cents(value) -> Column:
        return (value * 100).cast("decimal(18,0)")

    order = Window.partitionBy("order_id")
    first = F.row_number().over(order.orderBy(F.desc("revenue"), F.asc_nulls_last("category"))) == 1
    weight = cents(F.greatest(F.col("revenue"), zero_money()))
    parts = parts.withColumn("weight", weight).withColumn("is_largest", first)
    parts = parts.withColumn("weights", F.sum("weight").over(order).cast("decimal(18,0)"))
    product = cents(F.col("total_refunds")) * F.col("weight")
    share = F.when(F.col("weights") > 0, (product - product % F.col("weights")) / F.col("weights")).otherwise(0)
    parts = parts.withColumn("share", money(share.cast("decimal(36,0)") / 100))
    rest = F.when(F.col("is_largest"), F.col("total_refunds") - F.sum("share").over(order)).otherwise(0)
    parts = parts.withColumn("refunds", money(F.col("share") + rest))
    return parts.groupBy("order_month", "category").agg(
        F.count(F.lit(1)).alias("orders"),
        money(F.sum("revenue")).alias("gross_revenue"),
        money(F.sum("refunds")).alias("allocated_refunds"),
        money(F.sum(F.col("revenue") - F.col("refunds"))).alias("net_revenue"),
    )


def list_price_periods(products: DataFrame, delivered: DataFrame) -> DataFrame:
    """When each list price was in force: ``price_since`` (NULL for the first) up to ``price_until``.

    The catalogue's row is the first price (of differing rows the last by name, category and price);
    ``delivered`` are its good delivered records, of which the last of a file date counts.
    """
    first = products.groupBy("product_id").agg(
        F.max(F.struct("product_name", "category", "list_price")).alias("p")
    ).select("product_id", F.lit(None).cast("date").alias("price_since"), "p.list_price")
    later = delivered.groupBy("product_id", F.col("file_date").alias("price_since")).agg(
        F.max_by("list_price", F.struct("received_at", "line_number")).alias("list_price")
    )
    following = F.lead("price_since").over(Window.partitionBy("product_id").orderBy(F.asc_nulls_first("price_since")))
    return first.unionByName(later).withColumn("price_until", following)


def price_divergence_on_order_date(orders: DataFrame, lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Order lines sold away from the list price that was in force on their order date.

    Prices grow with the catalogue, not with orders, so the join on the product is left to Spark: it
    broadcasts them where they are small and splits the best seller's partition where they are not.
    """
    dated = lines.distinct().join(orders.groupBy("order_id").agg(F.min("order_date").alias("order_date")), "order_id", "inner")
    in_force = (
        (dated["product_id"] == periods["product_id"])
        & (periods["price_since"].isNull() | (periods["price_since"] <= dated["order_date"]))
        & (periods["price_until"].isNull() | (dated["order_date"] < periods["price_until"]))
        & (dated["unit_price"] != periods["list_price"])
    )
    return dated.join(periods, in_force, "inner").select(
        "order_item_id", "order_id", dated["product_id"], "order_date", F.col("unit_price").alias("sold_price"),
        "list_price", "price_since", money(F.col("unit_price") - F.col("list_price")).alias("price_diff"),
    )
