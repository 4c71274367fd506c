"""Customer behaviour: cohorts, repeat buyers, geography, new against returning revenue, RFM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import exact_ratio, money, month_key, zero_money
from orderlens.session import ensure_checkpoint_dir


def _active_months(valid_orders: DataFrame) -> DataFrame:
    """Distinct (buyer, month) pairs with a valid order."""
    return valid_orders.select("customer_id", "order_month").distinct()


def cohort_retention(valid_orders: DataFrame, first_valid_order: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort active in each later month (0 = the cohort month)."""
    cohorts = first_valid_order.select("customer_id", F.col("first_order_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = _active_months(valid_orders).join(cohorts, "customer_id", "inner")
    offset = F.months_between(F.to_date("order_month", "yyyy-MM"), F.to_date("cohort_month", "yyyy-MM"))
    counts = active.groupBy("cohort_month", offset.cast("bigint").alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return counts.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        "months_since_first",
        "cohort_size",
        "active_customers",
        exact_ratio("active_customers", "cohort_size", 1, num_scale=0, factor=100).alias("retention_pct"),
    )


def customer_lifetime_value_by_cohort(valid_orders: DataFrame, first_valid_order: DataFrame, ledger: DataFrame) -> DataFrame:
    """Cumulative net revenue per buyer of each first-purchase cohort, month by month.

    Each cohort has a row for every calendar month from its own to the latest month with a valid order.
    Buyers whose orders have no lines count in the cohort's size. Refunds count in the order's month.
    """
    sizes = first_valid_order.groupBy(F.col("first_order_month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    latest = F.to_date(valid_orders.agg(F.max("order_month")).scalar(), "yyyy-MM")
    months = F.sequence(F.to_date("cohort_month", "yyyy-MM"), latest, F.expr("INTERVAL 1 MONTH"))
    calendar = sizes.select("cohort_month", "cohort_size", F.posexplode(months).alias("_at", "_month")).select(
        "cohort_month",
        F.col("_at").cast("bigint").alias("months_since_first"),
        "cohort_size",
        month_key("_month").alias("order_month"),
    )
    revenue = ledger.groupBy(month_key("first_order_date").alias("cohort_month"), "order_month").agg(
        money(F.sum("net_revenue")).alias("_net")
    )
    upto = Window.partitionBy("cohort_month").orderBy("months_since_first").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    values = calendar.join(revenue, ["cohort_month", "order_month"], "left").select(
        "cohort_month", "months_since_first", "cohort_size", F.coalesce("_net", zero_money()).alias("net_revenue")
    ).withColumn("cumulative_net_revenue", money(F.sum("net_revenue").over(upto)))
    return values.withColumn("lifetime_value", exact_ratio("cumulative_net_revenue", "cohort_size", 2))


def repeat_purchase_rate_by_month(valid_orders: DataFrame, first_valid_order: DataFrame) -> DataFrame:
    """Per month: buyers, and how many had first bought in an earlier month."""
    active = _active_months(valid_orders).join(
        first_valid_order.select("customer_id", "first_order_month"), "customer_id", "inner"
    )
    counts = active.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("first_order_month") < F.col("order_month")).alias("returning_buyers"),
    )
    return counts.select(
        "order_month",
        "buyers",
        "returning_buyers",
        (F.col("buyers") - F.col("returning_buyers")).alias("new_buyers"),
        exact_ratio("returning_buyers", "buyers", 1, num_scale=0, factor=100).alias("returning_pct"),
    )


def revenue_by_country_month(ledger: DataFrame, customer_country: DataFrame) -> DataFrame:
    """Net revenue and buyers per stored country and order month; unknown buyers fall in NULL."""
    rows = ledger.join(customer_country, "customer_id", "left")
    return rows.groupBy("country", "order_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money(F.sum("gross_revenue")).alias("gross_revenue"),
        money(F.sum("total_refunds")).alias("total_refunds"),
        money(F.sum("net_revenue")).alias("net_revenue"),
        F.countDistinct("customer_id").alias("total_customers"),
    )


def country_category_revenue(category_lines: DataFrame, customer_country: DataFrame) -> DataFrame:
    """Orders, units and item revenue per stored country and category."""
    rows = category_lines.join(customer_country, "customer_id", "left")
    return rows.groupBy("country", "category").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        money(F.sum("line_revenue")).alias("gross_revenue"),
    )


def new_vs_returning_revenue_by_month(ledger: DataFrame) -> DataFrame:
    """Monthly revenue of first-purchase-day orders against all other orders."""
    kind = F.when(F.col("is_new_customer"), F.lit("new")).otherwise(F.lit("returning"))
    return ledger.groupBy("order_month", kind.alias("customer_type")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        money(F.sum("gross_revenue")).alias("gross_revenue"),
        money(F.sum("net_revenue")).alias("net_revenue"),
    )


def count_strictly_below(df: DataFrame, value: str, out: str, *, descending: bool = False,
                         buckets: int = 64) -> DataFrame:
    """Add ``out``: how many rows of ``df`` have a value strictly below (or above) their own.

    Exact, and no task sees all rows: rows are first counted per distinct value; approximate
    quantiles of the values cut them into ``buckets`` ranges (equal values always share one);
    per-bucket totals (one row per bucket) give each bucket its offset, and a window inside each
    bucket adds the counts of smaller values.
    """
    key = F.col(value) if not descending else -F.col(value)
    counts = df.groupBy(key.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = counts.agg(F.percentile_approx("_v", fractions, 1000)).scalar()
    bucketed = counts.withColumn("_bounds", bounds).withColumn(
        "_b", F.size(F.filter("_bounds", lambda b: b < F.col("_v")))).drop("_bounds")
    before = Window.partitionBy("_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    per_bucket = bucketed.groupBy("_b").agg(F.sum("_n").alias("_bucket_n"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_b", F.coalesce(F.sum("_bucket_n").over(earlier), F.lit(0)).alias("_offset"))
    ranks = local.join(offsets, "_b", "inner").select(
        "_v", (F.col("_local") + F.col("_offset")).cast("bigint").alias(out)
    )
    return df.join(ranks, key == F.col("_v"), "inner").drop("_v")


def rfm_quintile_scores(summary: DataFrame) -> DataFrame:
    """Score buyers 1 to 5 on recency, frequency and monetary value; equal values score equal.

    r = 1 + floor(5a/N) with a the buyers with strictly larger recency; f and m use buyers with
    strictly smaller frequency and monetary value.
    """
    buyers = summary.where(F.col("total_valid_orders") > 0).select(
        "customer_id", "rfm_recency_days", "rfm_frequency", "rfm_monetary"
    )
    # Cut the lineage once: the three ranks and the total all read the same buyers.
    ensure_checkpoint_dir(buyers.sparkSession)
    buyers = buyers.checkpoint(eager=True)
    ranked = count_strictly_below(buyers, "rfm_recency_days", "_a", descending=True)
    ranked = count_strictly_below(ranked, "rfm_frequency", "_b")
    ranked = count_strictly_below(ranked, "rfm_monetary", "_c")
    total = buyers.agg(F.count(F.lit(1))).scalar()

    def score(c):
        return (F.floor(F.col(c) * 5 / total) + 1).cast("int")

    scored = ranked.select(
        "customer_id",
        "rfm_recency_days",
        "rfm_frequency",
        "rfm_monetary",
        score("_a").alias("r_score"),
        score("_b").alias("f_score"),
        score("_c").alias("m_score"),
    )
    return scored.withColumn(
        "rfm_segment",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")),
    )


def active_buyers_by_day(valid_orders: DataFrame, windows: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Exact number of different buyers in the last days, for every calendar day.

    A purchase keeps its buyer active until the window ends or the buyer's next purchase takes over. So
    each purchase day adds one buyer on its day and takes one away on a later day, and the running sum of
    these changes is the count: no window of days is ever gathered.
    """
    days = valid_orders.select("customer_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    days = days.withColumn("following", following)
    names = [f"buyers_{w}d" for w in windows]
    ends = [F.least("following", F.date_add("order_date", w)) for w in windows]

    def change(day, values) -> Column:
        return F.struct(day.alias("order_date"), *(v.cast("bigint").alias(n) for n, v in zip(names, values, strict=True)))

    entered = change(F.col("order_date"), [F.lit(1)] * len(windows))
    left = [change(end, [F.lit(-1 if k == at else 0) for k in range(len(windows))]) for at, end in enumerate(ends)]
    changes = days.select(F.explode(F.array(entered, *left)).alias("c")).groupBy("c.order_date").agg(*(F.sum(f"c.{n}").alias(n) for n in names))
    span = days.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where(F.col("first").isNotNull())
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("order_date"))
    # One row per calendar day from here on.
    so_far = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(changes, "order_date", "left").select(
        "order_date", *(F.sum(F.coalesce(n, F.lit(0))).over(so_far).cast("bigint").alias(n) for n in names)
    )
