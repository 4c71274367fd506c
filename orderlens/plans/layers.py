"""Build and publish whole layers: every reporting relation, month-partitioned marts, incremental
refresh of the months that new deliveries can change, and deduplicated raw copies.

Shared staging frames are written once and read back, so the two dozen relations built on them do
not recompute the ledger; each written table is the lineage cut for what follows.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import marts, metrics, quality
from orderlens.operators.staging import Staging
from orderlens.sources.schemas import RAW_SCHEMAS, REQUIRED
from orderlens.sources.tables import RawTables, stored_by_order

class MissingRequiredValues(ValueError):
    """A column the source declares NOT NULL holds NULLs."""


def check_required(raw: RawTables) -> None:
    """Fail before anything is written when a required column holds NULLs (one scan per table)."""
    problems = []
    for table, columns in REQUIRED.items():
        counts = raw.raw(table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
        problems += [f"{table}.{c}: {counts[c]}" for c in columns if counts[c]]
    if problems:
        raise MissingRequiredValues("NULL in required columns: " + ", ".join(problems))


def shared_staging(raw: RawTables, folder: str) -> Staging:
    """Staging relations that read their shared frames from tables written under ``folder``.

    The tables of orders are written once in buckets by order, and so are the valid orders. What is joined or
    summed by order then needs no shuffle of its own.
    """
    folder = os.path.join(folder, "_staging")
    stg = Staging(raw.stored_by_order(folder))
    stg.__dict__["valid_orders"] = stored_by_order(stg.valid_orders, os.path.join(folder, "valid_orders"))
    # Summed by order before the lines are written, while they are still in order of the buckets.
    stg.primary_category_by_order
    for names in (("first_valid_order", "category_lines"), ("ledger_full",)):
        paths = {name: os.path.join(folder, name) for name in names}
        write_all({name: (getattr(stg, name), path) for name, path in paths.items()}, compression="zstd")
        for name, path in paths.items():
            stg.__dict__[name] = raw.spark.read.parquet(path)
    return stg


def reporting_relations(stg: Staging, as_of: dt.date | None) -> dict[str, DataFrame]:
    """Every published relation by name, without the summary of the quality checks."""
    net = metrics.net_revenue_by_month(stg.order_ledger)
    new = metrics.new_customers_by_month(stg.first_valid_order)
    by_category = metrics.gross_revenue_by_category(stg.category_lines)
    return {
        "dim_products": stg.dim_products,
        "payments_captured": stg.payments_captured,
        "valid_orders": stg.valid_orders,
        "order_gross_revenue": stg.order_gross_revenue,
        "order_refunds": stg.order_refunds,
        "net_revenue_by_month": net,
        "new_customers_by_month": new,
        "gross_revenue_by_category": by_category,
        "avg_ticket": metrics.avg_ticket(stg.order_gross_revenue),
        **{name: check(stg) for name, check in quality.FINDING_CHECKS.items()},
        "daily_revenue": marts.daily_revenue(stg.order_ledger),
        "monthly_revenue": marts.monthly_revenue(stg.order_ledger, stg.category_lines),
        "customer_orders_summary": marts.customer_orders_summary(stg, as_of),
        "fact_orders": marts.fact_orders(stg),
        "report_totals": metrics.report_totals(net, new),
        "category_share": metrics.category_share(by_category),
        "refund_ratio_by_month": metrics.refund_ratio_by_month(net),
        "customer_conversion": metrics.customer_conversion(stg.raw.customers, stg.first_valid_order),
        "order_value_range": metrics.order_value_range(stg.order_gross_revenue),
        "category_breadth": metrics.category_breadth(stg.category_lines),
    }


def publish_reporting_layers(raw: RawTables, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Check inputs, write every relation as a table under ``folder`` and publish it as a view.

    Returns one row per relation with its row count, read from the written tables.
    """
    check_required(raw)
    spark = raw.spark
    stg = shared_staging(raw, folder)
    relations = reporting_relations(stg, as_of)
    write_all({name: (df, os.path.join(folder, name)) for name, df in relations.items()})
    # Counted from what the checks have written, so that no check runs twice.
    found = {name: spark.read.parquet(os.path.join(folder, name)) for name in quality.FINDING_CHECKS}
    relations["dq_summary"] = quality.dq_summary(stg, found)
    write_all({"dq_summary": (relations["dq_summary"], os.path.join(folder, "dq_summary"))})
    counts = []
    for name in relations:
        table = spark.read.parquet(os.path.join(folder, name))
        table.createOrReplaceTempView(name)
        counts.append(table.agg(F.lit(name).alias("relation"), F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


# Independent writes submitted together; each is its own Spark job and they share the executors.
CONCURRENT_WRITES = 4


def write_all(outputs: dict[str, tuple[DataFrame, str]], partition_by: str | None = None,
              compression: str = "snappy") -> None:
    """Write several relations at once (overwrite); an error in any write is raised."""
    def write(item):
        df, path = item
        writer = df.write.mode("overwrite").option("compression", compression)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        list(pool.map(write, outputs.values()))


# Month-partitioned marts ------------------------------------------------------------------------

MART_NAMES = ("daily_revenue", "monthly_revenue", "fact_orders")


def mart_frames(stg: Staging) -> dict[str, DataFrame]:
    return {
        "daily_revenue": marts.daily_revenue(stg.order_ledger),
        "monthly_revenue": marts.monthly_revenue(stg.order_ledger, stg.category_lines),
        "fact_orders": marts.fact_orders(stg),
    }


def write_marts(stg: Staging, folder: str, months: DataFrame | None = None) -> None:
    """Write the marts partitioned by order_month.

    Without ``months`` each mart is replaced whole. With ``months`` only those month partitions
    are rewritten (dynamic partition overwrite); the others are left untouched.
    """
    frames = mart_frames(stg)
    if months is None:
        write_all({name: (df, os.path.join(folder, name)) for name, df in frames.items()}, "order_month")
        return
    for name, df in frames.items():
        changed = df.join(months, "order_month", "left_semi")
        (changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("order_month").parquet(os.path.join(folder, name)))


def read_mart(spark: SparkSession, folder: str, name: str, columns: list[str]) -> DataFrame:
    """A written mart with its columns in query order."""
    return spark.read.parquet(os.path.join(folder, name)).select(*columns)


def materialize_marts_by_month(raw: RawTables, folder: str) -> DataFrame:
    """Write the daily, monthly and order marts partitioned by order_month, replacing earlier
    contents; returns row counts per (mart, order_month) read from the written tables."""
    stg = shared_staging(raw, folder)
    write_marts(stg, folder)
    return mart_month_counts(raw.spark, folder)


def mart_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    counts = [
        spark.read.parquet(os.path.join(folder, name)).groupBy("order_month").agg(
            F.lit(name).alias("mart"), F.count(F.lit(1)).alias("row_count")
        )
        for name in MART_NAMES
    ]
    return reduce(DataFrame.unionByName, counts).select("mart", "order_month", "row_count")


def changed_customers(before: Staging, after: Staging) -> DataFrame:
    """Ids of customers whose name, sign-up date or country differs after the merge; all were NULL for new ones."""
    attributes = ["customer_name", "signup_date", "country"]
    old = before.customer_profile.select("customer_id", *[F.col(c).alias(f"old_{c}") for c in attributes])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in attributes])
    return after.customer_profile.join(old, "customer_id", "left").where(~same).select("customer_id")


def months_to_refresh(before: Staging, after: Staging, touched_orders: DataFrame) -> DataFrame:
    """Months whose mart rows can change after touched orders and changed customers.

    A touched order's months are its order month before and after the merge. First purchases and
    previous-month values reach forward, so every month from the earliest touched month onward
    that has ledger rows before or after is listed. The order mart also shows customer values, so every
    month with an order of a changed customer is listed, however early.
    """
    def month_of(orders: DataFrame) -> DataFrame:
        return orders.join(touched_orders, "order_id", "left_semi").select(
            F.date_format("order_date", "yyyy-MM").alias("order_month"))

    touched_months = month_of(before.raw.distinct("raw_orders")).unionByName(month_of(after.raw.orders))
    earliest = touched_months.agg(F.min("order_month")).scalar()
    columns = ["order_month", "customer_id"]
    buyers = before.order_ledger.select(*columns).unionByName(after.order_ledger.select(*columns)).distinct()
    of_changed = buyers.join(changed_customers(before, after), "customer_id", "left_semi")
    later = buyers.where(F.col("order_month") >= earliest)
    return later.select("order_month").unionByName(of_changed.select("order_month")).distinct()


def refresh_marts(before: Staging, after: Staging, touched_orders: DataFrame, folder: str) -> DataFrame:
    """Rewrite only the month partitions that can change; returns those months.

    Overwriting by partition leaves a month alone that has no rows any more, so such months are written
    as empty partitions one by one.
    """
    months = months_to_refresh(before, after, touched_orders)
    months = months.checkpoint(eager=True)
    write_marts(after, folder, months)
    # One row per month: bounded by the calendar.
    gone = months.join(after.order_ledger.select("order_month").distinct(), "order_month", "left_anti").collect()
    for name, frame in mart_frames(after).items() if gone else ():
        empty = after.raw.spark.createDataFrame([], frame.drop("order_month").schema)
        for row in gone:
            empty.write.mode("overwrite").parquet(os.path.join(folder, name, f"order_month={row.order_month}"))
    return months


def deduplicate_raw_tables(raw: RawTables, folder: str) -> DataFrame:
    """Write each raw table without exact repeated rows under ``folder`` and report per table the
    rows, distinct rows, removed copies and ids that still have differing rows."""
    for name in RAW_SCHEMAS:
        raw.distinct(name).write.mode("overwrite").parquet(os.path.join(folder, name))
    return quality.table_counts(raw)
