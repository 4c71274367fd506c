"""Reports as CSV files whose lines stand in a fixed order."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators import marts, metrics
from orderlens.operators.staging import Staging


def sorted_reports(stg: Staging) -> dict[str, tuple[DataFrame, list[Column]]]:
    """The reports that are read in order, each with its sort keys."""
    by_category = metrics.gross_revenue_by_category(stg.category_lines)
    return {
        "net_revenue_by_month": (metrics.net_revenue_by_month(stg.order_ledger), [F.asc("order_month")]),
        "new_customers_by_month": (metrics.new_customers_by_month(stg.first_valid_order), [F.asc("order_month")]),
        "gross_revenue_by_category": (by_category, [F.desc("gross_revenue"), F.asc("category")]),
        "daily_revenue": (marts.daily_revenue(stg.order_ledger), [F.asc("order_date")]),
        "monthly_revenue": (marts.monthly_revenue(stg.order_ledger, stg.category_lines), [F.asc("order_month")]),
        "fact_orders": (marts.fact_orders(stg), [F.asc("order_date"), F.asc("order_id")]),
    }


def csv_line(frame: DataFrame) -> Column:
    """A row as one CSV record: NULL is an empty field, and only text that needs quotes has them."""

    def field(f: T.StructField) -> Column:
        value = F.col(f.name).cast("string")
        if isinstance(f.dataType, T.StringType):
            quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
            value = F.when((value == "") | value.rlike('[,"\\n\\r]'), quoted).otherwise(value)
        return F.coalesce(value, F.lit(""))

    return F.concat_ws(",", *map(field, frame.schema.fields))


def export_in_order(frame: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """Write ``frame`` as CSV files under ``folder``/csv, to be read by file name; return its numbered lines.

    Spark sorts by ranges, so each task holds consecutive rows. A row's number is its place in its task plus
    the rows of the tasks before, of which there is one count each: no task sees all rows.
    """
    spark = frame.sparkSession
    # The second part of monotonically_increasing_id is the place within the task.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    # Only the sort keys and the finished lines are sorted, not all columns.
    lines = frame.select(csv_line(frame).alias("line")).orderBy(*order)
    rows = lines.select("line", F.spark_partition_id().alias("task"), place.alias("place"))
    path = os.path.join(folder, "lines")
    rows.write.option("compression", "zstd").parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    sizes = rows.groupBy("task").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("task")) - F.col("size")
    numbered = rows.join(F.broadcast(sizes.select("task", before.alias("before"))), "task")
    numbered = numbered.select((F.col("before") + F.col("place") + 2).cast("bigint").alias("line_number"), "line")
    header = spark.range(1).select(F.lit(1).cast("bigint").alias("line_number"), F.lit(",".join(frame.columns)).alias("line"))
    lines = header.unionByName(numbered)
    lines.orderBy("line_number").select("line").write.text(os.path.join(folder, "csv"))
    return lines


def export_reports_in_order(stg: Staging, folder: str) -> DataFrame:
    """Export the sorted reports, each under its name in ``folder``; returns all their numbered lines."""
    exported = [
        export_in_order(frame, order, os.path.join(folder, name)).select(F.lit(name).alias("report"), "line_number", "line")
        for name, (frame, order) in sorted_reports(stg).items()
    ]
    return reduce(DataFrame.unionByName, exported)
