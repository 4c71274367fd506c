"""Jobs over the tables of orders move and hold only what they must."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens import jobs
from orderlens.operators import quality
from orderlens.plans import exports, layers, views
from orderlens.sources import csv_files, ingest
from orderlens.sources.tables import RawTables


def plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_stored_staging_sums_by_order_without_a_shuffle(spark, sf001, tmp_path):
    stg = layers.shared_staging(RawTables.load(spark, sf001), str(tmp_path))
    for frame in (stg.valid_orders, stg.item_totals, stg.order_refunds, stg.payment_methods_by_order, stg.order_gross_revenue):
        assert "Exchange hashpartitioning(order_id" not in plan(frame)
    assert stg.order_refunds.count() == jobs.order_refunds(spark, sf001).count()


def test_summary_counts_written_findings(spark, sf001):
    found = {name: spark.range(k) for k, name in enumerate(quality.FINDING_CHECKS)}
    summary = quality.dq_summary(jobs.staging(spark, sf001), found)
    assert {r.check_name: r.findings for r in summary.collect()} == {name: k for k, name in enumerate(quality.FINDING_CHECKS)}


def test_exported_lines_are_numbered_without_a_shuffle(spark, tmp_path):
    lines = exports.export_in_order(spark.range(100), ["id"], str(tmp_path))
    assert "SortMergeJoin" not in plan(lines)
    assert sorted(tuple(r) for r in lines.collect()) == [(1, "id"), *((k + 2, str(k)) for k in range(100))]


def test_parts_of_ingested_tables_are_written_by_several_tasks(spark, sf001, tmp_path):
    raw = RawTables.load(spark, sf001)
    store = ingest.ingest_until_done(raw.landing_rows(), str(tmp_path))
    ingest.publish_ingested(store, raw, parts=2)
    assert len(list(tmp_path.glob("tables/raw_order_items/version=*/part=0/*.parquet"))) > 1
    merged = ingest.ingested_table(store, raw.order_items, "order_items")
    stored = ingest.current_raw_table(spark, store.path("tables"), "raw_order_items")
    assert stored.count() == stored.distinct().count() == merged.count()
    # Reports count copies once themselves, so appended tables are not shuffled to find them.
    assert "Aggregate" not in plan(jobs.tables_after_ingest(raw, store).refunds.select("refund_id")).split("Union")[0]


def test_views_sum_by_order_without_a_shuffle(spark, sf001, tmp_path):
    spark.sql("CREATE DATABASE views_by_order")
    views.replace_stored_tables(spark, RawTables.load(spark, sf001).by_name(), str(tmp_path), "views_by_order")
    # A temporary view of the same name does not get into the lasting ones.
    spark.range(1).createOrReplaceTempView("order_refunds")
    views.define_views(spark, "views_by_order")
    spark.catalog.dropTempView("order_refunds")
    assert "Exchange" not in plan(spark.table("views_by_order.order_refunds"))


def test_columns_are_profiled_one_by_one(spark):
    made = spark.createDataFrame([("b", None), ("a", 2), ("a", 2), (None, 10)], "t string, n int")
    found = csv_files.profile_columns(made, "made")
    assert "Generate" not in plan(found) and "Expand" not in plan(found)
    assert [tuple(r) for r in found.orderBy("position").collect()] == [
        ("made", 1, "t", 4, 1, 2, "a", "b"), ("made", 2, "n", 4, 1, 2, "2", "10")]
    assert [tuple(r)[3:] for r in csv_files.profile_columns(made.limit(0), "made").collect()] == [(0, 0, 0, None, None)] * 2
