"""Layer jobs, approximate reports and models.

Layers are checked by reading written tables back; approximate reports against exact values with
the allowed error; models by held-out quality and stable shapes.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import approx
from orderlens.plans import layers
from orderlens.sources.tables import RawTables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_incremental_refresh_equals_full_rebuild(spark, sf001):
    folder = tempfile.mkdtemp(prefix="marts-")
    months = {r.order_month for r in jobs.incremental_mart_refresh(spark, sf001, folder).collect()}
    assert months
    store = jobs._ingest.IngestStore(spark, os.path.join(folder, "_ingest"))
    after = jobs.Staging(jobs.tables_after_ingest(RawTables.load(spark, sf001), store))
    full = tempfile.mkdtemp(prefix="marts-full-")
    layers.write_marts(after, full)
    for name, df in layers.mart_frames(after).items():
        refreshed = layers.read_mart(spark, folder, name, df.columns)
        rebuilt = layers.read_mart(spark, full, name, df.columns)
        assert rows(refreshed) == rows(rebuilt), name
    assert min(months) >= "2024-01"


def test_refresh_rewrites_changed_customers_months_and_empties_lost_ones(spark, sf001, tmp_path):
    folder = str(tmp_path)
    raw = RawTables.load(spark, sf001)
    before = jobs.Staging(raw)
    layers.write_marts(before, folder)
    first = before.order_ledger.join(raw.customers, "customer_id", "left_semi").orderBy("order_date", "order_id").first()
    renamed = F.when(F.col("customer_id") == first.customer_id, "Someone Else").otherwise(F.col("customer_name"))
    last = F.date_format("order_date", "yyyy-MM") == "2025-12"
    after = jobs.Staging(RawTables.from_frames(raw.by_name() | {
        "raw_customers": raw.customers.withColumn("customer_name", renamed), "raw_orders": raw.orders.where(~last)}))
    files = lambda: {str(f.relative_to(tmp_path)) for f in tmp_path.glob("*/order_month=*/*.parquet")}
    old = files()
    months = {r.order_month for r in layers.refresh_marts(before, after, raw.orders.where(last).select("order_id"), folder).collect()}
    bought = before.order_ledger.where(F.col("customer_id") == first.customer_id).select("order_month").distinct()
    assert months == {r.order_month for r in bought.collect()} | {"2025-12"}
    assert {f for f in old if f.split("order_month=")[1][:7] not in months} == old & files()
    for name, df in layers.mart_frames(after).items():
        assert rows(layers.read_mart(spark, folder, name, df.columns)) == rows(df), name


def test_published_relations_equal_their_queries(spark, sf001):
    folder = tempfile.mkdtemp(prefix="published-")
    counts = {r.relation: r.row_count for r in jobs.publish_reporting_layers(spark, sf001, folder).collect()}
    assert len(counts) == 26
    for name in ("monthly_revenue", "fact_orders", "dq_summary", "customer_orders_summary"):
        written = spark.read.parquet(os.path.join(folder, name))
        assert rows(written) == rows(getattr(jobs, name)(spark, sf001)), name
        assert counts[name] == written.count()
    assert spark.table("fact_orders").count() == counts["fact_orders"]


def test_deduplicated_copies(spark, odd):
    folder = tempfile.mkdtemp(prefix="dedup-")
    report = {r.table_name: r for r in jobs.deduplicate_raw_tables(spark, odd, folder).collect()}
    for name, r in report.items():
        written = spark.read.parquet(os.path.join(folder, name))
        assert written.count() == r.distinct_rows == written.distinct().count()
        assert r.removed_rows == r.rows - r.distinct_rows
    assert sum(r.removed_rows for r in report.values()) > 0


def test_approx_distinct_buyers_within_five_percent(spark, sf001):
    stg = jobs.staging(spark, sf001)
    exact = {r.order_month: r.n for r in stg.valid_orders.groupBy("order_month").agg(
        F.countDistinct("customer_id").alias("n")).collect()}
    est = {r.order_month: r.approx_buyers for r in approx.approx_distinct_buyers_by_month(stg.valid_orders).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_within_rank_error(spark, sf001):
    stg = jobs.staging(spark, sf001)
    values = {}
    for r in stg.order_ledger.select("order_month", "gross_revenue").collect():
        values.setdefault(r.order_month, []).append(float(r.gross_revenue))
    for r in approx.approx_order_value_quantiles(stg.order_ledger).collect():
        sorted_values = sorted(values[r.order_month])
        n = len(sorted_values)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert got in sorted_values[lo - 1:hi], (r.order_month, q)


def test_heavy_hitters(spark, sf001):
    result = {r.product_id: r for r in jobs.approx_top_products(spark, sf001).collect()}
    lines = jobs.products.ledger_lines(jobs.staging(spark, sf001)).where("quantity > 0")
    units = {r.product_id: r.u for r in lines.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    for pid, u in units.items():
        if u >= 0.01 * total:
            assert pid in result
            assert abs(result[pid].est_units - u) <= 0.001 * total
        if u < 0.009 * total:
            assert pid not in result


def test_segments_and_forecast_shapes(spark, sf001):
    seg = jobs.cluster_customers_rfm(spark, sf001)
    buyers = jobs.customer_orders_summary(spark, sf001).where("total_valid_orders > 0").count()
    assert seg.count() == buyers == seg.select("customer_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} == {1, 2, 3, 4, 5}
    fc = jobs.forecast_monthly_net_revenue(spark, sf001).collect()
    future = [r for r in fc if r.is_forecast]
    assert len(future) == 3 and all(r.forecast is not None and math.isfinite(r.forecast) for r in future)
    assert max(r.order_month for r in fc if not r.is_forecast) < min(r.order_month for r in future)


def test_publish_checks_required_columns_before_writing(spark, sf001):
    raw = RawTables.load(spark, sf001)
    # a made-up order row without its required customer id
    broken = raw.orders.unionByName(
        spark.createDataFrame([("O-missing", None, None, "placed", None)], raw.orders.schema))
    frames = {**raw.by_name(), "raw_orders": broken}
    folder = tempfile.mkdtemp(prefix="published-")
    with pytest.raises(layers.MissingRequiredValues) as err:
        layers.publish_reporting_layers(RawTables.from_frames(frames), folder)
    assert "raw_orders.customer_id: 1" in str(err.value) and "raw_orders.order_date: 1" in str(err.value)
    assert os.listdir(folder) == []
