"""Ordered exports, lasting views, dated prices and explained restatements against plainer versions."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
from collections import Counter, defaultdict
from decimal import Decimal

from orderlens import jobs
from orderlens.operators import metrics, products, timeseries
from orderlens.operators.staging import Staging
from orderlens.plans import exports, views
from orderlens.sources.tables import RawTables

from compare import rows_of

AS_OF = dt.date(2026, 1, 1)


def test_views_equal_the_jobs_of_their_names(spark, odd, tmp_path):
    spark.sql("CREATE DATABASE lasting_views")
    raw = RawTables.load(spark, odd)
    views.replace_stored_tables(spark, raw.by_name(), str(tmp_path / "it's stored"), "lasting_views")
    names = views.define_views(spark, "lasting_views", AS_OF)
    assert len(names) == 19
    later = spark.newSession()
    for name in names:
        view, job = later.table(f"lasting_views.{name}"), getattr(jobs, name)(spark, odd)
        assert view.columns == job.columns
        assert Counter(rows_of(view)) == Counter(rows_of(job)), name
    views.replace_stored_tables(spark, {n: f.limit(0) for n, f in raw.by_name().items()}, str(tmp_path), "lasting_views")
    assert spark.newSession().table("lasting_views.fact_orders").count() == 0


def test_views_follow_the_replaced_tables(spark, sf001):
    counts = {r.relation: r for r in jobs.views_for_later_sessions(spark, sf001, database="followed").collect()}
    stored = Staging(RawTables.from_catalog(spark, "followed"))
    assert len(counts) == 19
    assert counts["valid_orders"].rows_before == jobs.valid_orders(spark, sf001).count()
    assert counts["valid_orders"].rows_after == stored.valid_orders.count() > counts["valid_orders"].rows_before
    assert counts["dim_products"].rows_after == stored.dim_products.count()


def test_exported_files_read_in_line_order(spark, odd, tmp_path):
    lines = jobs.export_reports_in_order(spark, odd, str(tmp_path)).collect()
    by_report = defaultdict(dict)
    for row in lines:
        by_report[row.report][row.line_number] = row.line
    for report, numbered in by_report.items():
        assert sorted(numbered) == list(range(1, len(numbered) + 1))
        want = "".join(numbered[k] + "\n" for k in sorted(numbered))
        files = sorted(glob.glob(f"{tmp_path}/{report}/csv/part-*"))
        assert "".join(open(f, encoding="utf-8", newline="").read() for f in files) == want
    orders = list(csv.DictReader(io.StringIO("\n".join(v for _, v in sorted(by_report["fact_orders"].items())))))
    keys = [(r["order_date"], r["order_id"]) for r in orders]
    assert keys == sorted(keys) and len(keys) == jobs.fact_orders(spark, odd).count()
    revenue = [float(r["gross_revenue"]) for r in csv.DictReader(io.StringIO("\n".join(v for _, v in sorted(by_report["gross_revenue_by_category"].items()))))]
    assert revenue == sorted(revenue, reverse=True)


def test_csv_fields_and_empty_report(spark, tmp_path):
    made = spark.createDataFrame([("", None, True), ('say "a", b', dt.date(2025, 1, 2), False), (" x ", None, None)], "t string, d date, b boolean")
    assert [r[0] for r in made.select(exports.csv_line(made)).collect()] == ['"",,true', '"say ""a"", b",2025-01-02,false', " x ,,"]
    empty = exports.export_in_order(made.limit(0), [made["t"]], str(tmp_path))
    assert [tuple(r) for r in empty.collect()] == [(1, "t,d,b")]


def test_restatements_add_up_to_the_change_of_each_month(spark, sf001):
    found = defaultdict(int)
    for row in jobs.explain_revenue_restatements(spark, sf001).collect():
        found[row.order_month] += row.revenue_change
    current = jobs.tables_after_deliveries(spark, sf001, jobs.scratch_path(spark, "restated"))
    before, after = (
        dict(metrics.net_revenue_by_month(ledger).select("order_month", "net_revenue").collect())
        for ledger in (jobs.order_ledger(spark, sf001), Staging(current).order_ledger)
    )
    changes = {m: after.get(m, 0) - before.get(m, 0) for m in before | after}
    assert {m: c for m, c in found.items() if c} == {m: c for m, c in changes.items() if c}


def test_reasons_of_restatements(spark):
    columns = "order_id string, order_month string, gross_revenue decimal(38,2), total_refunds decimal(38,2), net_revenue decimal(38,2)"

    def ledger(*rows):
        return spark.createDataFrame([(i, m, *(Decimal(x) for x in (g, r, g - r))) for i, m, g, r in rows], columns)

    before = ledger(("same", "2025-01", 5, 0), ("moved", "2025-01", 7, 1), ("both", "2025-01", 10, 0), ("lost", "2025-02", 4, 0))
    after = ledger(("same", "2025-01", 5, 0), ("moved", "2025-02", 7, 2), ("both", "2025-01", 12, 3), ("new", "2025-03", 1, 0), ("gained", "2025-03", 2, 0))
    known = spark.createDataFrame([(x,) for x in ("same", "moved", "both", "lost", "gained", "gained")], "order_id string")
    rows = {tuple(r) for r in timeseries.explain_revenue_restatements(before, after, known).collect()}
    assert rows == {
        ("2025-01", "moved", 1, -6), ("2025-02", "moved", 1, 5), ("2025-01", "items", 1, 2), ("2025-01", "refunds", 1, -3),
        ("2025-02", "lost", 1, -4), ("2025-03", "new", 1, 1), ("2025-03", "gained", 1, 2),
    }


def test_price_in_force_on_the_order_date(spark):
    catalogue = spark.createDataFrame([("p", "a", "c", 10), ("q", "b", "c", None)], "product_id string, product_name string, category string, list_price int")
    day = lambda d: dt.date(2026, 1, d)
    delivered = [("p", day(3), 1, 1, 12), ("p", day(3), 1, 2, 11), ("p", day(5), 1, 1, None), ("q", day(4), 1, 1, 7)]
    delivered = spark.createDataFrame(delivered, "product_id string, file_date date, received_at int, line_number int, list_price int")
    orders = spark.createDataFrame([(str(d), day(d)) for d in range(1, 7)], "order_id string, order_date date")
    lines = spark.createDataFrame([(f"{p}{d}", str(d), p, 10) for d in range(1, 7) for p in "pqr"] * 2, "order_item_id string, order_id string, product_id string, unit_price int")
    found = products.price_divergence_on_order_date(orders, lines, products.list_price_periods(catalogue, delivered))
    assert sorted((r.order_item_id, r.list_price, r.price_since, int(r.price_diff)) for r in found.collect()) == [
        ("p3", 11, day(3), -1), ("p4", 11, day(3), -1), ("q4", 7, day(4), 3), ("q5", 7, day(4), 3), ("q6", 7, day(4), 3),
    ]
