"""A 75-row fixture whose published business figures are known: monthly revenue, new customers,
category mix, ticket, conversion and one finding per quality check.

The rows are made up for the test; they are built so that the reports reproduce the published
figures, which are the values asserted here.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from test_csv_files import export_csv

from orderlens.operators import marts, metrics, quality
from orderlens.operators.staging import Staging
from orderlens.sources import csv_files
from orderlens.sources.schemas import RAW_SCHEMAS
from orderlens.sources.tables import RawTables


def d(s):
    return dt.date.fromisoformat(s) if s else None


def m(s):
    return D(s) if s else None


CUSTOMERS = [(f"C{i:03d}", f"Customer {i:02d}", d(s), c) for i, s, c in [
    (1, "2025-12-01", "BR"), (2, "2025-12-15", "BR"), (3, "2026-01-10", "BR"), (4, "2026-01-20", "AR"),
    (5, "2026-02-01", "BR"), (6, "2026-02-10", "MX"), (7, "2026-03-01", "BR"), (8, "2026-03-15", "BR"),
    (9, "2026-02-05", "BR"), (10, "2026-03-20", "AR"), (11, "2026-04-01", "BR"), (12, "2026-04-10", "MX")]]
PRODUCTS = [
    ("PRD001", "Mouse", "Periféricos", m("140.00")), ("PRD002", "USB-C Cable", "Acessórios", m("40.00")),
    ("PRD003", "Keyboard", "Periféricos", m("260.00")), ("PRD004", "Monitor 24in", "Monitores", m("890.00")),
    ("PRD005", "Notepad", "Escritório", m("45.00")), ("PRD006", "Gift Card", None, m("100.00")),
    ("PRD007", "Webcam", "Periféricos", m("320.00")), ("PRD008", "Laptop Stand", "Acessórios", m("180.00")),
]
ORDERS = [(o, c, d(od), st, d(ca)) for o, c, od, st, ca in [
    ("O1001", "C001", "2026-01-08", "delivered", ""), ("O1002", "C002", "2026-01-21", "delivered", ""),
    ("O1003", "C003", "2026-02-04", "delivered", ""), ("O1004", "C001", "2026-02-13", "delivered", ""),
    ("O1005", "C009", "2026-02-20", "canceled", "2026-02-21"), ("O1006", "C004", "2026-03-03", "delivered", ""),
    ("O1007", "C002", "2026-03-09", "delivered", ""), ("O1008", "C005", "2026-03-16", "delivered", ""),
    ("O1009", "C006", "2026-03-23", "delivered", ""), ("O1010", "C002", "2026-03-27", "canceled", "2026-03-27"),
    ("O1011", "C007", "2026-04-02", "delivered", ""), ("O1012", "C003", "2026-04-09", "delivered", ""),
    ("O1013", "C008", "2026-04-16", "delivered", ""), ("O1014", "C001", "2026-04-23", "delivered", "")]]
ITEMS = [(f"OI{i:03d}", o, p, q, m(u)) for i, o, p, q, u in [
    (1, "O1001", "PRD003", 1, "260.00"), (2, "O1001", "PRD002", 3, "40.00"), (3, "O1002", "PRD001", 1, "140.00"),
    (4, "O1002", "PRD005", 2, "45.00"), (5, "O1003", "PRD004", 1, "890.00"), (6, "O1004", "PRD006", 2, "100.00"),
    (7, "O1005", "PRD007", 1, "320.00"), (8, "O1006", "PRD003", 1, "260.00"), (9, "O1007", "PRD005", 5, "45.00"),
    (10, "O1008", "PRD004", 1, "890.00"), (11, "O1008", "PRD001", 1, "140.00"), (12, "O1009", "PRD002", 3, "40.00"),
    (13, "O1010", "PRD008", 1, "180.00"), (14, "O1010", "PRD005", 1, "45.00"), (15, "O1011", "PRD007", 1, "320.00"),
    (16, "O1012", "PRD008", 1, "180.00"), (17, "O1012", "PRD006", 1, "100.00"), (18, "O1013", "PRD005", 5, "45.00"),
    (19, "O1014", "PRD002", 3, "40.00"), (20, "O1014", "PRD003", 1, "250.00")]]
PAYMENTS = [(f"PAY{i:03d}", o, d(pd), meth, st, m(a)) for i, o, pd, meth, st, a in [
    (1, "O1001", "2026-01-08", "credit_card", "captured", "380.00"),
    (2, "O1002", "2026-01-21", "pix", "captured", "230.00"),
    (3, "O1003", "2026-02-04", "credit_card", "captured", "890.00"),
    (4, "O1004", "2026-02-13", "pix", "captured", "200.00"),
    (5, "O1005", "2026-02-20", "credit_card", "captured", "320.00"),
    (6, "O1006", "2026-03-03", "debit_card", "captured", "260.00"),
    (7, "O1007", "2026-03-09", "pix", "captured", "225.00"),
    (8, "O1008", "2026-03-16", "credit_card", "captured", "600.00"),
    (9, "O1008", "2026-03-17", "pix", "captured", "430.00"),
    (10, "O1009", "2026-03-23", "pix", "captured", "120.00"),
    (11, "O1009", "2026-03-23", "pix", "captured", "120.00"),
    (12, "O1010", "2026-03-27", "credit_card", "failed", "225.00"),
    (13, "O1011", "2026-04-02", "credit_card", "captured", "320.00"),
    (14, "O1012", "2026-04-09", "credit_card", "authorized", "280.00"),
    (15, "O1012", "2026-04-10", "credit_card", "captured", "280.00"),
    (16, "O1013", "2026-04-16", "debit_card", "captured", "225.00"),
    (17, "O1014", "2026-04-23", "pix", "captured", "370.00")]]
REFUNDS = [
    ("R001", "O1004", d("2026-02-18"), m("100.00"), "partial_return"),
    ("R002", "O1006", d("2026-04-01"), m("260.00"), "defective"),
    ("R003", "O1005", d("2026-02-22"), m("320.00"), "canceled_order"),
    ("R004", "O1013", d("2026-04-20"), m("45.00"), "partial_return"),
]


@pytest.fixture(scope="module")
def stg(spark):
    rows = {"raw_customers": CUSTOMERS, "raw_products": PRODUCTS, "raw_orders": ORDERS,
            "raw_order_items": ITEMS, "raw_payments": PAYMENTS, "raw_refunds": REFUNDS}
    frames = {name: spark.createDataFrame(data, RAW_SCHEMAS[name]) for name, data in rows.items()}
    return Staging(RawTables.from_frames(frames))


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_net_revenue_by_month(stg):
    rows = by_key(metrics.net_revenue_by_month(stg.order_ledger), "order_month")
    assert {k: (r.gross_revenue, r.total_refunds, r.net_revenue) for k, r in rows.items()} == {
        "2026-01": (D("610.00"), D("0.00"), D("610.00")),
        "2026-02": (D("1090.00"), D("100.00"), D("990.00")),
        "2026-03": (D("1635.00"), D("260.00"), D("1375.00")),
        "2026-04": (D("1195.00"), D("45.00"), D("1150.00")),
    }


def test_new_customers_and_totals(stg):
    net = metrics.net_revenue_by_month(stg.order_ledger)
    new = metrics.new_customers_by_month(stg.first_valid_order)
    assert {r.order_month: r.new_customers for r in new.collect()} == {
        "2026-01": 2, "2026-02": 1, "2026-03": 3, "2026-04": 2}
    total = [r for r in metrics.report_totals(net, new).collect() if r.is_total][0]
    assert (total.gross_revenue, total.total_refunds, total.net_revenue, total.new_customers) == (
        D("4530.00"), D("405.00"), D("4125.00"), 8)


def test_ticket_range_and_conversion(stg):
    ticket = metrics.avg_ticket(stg.order_gross_revenue).first()
    assert (ticket.total_valid_orders, ticket.total_gross_revenue, ticket.avg_ticket) == (12, D("4530.00"), D("377.50"))
    rng = metrics.order_value_range(stg.order_gross_revenue).first()
    assert (rng.min_order_value, rng.max_order_value) == (D("120.00"), D("1030.00"))
    conv = metrics.customer_conversion(stg.raw.customers, stg.first_valid_order).first()
    assert (conv.registered_customers, conv.buyers, conv.non_buyers, conv.conversion_pct) == (12, 8, 4, D("66.7"))


def test_category_mix(stg):
    share = by_key(metrics.category_share(metrics.gross_revenue_by_category(stg.category_lines)), "category")
    assert {k: (r.gross_revenue, r.share_pct) for k, r in share.items()} == {
        "Monitores": (D("1780.00"), D("39.3")), "Periféricos": (D("1370.00"), D("30.2")),
        "Acessórios": (D("540.00"), D("11.9")), "Escritório": (D("540.00"), D("11.9")),
        "Sem Categoria": (D("300.00"), D("6.6")),
    }


def test_refund_ratio_and_month_over_month(stg):
    ratio = by_key(metrics.refund_ratio_by_month(metrics.net_revenue_by_month(stg.order_ledger)), "order_month")
    assert ratio["2026-02"].refund_pct == D("9.2")
    monthly = by_key(marts.monthly_revenue(stg.order_ledger, stg.category_lines), "order_month")
    assert monthly["2026-04"].mom_revenue_pct == D("-16.36")
    assert monthly["2026-01"].prev_month_net_revenue is None
    assert {k: r.avg_ticket for k, r in monthly.items()} == {
        "2026-01": D("305.00"), "2026-02": D("545.00"), "2026-03": D("408.75"), "2026-04": D("298.75")}


def test_quality_findings(stg):
    dup = quality.dq_duplicate_payments(stg).collect()
    assert [(r.order_id, r.amount, r.occurrences) for r in dup] == [("O1009", D("120.00"), 2)]
    mixed = quality.dq_mixed_payment_status(stg).collect()
    assert [(r.order_id, r.payment_statuses, r.payment_count) for r in mixed] == [("O1012", "authorized,captured", 2)]
    assert [(r.product_id, r.category) for r in quality.dq_products_no_category(stg).collect()] == [("PRD006", None)]
    div = quality.dq_price_divergence(stg).collect()
    assert [(r.order_item_id, r.sold_price, r.list_price, r.price_diff) for r in div] == [
        ("OI020", D("250.00"), D("260.00"), D("-10.00"))]
    cap = quality.dq_canceled_with_capture(stg).collect()
    assert [(r.order_id, r.amount) for r in cap] == [("O1005", D("320.00"))]
    ref = quality.dq_refunds_on_canceled(stg).collect()
    assert [(r.refund_id, r.order_id, r.reason) for r in ref] == [("R003", "O1005", "canceled_order")]
    summary = {r.check_name: (r.severity, r.findings) for r in quality.dq_summary(stg).collect()}
    assert summary == {
        "dq_duplicate_payments": ("high", 1), "dq_mixed_payment_status": ("medium", 1),
        "dq_products_no_category": ("medium", 1), "dq_price_divergence": ("medium", 1),
        "dq_canceled_with_capture": ("low", 1), "dq_refunds_on_canceled": ("low", 1),
    }


def test_customer_summary_edges(stg):
    summary = by_key(marts.customer_orders_summary(stg, dt.date(2026, 5, 1)), "customer_id")
    assert len(summary) == 12
    c9 = summary["C009"]  # only a canceled order
    assert (c9.total_valid_orders, c9.total_canceled_orders, c9.cancel_rate) == (0, 1, D("100.00"))
    assert c9.first_order_date is None and c9.avg_ticket == D("0.00") and c9.favorite_category is None
    c10 = summary["C010"]  # never ordered
    assert c10.cancel_rate is None and c10.gross_revenue == D("0.00")
    c2 = summary["C002"]
    assert (c2.total_valid_orders, c2.total_canceled_orders, c2.cancel_rate) == (2, 1, D("33.33"))
    assert summary["C001"].days_since_last_order == 8


def test_fact_orders_flags(stg):
    fact = by_key(marts.fact_orders(stg), "order_id")
    assert len(fact) == 12 and "O1005" not in fact
    assert fact["O1008"].payment_methods == "credit_card,pix"
    assert fact["O1004"].has_refund and not fact["O1001"].has_refund
    assert fact["O1004"].primary_category == "Sem Categoria"
    assert fact["O1001"].is_new_customer and not fact["O1004"].is_new_customer


def test_figures_from_csv_exports(spark, stg):
    folder = tempfile.mkdtemp(prefix="csv-")
    target = os.path.join(folder, "tables")
    assert all(r.loaded for r in csv_files.load_csv_tables(spark, export_csv(stg.raw, folder), target).collect())
    loaded = Staging(csv_files.published_tables(spark, target))
    assert metrics.avg_ticket(loaded.order_gross_revenue).first().avg_ticket == D("377.50")
    assert sum(r.net_revenue for r in metrics.net_revenue_by_month(loaded.order_ledger).collect()) == D("4125.00")
