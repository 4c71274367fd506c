"""Every report with reference SQL equals it on the sf0.01 tables and on the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from orderlens import jobs
from orderlens.operators import reference_sql as ref

from compare import assert_same

# Reports whose reference SQL states the full result; the name is both the job and the constant.
REPORTS = [
    "dim_products", "payments_captured", "valid_orders", "order_gross_revenue", "order_refunds",
    "first_valid_order", "canceled_orders_by_customer", "payment_methods_by_order", "order_ledger",
    "category_lines", "net_revenue_by_month", "new_customers_by_month", "gross_revenue_by_category",
    "avg_ticket", "report_totals", "category_share", "refund_ratio_by_month", "customer_conversion",
    "order_value_range", "category_breadth", "dq_duplicate_payments", "dq_mixed_payment_status",
    "dq_products_no_category", "dq_price_divergence", "dq_canceled_with_capture", "dq_refunds_on_canceled",
    "dq_summary", "dq_refund_exceeds_gross", "dq_orphan_references", "dq_required_columns",
    "daily_revenue", "monthly_revenue", "top_category_by_month", "favorite_category_by_customer",
    "primary_category_by_order", "favorite_payment_method_by_customer", "customer_orders_summary",
    "fact_orders", "apply_category_overrides", "discount_by_item", "weekly_revenue", "revenue_by_country_month",
    "cohort_retention", "repeat_purchase_rate_by_month", "payment_method_mix_by_month",
    "refund_rate_by_category", "cancel_rate_by_month", "top_products_by_category", "running_net_revenue",
    "rolling_7_day_revenue", "days_between_orders", "late_refund_restatements", "reconcile_captured_vs_gross",
    "captured_without_duplicates", "order_value_bands", "median_ticket_by_month",
    "new_vs_returning_revenue_by_month", "country_category_revenue", "product_daily_revenue", "basket_pairs",
    "rfm_quintile_scores", "payment_failure_rate_by_method", "refund_aging_by_month",
    "settle_canceled_orders", "customer_lifetime_value_by_cohort", "daily_revenue_anomalies",
    "reports_with_category_overrides", "active_buyers_by_day", "net_revenue_by_category",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, getattr(ref, name.upper()))


# On the odd tables an order id can have several differing rows; reports that pick one row per
# id agree with the SQL because both keep the same row.
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, getattr(ref, name.upper()))


@pytest.mark.parametrize("name", ["stream_valid_orders", "stream_duplicate_capture_alerts", "stream_daily_revenue",
                                  "materialize_marts_by_month"])
def test_streams_and_layers_match_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, getattr(ref, name.upper()))
