"""Plan checks: every report runs without Python UDFs, Cartesian products or nested-loop joins,
and the raw scans receive their filters and read only the columns they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from orderlens import jobs

from test_against_sql import REPORTS

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

EXTRA = ["approx_distinct_buyers_by_month", "approx_order_value_quantiles", "approx_top_products",
         "upsert_orders_from_files", "merge_customer_changes", "quarantine_bad_lines"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS + EXTRA)
def test_no_udf_or_cartesian(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in text, (name, op)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(jobs.payments_captured(spark, sf001))
    assert "PushedFilters: [IsNotNull(payment_status), EqualTo(payment_status,captured)" in text
    orders = plan_text(jobs.first_valid_order(spark, sf001))
    assert "Not(EqualTo(status,canceled))" in orders
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_date:date,status:string>" in orders
