"""Lasting views: the reports as SQL over stored tables, for every session that shares the catalog.

A view in the catalog keeps its SQL text, not a plan, so these definitions are SQL. They are made once; a
query on a view reads the tables as they are stored at that moment. Each view gives the rows of the job of
the same name in ``orderlens.jobs``.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.expressions import CANCELED, CAPTURED, FALLBACK_CATEGORY
from orderlens.operators.quality import ISSUES
from orderlens.sources.csv_files import create_raw_tables
from orderlens.sources.tables import by_order, shuffle_partitions, stored_by_order


def ratio(num: str, den: str, digits: int, factor: int = 1) -> str:
    """SQL for ``factor * num / den`` rounded half away from zero, exactly; both have two decimals at most."""
    n, d = (f"CAST(({x}) * 100 AS DECIMAL(38,0))" for x in (num, den))
    rounded = f"(2 * {factor * 10**digits} * abs({n}) + abs({d})) DIV nullif(2 * abs({d}), 0)"
    return f"CAST(sign({n}) * sign({d}) * ({rounded}) / {10**digits} AS DECIMAL(38,{digits}))"


def money(value: str) -> str:
    return f"CAST({value} AS DECIMAL(38,2))"


def top_label(keys: str, label: str, measure: str, source: str) -> str:
    """SQL for the label of each key with the largest ``measure``, ties by label ascending, NULL last."""
    sums = f"SELECT {keys}, {label} AS label, {measure} AS measure FROM {source} GROUP BY {keys}, {label}"
    return f"SELECT {keys}, min(struct(-measure, label IS NULL, label)).label AS label FROM ({sums}) GROUP BY {keys}"


_BLANK = r"coalesce(category, '') RLIKE r'(?U)^\s*$'"
_SALES = f"""count(*) AS total_orders, CAST(sum(total_items) AS BIGINT) AS total_items_sold,
  {money('sum(gross_revenue)')} AS gross_revenue, {money('sum(total_refunds)')} AS total_refunds,
  {money('sum(net_revenue)')} AS net_revenue"""
_CAPTURES = f"captures AS (SELECT DISTINCT * FROM raw_payments WHERE payment_status = '{CAPTURED}')"
_CANCELED = f"canceled AS (SELECT DISTINCT * FROM raw_orders WHERE status = '{CANCELED}')"
_FIRST = "firsts AS (SELECT customer_id, min(order_date) AS first_order_date FROM valid_orders GROUP BY customer_id)"
_LEDGER = f"""{_FIRST},
items AS (
  SELECT order_id, {money('sum(quantity * unit_price)')} AS gross_revenue, sum(quantity) AS total_items,
         count(DISTINCT product_id) AS distinct_products
  FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY order_id),
ledger AS (
  SELECT v.*, i.gross_revenue, {money('coalesce(r.total_refunded, 0)')} AS total_refunds,
         {money('i.gross_revenue - coalesce(r.total_refunded, 0)')} AS net_revenue, i.total_items,
         i.distinct_products, f.first_order_date, coalesce(v.order_date = f.first_order_date, false) AS is_new_customer
  FROM valid_orders v JOIN items i ON v.order_id = i.order_id
  LEFT JOIN order_refunds r ON v.order_id = r.order_id LEFT JOIN firsts f ON v.customer_id = f.customer_id)"""
_LINES = """lines AS (
  SELECT i.order_id, v.customer_id, v.order_month, p.category, i.quantity * i.unit_price AS revenue
  FROM (SELECT DISTINCT * FROM raw_order_items) i JOIN valid_orders v ON i.order_id = v.order_id
  JOIN dim_products p ON i.product_id = p.product_id)"""
_PROFILES = """profiles AS (
  SELECT customer_id, max(struct(customer_name, signup_date, country)) AS c FROM raw_customers GROUP BY customer_id)"""


def view_definitions(as_of: dt.date | None = None) -> dict[str, str]:
    """The SQL of every view by name, in an order in which they can be defined.

    The customer summary counts its days to ``as_of``, or to the day of the query.
    """
    today = f"DATE'{as_of:%Y-%m-%d}'" if as_of else "current_date()"
    labels = """concat(year(order_date), '-W', lpad(weekofyear(order_date), 2, '0')) AS order_week,
  date_format(order_date, 'EEEE') AS day_of_week"""
    return {
        "dim_products": f"""
SELECT product_id, product_name, CASE WHEN {_BLANK} THEN '{FALLBACK_CATEGORY}' ELSE category END AS category, list_price
FROM (SELECT DISTINCT * FROM raw_products)""",
        "payments_captured": f"""
WITH {_CAPTURES} SELECT order_id, {money('sum(amount)')} AS total_captured FROM captures GROUP BY order_id""",
        "valid_orders": f"""
WITH live AS (
  SELECT order_id, min(struct(customer_id, order_date, status)) AS o
  FROM raw_orders WHERE status <> '{CANCELED}' GROUP BY order_id)
SELECT l.order_id, o.customer_id, o.order_date, o.status, date_format(o.order_date, 'yyyy-MM') AS order_month,
       p.total_captured
FROM live l JOIN payments_captured p ON l.order_id = p.order_id""",
        "order_gross_revenue": f"""
SELECT order_id, {money('sum(quantity * unit_price)')} AS gross_revenue
FROM (SELECT DISTINCT * FROM raw_order_items) WHERE order_id IN (SELECT order_id FROM valid_orders) GROUP BY order_id""",
        "order_refunds": f"""
SELECT order_id, {money('sum(amount)')} AS total_refunded FROM (SELECT DISTINCT * FROM raw_refunds) GROUP BY order_id""",
        "net_revenue_by_month": f"""
WITH {_LEDGER}
SELECT order_month, {money('sum(gross_revenue)')} AS gross_revenue, {money('sum(total_refunds)')} AS total_refunds,
       {money('sum(net_revenue)')} AS net_revenue
FROM ledger GROUP BY order_month ORDER BY order_month""",
        "new_customers_by_month": f"""
WITH {_FIRST}
SELECT date_format(first_order_date, 'yyyy-MM') AS order_month, count(*) AS new_customers
FROM firsts GROUP BY 1 ORDER BY order_month""",
        "gross_revenue_by_category": f"""
WITH {_LINES}
SELECT category, {money('sum(revenue)')} AS gross_revenue FROM lines GROUP BY category
ORDER BY gross_revenue DESC, category""",
        "avg_ticket": f"""
SELECT total_valid_orders, total_gross_revenue, {ratio('total_gross_revenue', 'total_valid_orders', 2)} AS avg_ticket
FROM (SELECT count(*) AS total_valid_orders, {money('sum(gross_revenue)')} AS total_gross_revenue
      FROM order_gross_revenue)""",
        "dq_duplicate_payments": f"""
WITH {_CAPTURES}
SELECT order_id, amount, count(*) AS occurrences, '{ISSUES['dq_duplicate_payments']}' AS issue
FROM captures GROUP BY order_id, amount HAVING count(*) > 1""",
        "dq_mixed_payment_status": f"""
SELECT order_id, array_join(array_sort(collect_set(payment_status)), ',') AS payment_statuses,
       count(*) AS payment_count, '{ISSUES['dq_mixed_payment_status']}' AS issue
FROM (SELECT DISTINCT * FROM raw_payments) GROUP BY order_id HAVING size(collect_set(payment_status)) > 1""",
        "dq_products_no_category": f"""
SELECT product_id, product_name, category, '{ISSUES['dq_products_no_category']}' AS issue
FROM (SELECT DISTINCT * FROM raw_products) WHERE {_BLANK}""",
        "dq_price_divergence": f"""
SELECT i.order_item_id, i.order_id, i.product_id, i.unit_price AS sold_price, p.list_price,
       {money('i.unit_price - p.list_price')} AS price_diff, '{ISSUES['dq_price_divergence']}' AS issue
FROM (SELECT DISTINCT * FROM raw_order_items) i JOIN dim_products p ON i.product_id = p.product_id
WHERE i.unit_price <> p.list_price""",
        "dq_canceled_with_capture": f"""
WITH {_CAPTURES}, {_CANCELED}
SELECT o.order_id, o.status, o.canceled_at, c.payment_status, c.amount, '{ISSUES['dq_canceled_with_capture']}' AS issue
FROM canceled o JOIN captures c ON o.order_id = c.order_id""",
        "dq_refunds_on_canceled": f"""
WITH {_CANCELED}
SELECT r.refund_id, r.order_id, r.amount, r.reason, o.status, '{ISSUES['dq_refunds_on_canceled']}' AS issue
FROM (SELECT DISTINCT * FROM raw_refunds) r JOIN canceled o ON r.order_id = o.order_id""",
        "daily_revenue": f"""
WITH {_LEDGER}, days AS (
  SELECT order_date, {_SALES}, count(DISTINCT customer_id) AS total_customers,
         count_if(is_new_customer) AS new_customers
  FROM ledger GROUP BY order_date)
SELECT order_date, CAST(year(order_date) AS BIGINT) AS order_year, date_format(order_date, 'yyyy-MM') AS order_month,
       {labels}, total_orders, total_items_sold, gross_revenue, total_refunds, net_revenue, total_customers,
       new_customers, {ratio('gross_revenue', 'total_orders', 2)} AS avg_ticket
FROM days ORDER BY order_date""",
        "monthly_revenue": f"""
WITH {_LEDGER}, {_LINES}, top AS ({top_label('order_month', 'category', 'sum(revenue)', 'lines')}),
months AS (
  SELECT order_month, to_date(order_month, 'yyyy-MM') AS starts, {_SALES}, count(DISTINCT customer_id) AS total_customers,
         count(DISTINCT CASE WHEN date_format(first_order_date, 'yyyy-MM') = order_month THEN customer_id END)
           AS new_customers
  FROM ledger GROUP BY order_month),
changes AS (SELECT *, lag(net_revenue) OVER (ORDER BY order_month) AS prev_month_net_revenue FROM months)
SELECT m.order_month, CAST(year(starts) AS BIGINT) AS order_year, CAST(month(starts) AS BIGINT) AS month_number,
       date_format(starts, 'MMMM') AS month_name, total_orders, total_items_sold, gross_revenue, total_refunds,
       net_revenue, prev_month_net_revenue, {money('net_revenue - prev_month_net_revenue')} AS mom_revenue_diff,
       {ratio('net_revenue - prev_month_net_revenue', 'prev_month_net_revenue', 2, 100)} AS mom_revenue_pct,
       total_customers, new_customers, {ratio('gross_revenue', 'total_orders', 2)} AS avg_ticket, label AS top_category
FROM changes m LEFT JOIN top t ON m.order_month = t.order_month ORDER BY m.order_month""",
        "customer_orders_summary": f"""
WITH {_LEDGER}, {_LINES}, {_CAPTURES}, {_CANCELED}, {_PROFILES},
methods AS (SELECT v.customer_id, c.payment_method FROM captures c JOIN valid_orders v ON c.order_id = v.order_id),
top_category AS ({top_label('customer_id', 'category', 'sum(revenue)', 'lines')}),
top_method AS ({top_label('customer_id', 'payment_method', 'count(*)', 'methods')}),
bought AS (
  SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date, {_SALES}
  FROM ledger GROUP BY customer_id),
given_up AS (SELECT customer_id, count(DISTINCT order_id) AS orders FROM canceled GROUP BY customer_id),
counted AS (
  SELECT p.customer_id, p.c, b.first_order_date, b.last_order_date, coalesce(b.total_orders, 0) AS valid,
         coalesce(g.orders, 0) AS canceled, {money('coalesce(b.gross_revenue, 0)')} AS gross_revenue,
         {money('coalesce(b.total_refunds, 0)')} AS total_refunds, {money('coalesce(b.net_revenue, 0)')} AS net_revenue,
         CAST(datediff({today}, b.last_order_date) AS BIGINT) AS recency
  FROM profiles p LEFT JOIN bought b ON p.customer_id = b.customer_id
  LEFT JOIN given_up g ON p.customer_id = g.customer_id)
SELECT n.customer_id, c.customer_name, c.country, c.signup_date, valid AS total_valid_orders,
       canceled AS total_canceled_orders, {ratio('canceled', 'valid + canceled', 2, 100)} AS cancel_rate,
       first_order_date, last_order_date, recency AS days_since_last_order,
       CAST(datediff({today}, c.signup_date) AS BIGINT) AS days_as_customer, gross_revenue, total_refunds, net_revenue,
       {money("coalesce(" + ratio('gross_revenue', 'valid', 2) + ", 0)")} AS avg_ticket,
       tc.label AS favorite_category, tm.label AS favorite_payment_method, recency AS rfm_recency_days,
       valid AS rfm_frequency, net_revenue AS rfm_monetary
FROM counted n LEFT JOIN top_category tc ON n.customer_id = tc.customer_id
LEFT JOIN top_method tm ON n.customer_id = tm.customer_id""",
        "fact_orders": f"""
WITH {_LEDGER}, {_LINES}, {_CAPTURES}, {_PROFILES},
top AS ({top_label('order_id', 'category', 'sum(revenue)', 'lines')}),
methods AS (
  SELECT order_id, array_join(array_sort(collect_set(payment_method)), ',') AS payment_methods
  FROM captures WHERE payment_method IS NOT NULL GROUP BY order_id)
SELECT l.order_id, l.customer_id, order_date, order_month, CAST(year(order_date) AS BIGINT) AS order_year, {labels},
       c.customer_name, c.country, c.signup_date, is_new_customer, status AS order_status, total_items,
       distinct_products, t.label AS primary_category, payment_methods, total_refunds > 0 AS has_refund, gross_revenue,
       total_refunds, net_revenue, total_captured
FROM ledger l LEFT JOIN top t ON l.order_id = t.order_id LEFT JOIN methods m ON l.order_id = m.order_id
LEFT JOIN profiles p ON l.customer_id = p.customer_id ORDER BY order_date, l.order_id""",
    }


def replace_stored_tables(spark: SparkSession, frames: dict[str, DataFrame], location: str, database: str) -> None:
    """Store the raw tables by name in ``database``, in place of those stored before.

    The tables of orders lie in buckets by order, so the views join and sum by order without a shuffle. The
    first call settles the number of buckets. All tables are written to new folders first, then each name is
    pointed at its folder; queries that run meanwhile keep reading the earlier files. A session that has read
    a table already sees the new one after ``REFRESH TABLE``.
    """
    version = os.path.join(location, f"version-{uuid.uuid4().hex}")
    create_raw_tables(spark, version, database, shuffle_partitions(spark))
    for name, frame in frames.items():
        path = os.path.join(version, name)
        buckets = stored_buckets(spark, f"{database}.{name}")
        if buckets:
            stored_by_order(by_order(frame, buckets), path, buckets)
        else:
            frame.write.parquet(path)
    for name in frames:
        path = os.path.join(version, name).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{database}.{name}")


def stored_buckets(spark: SparkSession, table: str) -> int | None:
    """The number of buckets that a catalog table lies in; None for a table without buckets."""
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'").first()
    return int(found.data_type) if found else None


def define_views(spark: SparkSession, database: str, as_of: dt.date | None = None) -> list[str]:
    """Define all views in ``database``, over the tables stored there; returns their names.

    They are defined in a session of their own, where no temporary view hides a table or view of ``database``.
    """
    definitions = view_definitions(as_of)
    session = spark.newSession()
    session.catalog.setCurrentDatabase(database)
    for name, sql in definitions.items():
        session.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {sql}")
    return list(definitions)
