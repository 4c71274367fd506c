"""Reference SQL (DuckDB dialect) for the reports whose result SQL can state exactly.

Each constant is one SELECT over the raw tables registered as views under their own names. The
tests run it in DuckDB and compare with the Spark job, row for row. The shared common table
expressions mirror the staging layer; rounded ratios use integer arithmetic, so both engines round
half away from zero on the exact value.
"""

from __future__ import annotations


def ratio(a: str, b: str, digits: int, sa: int = 2, sb: int = 0, factor: int = 1) -> str:
    """SQL for ``factor * a / b`` rounded half away from zero to ``digits`` places; NULL on b = 0.

    ``a`` has ``sa`` decimals and ``b`` has ``sb``; both become integers before dividing.
    """
    big_a = f"CAST(({a}) * {10 ** sa} AS HUGEINT)"
    big_b = f"CAST(({b}) * {10 ** sb} AS HUGEINT)"
    n = f"(abs({big_a}) * {factor * 10 ** (sb + digits)})"
    d = f"(abs({big_b}) * {10 ** sa})"
    q = f"((2 * {n} + {d}) // (2 * {d}))"
    unit = f"CAST({10 ** -digits:.{digits}f} AS DECIMAL({digits + 1},{digits}))" if digits else "1"
    return (f"CAST(CASE WHEN {big_b} = 0 THEN NULL ELSE sign({big_a}) * sign({big_b}) * {q} * {unit} END "
            f"AS DECIMAL(38,{digits}))")


# Unicode White_Space, for the blank-category test.
BLANK = r"regexp_full_match(COALESCE({c}, ''), '[\t\n\v\f\r\x{{85}}\p{{Z}}]*')"


def blank(c: str) -> str:
    return BLANK.format(c=c)


STAGING = f"""
WITH
orders_d AS (SELECT DISTINCT * FROM raw_orders),
payments_d AS (SELECT DISTINCT * FROM raw_payments),
items_d AS (SELECT DISTINCT * FROM raw_order_items),
refunds_d AS (SELECT DISTINCT * FROM raw_refunds),
products_d AS (SELECT DISTINCT * FROM raw_products),
customers_d AS (SELECT DISTINCT * FROM raw_customers),
captured AS (SELECT * FROM payments_d WHERE payment_status = 'captured'),
payments_captured AS (
  SELECT order_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_captured FROM captured GROUP BY order_id),
live_orders AS (
  SELECT order_id, customer_id, order_date, status FROM (
    SELECT order_id, customer_id, order_date, status,
      row_number() OVER (PARTITION BY order_id
                         ORDER BY customer_id NULLS FIRST, order_date NULLS FIRST, status NULLS FIRST) AS rn
    FROM orders_d WHERE status IS NOT NULL AND status <> 'canceled') t
  WHERE rn = 1),
valid_orders AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.status, strftime(o.order_date, '%Y-%m') AS order_month,
         p.total_captured
  FROM live_orders o JOIN payments_captured p ON o.order_id = p.order_id),
first_valid_order AS (
  SELECT customer_id, MIN(order_date) AS first_order_date, strftime(MIN(order_date), '%Y-%m') AS first_order_month
  FROM valid_orders GROUP BY customer_id),
item_totals AS (
  SELECT order_id, CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS gross_revenue,
         CAST(SUM(quantity) AS BIGINT) AS total_items, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS distinct_products
  FROM items_d GROUP BY order_id),
order_gross_revenue AS (
  SELECT order_id, gross_revenue FROM item_totals WHERE order_id IN (SELECT order_id FROM valid_orders)),
order_refunds AS (
  SELECT order_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_refunded FROM refunds_d GROUP BY order_id),
ledger AS (
  SELECT v.order_id, v.customer_id, v.order_date, v.order_month, v.total_captured, i.gross_revenue,
         CAST(COALESCE(r.total_refunded, 0) AS DECIMAL(38,2)) AS total_refunds,
         CAST(i.gross_revenue - COALESCE(r.total_refunded, 0) AS DECIMAL(38,2)) AS net_revenue,
         i.total_items, i.distinct_products, f.first_order_date,
         COALESCE(v.order_date = f.first_order_date, false) AS is_new_customer, v.status
  FROM valid_orders v JOIN item_totals i ON v.order_id = i.order_id
  LEFT JOIN order_refunds r ON v.order_id = r.order_id
  LEFT JOIN first_valid_order f ON v.customer_id = f.customer_id),
dim_products AS (
  SELECT product_id, product_name,
         CASE WHEN {blank('category')} THEN 'Sem Categoria' ELSE category END AS category, list_price
  FROM products_d),
category_lines AS (
  SELECT i.order_item_id, i.order_id, v.customer_id, v.order_month, i.product_id, p.category, i.quantity,
         i.unit_price, CAST(i.quantity * i.unit_price AS DECIMAL(38,2)) AS line_revenue
  FROM items_d i JOIN valid_orders v ON i.order_id = v.order_id JOIN dim_products p ON i.product_id = p.product_id),
customer_profile AS (
  SELECT customer_id, customer_name, signup_date, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name DESC NULLS LAST,
                                 signup_date DESC NULLS LAST, country DESC NULLS LAST) AS rn
    FROM customers_d) t
  WHERE rn = 1),
customer_country AS (SELECT customer_id, MAX(country) AS country FROM raw_customers GROUP BY customer_id),
net_by_month AS (
  SELECT order_month, CAST(SUM(gross_revenue) AS DECIMAL(38,2)) AS gross_revenue,
         CAST(SUM(total_refunds) AS DECIMAL(38,2)) AS total_refunds,
         CAST(SUM(net_revenue) AS DECIMAL(38,2)) AS net_revenue
  FROM ledger GROUP BY order_month),
new_by_month AS (
  SELECT first_order_month AS order_month, COUNT(*) AS new_customers FROM first_valid_order GROUP BY 1),
by_category AS (
  SELECT category, CAST(SUM(line_revenue) AS DECIMAL(38,2)) AS gross_revenue FROM category_lines GROUP BY category),
daily AS (
  SELECT order_date, COUNT(*) AS total_orders, CAST(SUM(total_items) AS BIGINT) AS total_items_sold,
         CAST(SUM(gross_revenue) AS DECIMAL(38,2)) AS gross_revenue,
         CAST(SUM(total_refunds) AS DECIMAL(38,2)) AS total_refunds,
         CAST(SUM(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
         COUNT(DISTINCT customer_id) AS total_customers,
         COUNT(*) FILTER (WHERE is_new_customer) AS new_customers
  FROM ledger GROUP BY order_date),
divergent AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, p.list_price
  FROM items_d i JOIN products_d p ON i.product_id = p.product_id
  WHERE p.list_price IS NOT NULL AND i.unit_price <> p.list_price),
canceled_d AS (SELECT * FROM orders_d WHERE status = 'canceled'),
canceled_by_customer AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS canceled_orders FROM canceled_d GROUP BY customer_id),
fav_payment AS (
  SELECT customer_id, payment_method AS favorite_payment_method, payments FROM (
    SELECT customer_id, payment_method, COUNT(*) AS payments,
      row_number() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, payment_method ASC NULLS LAST) AS rn
    FROM captured c JOIN valid_orders v ON c.order_id = v.order_id
    GROUP BY customer_id, payment_method) t
  WHERE rn = 1)
"""


def top_label(keys: str, label: str, out_label: str, out_measure: str) -> str:
    """Per key, the category with the largest line revenue, ties by label ascending NULL last."""
    return f"""
SELECT {keys}, {label} AS {out_label}, m AS {out_measure} FROM (
  SELECT {keys}, {label}, CAST(SUM(line_revenue) AS DECIMAL(38,2)) AS m,
    row_number() OVER (PARTITION BY {keys} ORDER BY SUM(line_revenue) DESC, {label} ASC NULLS LAST) AS rn
  FROM category_lines GROUP BY {keys}, {label}) t
WHERE rn = 1"""


DIM_PRODUCTS = STAGING + "SELECT * FROM dim_products"
PAYMENTS_CAPTURED = STAGING + "SELECT * FROM payments_captured"
VALID_ORDERS = STAGING + "SELECT * FROM valid_orders"
ORDER_GROSS_REVENUE = STAGING + "SELECT * FROM order_gross_revenue"
ORDER_REFUNDS = STAGING + "SELECT * FROM order_refunds"
FIRST_VALID_ORDER = STAGING + "SELECT * FROM first_valid_order"
CANCELED_ORDERS_BY_CUSTOMER = STAGING + "SELECT * FROM canceled_by_customer"
PAYMENT_METHODS_BY_ORDER = STAGING + """
SELECT order_id, NULLIF(string_agg(DISTINCT payment_method, ',' ORDER BY payment_method), '') AS payment_methods
FROM captured GROUP BY order_id"""
ORDER_LEDGER = STAGING + """
SELECT order_id, customer_id, order_date, order_month, total_captured, gross_revenue, total_refunds, net_revenue,
       total_items, distinct_products, first_order_date, is_new_customer
FROM ledger"""
CATEGORY_LINES = STAGING + "SELECT * FROM category_lines"

NET_REVENUE_BY_MONTH = STAGING + "SELECT * FROM net_by_month"
NEW_CUSTOMERS_BY_MONTH = STAGING + "SELECT * FROM new_by_month"
GROSS_REVENUE_BY_CATEGORY = STAGING + "SELECT * FROM by_category"
AVG_TICKET = STAGING + f"""
SELECT COUNT(*) AS total_valid_orders, CAST(SUM(gross_revenue) AS DECIMAL(38,2)) AS total_gross_revenue,
       {ratio('SUM(gross_revenue)', 'COUNT(*)', 2)} AS avg_ticket
FROM order_gross_revenue"""
REPORT_TOTALS = STAGING + """,
months AS (
  SELECT COALESCE(n.order_month, c.order_month) AS order_month, false AS is_total,
         COALESCE(n.gross_revenue, 0)::DECIMAL(38,2) AS gross_revenue,
         COALESCE(n.total_refunds, 0)::DECIMAL(38,2) AS total_refunds,
         COALESCE(n.net_revenue, 0)::DECIMAL(38,2) AS net_revenue,
         COALESCE(c.new_customers, 0)::BIGINT AS new_customers
  FROM net_by_month n FULL JOIN new_by_month c ON n.order_month = c.order_month)
SELECT * FROM months
UNION ALL
SELECT NULL, true, COALESCE(SUM(gross_revenue), 0)::DECIMAL(38,2), COALESCE(SUM(total_refunds), 0)::DECIMAL(38,2),
       COALESCE(SUM(net_revenue), 0)::DECIMAL(38,2), COALESCE(SUM(new_customers), 0)::BIGINT
FROM months"""
CATEGORY_SHARE = STAGING + f"""
SELECT category, gross_revenue,
       {ratio('gross_revenue', '(SELECT SUM(gross_revenue) FROM by_category)', 1, sb=2, factor=100)} AS share_pct
FROM by_category"""
REFUND_RATIO_BY_MONTH = STAGING + f"""
SELECT order_month, gross_revenue, total_refunds,
       {ratio('total_refunds', 'gross_revenue', 1, sb=2, factor=100)} AS refund_pct
FROM net_by_month"""
CUSTOMER_CONVERSION = STAGING + f""",
flags AS (
  SELECT c.customer_id, f.customer_id IS NOT NULL AS bought
  FROM (SELECT DISTINCT customer_id FROM raw_customers) c LEFT JOIN first_valid_order f ON c.customer_id = f.customer_id)
SELECT COUNT(*) AS registered_customers, COUNT(*) FILTER (WHERE bought) AS buyers,
       COUNT(*) - COUNT(*) FILTER (WHERE bought) AS non_buyers,
       {ratio('COUNT(*) FILTER (WHERE bought)', 'COUNT(*)', 1, sa=0, factor=100)} AS conversion_pct
FROM flags"""
ORDER_VALUE_RANGE = STAGING + """
SELECT MIN(gross_revenue) AS min_order_value, MAX(gross_revenue) AS max_order_value FROM order_gross_revenue"""
CATEGORY_BREADTH = STAGING + """
SELECT category, COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT product_id) AS distinct_products,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM category_lines GROUP BY category"""

DQ_DUPLICATE_PAYMENTS = STAGING + """
SELECT order_id, amount, COUNT(*) AS occurrences, 'same amount captured more than once for the order' AS issue
FROM captured GROUP BY order_id, amount HAVING COUNT(*) > 1"""
DQ_MIXED_PAYMENT_STATUS = STAGING + """
SELECT order_id, string_agg(DISTINCT payment_status, ',' ORDER BY payment_status) AS payment_statuses,
       COUNT(*) AS payment_count, 'order has payments with different statuses' AS issue
FROM payments_d GROUP BY order_id HAVING COUNT(DISTINCT payment_status) > 1"""
DQ_PRODUCTS_NO_CATEGORY = STAGING + f"""
SELECT product_id, product_name, category, 'product has no category' AS issue
FROM products_d WHERE {blank('category')}"""
DQ_PRICE_DIVERGENCE = STAGING + """
SELECT order_item_id, order_id, product_id, unit_price AS sold_price, list_price,
       CAST(unit_price - list_price AS DECIMAL(38,2)) AS price_diff,
       'item sold at a price different from the list price' AS issue
FROM divergent"""
DQ_CANCELED_WITH_CAPTURE = STAGING + """
SELECT o.order_id, o.status, o.canceled_at, c.payment_status, c.amount,
       'canceled order has a captured payment' AS issue
FROM canceled_d o JOIN captured c ON o.order_id = c.order_id"""
DQ_REFUNDS_ON_CANCELED = STAGING + """
SELECT r.refund_id, r.order_id, r.amount, r.reason, o.status, 'refund recorded on a canceled order' AS issue
FROM refunds_d r JOIN canceled_d o ON r.order_id = o.order_id"""
DQ_SUMMARY = STAGING + f"""
SELECT 'dq_duplicate_payments' AS check_name, 'high' AS severity, 'raw_payments' AS source_table,
       (SELECT COUNT(*) FROM (SELECT 1 FROM captured GROUP BY order_id, amount HAVING COUNT(*) > 1)) AS findings
UNION ALL SELECT 'dq_mixed_payment_status', 'medium', 'raw_payments',
       (SELECT COUNT(*) FROM (SELECT 1 FROM payments_d GROUP BY order_id HAVING COUNT(DISTINCT payment_status) > 1))
UNION ALL SELECT 'dq_products_no_category', 'medium', 'raw_products',
       (SELECT COUNT(*) FROM products_d WHERE {blank('category')})
UNION ALL SELECT 'dq_price_divergence', 'medium', 'raw_order_items', (SELECT COUNT(*) FROM divergent)
UNION ALL SELECT 'dq_canceled_with_capture', 'low', 'raw_payments',
       (SELECT COUNT(*) FROM canceled_d o JOIN captured c ON o.order_id = c.order_id)
UNION ALL SELECT 'dq_refunds_on_canceled', 'low', 'raw_refunds',
       (SELECT COUNT(*) FROM refunds_d r JOIN canceled_d o ON r.order_id = o.order_id)"""
DQ_REFUND_EXCEEDS_GROSS = STAGING + """
SELECT order_id, order_month, gross_revenue, total_refunds,
       CAST(total_refunds - gross_revenue AS DECIMAL(38,2)) AS excess
FROM ledger WHERE total_refunds > gross_revenue"""
DQ_ORPHAN_REFERENCES = STAGING + """
SELECT 'raw_orders' AS child_table, 'customer_id' AS child_column, 'raw_customers' AS parent_table,
       COUNT(*) AS orphan_rows, COUNT(DISTINCT customer_id) AS orphan_ids
FROM orders_d WHERE customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'raw_order_items', 'order_id', 'raw_orders', COUNT(*), COUNT(DISTINCT order_id)
FROM items_d WHERE order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'raw_order_items', 'product_id', 'raw_products', COUNT(*), COUNT(DISTINCT product_id)
FROM items_d WHERE product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'raw_payments', 'order_id', 'raw_orders', COUNT(*), COUNT(DISTINCT order_id)
FROM payments_d WHERE order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'raw_refunds', 'order_id', 'raw_orders', COUNT(*), COUNT(DISTINCT order_id)
FROM refunds_d WHERE order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)"""


def _table_checks(table: str, id_col: str, required: list[str], extra: dict[str, str]) -> str:
    null_test = " OR ".join(f"{c} IS NULL" for c in required)
    checks = {"required_null": null_test, **extra}
    parts = [
        f"SELECT '{table}' AS table_name, '{name}' AS check_name, COUNT(*) FILTER (WHERE {cond}) AS violations "
        f"FROM {table}"
        for name, cond in checks.items()
    ]
    parts.append(
        f"SELECT '{table}', 'duplicate_rows', (SELECT COUNT(*) FROM {table}) - "
        f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}))"
    )
    parts.append(
        f"SELECT '{table}', 'id_conflicts', COUNT(*) FROM (SELECT {id_col} FROM (SELECT DISTINCT * FROM {table}) "
        f"GROUP BY {id_col} HAVING COUNT(*) > 1)"
    )
    return "\nUNION ALL\n".join(parts)


DQ_REQUIRED_COLUMNS = "\nUNION ALL\n".join([
    _table_checks("raw_customers", "customer_id", ["customer_id"], {}),
    _table_checks("raw_products", "product_id", ["product_id"], {}),
    _table_checks("raw_orders", "order_id", ["order_id", "customer_id", "order_date"], {}),
    _table_checks("raw_order_items", "order_item_id",
                  ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
                  {"quantity_not_positive": "quantity <= 0", "price_not_positive": "unit_price <= 0"}),
    _table_checks("raw_payments", "payment_id", ["payment_id", "order_id"],
                  {"amount_negative": "amount < 0", "amount_null": "amount IS NULL"}),
    _table_checks("raw_refunds", "refund_id", ["refund_id", "order_id"],
                  {"amount_negative": "amount < 0", "amount_null": "amount IS NULL"}),
])

DEDUPLICATE_RAW_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS removed_rows, "
    f"(SELECT COUNT(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} HAVING COUNT(*) > 1)) "
    f"AS conflicting_ids"
    for t, k in [("raw_customers", "customer_id"), ("raw_products", "product_id"), ("raw_orders", "order_id"),
                 ("raw_order_items", "order_item_id"), ("raw_payments", "payment_id"), ("raw_refunds", "refund_id")]
)

DAILY_REVENUE = STAGING + f"""
SELECT order_date, CAST(year(order_date) AS BIGINT) AS order_year, strftime(order_date, '%Y-%m') AS order_month,
       strftime(order_date, '%Y-W%V') AS order_week, strftime(order_date, '%A') AS day_of_week,
       total_orders, total_items_sold, gross_revenue, total_refunds, net_revenue, total_customers, new_customers,
       {ratio('gross_revenue', 'total_orders', 2)} AS avg_ticket
FROM daily"""

MONTHLY_REVENUE = STAGING + f""",
months AS (
  SELECT order_month, COUNT(*) AS total_orders, CAST(SUM(total_items) AS BIGINT) AS total_items_sold,
         CAST(SUM(gross_revenue) AS DECIMAL(38,2)) AS gross_revenue,
         CAST(SUM(total_refunds) AS DECIMAL(38,2)) AS total_refunds,
         CAST(SUM(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
         COUNT(DISTINCT customer_id) AS total_customers,
         COUNT(DISTINCT CASE WHEN strftime(first_order_date, '%Y-%m') = order_month THEN customer_id END)
           AS new_customers
  FROM ledger GROUP BY order_month),
top AS ({top_label('order_month', 'category', 'top_category', 'top_category_revenue')}),
lagged AS (
  SELECT m.*, t.top_category, lag(m.net_revenue) OVER (ORDER BY m.order_month) AS prev_month_net_revenue
  FROM months m LEFT JOIN top t ON m.order_month = t.order_month)
SELECT order_month, CAST(year(strptime(order_month, '%Y-%m')) AS BIGINT) AS order_year,
       CAST(month(strptime(order_month, '%Y-%m')) AS BIGINT) AS month_number,
       strftime(strptime(order_month, '%Y-%m'), '%B') AS month_name,
       total_orders, total_items_sold, gross_revenue, total_refunds, net_revenue, prev_month_net_revenue,
       CAST(net_revenue - prev_month_net_revenue AS DECIMAL(38,2)) AS mom_revenue_diff,
       {ratio('net_revenue - prev_month_net_revenue', 'prev_month_net_revenue', 2, sb=2, factor=100)}
         AS mom_revenue_pct,
       total_customers, new_customers, {ratio('gross_revenue', 'total_orders', 2)} AS avg_ticket, top_category
FROM lagged"""

TOP_CATEGORY_BY_MONTH = STAGING + top_label("order_month", "category", "top_category", "top_category_revenue")
FAVORITE_CATEGORY_BY_CUSTOMER = STAGING + top_label("customer_id", "category", "favorite_category",
                                                    "category_revenue")
PRIMARY_CATEGORY_BY_ORDER = STAGING + top_label("order_id", "category", "primary_category", "category_revenue")
FAVORITE_PAYMENT_METHOD_BY_CUSTOMER = STAGING + "SELECT * FROM fav_payment"

CUSTOMER_ORDERS_SUMMARY = STAGING + f""",
per_customer AS (
  SELECT customer_id, COUNT(*) AS valid_n, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
         CAST(SUM(gross_revenue) AS DECIMAL(38,2)) AS gross, CAST(SUM(total_refunds) AS DECIMAL(38,2)) AS refunds,
         CAST(SUM(net_revenue) AS DECIMAL(38,2)) AS net
  FROM ledger GROUP BY customer_id),
fav_category AS ({top_label('customer_id', 'category', 'favorite_category', 'category_revenue')}),
joined AS (
  SELECT p.*, COALESCE(c.valid_n, 0)::BIGINT AS valid_n, COALESCE(k.canceled_orders, 0)::BIGINT AS canceled_n,
         c.first_order_date, c.last_order_date,
         COALESCE(c.gross, 0)::DECIMAL(38,2) AS gross, COALESCE(c.refunds, 0)::DECIMAL(38,2) AS refunds,
         COALESCE(c.net, 0)::DECIMAL(38,2) AS net, f.favorite_category, m.favorite_payment_method
  FROM customer_profile p LEFT JOIN per_customer c ON p.customer_id = c.customer_id
  LEFT JOIN canceled_by_customer k ON p.customer_id = k.customer_id
  LEFT JOIN fav_category f ON p.customer_id = f.customer_id
  LEFT JOIN fav_payment m ON p.customer_id = m.customer_id)
SELECT customer_id, customer_name, country, signup_date, valid_n AS total_valid_orders,
       canceled_n AS total_canceled_orders,
       {ratio('canceled_n', 'valid_n + canceled_n', 2, sa=0, factor=100)} AS cancel_rate,
       first_order_date, last_order_date,
       CAST(DATE '2026-01-01' - last_order_date AS BIGINT) AS days_since_last_order,
       CAST(DATE '2026-01-01' - signup_date AS BIGINT) AS days_as_customer,
       gross AS gross_revenue, refunds AS total_refunds, net AS net_revenue,
       COALESCE({ratio('gross', 'valid_n', 2)}, 0)::DECIMAL(38,2) AS avg_ticket,
       favorite_category, favorite_payment_method,
       CAST(DATE '2026-01-01' - last_order_date AS BIGINT) AS rfm_recency_days, valid_n AS rfm_frequency,
       net AS rfm_monetary
FROM joined"""

FACT_ORDERS = STAGING + f""",
primary_cat AS ({top_label('order_id', 'category', 'primary_category', 'category_revenue')}),
methods AS (
  SELECT order_id, NULLIF(string_agg(DISTINCT payment_method, ',' ORDER BY payment_method), '') AS payment_methods
  FROM captured GROUP BY order_id)
SELECT l.order_id, l.customer_id, l.order_date, l.order_month, CAST(year(l.order_date) AS BIGINT) AS order_year,
       strftime(l.order_date, '%Y-W%V') AS order_week, strftime(l.order_date, '%A') AS day_of_week,
       c.customer_name, c.country, c.signup_date, l.is_new_customer, l.status AS order_status, l.total_items,
       l.distinct_products, p.primary_category, m.payment_methods, l.total_refunds > 0 AS has_refund,
       l.gross_revenue, l.total_refunds, l.net_revenue, l.total_captured
FROM ledger l LEFT JOIN customer_profile c ON l.customer_id = c.customer_id
LEFT JOIN primary_cat p ON l.order_id = p.order_id LEFT JOIN methods m ON l.order_id = m.order_id"""

APPLY_CATEGORY_OVERRIDES = f"""
WITH fixes AS (
  SELECT product_id, category AS fix_category FROM (
    SELECT product_id, category,
      row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, category ASC NULLS LAST) AS rn
    FROM category_overrides) t
  WHERE rn = 1),
p AS (SELECT DISTINCT * FROM raw_products)
SELECT p.product_id, p.product_name,
       CASE WHEN f.fix_category IS NOT NULL AND NOT {blank('f.fix_category')} THEN f.fix_category
            WHEN {blank('p.category')} THEN 'Sem Categoria' ELSE p.category END AS category,
       p.list_price,
       CASE WHEN f.fix_category IS NOT NULL AND NOT {blank('f.fix_category')} THEN 'override' ELSE 'catalogue' END
         AS category_source
FROM p LEFT JOIN fixes f ON p.product_id = f.product_id"""

DISCOUNT_BY_ITEM = STAGING + """
SELECT order_item_id, order_id, product_id, quantity,
       CAST(quantity * (list_price - unit_price) AS DECIMAL(38,2)) AS discount_amount
FROM divergent"""

WEEKLY_REVENUE = STAGING + f""",
weeks AS (
  SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, COUNT(*) AS total_orders,
         CAST(SUM(gross_revenue) AS DECIMAL(38,2)) AS gross_revenue,
         CAST(SUM(total_refunds) AS DECIMAL(38,2)) AS total_refunds,
         CAST(SUM(net_revenue) AS DECIMAL(38,2)) AS net_revenue, COUNT(DISTINCT customer_id) AS total_customers
  FROM ledger GROUP BY 1)
SELECT week_start, strftime(week_start, '%G-W%V') AS iso_week, total_orders, gross_revenue, total_refunds,
       net_revenue, total_customers, {ratio('gross_revenue', 'total_orders', 2)} AS avg_ticket
FROM weeks"""

REVENUE_BY_COUNTRY_MONTH = STAGING + """
SELECT c.country, l.order_month, COUNT(*) AS total_orders, CAST(SUM(gross_revenue) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(SUM(total_refunds) AS DECIMAL(38,2)) AS total_refunds,
       CAST(SUM(net_revenue) AS DECIMAL(38,2)) AS net_revenue, COUNT(DISTINCT l.customer_id) AS total_customers
FROM ledger l LEFT JOIN customer_country c ON l.customer_id = c.customer_id
GROUP BY c.country, l.order_month"""

COHORT_RETENTION = STAGING + f""",
active AS (SELECT DISTINCT customer_id, order_month FROM valid_orders),
sizes AS (SELECT first_order_month AS cohort_month, COUNT(*) AS cohort_size FROM first_valid_order GROUP BY 1),
counts AS (
  SELECT f.first_order_month AS cohort_month,
         CAST(date_diff('month', strptime(f.first_order_month, '%Y-%m'), strptime(a.order_month, '%Y-%m'))
              AS BIGINT) AS months_since_first,
         COUNT(*) AS active_customers
  FROM active a JOIN first_valid_order f ON a.customer_id = f.customer_id GROUP BY 1, 2)
SELECT c.cohort_month, c.months_since_first, s.cohort_size, c.active_customers,
       {ratio('c.active_customers', 's.cohort_size', 1, sa=0, factor=100)} AS retention_pct
FROM counts c JOIN sizes s ON c.cohort_month = s.cohort_month"""

REPEAT_PURCHASE_RATE_BY_MONTH = STAGING + f""",
active AS (SELECT DISTINCT customer_id, order_month FROM valid_orders),
counts AS (
  SELECT a.order_month, COUNT(*) AS buyers,
         COUNT(*) FILTER (WHERE f.first_order_month < a.order_month) AS returning_buyers
  FROM active a JOIN first_valid_order f ON a.customer_id = f.customer_id GROUP BY 1)
SELECT order_month, buyers, returning_buyers, buyers - returning_buyers AS new_buyers,
       {ratio('returning_buyers', 'buyers', 1, sa=0, factor=100)} AS returning_pct
FROM counts"""

PAYMENT_METHOD_MIX_BY_MONTH = STAGING + f""",
per_method AS (
  SELECT v.order_month, c.payment_method, COUNT(*) AS payments,
         COALESCE(CAST(SUM(c.amount) AS DECIMAL(38,2)), 0)::DECIMAL(38,2) AS captured_amount
  FROM captured c JOIN valid_orders v ON c.order_id = v.order_id GROUP BY 1, 2)
SELECT order_month, payment_method, payments, captured_amount,
       {ratio('captured_amount', 'SUM(captured_amount) OVER (PARTITION BY order_month)', 1, sb=2, factor=100)}
         AS share_pct
FROM per_method"""

REFUND_RATE_BY_CATEGORY = STAGING + f""",
counts AS (
  SELECT c.category, COUNT(*) AS orders, COUNT(*) FILTER (WHERE l.total_refunds > 0) AS refunded_orders
  FROM (SELECT DISTINCT category, order_id FROM category_lines) c JOIN ledger l ON c.order_id = l.order_id
  GROUP BY 1)
SELECT category, orders, refunded_orders,
       {ratio('refunded_orders', 'orders', 1, sa=0, factor=100)} AS refunded_pct
FROM counts"""

CANCEL_RATE_BY_MONTH = STAGING + f""",
per_order AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month, order_id, bool_or(COALESCE(status = 'canceled', false)) AS c
  FROM orders_d GROUP BY 1, 2),
counts AS (
  SELECT p.order_month, COUNT(*) AS orders, COUNT(*) FILTER (WHERE p.c) AS canceled,
         COUNT(v.order_id) AS valid
  FROM per_order p LEFT JOIN valid_orders v ON p.order_id = v.order_id GROUP BY 1)
SELECT order_month, orders, canceled, valid, orders - canceled - valid AS other,
       {ratio('canceled', 'orders', 2, sa=0, factor=100)} AS cancel_pct
FROM counts"""

TOP_PRODUCTS_BY_CATEGORY = STAGING + """
SELECT category, product_rank, product_id, gross_revenue, units FROM (
  SELECT category, product_id, CAST(SUM(line_revenue) AS DECIMAL(38,2)) AS gross_revenue,
         CAST(SUM(quantity) AS BIGINT) AS units,
         row_number() OVER (PARTITION BY category ORDER BY SUM(line_revenue) DESC, product_id ASC) AS product_rank
  FROM category_lines GROUP BY category, product_id) t
WHERE product_rank <= 10"""

RUNNING_NET_REVENUE = STAGING + """
SELECT order_date, gross_revenue, net_revenue,
       CAST(SUM(gross_revenue) OVER (ORDER BY order_date) AS DECIMAL(38,2)) AS cumulative_gross,
       CAST(SUM(net_revenue) OVER (ORDER BY order_date) AS DECIMAL(38,2)) AS cumulative_net
FROM daily"""

ROLLING_7_DAY_REVENUE = STAGING + f""",
rolled AS (
  SELECT order_date,
         CAST(SUM(total_orders) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
              AS BIGINT) AS orders_7d,
         CAST(SUM(gross_revenue) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
              AS DECIMAL(38,2)) AS gross_7d
  FROM daily)
SELECT order_date, orders_7d, gross_7d, {ratio('gross_7d', '7', 2)} AS avg_daily_gross_7d FROM rolled"""

DAYS_BETWEEN_ORDERS = STAGING + f""",
days AS (SELECT DISTINCT customer_id, order_date FROM valid_orders),
gaps AS (
  SELECT customer_id, order_date,
         order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
  FROM days),
per_customer AS (
  SELECT customer_id, COUNT(*) AS order_days, CAST(MIN(gap) AS BIGINT) AS min_gap_days,
         CAST(MAX(gap) AS BIGINT) AS max_gap_days, MAX(order_date) - MIN(order_date) AS span
  FROM gaps GROUP BY customer_id)
SELECT customer_id, order_days, min_gap_days, max_gap_days,
       {ratio('span', 'order_days - 1', 2, sa=0)} AS avg_gap_days
FROM per_customer WHERE order_days >= 2"""

LATE_REFUND_RESTATEMENTS = STAGING + """,
joined AS (
  SELECT r.*, l.order_month, strftime(r.refund_date, '%Y-%m') AS refund_month
  FROM refunds_d r JOIN ledger l ON r.order_id = l.order_id)
SELECT order_month, refund_month, COUNT(*) AS refunds, COUNT(DISTINCT order_id) AS orders,
       COALESCE(CAST(SUM(amount) AS DECIMAL(38,2)), 0)::DECIMAL(38,2) AS amount
FROM joined WHERE refund_month IS NULL OR refund_month > order_month
GROUP BY order_month, refund_month"""

RECONCILE_CAPTURED_VS_GROSS = STAGING + """
SELECT order_month, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE total_captured = gross_revenue) AS matched,
       COUNT(*) FILTER (WHERE total_captured > gross_revenue) AS over_captured,
       COUNT(*) FILTER (WHERE total_captured < gross_revenue) AS under_captured,
       COUNT(*) FILTER (WHERE total_captured IS NULL) AS null_captured,
       CAST(SUM(total_captured) AS DECIMAL(38,2)) AS captured_total,
       CAST(SUM(gross_revenue) AS DECIMAL(38,2)) AS gross_total,
       CAST(SUM(total_captured) - SUM(gross_revenue) AS DECIMAL(38,2)) AS difference
FROM ledger GROUP BY order_month"""

CAPTURED_WITHOUT_DUPLICATES = STAGING + """,
kept AS (
  SELECT c.order_id, c.amount FROM captured c JOIN valid_orders v ON c.order_id = v.order_id
  GROUP BY c.order_id, c.amount, c.payment_date, c.payment_method),
dedup AS (SELECT order_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS deduplicated_captured FROM kept GROUP BY order_id)
SELECT v.order_id, v.total_captured, d.deduplicated_captured,
       CAST(v.total_captured - d.deduplicated_captured AS DECIMAL(38,2)) AS removed_amount
FROM valid_orders v JOIN dedup d ON v.order_id = d.order_id
WHERE v.total_captured IS DISTINCT FROM d.deduplicated_captured"""

ORDER_VALUE_BANDS = STAGING + f""",
banded AS (
  SELECT gross_revenue,
         CASE WHEN gross_revenue >= 500 THEN '500_plus' WHEN gross_revenue >= 200 THEN '200_500'
              WHEN gross_revenue >= 100 THEN '100_200' WHEN gross_revenue >= 50 THEN '50_100'
              WHEN gross_revenue >= 0 THEN '0_50' ELSE 'below_0' END AS band,
         CASE WHEN gross_revenue >= 500 THEN 500 WHEN gross_revenue >= 200 THEN 200
              WHEN gross_revenue >= 100 THEN 100 WHEN gross_revenue >= 50 THEN 50
              WHEN gross_revenue >= 0 THEN 0 END::DECIMAL(38,2) AS lower_bound
  FROM order_gross_revenue),
counts AS (
  SELECT band, lower_bound, COUNT(*) AS orders, CAST(SUM(gross_revenue) AS DECIMAL(38,2)) AS gross_revenue
  FROM banded GROUP BY 1, 2)
SELECT band, lower_bound, orders, gross_revenue,
       {ratio('orders', '(SELECT COUNT(*) FROM order_gross_revenue)', 1, sa=0, factor=100)} AS pct_orders
FROM counts"""

MEDIAN_TICKET_BY_MONTH = STAGING + f""",
m AS (
  SELECT order_month, COUNT(*) AS orders,
         CAST(quantile_disc(gross_revenue, 0.5) AS DECIMAL(38,2)) AS lo_value,
         CAST(SUM(gross_revenue) AS DECIMAL(38,2)) AS gross
  FROM ledger GROUP BY order_month),
ranked AS (
  SELECT order_month, gross_revenue,
         row_number() OVER (PARTITION BY order_month ORDER BY gross_revenue) AS rk,
         COUNT(*) OVER (PARTITION BY order_month) AS n
  FROM ledger),
mid AS (
  SELECT order_month,
         MAX(CASE WHEN rk = (n + 1) // 2 THEN gross_revenue END) AS lo,
         MAX(CASE WHEN rk = (n + 2) // 2 THEN gross_revenue END) AS hi
  FROM ranked GROUP BY order_month)
SELECT m.order_month, m.orders, {ratio('mid.lo + mid.hi', '2', 2)} AS median_ticket,
       {ratio('m.gross', 'm.orders', 2)} AS avg_ticket
FROM m JOIN mid ON m.order_month = mid.order_month"""

NEW_VS_RETURNING_REVENUE_BY_MONTH = STAGING + """
SELECT order_month, CASE WHEN is_new_customer THEN 'new' ELSE 'returning' END AS customer_type,
       COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(gross_revenue) AS DECIMAL(38,2)) AS gross_revenue, CAST(SUM(net_revenue) AS DECIMAL(38,2)) AS net_revenue
FROM ledger GROUP BY 1, 2"""

COUNTRY_CATEGORY_REVENUE = STAGING + """
SELECT c.country, l.category, COUNT(DISTINCT l.order_id) AS orders, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.line_revenue) AS DECIMAL(38,2)) AS gross_revenue
FROM category_lines l LEFT JOIN customer_country c ON l.customer_id = c.customer_id
GROUP BY c.country, l.category"""

PRODUCT_DAILY_REVENUE = STAGING + """
SELECT i.product_id, l.order_date, COUNT(DISTINCT i.order_id) AS orders, CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS gross_revenue
FROM items_d i JOIN ledger l ON i.order_id = l.order_id GROUP BY i.product_id, l.order_date"""

BASKET_PAIRS = STAGING + """,
baskets AS (SELECT DISTINCT i.order_id, i.product_id FROM items_d i JOIN ledger l ON i.order_id = l.order_id),
product_orders AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING COUNT(*) >= 20)
SELECT p.product_a, p.product_b, p.orders_together, a.n AS orders_a, b.n AS orders_b,
       p.orders_together * (SELECT COUNT(*) FROM ledger)::DOUBLE / (a.n * b.n) AS lift
FROM pairs p JOIN product_orders a ON p.product_a = a.product_id JOIN product_orders b ON p.product_b = b.product_id"""

RFM_QUINTILE_SCORES = CUSTOMER_ORDERS_SUMMARY.replace(
    "\nSELECT customer_id, customer_name, country, signup_date, valid_n AS total_valid_orders,",
    ",\nsummary AS (\nSELECT customer_id, customer_name, country, signup_date, valid_n AS total_valid_orders,",
) + """),
buyers AS (SELECT customer_id, rfm_recency_days, rfm_frequency, rfm_monetary FROM summary
           WHERE total_valid_orders > 0),
ranked AS (
  SELECT b.*, (SELECT COUNT(*) FROM buyers) AS n,
         rank() OVER (ORDER BY rfm_recency_days DESC) - 1 AS a,
         rank() OVER (ORDER BY rfm_frequency ASC) - 1 AS f,
         rank() OVER (ORDER BY rfm_monetary ASC) - 1 AS m
  FROM buyers b)
SELECT customer_id, rfm_recency_days, rfm_frequency, rfm_monetary,
       CAST(1 + (5 * a) // n AS INTEGER) AS r_score, CAST(1 + (5 * f) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * m) // n AS INTEGER) AS m_score,
       CAST(1 + (5 * a) // n AS VARCHAR) || CAST(1 + (5 * f) // n AS VARCHAR) || CAST(1 + (5 * m) // n AS VARCHAR)
         AS rfm_segment
FROM ranked"""

STREAM_VALID_ORDERS = VALID_ORDERS
STREAM_DUPLICATE_CAPTURE_ALERTS = STAGING + """
SELECT order_id, amount, COUNT(*) AS occurrences FROM captured GROUP BY order_id, amount HAVING COUNT(*) > 1"""
STREAM_DAILY_REVENUE = STAGING + """
SELECT order_date, total_orders, total_items_sold, gross_revenue, total_refunds, net_revenue, total_customers
FROM daily"""
MATERIALIZE_MARTS_BY_MONTH = STAGING + """
SELECT 'daily_revenue' AS mart, strftime(order_date, '%Y-%m') AS order_month, COUNT(*) AS row_count
FROM daily GROUP BY 2
UNION ALL
SELECT 'monthly_revenue', order_month, COUNT(DISTINCT order_month) FROM ledger GROUP BY 2
UNION ALL
SELECT 'fact_orders', order_month, COUNT(*) FROM ledger GROUP BY 2"""

PAYMENT_FAILURE_RATE_BY_METHOD = STAGING + f""",
per_method AS (
  SELECT strftime(payment_date, '%Y-%m') AS payment_month, payment_method, COUNT(*) AS attempts,
         COUNT(*) FILTER (WHERE payment_status = 'captured') AS captured,
         COUNT(*) FILTER (WHERE payment_status = 'failed') AS failed,
         COUNT(*) FILTER (WHERE payment_status = 'authorized') AS authorized
  FROM payments_d GROUP BY 1, 2)
SELECT payment_month, payment_method, attempts, captured, failed, authorized,
       attempts - captured - failed - authorized AS other,
       {ratio('failed', 'attempts', 1, sa=0, factor=100)} AS failure_pct
FROM per_method"""

REFUND_AGING_BY_MONTH = STAGING + f""",
aged AS (
  SELECT l.order_month, r.amount, r.refund_date, r.refund_date - l.order_date AS age
  FROM refunds_d r JOIN ledger l ON r.order_id = l.order_id),
per_month AS (
  SELECT order_month, COUNT(*) AS refunds,
         COALESCE(CAST(SUM(amount) AS DECIMAL(38,2)), 0)::DECIMAL(38,2) AS refunded_amount,
         SUM(age) AS age_sum, COUNT(age) AS dated,
         COUNT(*) FILTER (WHERE age <= 30) AS within_30_days, COUNT(*) FILTER (WHERE age <= 60) AS within_60_days,
         COUNT(*) FILTER (WHERE age <= 90) AS within_90_days, COUNT(*) FILTER (WHERE age > 90) AS later,
         COUNT(*) FILTER (WHERE refund_date IS NULL) AS undated
  FROM aged GROUP BY order_month)
SELECT order_month, refunds, refunded_amount, {ratio('age_sum', 'dated', 2, sa=0)} AS avg_age_days,
       within_30_days, within_60_days, within_90_days, later, undated
FROM per_month"""

SETTLE_CANCELED_ORDERS = STAGING + """,
c AS (
  SELECT order_id, customer_id, canceled_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY customer_id NULLS FIRST, canceled_at NULLS FIRST) AS rn
    FROM canceled_d) t
  WHERE rn = 1),
t AS (
  SELECT c.*, COALESCE(p.total_captured, 0) AS captured, COALESCE(r.total_refunded, 0) AS refunded
  FROM c JOIN payments_captured p ON c.order_id = p.order_id LEFT JOIN order_refunds r ON c.order_id = r.order_id)
SELECT order_id, customer_id, canceled_at, CAST(captured AS DECIMAL(38,2)) AS total_captured,
       CAST(refunded AS DECIMAL(38,2)) AS total_refunded, CAST(captured - refunded AS DECIMAL(38,2)) AS amount_due,
       CASE WHEN captured <= refunded AND order_id IN (SELECT order_id FROM raw_refunds)
            THEN 'refunded' ELSE 'captured' END AS payment_status_due
FROM t"""

CUSTOMER_LIFETIME_VALUE_BY_COHORT = STAGING + f""",
months AS (
  SELECT first_order_month AS cohort_month, COUNT(*) AS cohort_size,
         unnest(range(0, CAST(1 + date_diff('month', strptime(first_order_month, '%Y-%m'),
           (SELECT MAX(strptime(order_month, '%Y-%m')) FROM valid_orders)) AS BIGINT))) AS months_since_first
  FROM first_valid_order GROUP BY 1),
net AS (
  SELECT strftime(first_order_date, '%Y-%m') AS cohort_month, SUM(net_revenue) AS net,
         date_diff('month', date_trunc('month', first_order_date), date_trunc('month', order_date)) AS months_since_first
  FROM ledger GROUP BY 1, 3),
t AS (
  SELECT m.cohort_month, m.months_since_first, m.cohort_size, CAST(COALESCE(n.net, 0) AS DECIMAL(38,2)) AS net_revenue,
         CAST((SELECT COALESCE(SUM(u.net), 0) FROM net u WHERE u.cohort_month = m.cohort_month
               AND u.months_since_first <= m.months_since_first) AS DECIMAL(38,2)) AS cumulative_net_revenue
  FROM months m LEFT JOIN net n ON m.cohort_month = n.cohort_month AND m.months_since_first = n.months_since_first)
SELECT *, {ratio('cumulative_net_revenue', 'cohort_size', 2)} AS lifetime_value FROM t"""

DAILY_REVENUE_ANOMALIES = STAGING + f""",
days AS (
  SELECT CAST(unnest(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date FROM daily),
filled AS (
  SELECT d.order_date, COALESCE(s.total_orders, 0) AS total_orders,
         CAST(COALESCE(s.gross_revenue, 0) AS DECIMAL(38,2)) AS gross_revenue
  FROM days d LEFT JOIN daily s ON d.order_date = s.order_date),
past AS (
  SELECT f.order_date, list_sort(list(p.gross_revenue)) AS v
  FROM filled f JOIN filled p ON date_diff('day', p.order_date, f.order_date) IN (7, 14, 21, 28, 35, 42, 49, 56)
  GROUP BY 1 HAVING COUNT(*) = 8),
t AS (
  SELECT f.*, CAST(p.v[4] + p.v[5] AS DECIMAL(38,2)) AS two FROM filled f LEFT JOIN past p ON f.order_date = p.order_date)
SELECT order_date, total_orders, gross_revenue, {ratio('two', '2', 3)} AS expected_revenue,
       CASE WHEN two > 0 THEN {ratio('2 * gross_revenue - two', 'two', 1, sb=2, factor=100)} END AS deviation_pct,
       COALESCE(two > 0 AND (4 * gross_revenue > 3 * two OR 4 * gross_revenue < two), false) AS is_anomaly
FROM t"""

REPORTS_WITH_CATEGORY_OVERRIDES = STAGING + f""",
fixed AS ({APPLY_CATEGORY_OVERRIDES}),
l AS (
  SELECT i.order_id, v.order_month, f.category, i.quantity * i.unit_price AS line_revenue
  FROM items_d i JOIN valid_orders v ON i.order_id = v.order_id JOIN fixed f ON i.product_id = f.product_id),
sums AS (
  SELECT 'gross_revenue_by_category' AS report, category AS item, category, SUM(line_revenue) AS revenue FROM l GROUP BY category
  UNION ALL
  SELECT 'top_category_by_month', order_month, category, SUM(line_revenue) FROM l GROUP BY order_month, category
  UNION ALL
  SELECT 'primary_category_by_order', order_id, category, SUM(line_revenue) FROM l GROUP BY order_id, category)
SELECT report, item, category, CAST(revenue AS DECIMAL(38,2)) AS revenue FROM sums
QUALIFY row_number() OVER (PARTITION BY report, item ORDER BY revenue DESC, category) = 1"""

ACTIVE_BUYERS_BY_DAY = STAGING + """,
span AS (SELECT MIN(order_date) AS first_day, MAX(order_date) AS last_day FROM valid_orders),
calendar AS (
  SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM span WHERE first_day IS NOT NULL)
SELECT c.day AS order_date,
       COUNT(DISTINCT CASE WHEN v.order_date > c.day - 7 THEN v.customer_id END) AS buyers_7d,
       COUNT(DISTINCT CASE WHEN v.order_date > c.day - 30 THEN v.customer_id END) AS buyers_30d,
       COUNT(DISTINCT v.customer_id) AS buyers_365d
FROM calendar c LEFT JOIN valid_orders v ON v.order_date <= c.day AND v.order_date > c.day - 365
GROUP BY c.day"""

NET_REVENUE_BY_CATEGORY = STAGING + """,
labels AS (SELECT product_id, MIN(category) AS category FROM dim_products GROUP BY product_id),
parts AS (
  SELECT l.order_id, l.order_month, l.total_refunds, p.category, SUM(i.quantity * i.unit_price) AS revenue
  FROM ledger l JOIN items_d i ON l.order_id = i.order_id LEFT JOIN labels p ON i.product_id = p.product_id
  GROUP BY ALL),
weighted AS (
  SELECT *, CAST(100 * greatest(revenue, 0) AS HUGEINT) AS weight, CAST(100 * total_refunds AS HUGEINT) AS refund,
         row_number() OVER (PARTITION BY order_id ORDER BY revenue DESC, category ASC NULLS LAST) AS place
  FROM parts),
shared AS (
  SELECT *, COALESCE(refund * weight // NULLIF(SUM(weight) OVER (PARTITION BY order_id), 0), 0) AS share FROM weighted),
allocated AS (
  SELECT *, share + CASE WHEN place = 1 THEN refund - SUM(share) OVER (PARTITION BY order_id) ELSE 0 END AS cents
  FROM shared)
SELECT order_month, category, COUNT(*) AS orders, CAST(SUM(revenue) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(CAST(SUM(cents) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS allocated_refunds,
       CAST(SUM(revenue) - CAST(SUM(cents) AS DECIMAL(34,0)) * 0.01 AS DECIMAL(38,2)) AS net_revenue
FROM allocated GROUP BY order_month, category"""
