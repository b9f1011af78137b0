"""Order history, baskets, reconciliation, persons, places, upkeep and subtotals stated a second time as plain SQL (DuckDB dialect)."""

from __future__ import annotations

from marketstar.operators.cleaning_sql import star_ctes, with_star
from marketstar.operators.reports_sql import MONTHLY_REVENUE_SQL

ORDER_EXPORTS_SQL = "SELECT DISTINCT * FROM raw_orders"

ORDER_STATUS_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT order_id, extracted_at, order_status FROM raw_orders),
marked AS (
  SELECT *, lag(order_status) OVER w AS before, row_number() OVER w AS place
  FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
)
SELECT order_id, order_status, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS valid_to
FROM marked WHERE place = 1 OR before IS DISTINCT FROM order_status"""

PRODUCTS_BOUGHT_TOGETHER_SQL = with_star(""",
held AS (SELECT DISTINCT order_id, product_id FROM fact_order_items WHERE product_id IS NOT NULL),
popular AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, orders,
       orders * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN popular a ON a.product_id = product_a JOIN popular b ON b.product_id = product_b""")

RECONCILE_ORDER_PAYMENTS_SQL = with_star(""",
charges AS (
  SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS charged
  FROM fact_order_items GROUP BY order_id
)
SELECT coalesce(c.order_id, p.order_id) AS order_id, CAST(charged AS DECIMAL(38,2)) AS charged,
       CAST(payment_value AS DECIMAL(38,2)) AS paid,
       CAST(coalesce(payment_value, 0) - coalesce(charged, 0) AS DECIMAL(38,2)) AS difference
FROM charges c FULL JOIN payment_totals p ON c.order_id = p.order_id
WHERE charged IS DISTINCT FROM payment_value""")

PERSON_PROFILES_SQL = with_star(""",
accounts AS (SELECT DISTINCT customer_unique_id, customer_id FROM raw_customers)
SELECT customer_unique_id, count(DISTINCT a.customer_id) AS accounts, count(order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(38,2)) AS lifetime_value,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM accounts a LEFT JOIN fact_orders o ON o.customer_id = a.customer_id
GROUP BY customer_unique_id""")

REVENUE_SUBTOTALS_SQL = with_star(""",
sold AS (
  SELECT date_trunc('month', order_purchase_timestamp)::TIMESTAMP AS month, customer_state,
         product_category_name_english AS category, price
  FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
  JOIN dim_customers c ON c.customer_id = o.customer_id JOIN dim_products p ON p.product_id = i.product_id
)
SELECT month, customer_state, category, grouping(month) = 1 AS all_months, grouping(customer_state) = 1 AS all_states,
       grouping(category) = 1 AS all_categories, CAST(sum(price) AS DECIMAL(38,2)) AS item_revenue, count(*) AS lines
FROM sold GROUP BY CUBE (month, customer_state, category)""")

LOAD_WITH_QUARANTINE_SQL = with_star(""",
good_orders AS (
  SELECT * FROM fact_orders WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
),
good_items AS (
  SELECT * FROM fact_order_items WHERE order_id IN (SELECT order_id FROM good_orders)
  AND (product_id IS NULL OR product_id IN (SELECT product_id FROM dim_products))
),
counts AS (
  SELECT 'dim_customers' AS table_name, (SELECT count(DISTINCT customer_id) FROM dim_customers) AS rows_loaded, (SELECT count(*) FROM dim_customers) AS n
  UNION ALL SELECT 'dim_products', (SELECT count(DISTINCT product_id) FROM dim_products), (SELECT count(*) FROM dim_products)
  UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM good_orders), (SELECT count(*) FROM fact_orders)
  UNION ALL SELECT 'fact_order_items', (SELECT count(*) FROM good_items), (SELECT count(*) FROM fact_order_items)
)
SELECT table_name, rows_loaded, n - rows_loaded AS rows_quarantined FROM counts""")


_TIDY = "nullif(trim(regexp_replace({}, '[ \\t\\n\\r]+', ' ', 'g')), '')"
PLACE_SPELLINGS_SQL = f"""
SELECT nfc_normalize(upper({_TIDY.format('c.customer_state')})) AS customer_state,
       nfc_normalize(lower({_TIDY.format('c.customer_city')})) AS customer_city,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT {{'state': c.customer_state, 'city': c.customer_city}}) AS spellings
FROM raw_customers c GROUP BY 1, 2"""

ERASE_PERSONS_SQL = with_star(""",
persons AS (SELECT customer_unique_id FROM raw_customers GROUP BY 1 HAVING count(DISTINCT customer_id) >= 4),
erased AS (
  SELECT customer_id FROM raw_customers
  WHERE customer_unique_id IN (SELECT customer_unique_id FROM persons WHERE customer_unique_id IS NOT NULL) AND customer_id IS NOT NULL
)
SELECT * REPLACE (CASE WHEN customer_id NOT IN (FROM erased) THEN customer_id END AS customer_id) FROM fact_orders""")

CHANGED_MONTHS_SQL = f"""
SELECT coalesce(a.month, b.month) AS month, coalesce(b.orders, 0) AS orders_before, coalesce(a.orders, 0) AS orders_after,
       b.revenue AS revenue_before, a.revenue AS revenue_after
FROM ({MONTHLY_REVENUE_SQL}) a FULL JOIN (
  WITH earlier AS (SELECT * FROM raw_orders WHERE extracted_at <= TIMESTAMP '2024-01-01'), {star_ctes('earlier')}
  SELECT month, sum(payment_value) AS revenue, count(*) AS orders FROM paid_orders GROUP BY month
) b ON a.month IS NOT DISTINCT FROM b.month
WHERE a.orders IS DISTINCT FROM b.orders OR a.revenue IS DISTINCT FROM b.revenue"""
