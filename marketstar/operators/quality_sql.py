"""The data-quality checks stated a second time as plain SQL (DuckDB dialect), for the tests."""

from __future__ import annotations

from marketstar.functions.time import TIMESTAMP_PATTERN
from marketstar.operators.cleaning_sql import (
    PARSED_ORDERS_CTE,
    TABLE_ROW_COUNTS_SQL,
    parsed_orders_cte,
    with_star,
)

DUPLICATE_ORDER_IDS_SQL = f"""WITH {PARSED_ORDERS_CTE}
SELECT order_id, count(*) AS count FROM (SELECT DISTINCT * FROM parsed_orders)
GROUP BY order_id HAVING count(*) > 1"""

DUPLICATE_CUSTOMER_IDS_SQL = with_star("""
SELECT customer_id, count(*) AS count FROM dim_customers GROUP BY customer_id HAVING count(*) > 1""")

DUPLICATE_PRODUCT_IDS_SQL = with_star("""
SELECT product_id, count(*) AS count FROM dim_products GROUP BY product_id HAVING count(*) > 1""")

MISSING_CUSTOMERS_SQL = with_star("""
SELECT count(*) AS missing_customers FROM fact_orders o
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = o.customer_id)""")

MISSING_PRODUCTS_SQL = with_star("""
SELECT count(*) AS missing_products FROM fact_order_items i
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = i.product_id)""")

MISSING_ORDERS_SQL = with_star("""
SELECT count(*) AS missing_orders FROM fact_order_items i
WHERE NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.order_id = i.order_id)""")

NULL_PAYMENTS_SQL = with_star("""
SELECT CAST(count_if(payment_value IS NULL) AS BIGINT) AS null_payment_value FROM fact_orders""")

NEGATIVE_DELIVERY_DAYS_SQL = with_star("""
SELECT CAST(count_if(delivery_time_days < 0) AS BIGINT) AS negative_delivery_days FROM fact_orders""")

_PK = """
SELECT '{name}' AS constraint, CAST(coalesce(sum(CASE WHEN {key} IS NULL OR n > 1 THEN n END), 0) AS BIGINT)
       AS violations
FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key})"""

_FK = """
SELECT '{name}', count(*) FROM {table} t
WHERE t.{key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = t.{key})"""

CHECK_CONSTRAINTS_SQL = with_star(
    _PK.format(name="dim_customers_pk", key="customer_id", table="dim_customers")
    + "\nUNION ALL" + _PK.format(name="dim_products_pk", key="product_id", table="dim_products")
    + "\nUNION ALL" + _PK.format(name="fact_orders_pk", key="order_id", table="fact_orders")
    + "\nUNION ALL" + _FK.format(name="fact_orders_customer_fk", table="fact_orders", key="customer_id",
                                 parent="dim_customers")
    + "\nUNION ALL" + _FK.format(name="fact_order_items_order_fk", table="fact_order_items", key="order_id",
                                 parent="fact_orders")
    + "\nUNION ALL" + _FK.format(name="fact_order_items_product_fk", table="fact_order_items",
                                 key="product_id", parent="dim_products"))

_TS = """
SELECT '{c}' AS column_name, count({c}) AS non_null,
       CAST(count_if({c} IS NOT NULL AND NOT coalesce(regexp_full_match({c}, '{p}')
            AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS BIGINT) AS unparsed
FROM raw_orders"""


def _timestamp_failures_sql() -> str:
    cols = ("order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date",
            "order_estimated_delivery_date")
    return "\nUNION ALL".join(_TS.format(c=c, p=TIMESTAMP_PATTERN) for c in cols)


TIMESTAMP_PARSE_FAILURES_SQL = _timestamp_failures_sql()

RAW_DEDUP_SUMMARY_SQL = f"""WITH {PARSED_ORDERS_CTE}
SELECT 'raw_orders' AS table_name, (SELECT count(*) FROM raw_orders) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM parsed_orders)) AS rows_out
UNION ALL SELECT 'raw_payments', (SELECT count(*) FROM raw_payments),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_payments))
UNION ALL SELECT 'raw_order_items', (SELECT count(*) FROM raw_order_items),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items))
UNION ALL SELECT 'raw_customers', (SELECT count(*) FROM raw_customers),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers))
UNION ALL SELECT 'raw_products', (SELECT count(*) FROM raw_products),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products))"""

_PK_ROWS = """
SELECT '{name}' AS constraint, t.{key} AS key_value FROM {table} t
WHERE t.{key} IS NULL OR t.{key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"""

_FK_ROWS = """
SELECT '{name}', t.{key} FROM {table} t
WHERE t.{key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = t.{key})"""

CONSTRAINT_VIOLATION_ROWS_SQL = with_star(
    _PK_ROWS.format(name="dim_customers_pk", key="customer_id", table="dim_customers")
    + "\nUNION ALL" + _PK_ROWS.format(name="dim_products_pk", key="product_id", table="dim_products")
    + "\nUNION ALL" + _PK_ROWS.format(name="fact_orders_pk", key="order_id", table="fact_orders")
    + "\nUNION ALL" + _FK_ROWS.format(name="fact_orders_customer_fk", table="fact_orders", key="customer_id",
                                      parent="dim_customers")
    + "\nUNION ALL" + _FK_ROWS.format(name="fact_order_items_order_fk", table="fact_order_items",
                                      key="order_id", parent="fact_orders")
    + "\nUNION ALL" + _FK_ROWS.format(name="fact_order_items_product_fk", table="fact_order_items",
                                      key="product_id", parent="dim_products"))

RUN_QUALITY_CHECKS_SQL = with_star(f""",
{parsed_orders_cte().replace('parsed_orders AS', 'checked_orders AS', 1)}
SELECT 'duplicate_order_ids' AS check_name, CAST(count(*) AS BIGINT) AS violations FROM (
  SELECT order_id FROM (SELECT DISTINCT * FROM checked_orders) GROUP BY order_id HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_customer_ids', count(*) FROM (
  SELECT customer_id FROM dim_customers GROUP BY customer_id HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_product_ids', count(*) FROM (
  SELECT product_id FROM dim_products GROUP BY product_id HAVING count(*) > 1)
UNION ALL SELECT 'missing_customers', count(*) FROM fact_orders o
  WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'missing_products', count(*) FROM fact_order_items i
  WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'missing_orders', count(*) FROM fact_order_items i
  WHERE NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'null_payments', CAST(count_if(payment_value IS NULL) AS BIGINT) FROM fact_orders
UNION ALL SELECT 'negative_delivery_days', CAST(count_if(delivery_time_days < 0) AS BIGINT) FROM fact_orders""")

REFRESH_STAR_TABLES_SQL = f"""
SELECT t.table_name,
       CASE WHEN v.bad > 0 THEN 'refused' ELSE 'loaded' END AS status,
       CASE WHEN v.bad > 0 THEN 0 ELSE t.rows END AS rows_loaded
FROM ({TABLE_ROW_COUNTS_SQL}) t,
     (SELECT sum(violations) AS bad FROM ({CHECK_CONSTRAINTS_SQL})) v"""
