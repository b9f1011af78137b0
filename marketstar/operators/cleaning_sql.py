"""The star schema stated a second time as plain SQL (DuckDB dialect), used to test the Spark operators.

The statements read the raw tables by their names (``raw_orders``,
``raw_payments`` ...) and rebuild the star with plain SQL, independently of
the DataFrame code. Helpers render the exact rounding rule as SQL text.
"""

from __future__ import annotations

from marketstar.functions.time import TIMESTAMP_PATTERN

DAY_MICROS = 86_400_000_000


def whole(expr: str) -> str:
    return f"CAST(({expr}) AS HUGEINT)"


def cents_sql(expr: str) -> str:
    """A two-decimal money expression as whole cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def rounded_ratio_sql(num: str, den: str, places: int = 2) -> str:
    """num / den rounded half away from zero; both whole numbers; NULL on a zero denominator."""
    n = f"({whole(num)} * {10**places})"
    d = whole(den)
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    # An exact decimal with ``places`` decimals, converted to double once (through text, which
    # rounds correctly); dividing a double by 10^places would round twice for large values.
    exact = f"CAST({sign} * {q} AS DECIMAL(30,0)) * {unit}"
    return f"(CASE WHEN {d} <> 0 THEN CAST(CAST({exact} AS VARCHAR) AS DOUBLE) END)"


def percent_sql(part: str, total: str, places: int = 2) -> str:
    return rounded_ratio_sql(f"{whole(part)} * 100", total, places)


def money_mean_sql(total: str, count: str, places: int = 2) -> str:
    return rounded_ratio_sql(cents_sql(total), f"{whole(count)} * 100", places)


def money_share_sql(part: str, total: str, places: int = 2) -> str:
    return rounded_ratio_sql(f"{cents_sql(part)} * 100", cents_sql(total), places)


def _parsed(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{TIMESTAMP_PATTERN}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END AS {col}")


def floor_days_sql(start: str, end: str) -> str:
    d = f"date_diff('microsecond', {start}, {end})"
    return f"CAST(({d} - ((({d}) % {DAY_MICROS}) + {DAY_MICROS}) % {DAY_MICROS}) // {DAY_MICROS} AS INTEGER)"


def parsed_orders_cte(source: str = "raw_orders") -> str:
    return f"""parsed_orders AS (
  SELECT order_id, customer_id, order_status,
         {_parsed('order_purchase_timestamp')},
         {_parsed('order_approved_at')},
         {_parsed('order_delivered_customer_date')},
         {_parsed('order_estimated_delivery_date')},
         extracted_at
  FROM {source}
)"""


PARSED_ORDERS_CTE = parsed_orders_cte()

PAYMENT_TOTALS_CTE = """payment_totals AS (
  SELECT order_id, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(18,2)) AS payment_value
  FROM (SELECT DISTINCT * FROM raw_payments)
  WHERE order_id IS NOT NULL
  GROUP BY order_id
)"""

def star_ctes(order_source: str = "raw_orders") -> str:
    """The four star tables as common table expressions over the raw tables."""
    return f"""{parsed_orders_cte(order_source)},
latest_orders AS (
  SELECT * FROM (SELECT DISTINCT * FROM parsed_orders)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
),
{PAYMENT_TOTALS_CTE},
fact_orders AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
         strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
         p.payment_value,
         {floor_days_sql('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} AS delivery_time_days
  FROM latest_orders o LEFT JOIN payment_totals p ON o.order_id = p.order_id
),
fact_order_items AS (
  SELECT order_id, product_id, seller_id, price, freight_value
  FROM (SELECT DISTINCT * FROM raw_order_items)
),
dim_customers AS (
  SELECT customer_id, customer_city, customer_state
  FROM (SELECT DISTINCT * FROM raw_customers)
),
dim_products AS (
  SELECT p.product_id,
         coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
         p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
  FROM (SELECT DISTINCT * FROM raw_products) p
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
),
paid_orders AS (
  SELECT *, date_trunc('month', order_purchase_timestamp) AS month
  FROM fact_orders WHERE payment_value IS NOT NULL
)"""


STAR_CTES = star_ctes()


def with_star(rest: str) -> str:
    """A statement whose CTE list starts with the star tables; ``rest`` continues it."""
    return f"WITH {STAR_CTES}{rest}"


BUILD_FACT_ORDERS_SQL = with_star("\nSELECT * FROM fact_orders")
BUILD_FACT_ORDER_ITEMS_SQL = with_star("\nSELECT * FROM fact_order_items")
BUILD_DIM_CUSTOMERS_SQL = with_star("\nSELECT * FROM dim_customers")
BUILD_DIM_PRODUCTS_SQL = with_star("\nSELECT * FROM dim_products")
PAYMENTS_PER_ORDER_SQL = f"WITH {PAYMENT_TOTALS_CTE}\nSELECT * FROM payment_totals"
TABLE_ROW_COUNTS_SQL = with_star("""
SELECT 'dim_customers' AS table_name, count(*) AS rows FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'fact_order_items', count(*) FROM fact_order_items""")
LOAD_AUDIT_SQL = with_star("""
SELECT 'dim_customers' AS table_name, count(*) AS rows, 3 AS columns FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), 6 FROM dim_products
UNION ALL SELECT 'fact_orders', count(*), 7 FROM fact_orders
UNION ALL SELECT 'fact_order_items', count(*), 5 FROM fact_order_items""")

FACT_ORDERS_AS_OF_SQL = """WITH as_of_orders AS (
  SELECT * FROM raw_orders
  WHERE extracted_at <= (
    SELECT min(extracted_at) + to_seconds(date_sub('second', min(extracted_at), max(extracted_at)) // 2)
    FROM raw_orders)
),
""" + star_ctes("as_of_orders") + "\nSELECT * FROM fact_orders"
