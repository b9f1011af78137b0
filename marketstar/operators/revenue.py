"""Revenue reports over the order fact table.

Order revenue is the order's payment total. An order is *paid* when its
payment total is not NULL; a cancelled order that was paid still counts. The
month of an order is the first instant of its purchase month, and orders
without a readable purchase time form one NULL month.

All sums are exact decimals; means and ratios are rounded once from exact
sums and counts (``marketstar.functions.exact``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions import money, money_mean, month_start, rounded_ratio


def paid_orders(fact_orders: DataFrame) -> DataFrame:
    """Orders with a payment total (zero included)."""
    return fact_orders.where(F.col("payment_value").isNotNull())


def _by_month(fact_orders: DataFrame) -> DataFrame:
    return paid_orders(fact_orders).withColumn("month", month_start(F.col("order_purchase_timestamp")))


def monthly_revenue(fact_orders: DataFrame) -> DataFrame:
    """Paid revenue and paid order count per purchase month, oldest first."""
    return (_by_month(fact_orders).groupBy("month")
            .agg(money(F.sum("payment_value")).alias("revenue"), F.count(F.lit(1)).alias("orders"))
            .orderBy(F.col("month").asc_nulls_last()))


def monthly_aov(fact_orders: DataFrame) -> DataFrame:
    """Average paid order value per purchase month, oldest first."""
    return (_by_month(fact_orders).groupBy("month")
            .agg(money_mean(F.sum("payment_value"), F.count(F.lit(1))).alias("avg_order_value"))
            .orderBy(F.col("month").asc_nulls_last()))


def monthly_kpis(fact_orders: DataFrame) -> DataFrame:
    """Orders, revenue, average order value and average delivery days per month."""
    return (_by_month(fact_orders).groupBy("month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("payment_value").alias("_revenue"),
                 F.sum("delivery_time_days").alias("_days"),
                 F.count("delivery_time_days").alias("_delivered"))
            .select("month", "orders",
                    money(F.col("_revenue")).alias("revenue"),
                    money_mean(F.col("_revenue"), F.col("orders")).alias("avg_order_value"),
                    rounded_ratio(F.col("_days"), F.col("_delivered")).alias("avg_delivery_days"))
            .orderBy(F.col("month").asc_nulls_last()))


def executive_totals(fact_orders: DataFrame) -> DataFrame:
    """One row of whole-period totals over paid orders."""
    return (paid_orders(fact_orders)
            .agg(F.sum("payment_value").alias("_revenue"),
                 F.count(F.lit(1)).alias("total_orders"),
                 F.sum("delivery_time_days").alias("_days"),
                 F.count("delivery_time_days").alias("_delivered"))
            .select(money(F.col("_revenue")).alias("total_revenue"),
                    "total_orders",
                    money_mean(F.col("_revenue"), F.col("total_orders")).alias("avg_order_value"),
                    rounded_ratio(F.col("_days"), F.col("_delivered")).alias("avg_delivery_days")))


def orders_per_customer(orders: DataFrame, **measures) -> DataFrame:
    """Pre-aggregate orders per non-NULL customer before a join to the customer dimension.

    One account can hold a large share of all orders; summing per customer
    first (map-side partial aggregation) keeps that account from landing in a
    single join task.
    """
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(*[c.alias(n) for n, c in measures.items()]))


def revenue_by_state(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Paid revenue and paid order count per customer state, highest revenue first.

    An order counts once for each dimension row with its customer id; orders
    of unknown or NULL customers drop out. States keep their stored text.
    """
    per_customer = orders_per_customer(
        paid_orders(fact_orders),
        _revenue=F.sum("payment_value"),
        _orders=F.count(F.lit(1)),
    )
    states = dim_customers.select("customer_id", "customer_state")
    return (per_customer.join(states, "customer_id")
            .groupBy("customer_state")
            .agg(money(F.sum("_revenue")).alias("revenue"), F.sum("_orders").alias("orders"))
            .orderBy(F.col("revenue").desc_nulls_first(), F.col("customer_state").asc_nulls_last()))
