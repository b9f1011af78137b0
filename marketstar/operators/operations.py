"""Delivery and order-status reports.

Delivery days are whole elapsed 24-hour periods from purchase to delivery
(negative when the delivery is recorded before the purchase). These reports
look at every order with a known delivery time, paid or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions import percent, rounded_ratio
from marketstar.functions.time import month_start
from marketstar.operators.cleaning import latest_order_versions, parse_order_times
from marketstar.operators.revenue import orders_per_customer

# Rank error of the bounded-memory percentile sketch: 1 / accuracy of n.
SKETCH_ACCURACY = 10_000
PERCENTILE_PLACES = 6


def _delivered(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.where(F.col("delivery_time_days").isNotNull())


def delivery_summary(fact_orders: DataFrame) -> DataFrame:
    """Mean, exact median and exact 90th percentile of delivery days.

    Percentiles interpolate linearly between neighbours (continuous
    percentiles). The exact aggregate keeps one counter per distinct day value,
    so its memory is bounded by the span of delivery days, not by row count.
    With whole-day values and one-decimal levels the exact percentile has at
    most one decimal, so rounding to six places only removes the binary noise
    of the interpolation.
    """
    days = F.col("delivery_time_days")
    return (_delivered(fact_orders)
            .agg(F.sum(days).alias("_sum"), F.count(days).alias("_n"),
                 F.percentile(days, [0.5, 0.9]).alias("_p"))
            .select(rounded_ratio(F.col("_sum"), F.col("_n")).alias("avg_delivery_days"),
                    F.round(F.col("_p")[0], PERCENTILE_PLACES).cast("double").alias("median_delivery_days"),
                    F.round(F.col("_p")[1], PERCENTILE_PLACES).cast("double").alias("p90_delivery_days")))


def approx_delivery_percentiles(fact_orders: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Median and 90th percentile of delivery days from a mergeable quantile sketch.

    Each returned value is a stored day count whose rank is within n/accuracy
    of the exact one, in memory fixed by ``accuracy`` at any scale.
    """
    days = F.col("delivery_time_days")
    return (_delivered(fact_orders)
            .agg(F.percentile_approx(days, [0.5, 0.9], accuracy).alias("_p"))
            .select(F.col("_p")[0].cast("int").alias("median_delivery_days"),
                    F.col("_p")[1].cast("int").alias("p90_delivery_days")))


def delivery_by_state(fact_orders: DataFrame, dim_customers: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` states with most delivered orders, with their mean delivery days."""
    per_customer = orders_per_customer(
        _delivered(fact_orders),
        _days=F.sum("delivery_time_days"),
        _orders=F.count(F.lit(1)),
    )
    states = dim_customers.select("customer_id", "customer_state")
    return (per_customer.join(states, "customer_id")
            .groupBy("customer_state")
            .agg(F.sum("_orders").alias("orders"), F.sum("_days").alias("_days"))
            .select("customer_state", "orders",
                    rounded_ratio(F.col("_days"), F.col("orders")).alias("avg_delivery_days"))
            .orderBy(F.col("orders").desc(), F.col("customer_state").asc_nulls_last())
            .limit(n))


def order_status_breakdown(fact_orders: DataFrame) -> DataFrame:
    """Order count and share of all orders per status text, most frequent first.

    The share's denominator is a scalar subquery over the per-status counts,
    so no step gathers the statuses into one task.
    """
    counts = fact_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    total = counts.agg(F.sum("orders")).scalar()
    return (counts.select("order_status", "orders", percent(F.col("orders"), total).alias("pct"))
            .orderBy(F.col("orders").desc(), F.col("order_status").asc_nulls_last()))


def delivery_vs_estimate(raw_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Delivered orders, and how many came after the promised day, per purchase month and customer state.

    Each order counts in its latest version, if both its delivery and its
    promised date are known. Any hour of the promised day is on time. Orders are
    summed per customer before they meet the customer table.
    """
    orders = latest_order_versions(parse_order_times(raw_orders)).where(
        "order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL")
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    per_customer = orders.groupBy("customer_id", month_start(F.col("order_purchase_timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(late).alias("late"))
    return per_customer.join(dim_customers.select("customer_id", "customer_state"), "customer_id").groupBy(
        "month", "customer_state").agg(F.sum("delivered").alias("delivered_orders"), F.sum("late").alias("late_orders")).withColumn(
        "late_pct", percent(F.col("late_orders"), F.col("delivered_orders")))
