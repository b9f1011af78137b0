"""Customer reports: repeat buying, lifetime value, cohorts.

A customer is a ``customer_id`` of the order facts; orders without one form a
single NULL customer where a report says so. Grouping by customer aggregates
map-side first, so an account holding a large share of all orders costs one
partial row per task, not one hot task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions import money, money_mean, month_start, percent
from marketstar.operators.revenue import paid_orders

# Lower edges of the lifetime-value bands: under 50, 50-99, 100-199, 200-499, 500 and over.
CLV_EDGES = (50, 100, 200, 500)

SKETCH_ACCURACY = 10_000
# HyperLogLog size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_CONFIG_K = 14


def customer_spend(fact_orders: DataFrame) -> DataFrame:
    """Per paying customer: exact paid spend, paid order count, last paid purchase time."""
    return (paid_orders(fact_orders).groupBy("customer_id")
            .agg(F.sum("payment_value").alias("spend"),
                 F.count(F.lit(1)).alias("paid_orders"),
                 F.max("order_purchase_timestamp").alias("last_paid_purchase")))


def repeat_purchase_rate(fact_orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Share of ordering customers with at least ``min_orders`` orders, paid or not."""
    per_customer = fact_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_customer
            .agg(F.count(F.lit(1)).alias("total_customers"),
                 F.sum(F.when(F.col("_n") >= min_orders, 1).otherwise(0)).cast("bigint").alias("repeat_customers"))
            .select(percent(F.col("repeat_customers"), F.col("total_customers")).alias("repeat_customer_rate_pct"),
                    "total_customers", "repeat_customers"))


def top_customers_by_clv(fact_orders: DataFrame, n: int = 20, spend: DataFrame | None = None) -> DataFrame:
    """The ``n`` customers with the highest paid spend; ties by customer id.

    ``spend`` is the ``customer_spend`` of these orders, if it is at hand.
    """
    return ((customer_spend(fact_orders) if spend is None else spend)
            .select("customer_id",
                    money(F.col("spend")).alias("lifetime_value"),
                    F.col("paid_orders").alias("total_orders"),
                    money_mean(F.col("spend"), F.col("paid_orders")).alias("avg_order_value"))
            .orderBy(F.col("lifetime_value").desc_nulls_last(), F.col("customer_id").asc_nulls_last())
            .limit(n))


def band_labels(edges: tuple[int, ...]) -> list[str]:
    """Labels for bands cut at whole-number ``edges``: '< 50', '50-99', ..., '500+'."""
    labels = [f"< {edges[0]}"]
    labels += [f"{lo}-{hi - 1}" for lo, hi in zip(edges, edges[1:])]
    labels.append(f"{edges[-1]}+")
    return labels


def _band(value: Column, edges: tuple[int, ...]) -> tuple[Column, Column]:
    labels = band_labels(edges)
    label = F.when(value < F.lit(Decimal(edges[0])), F.lit(labels[0]))
    index = F.when(value < F.lit(Decimal(edges[0])), F.lit(0))
    for i, edge in enumerate(edges[1:], start=1):
        label = label.when(value < F.lit(Decimal(edge)), F.lit(labels[i]))
        index = index.when(value < F.lit(Decimal(edge)), F.lit(i))
    return label.otherwise(F.lit(labels[-1])), index.otherwise(F.lit(len(edges)))


def clv_distribution(fact_orders: DataFrame, edges: tuple[int, ...] = CLV_EDGES, spend: DataFrame | None = None) -> DataFrame:
    """Customers and mean lifetime value per spend band, lowest band first.

    ``spend`` is the ``customer_spend`` of these orders, if it is at hand.
    """
    label, index = _band(F.col("spend"), tuple(edges))
    return ((customer_spend(fact_orders) if spend is None else spend)
            .select(label.alias("clv_bucket"), index.alias("_band"), "spend")
            .groupBy("clv_bucket", "_band")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("spend").alias("_spend"))
            .orderBy("_band")
            .select("clv_bucket", "customers",
                    money_mean(F.col("_spend"), F.col("customers")).alias("avg_clv_in_bucket")))


def _customer_months(orders: DataFrame) -> DataFrame:
    """One row per (customer, purchase month) with the month's paid count and revenue.

    The first-month window that follows runs per customer over these rows, at
    most one per month of history, so no customer's group grows with its
    number of orders.
    """
    return (orders.where(F.col("customer_id").isNotNull())
            .withColumn("month", month_start(F.col("order_purchase_timestamp")))
            .groupBy("customer_id", "month")
            .agg(F.count("payment_value").alias("_paid"), F.sum("payment_value").alias("_revenue")))


def new_vs_repeat_monthly(fact_orders: DataFrame) -> DataFrame:
    """Paid orders, revenue, and new versus returning paying customers per month.

    A customer's first month is its earliest purchase month over all its
    orders, paid or not, so a customer whose first order went unpaid is never
    counted as new.
    """
    cm = _customer_months(fact_orders).withColumn(
        "_first", F.min("month").over(Window.partitionBy("customer_id")))
    return (cm.where(F.col("_paid") > 0)
            .groupBy("month")
            .agg(F.sum("_paid").alias("orders"),
                 money(F.sum("_revenue")).alias("revenue"),
                 F.count(F.when(F.col("_first") == F.col("month"), 1)).alias("new_customers"),
                 F.count(F.when(F.col("_first") < F.col("month"), 1)).alias("repeat_customers"))
            .orderBy(F.col("month").asc_nulls_last()))


def cohort_retention(fact_orders: DataFrame) -> DataFrame:
    """Monthly cohorts by first purchase month and how many members order k months later."""
    cm = (_customer_months(fact_orders.where(F.col("order_purchase_timestamp").isNotNull()))
          .select("customer_id", "month")
          .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id"))))
    offset = ((F.year("month") - F.year("cohort_month")) * 12
              + F.month("month") - F.month("cohort_month")).cast("int")
    active = (cm.groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = active.where(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "active_customers", "cohort_size",
                    percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"))
            .orderBy("cohort_month", "month_offset"))


def approx_monthly_active_customers(fact_orders: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct paying customers per purchase month, from HyperLogLog sketches.

    Each month keeps one sketch of 2^lg_config_k registers, whatever the data
    size; the default's relative standard error is about 0.8%. Sketches are
    mergeable, so monthly ones can be stored and combined later. NULL
    customer ids are not counted.
    """
    return (paid_orders(fact_orders)
            .withColumn("month", month_start(F.col("order_purchase_timestamp")))
            .groupBy("month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("active_customers"))
            .orderBy(F.col("month").asc_nulls_last()))


def approx_clv_deciles(fact_orders: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Deciles 1-9 of paid lifetime spend from a mergeable quantile sketch."""
    levels = [d / 10 for d in range(1, 10)]
    return (customer_spend(fact_orders)
            .agg(F.percentile_approx("spend", levels, accuracy).alias("_q"))
            .select(F.posexplode("_q").alias("_i", "_v"))
            .select((F.col("_i") + 1).cast("int").alias("decile"), money(F.col("_v")).alias("spend")))
