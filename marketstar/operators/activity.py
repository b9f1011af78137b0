"""Activity over time from small mergeable sketches: rolling customers and monthly best-sellers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions import month_start
from marketstar.operators.customers import HLL_LG_CONFIG_K

DAYS, SHARE = 90, 0.002


def rolling_active_customers(fact_orders: DataFrame, days: int = DAYS, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Approximate number of distinct paying customers over the last ``days`` days, for each day.

    Orders are read once, into one sketch of customers per day; a day's result
    merges those of its window. Days without orders are listed while somebody is
    still active. The window runs over calendar days, not over orders.
    """
    paying = fact_orders.where("payment_value IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL")
    daily = paying.groupBy(F.to_date("order_purchase_timestamp").alias("day")).agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("customers"))
    upcoming = F.coalesce(F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), F.col("day"))
    listed = daily.withColumn("until", F.least(upcoming, F.date_add("day", days - 1))).select(
        F.explode(F.sequence("day", "until")).alias("listed"), "day", "customers")
    listed = listed.select(F.col("listed").alias("day"), F.when(F.col("listed") == F.col("day"), F.col("customers")).alias("customers"))
    window = Window.orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return listed.select("day", F.hll_sketch_estimate(F.hll_union_agg("customers").over(window)).alias("active_customers"))


def best_sellers_monthly(fact_orders: DataFrame, fact_order_items: DataFrame, share: float = SHARE) -> DataFrame:
    """Products with at least ``share`` of a month's order lines, with their approximate lines.

    One sketch per month tracks a fixed number of products, enough to be off by
    at most a quarter of the share. Every product above the share is found, and
    none below half of it.
    """
    months = fact_orders.select("order_id", month_start(F.col("order_purchase_timestamp")).alias("month"))
    lines = fact_order_items.where("product_id IS NOT NULL").select("order_id", "product_id").join(months, "order_id")
    tracked, most = math.ceil(14 / share), math.ceil(2 / share)
    sketches = lines.groupBy("month").agg(
        F.count(F.lit(1)).alias("all_lines"), F.expr(f"approx_top_k_accumulate(product_id, {tracked})").alias("products"))
    found = sketches.select("month", "all_lines", F.expr(f"inline(approx_top_k_estimate(products, {most}))"))
    return found.where(F.col("count") >= 0.75 * share * F.col("all_lines")).select(
        "month", F.col("item").alias("product_id"), F.col("count").alias("lines"))
