"""Reports on the merchants who sell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seller_revenue(fact_order_items: DataFrame) -> DataFrame:
    """Item revenue, freight and lines of every seller.

    All order lines count, whatever became of their order. Lines without a
    seller form a row of their own. Sums are exact and skip NULL amounts. A
    seller with a large share of all lines is summed up before the shuffle.
    """
    return fact_order_items.groupBy("seller_id").agg(
        F.sum("price").cast("decimal(38,2)").alias("item_revenue"),
        F.sum("freight_value").cast("decimal(38,2)").alias("freight_total"),
        F.count(F.lit(1)).alias("lines"))
