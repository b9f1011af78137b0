"""Status history of orders, from all versions that the exports hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_status_history(raw_orders: DataFrame) -> DataFrame:
    """Periods of equal status per order: when each was first seen and when the next replaced it.

    Versions are ordered by export time, not by arrival. Neighbouring versions
    of the same status are one period, and a status that returns later is a new
    one. The last period of an order has no end. Copies of a version collapse
    before orders are brought together.
    """
    versions = raw_orders.groupBy("order_id", "extracted_at").agg(F.min("order_status").alias("order_status"))
    by_time = Window.partitionBy("order_id").orderBy("extracted_at")
    before = F.lag("order_status").over(by_time)
    first = F.row_number().over(by_time) == 1
    changes = versions.withColumn("_new", first | ~before.eqNullSafe(F.col("order_status"))).where("_new")
    return changes.select(
        "order_id", "order_status", F.col("extracted_at").alias("valid_from"), F.lead("extracted_at").over(by_time).alias("valid_to"))
