"""Streaming jobs over order lines and payments: category revenue and payment totals.

Whole-row repeats count once even when they arrive in a later batch, so both
jobs de-duplicate the stream against everything seen so far (Spark's
streaming ``dropDuplicates`` keeps the seen rows in checkpointed state), then
aggregate in update mode. Each micro-batch adds the groups it changed to a store;
the current result is the latest written row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.functions import money
from marketstar.streaming.versions import BATCH, read_store, run_until_caught_up, store_writer

PRODUCT_STATE_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("revenue_exact", T.DecimalType(38, 2)),
    T.StructField("freight_exact", T.DecimalType(38, 2)),
    T.StructField("items_sold", T.LongType()),
])


def stream_category_revenue(item_stream: DataFrame, target: str, checkpoint: str):
    """Keep item revenue, freight and items sold per product current in ``target``.

    Lines are summed where they lie before they meet by product, so a product
    that sells everywhere costs one row per task. Categories are attached when
    the result is read.
    """
    totals = (item_stream.dropDuplicates()
              .groupBy("product_id")
              .agg(F.sum("price").cast("decimal(38,2)").alias("revenue_exact"),
                   F.sum("freight_value").cast("decimal(38,2)").alias("freight_exact"),
                   F.count(F.lit(1)).alias("items_sold")))
    writer = store_writer(target, lambda totals: _latest_per(totals, "product_id"))
    return run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(writer), checkpoint)


def _latest_per(totals: DataFrame, key: str) -> DataFrame:
    others = [c for c in totals.columns if c != key]
    return (totals.groupBy(key).agg(F.max_by(F.struct(*others), F.col(BATCH)).alias("_v"))
            .select(key, "_v.*"))


def read_category_revenue(spark: SparkSession, target: str, dim_products: DataFrame) -> DataFrame:
    """Current category totals from the latest totals of each product."""
    latest = _latest_per(read_store(spark, target, PRODUCT_STATE_SCHEMA), "product_id")
    names = dim_products.select("product_id", F.col("product_category_name_english").alias("category"))
    return (latest.join(names, "product_id").groupBy("category")
            .agg(money(F.sum("revenue_exact")).alias("item_revenue"),
                 money(F.sum("freight_exact")).alias("total_freight"),
                 F.sum("items_sold").alias("items_sold"))
            .orderBy(F.col("item_revenue").desc_nulls_first(), F.col("category").asc_nulls_last()))


PAYMENT_STATE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("payment_value", T.DecimalType(18, 2)),
])


def stream_payment_totals(payment_stream: DataFrame, target: str, checkpoint: str):
    """Keep each order's payment total current in ``target`` as payment rows stream in."""
    totals = (payment_stream.where(F.col("order_id").isNotNull())
              .dropDuplicates()
              .groupBy("order_id")
              .agg(F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(18,2)").alias("payment_value")))
    writer = store_writer(target, lambda totals: _latest_per(totals, "order_id"))
    return run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(writer), checkpoint)


def read_payment_totals(spark: SparkSession, target: str) -> DataFrame:
    """Current payment total per order."""
    return _latest_per(read_store(spark, target, PAYMENT_STATE_SCHEMA), "order_id").drop(BATCH)
