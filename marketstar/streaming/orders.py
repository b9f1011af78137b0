"""Streaming jobs over order exports: order facts, monthly revenue, status counts.

Exports can deliver an order several times: repeats, newer versions, and older
versions arriving late. All three jobs keep the latest version of each order in
Spark's checkpointed state with a built-in aggregation. Each micro-batch appends
the current version of the orders that it touched to a store, where merges keep
the latest, and a report takes each order's latest version from there. An order thus moves between months or
statuses as its versions arrive, and a late or repeated one changes nothing.

State and store hold only the columns that a job needs. Payments are static; they
are joined when a result is read, not to each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.operators.cleaning import ORDER_TIME_COLUMNS, order_facts, parse_order_times, payments_per_order
from marketstar.operators.operations import order_status_breakdown
from marketstar.operators.revenue import monthly_revenue
from marketstar.streaming.versions import BATCH, read_store, run_until_caught_up, store_writer

FACT_COLUMNS = ("customer_id", "order_status", *ORDER_TIME_COLUMNS)
REVENUE_COLUMNS = ("order_purchase_timestamp",)
STATUS_COLUMNS = ("order_status",)


def _latest(versions: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    newest = F.max(F.struct("extracted_at", *columns)).alias("newest")
    return versions.groupBy("order_id").agg(newest).select("order_id", "newest.*")


def _follow_versions(order_stream: DataFrame, columns: tuple[str, ...], target: str, checkpoint: str):
    """Append the current version of each touched order to the store at ``target``, batch by batch."""
    times = tuple(c for c in ORDER_TIME_COLUMNS if c in columns)
    parsed = parse_order_times(order_stream.select("order_id", "extracted_at", *columns), times)
    writer = store_writer(target, lambda versions: _latest(versions, (*columns, BATCH)))
    return run_until_caught_up(_latest(parsed, columns).writeStream.outputMode("update").foreachBatch(writer), checkpoint)


def _current_versions(spark: SparkSession, columns: tuple[str, ...], target: str) -> DataFrame:
    def kind(column: str) -> T.DataType:
        return T.TimestampNTZType() if column in (*ORDER_TIME_COLUMNS, "extracted_at") else T.StringType()

    schema = T.StructType([T.StructField(c, kind(c)) for c in ("order_id", "extracted_at", *columns)])
    return _latest(read_store(spark, target, schema), columns)


def upsert_order_versions(order_stream: DataFrame, target: str, checkpoint: str):
    """Merge streamed order exports into the version store at ``target``, keyed by order id."""
    return _follow_versions(order_stream, FACT_COLUMNS, target, checkpoint)


def read_order_facts(spark: SparkSession, target: str, raw_payments: DataFrame) -> DataFrame:
    """The order fact table: each order's latest version with its payment total."""
    return order_facts(_current_versions(spark, FACT_COLUMNS, target), payments_per_order(raw_payments))


def write_order_facts(spark: SparkSession, target: str, raw_payments: DataFrame, table: str) -> DataFrame:
    """Replace the Parquet table at ``table`` by the current order facts, one row per order.

    The version store stays the record, so a stop during the write is mended by the next call.
    """
    read_order_facts(spark, target, raw_payments).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def stream_monthly_revenue(order_stream: DataFrame, target: str, checkpoint: str):
    """Keep the purchase time of each order's latest version current in ``target``."""
    return _follow_versions(order_stream, REVENUE_COLUMNS, target, checkpoint)


def read_monthly_revenue(spark: SparkSession, target: str, raw_payments: DataFrame) -> DataFrame:
    """Current monthly paid revenue and paid orders."""
    orders = _current_versions(spark, REVENUE_COLUMNS, target)
    return monthly_revenue(orders.join(payments_per_order(raw_payments), "order_id"))


def stream_order_status_counts(order_stream: DataFrame, target: str, checkpoint: str):
    """Keep the status of each order's latest version current in ``target``."""
    return _follow_versions(order_stream, STATUS_COLUMNS, target, checkpoint)


def read_order_status_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current order count and share per status."""
    return order_status_breakdown(_current_versions(spark, STATUS_COLUMNS, target))
