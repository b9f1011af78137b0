"""Runnable streaming jobs over a folder of raw exports.

Each function streams one raw table from ``tables_dir`` until all of it is
consumed (an available-now trigger), keeping progress and state under a fresh
folder of the session's checkpoint root, and returns the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstar.operators.cleaning import build_dim_products
from marketstar.runtime import scratch_folder
from marketstar.sources.raw import read_raw_table
from marketstar.streaming import exports, lines, orders, sessions
from marketstar.streaming.versions import stream_raw_table


def _folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = scratch_folder(spark, purpose)
    return f"{base}/table", f"{base}/progress"


def run_incremental_order_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, progress = _folders(spark, "order-upsert")
    orders.upsert_order_versions(stream_raw_table(spark, tables_dir, "raw_orders"), target, progress)
    payments = read_raw_table(spark, tables_dir, "raw_payments")
    return orders.write_order_facts(spark, target, payments, scratch_folder(spark, "order-facts"))


def run_streaming_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, progress = _folders(spark, "monthly-revenue")
    orders.stream_monthly_revenue(stream_raw_table(spark, tables_dir, "raw_orders"), target, progress)
    return orders.read_monthly_revenue(spark, target, read_raw_table(spark, tables_dir, "raw_payments"))


def run_streaming_order_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, progress = _folders(spark, "status-counts")
    orders.stream_order_status_counts(stream_raw_table(spark, tables_dir, "raw_orders"), target, progress)
    return orders.read_order_status_counts(spark, target)


def run_streaming_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, progress = _folders(spark, "category-revenue")
    products = build_dim_products(read_raw_table(spark, tables_dir, "raw_products"),
                                  read_raw_table(spark, tables_dir, "category_translation"))
    lines.stream_category_revenue(stream_raw_table(spark, tables_dir, "raw_order_items"), target, progress)
    return lines.read_category_revenue(spark, target, products)


def run_streaming_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, progress = _folders(spark, "payment-totals")
    lines.stream_payment_totals(stream_raw_table(spark, tables_dir, "raw_payments"), target, progress)
    return lines.read_payment_totals(spark, target)


def run_compact_order_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, progress = _folders(spark, "order-exports")
    exports.compact_order_exports(stream_raw_table(spark, tables_dir, "raw_orders"), target, progress)
    return exports.read_order_exports(spark, target)


def run_streaming_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, progress = _folders(spark, "user-sessions")
    sessions.stream_user_events(stream_raw_table(spark, tables_dir, "events", schema=sessions.EVENT_SCHEMA), target, progress)
    return sessions.read_user_sessions(spark, target)
