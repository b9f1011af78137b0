"""Streaming jobs: any batch split and arrival order, stops and restarts, equal the batch results.

The raw tables are cut into several files written in shuffled order, streamed
one file per micro-batch, and the stream is stopped and restarted halfway.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketstar.operators import operations, revenue
from marketstar.operators.cleaning import (
    build_dim_products,
    build_fact_order_items,
    build_fact_orders,
    payments_per_order,
)
from marketstar.sources.raw import RAW_SCHEMAS, read_raw_table
from marketstar.streaming import lines, orders
from marketstar.streaming.versions import stream_raw_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def split_into_files(df, folder, name, parts, seed):
    """Write ``df`` as ``parts`` files under ``<folder>/<name>.parquet`` in a random order.

    Every row lands in exactly one part; the parts are written one at a time,
    so their arrival order is shuffled.
    """
    tagged = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    for written, p in enumerate(order):
        (tagged.where(f"_part = {p}").drop("_part").coalesce(1)
         .write.mode("append").parquet(f"{folder}/{name}.parquet"))
    return order


@pytest.fixture(scope="module")
def source(spark, data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("stream-source")
    base = str(data_dir / "odd")
    return base, folder


def stream_in_two_runs(spark, tmp_path, base, name, start, parts=6, seed=3):
    """Stream ``name`` split into files: half the files, stop, the rest, restart."""
    raw = read_raw_table(spark, base, name)
    staged = tmp_path / "staged"
    landing = tmp_path / "landing"
    split_into_files(raw, str(staged), name, parts, seed)
    files = sorted((staged / f"{name}.parquet").glob("part-*.parquet"))
    (landing / f"{name}.parquet").mkdir(parents=True)
    target, progress = str(tmp_path / "target"), str(tmp_path / "progress")
    for chunk in (files[: len(files) // 2], files[len(files) // 2:]):
        for f in chunk:
            (landing / f"{name}.parquet" / f.name).write_bytes(f.read_bytes())
        start(stream_raw_table(spark, str(landing), name, files_per_batch=1), target, progress)
    return target


def test_order_upsert_matches_batch(spark, source, tmp_path):
    base, _ = source
    payments = read_raw_table(spark, base, "raw_payments")
    target = stream_in_two_runs(
        spark, tmp_path, base, "raw_orders",
        lambda s, t, c: orders.upsert_order_versions(s, t, c))
    expected = build_fact_orders(read_raw_table(spark, base, "raw_orders"), payments)
    assert rows(orders.read_order_facts(spark, target, payments)) == rows(expected)
    table = str(tmp_path / "facts")
    for _ in range(2):
        orders.write_order_facts(spark, target, payments, table)
    assert rows(spark.read.parquet(table)) == rows(expected)


def test_monthly_revenue_and_status_follow_new_versions(spark, source, tmp_path):
    base, _ = source
    payments = read_raw_table(spark, base, "raw_payments")
    fact = build_fact_orders(read_raw_table(spark, base, "raw_orders"), payments)
    target = stream_in_two_runs(
        spark, tmp_path / "revenue", base, "raw_orders",
        lambda s, t, c: orders.stream_monthly_revenue(s, t, c))
    assert rows(orders.read_monthly_revenue(spark, target, payments)) == rows(revenue.monthly_revenue(fact))
    target = stream_in_two_runs(
        spark, tmp_path / "status", base, "raw_orders",
        lambda s, t, c: orders.stream_order_status_counts(s, t, c), seed=11)
    assert rows(orders.read_order_status_counts(spark, target)) == rows(operations.order_status_breakdown(fact))


def test_late_older_version_changes_nothing(spark, tmp_path):
    # Made-up exports of one order: the newer version arrives first, an older one later.
    newer = ("o1", "c1", "delivered", "2021-01-05 10:00:00", None, "2021-01-08 10:00:00",
             "2021-01-20 00:00:00", dt.datetime(2021, 2, 1))
    older = ("o1", "c1", "shipped", "2021-01-05 10:00:00", None, None, "2021-01-20 00:00:00",
             dt.datetime(2021, 1, 6))
    landing = tmp_path / "landing"
    target, progress = str(tmp_path / "target"), str(tmp_path / "progress")
    payments = spark.createDataFrame([("o1", 1, "voucher", 1, None)], RAW_SCHEMAS["raw_payments"])
    for i, row in enumerate([newer, older, newer]):
        spark.createDataFrame([row], RAW_SCHEMAS["raw_orders"]).write.mode("append").parquet(
            str(landing / "raw_orders.parquet"))
        orders.stream_order_status_counts(stream_raw_table(spark, str(landing), "raw_orders"),
                                          target + "-status", progress + "-status")
        orders.upsert_order_versions(stream_raw_table(spark, str(landing), "raw_orders"), target, progress)
        assert [tuple(r) for r in orders.read_order_status_counts(spark, target + "-status").collect()] == [
            ("delivered", 1, 100.0)]
        fact = orders.read_order_facts(spark, target, payments).collect()
        assert [(r.order_status, r.delivery_time_days, r.payment_value) for r in fact] == [
            ("delivered", 3, 0)], i
