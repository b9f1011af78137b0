"""Order versions as of a time, late deliveries, sellers, and reading change logs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketstar.operators.cleaning import fact_orders_as_of
from marketstar.operators.operations import delivery_vs_estimate
from marketstar.operators.sellers import seller_revenue
from marketstar.sources.raw import RAW_SCHEMAS
from marketstar.sources.warehouse import lookup_order_lines, write_lines_for_lookup
from marketstar.streaming.lines import read_category_revenue, stream_category_revenue
from marketstar.streaming.versions import read_store, store_writer, stream_raw_table


def _order(order_id, customer, delivered, promised="2022-01-10 00:00:00", at=dt.datetime(2022, 6, 1), bought="2022-01-02 10:00:00"):
    row = {"order_id": order_id, "customer_id": customer, "order_status": "delivered", "order_purchase_timestamp": bought,
           "order_delivered_customer_date": delivered, "order_estimated_delivery_date": promised, "extracted_at": at}
    return tuple(row.get(name) for name in RAW_SCHEMAS["raw_orders"].fieldNames())


def test_as_of_is_free_of_zones(spark):
    orders = spark.createDataFrame([_order("a", "c", None)], RAW_SCHEMAS["raw_orders"]).withColumn(
        "extracted_at", F.lit("2022-06-01 00:00:00").cast("timestamp_ntz"))
    payments = spark.createDataFrame([], RAW_SCHEMAS["raw_payments"])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for as_of, rows in ((dt.datetime(2022, 6, 1), 1), ("2022-06-01 00:00:00", 1), (dt.datetime(2022, 5, 31, 23, 59), 0)):
            assert fact_orders_as_of(orders, payments, as_of).count() == rows
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_deliveries_after_the_promised_day(spark):
    later = dt.datetime(2022, 7, 1)
    orders = spark.createDataFrame([
        _order("a", "c1", "2022-01-10 23:59:59"), _order("b", "c1", "2022-01-11 00:00:00"), _order("c", "c2", "2022-01-12 08:00:00"),
        _order("c", "c2", "2022-01-09 08:00:00", at=later), _order("d", "c2", None), _order("e", None, "2022-01-11 00:00:00"),
        _order("f", "c3", "2022-02-11 00:00:00", bought="not-a-date"), _order("g", "nobody", "2022-01-11 00:00:00"),
    ], RAW_SCHEMAS["raw_orders"])
    customers = spark.createDataFrame([("c1", "SP"), ("c2", "SP"), ("c3", None)], "customer_id string, customer_state string")
    january = dt.datetime(2022, 1, 1)
    assert sorted(map(tuple, delivery_vs_estimate(orders, customers).collect()), key=str) == sorted(
        [(january, "SP", 3, 1, 33.33), (None, None, 1, 1, 100.0)], key=str)


def test_revenue_of_all_sellers(spark):
    lines = [("big", Decimal("1.50"), Decimal("0.25"))] * 100 + [("small", None, None), (None, Decimal("2.00"), None)]
    items = spark.createDataFrame(lines, "seller_id string, price decimal(18,2), freight_value decimal(18,2)")
    found = {r[0]: tuple(r[1:]) for r in seller_revenue(items).collect()}
    assert found == {"big": (Decimal("150.00"), Decimal("25.00"), 100), "small": (None, None, 1), None: (Decimal("2.00"), None, 1)}


def test_only_a_missing_store_is_empty(spark, scratch):
    schema, store = StructType(list(RAW_SCHEMAS["raw_payments"].fields)), str(scratch / "store")
    assert read_store(spark, store, schema).count() == 0
    store_writer(store, lambda rows: rows)(spark.createDataFrame([], schema), 0)
    assert read_store(spark, store, schema).count() == 0
    with pytest.raises(AnalysisException):  # a column that is there twice
        read_store(spark, store, schema.add("batch_id", "long")).count()
    (scratch / "store/segments/0/0").rename(scratch / "gone")
    with pytest.raises(AnalysisException):  # a segment that the manifest names
        read_store(spark, store, schema).count()


def test_lines_of_products_or_sellers(spark, scratch):
    lines = [("o1", "p1", "s1"), ("o1", "p1", "s1"), ("o2", "p1", "s2"), ("o3", None, "s1"), ("o4", "p2", None), ("o5", "p3", "s3")]
    write_lines_for_lookup(spark.createDataFrame(lines, "order_id string, product_id string, seller_id string"), str(scratch))

    def found(**ids):
        return sorted(map(tuple, lookup_order_lines(spark, str(scratch), **ids).collect()), key=str)

    assert found(product_ids=["p1"], seller_ids=["s1"]) == sorted(lines[:4], key=str)
    assert found(seller_ids=["s1"]) == sorted([*lines[:2], lines[3]], key=str)
    assert found(product_ids=["p2", "P1", "none"]) == [lines[4]]
    assert found() == []


def test_category_stream_with_one_dominant_product(spark, scratch):
    lines = [(f"o{i}", 1, "hot", "s", None, Decimal("2.00"), None) for i in range(500)] + [("o1", 2, "rare", "s", None, Decimal("1.00"), None)]
    landing = str(scratch / "raw_order_items.parquet")
    spark.createDataFrame([*lines, *lines[:50]], RAW_SCHEMAS["raw_order_items"]).write.parquet(landing)
    target = str(scratch / "target")
    stream_category_revenue(stream_raw_table(spark, str(scratch), "raw_order_items"), target, str(scratch / "progress"))
    products = spark.createDataFrame([("hot", "toys"), ("rare", "toys")], "product_id string, product_category_name_english string")
    assert [tuple(r) for r in read_category_revenue(spark, target, products).collect()] == [("toys", Decimal("1001.00"), None, 501)]
