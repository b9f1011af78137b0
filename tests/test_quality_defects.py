"""Each quality check finds a defect injected into otherwise clean tables."""

import datetime as dt

from fixture_tables import fixture_raw
from marketstar.operators import quality
from marketstar.operators.cleaning import Star, build_star
from marketstar.sources.raw import RAW_SCHEMAS, RawTables


def counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_injected_defects_are_found(spark):
    raw = fixture_raw(spark)
    # Made-up defects: a second version of o01, a customer id with two cities,
    # a repeated lookup row, an order of an unknown customer, lines of unknown orders and products.
    orders = raw.orders.unionByName(spark.createDataFrame(
        [("o01", "c1", "shipped", "2021-01-05 10:00:00", None, None, "2021-01-20 00:00:00", dt.datetime(2021, 1, 6)),
         ("o13", "zz", "created", "2021-03-01 00:00:00", None, None, "2021-03-20 00:00:00", dt.datetime(2021, 4, 1)),
         ("o14", None, "created", "2021-03-01 00:00:00", None, None, "2021-03-20 00:00:00", dt.datetime(2021, 4, 1))],
        RAW_SCHEMAS["raw_orders"]))
    customers = raw.customers.unionByName(spark.createDataFrame(
        [("c2", "u-c2b", 10000, "other", "SP")], RAW_SCHEMAS["raw_customers"]))
    lookup = raw.category_translation.unionByName(spark.createDataFrame(
        [("livros", "books")], RAW_SCHEMAS["category_translation"]))
    items = raw.order_items.unionByName(spark.createDataFrame(
        [("o77", 1, "p1", "s1", "2021-01-01 00:00:00", None, None),
         ("o01", 9, "p404", "s1", "2021-01-01 00:00:00", None, None),
         ("o01", 10, None, "s1", "2021-01-01 00:00:00", None, None)], RAW_SCHEMAS["raw_order_items"]))
    bad = RawTables(orders=orders, order_items=items, payments=raw.payments, customers=customers,
                    products=raw.products, category_translation=lookup)
    star = build_star(bad)

    assert counts(quality.duplicate_order_ids(bad.orders)) == {"o01": 2}
    assert counts(quality.duplicate_customer_ids(star.dim_customers)) == {"c2": 2}
    assert counts(quality.duplicate_product_ids(star.dim_products)) == {"p1": 2}
    assert quality.missing_customers(star.fact_orders, star.dim_customers).first()[0] == 2
    assert quality.missing_products(star.fact_order_items, star.dim_products).first()[0] == 2
    assert quality.missing_orders(star.fact_order_items, star.fact_orders).first()[0] == 1

    constraints = counts(quality.check_constraints(star))
    assert constraints == {"dim_customers_pk": 2, "dim_products_pk": 2, "fact_orders_pk": 0,
                           "fact_orders_customer_fk": 1, "fact_order_items_order_fk": 1,
                           "fact_order_items_product_fk": 1}
    listed = quality.constraint_violation_rows(star).collect()
    assert sorted((r.constraint, r.key_value) for r in listed) == sorted([
        ("dim_customers_pk", "c2"), ("dim_customers_pk", "c2"), ("dim_products_pk", "p1"),
        ("dim_products_pk", "p1"), ("fact_orders_customer_fk", "zz"), ("fact_order_items_order_fk", "o77"),
        ("fact_order_items_product_fk", "p404")])


def test_null_primary_keys_are_violations(spark):
    star = build_star(fixture_raw(spark))
    nulls = spark.createDataFrame([(None, "x", "y"), (None, "x", "z")], star.dim_customers.schema)
    with_nulls = Star(star.dim_customers.unionByName(nulls), star.dim_products, star.fact_orders,
                      star.fact_order_items)
    assert counts(quality.check_constraints(with_nulls))["dim_customers_pk"] == 2
    listed = [r for r in quality.constraint_violation_rows(with_nulls).collect() if r.constraint == "dim_customers_pk"]
    assert [r.key_value for r in listed] == [None, None]


def test_dedup_summary_counts_rows_equal_after_parsing(spark):
    raw = fixture_raw(spark)
    summary = {r.table_name: (r.rows_in, r.rows_out) for r in quality.raw_dedup_summary(raw).collect()}
    assert summary == {"raw_orders": (14, 12), "raw_payments": (14, 13), "raw_order_items": (9, 8),
                       "raw_customers": (11, 10), "raw_products": (5, 4)}
