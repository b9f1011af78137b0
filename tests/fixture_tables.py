"""A small dirty data set written for the tests; every row is made up.

It packs the edge cases of the cleaning rules into a dozen orders: exact
repeats, rows equal only after parsing, unparseable and impossible times,
deliveries before purchase, unpaid orders, all-NULL payments, orphan
payments, untranslated and missing categories, spend on the band edges.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketstar.sources.raw import RAW_SCHEMAS, RawTables

EXTRACTED = dt.datetime(2021, 4, 1, 0, 0, 0)

ORDERS = [
    ("o01", "c1", "delivered", "2021-01-05 10:00:00", "2021-01-05 11:00:00", "2021-01-13 09:59:59", "2021-01-20 00:00:00"),
    ("o01", "c1", "delivered", "2021-01-05 10:00:00", "2021-01-05 11:00:00", "2021-01-13 09:59:59", "2021-01-20 00:00:00"),
    ("o02", "c1", "delivered", "2021-03-20 12:00:00", None, "2021-03-20 11:00:00", "2021-04-01 00:00:00"),
    ("o03", "c2", "canceled", "2021-01-31 23:59:59", None, None, "2021-02-20 00:00:00"),
    ("o04", "c2", "delivered", "2021-02-01 23:00:00", None, "2021-02-02 01:00:00", "2021-02-20 00:00:00"),
    ("o05", "c3", "delivered", "2021-02-10 08:00:00", None, "2021-02-20 08:00:00", "2021-03-01 00:00:00"),
    ("o06", "c3", "shipped", "2021-02-25 08:00:00", None, "junk", "2021-03-10 00:00:00"),
    ("o06", "c3", "shipped", "2021-02-25 08:00:00", None, "2021-02-30 00:00:00", "2021-03-10 00:00:00"),
    ("o07", "c4", "delivered", "not-a-date", None, "2021-02-01 00:00:00", "2021-02-20 00:00:00"),
    ("o08", "c5", "delivered", "2021-03-01 00:00:00", None, "2021-03-31 00:00:00", "2021-04-10 00:00:00"),
    ("o09", "c6", "delivered", "2021-01-10 09:00:00", None, "2021-01-14 09:00:00", "2021-01-30 00:00:00"),
    ("o10", "c7", "delivered", "2021-03-15 19:00:00", None, "2021-03-20 20:00:00", "2021-04-01 00:00:00"),
    ("o11", "c8", "shipped", "2021-03-25 06:00:00", None, None, "2021-04-10 00:00:00"),
    ("o12", "c9", "created", "2021-03-31 18:00:00", None, None, "2021-04-20 00:00:00"),
]

PAYMENTS = [
    ("o01", 1, "30.00"), ("o01", 2, "20.00"), ("o01", 2, "20.00"), ("o02", 1, "450.00"),
    ("o04", 1, "99.99"), ("o05", 1, "50.00"), ("o05", 2, "50.00"), ("o06", 1, "100.00"),
    ("o07", 1, "50.00"), ("o08", 1, "100.00"), ("o09", 1, None), ("o10", 1, "49.99"),
    ("o11", 1, "10.03"), ("o99", 1, "77.00"),
]

ITEMS = [
    ("o01", 1, "p1", "s1", "20.00", "5.00"), ("o01", 2, "p1", "s1", "20.00", "5.00"),
    ("o01", 2, "p1", "s1", "20.00", "5.00"), ("o02", 1, "p2", "s2", "400.00", "50.00"),
    ("o03", 1, "p3", "s1", "15.00", "3.00"), ("o04", 1, "p3", "s2", "90.00", "9.99"),
    ("o05", 1, "p4", "s3", "80.00", "20.00"), ("o07", 1, "p1", "s3", "0.00", "50.00"),
    ("o08", 1, "p2", "s1", "100.00", None),
]

CUSTOMERS = [
    ("c0", "natal", "RN"), ("c1", "recife", "PE"), ("c1", "recife", "PE"), ("c2", "santos", "SP"),
    ("c3", "campinas", "SP"), ("c4", "niteroi", "RJ"), ("c5", None, None), ("c6", "olinda", "PE"),
    ("c7", "santos", "SP"), ("c8", "niteroi", "RJ"), ("c9", "natal", "RN"),
]

PRODUCTS = [
    ("p1", "livros", 300.0, 20.0, 3.0, 14.0), ("p1", "livros", 300.0, 20.0, 3.0, 14.0),
    ("p2", "moveis", 9000.0, 80.0, 40.0, 50.0), ("p3", "sem_traducao", 150.0, 10.0, 10.0, 10.0),
    ("p4", None, None, None, None, None),
]

TRANSLATION = [("livros", "books"), ("moveis", "furniture"), ("flores", "flowers")]


def _money(text):
    return None if text is None else Decimal(text)


def fixture_raw(spark) -> RawTables:
    orders = [(*r, EXTRACTED) for r in ORDERS]
    payments = [(o, seq, "credit_card", 1, _money(v)) for o, seq, v in PAYMENTS]
    items = [(o, n, p, s, "2021-01-10 00:00:00", _money(pr), _money(fr)) for o, n, p, s, pr, fr in ITEMS]
    customers = [(c, f"u-{c}", 10000, city, state) for c, city, state in CUSTOMERS]
    products = [(p, cat, None if cat is None else 40, None if cat is None else 500,
                 None if cat is None else 2, w, length, h, wd) for p, cat, w, length, h, wd in PRODUCTS]
    return RawTables(
        orders=spark.createDataFrame(orders, RAW_SCHEMAS["raw_orders"]),
        order_items=spark.createDataFrame(items, RAW_SCHEMAS["raw_order_items"]),
        payments=spark.createDataFrame(payments, RAW_SCHEMAS["raw_payments"]),
        customers=spark.createDataFrame(customers, RAW_SCHEMAS["raw_customers"]),
        products=spark.createDataFrame(products, RAW_SCHEMAS["raw_products"]),
        category_translation=spark.createDataFrame(TRANSLATION, RAW_SCHEMAS["category_translation"]),
    )
