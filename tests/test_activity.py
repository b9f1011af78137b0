"""Sketch-based reports compared with exact counts."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from marketstar.operators.activity import best_sellers_monthly, rolling_active_customers

ORDERS = "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, payment_value decimal(18,2)"


def _orders(spark, rows):
    return spark.createDataFrame([(str(i), c, t, None if v is None else Decimal(v)) for i, (c, t, v) in enumerate(rows)], ORDERS)


@pytest.mark.parametrize("days,customers", [(90, 3000), (3, 40), (1, 40)])
def test_rolling_customers_are_near_the_exact_count(spark, days, customers):
    rng, start = random.Random(days), dt.datetime(2021, 1, 1)
    when = lambda: start + dt.timedelta(days=rng.choice([rng.randint(0, 60), rng.randint(200, 260), 400]), hours=rng.randint(0, 23))
    made = [(f"c{rng.randint(0, customers)}", when(), "1.00") for _ in range(5000 if days == 90 else 60)]
    made += [(None, start, "1.00"), ("x", None, "1.00"), ("x", start - dt.timedelta(days=9), None)]
    by_day = {}
    for customer, time, value in made:
        if customer and time and value:
            by_day.setdefault(time.date(), set()).add(customer)
    expected, day = {}, min(by_day)
    while day <= max(by_day):
        active = set().union(*(by_day.get(day - dt.timedelta(days=i), set()) for i in range(days)))
        if active:
            expected[day] = len(active)
        day += dt.timedelta(days=1)
    found = {r["day"]: r["active_customers"] for r in rolling_active_customers(_orders(spark, made), days).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[d] - n) <= max(0.05 * n, 5) for d, n in expected.items())


@pytest.mark.parametrize("share", [0.05, 0.002])
def test_every_best_seller_is_found(spark, share):
    rng, months = random.Random(2), [dt.datetime(2021, 1, 5), dt.datetime(2021, 2, 28, 23), None]
    orders = _orders(spark, [("c", month, None) for month in months])
    lines = []
    for order in range(3):
        for _ in range(30_000):  # some products sell often, most once
            lines.append((str(order), f"p{int(rng.paretovariate(0.6))}" if rng.random() < 0.5 else f"rare{rng.random()}"))
    items = spark.createDataFrame([*lines, ("0", None), ("gone", "p1")], "order_id string, product_id string")
    exact, found = Counter(lines), {}
    for r in best_sellers_monthly(orders, items, share).collect():
        order = [m and m.replace(day=1, hour=0) for m in months].index(r["month"])
        found[str(order), r["product_id"]] = r["lines"]
    assert {key for key, n in exact.items() if n >= share * 30_000} <= found.keys()
    for key, lines_ in found.items():
        assert exact[key] >= share * 30_000 / 2 and abs(exact[key] - lines_) <= share * 30_000 / 4
