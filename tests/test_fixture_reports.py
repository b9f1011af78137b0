"""Golden results on the small dirty fixture (see fixture_tables.py).

Expected values were worked out by hand from the rules; they cover the edge
cases the cleaning and reports must get right.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from fixture_tables import fixture_raw
from marketstar.operators import customers, operations, pareto, quality, revenue, rfm
from marketstar.operators.cleaning import build_star
from marketstar.plans import jobs

JAN, FEB, MAR = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1), dt.datetime(2021, 3, 1)


@pytest.fixture(scope="module")
def star(spark):
    return build_star(fixture_raw(spark))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def same(df, expected):
    assert rows(df) == sorted(expected, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_fact_orders(star):
    got = {r.order_id: (r.order_month, r.payment_value, r.delivery_time_days) for r in star.fact_orders.collect()}
    assert got == {
        "o01": ("2021-01", D("50.00"), 7), "o02": ("2021-03", D("450.00"), -1),
        "o03": ("2021-01", None, None), "o04": ("2021-02", D("99.99"), 0),
        "o05": ("2021-02", D("100.00"), 10), "o06": ("2021-02", D("100.00"), None),
        "o07": (None, D("50.00"), None), "o08": ("2021-03", D("100.00"), 30),
        "o09": ("2021-01", D("0.00"), 4), "o10": ("2021-03", D("49.99"), 5),
        "o11": ("2021-03", D("10.03"), None), "o12": ("2021-03", None, None),
    }


def test_row_counts(star):
    same(jobs.table_row_counts(star), [("dim_customers", 10), ("dim_products", 4),
                                       ("fact_orders", 12), ("fact_order_items", 8)])


def test_monthly_reports(star):
    fo = star.fact_orders
    same(revenue.monthly_revenue(fo), [(JAN, D("50.00"), 2), (FEB, D("299.99"), 3),
                                       (MAR, D("610.02"), 4), (None, D("50.00"), 1)])
    same(revenue.monthly_aov(fo), [(JAN, 25.0), (FEB, 100.0), (MAR, 152.51), (None, 50.0)])
    same(revenue.monthly_kpis(fo), [(JAN, 2, D("50.00"), 25.0, 5.5), (FEB, 3, D("299.99"), 100.0, 5.0),
                                    (MAR, 4, D("610.02"), 152.51, 11.33), (None, 1, D("50.00"), 50.0, None)])
    same(revenue.executive_totals(fo), [(D("1010.01"), 10, 101.0, 7.86)])


def test_state_reports(star):
    same(revenue.revenue_by_state(star.fact_orders, star.dim_customers),
         [("PE", D("500.00"), 3), ("SP", D("349.98"), 4), (None, D("100.00"), 1), ("RJ", D("60.03"), 2)])
    same(operations.delivery_by_state(star.fact_orders, star.dim_customers),
         [("PE", 3, 3.33), ("SP", 3, 5.0), (None, 1, 30.0)])


def test_customer_reports(star):
    fo = star.fact_orders
    same(customers.repeat_purchase_rate(fo), [(33.33, 9, 3)])
    same(customers.top_customers_by_clv(fo, n=2), [("c1", D("500.00"), 2, 250.0), ("c3", D("200.00"), 2, 100.0)])
    same(customers.clv_distribution(fo), [("< 50", 3, 20.01), ("50-99", 2, 75.0), ("100-199", 1, 100.0),
                                          ("200-499", 1, 200.0), ("500+", 1, 500.0)])
    same(customers.new_vs_repeat_monthly(fo), [(JAN, 2, D("50.00"), 2, 0), (FEB, 3, D("299.99"), 1, 1),
                                               (MAR, 4, D("610.02"), 3, 1), (None, 1, D("50.00"), 0, 0)])


def test_operations_reports(star):
    fo = star.fact_orders
    same(operations.delivery_summary(fo), [(7.86, 5.0, 18.0)])
    same(operations.order_status_breakdown(fo), [("delivered", 8, 66.67), ("shipped", 2, 16.67),
                                                 ("canceled", 1, 8.33), ("created", 1, 8.33)])


RFM_EXPECTED = {
    "c1": (11, 2, D("500.00"), 4, 4, 4, "Champions", 49.5),
    "c3": (34, 2, D("200.00"), 2, 4, 4, "Potential Loyalists", 69.31),
    "c5": (30, 1, D("100.00"), 3, 2, 3, "Loyal / Active", 79.21),
    "c2": (57, 1, D("99.99"), 2, 3, 3, "Potential Loyalists", 89.11),
    "c4": (None, 1, D("50.00"), 1, 3, 2, "At Risk", 94.06),
    "c7": (15, 1, D("49.99"), 3, 1, 2, "New Customers", 99.01),
    "c8": (6, 1, D("10.03"), 4, 1, 1, "New Customers", 100.0),
    "c6": (80, 1, D("0.00"), 1, 2, 1, "At Risk", 100.0),
}


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_rfm_and_pareto(star, partitions):
    segments = rfm.rfm_segments(rfm.rfm_scores(star.fact_orders, partitions=partitions))
    got = {r.customer_id: (r.recency_days, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score, r.segment)
           for r in segments.collect()}
    assert got == {k: v[:7] for k, v in RFM_EXPECTED.items()}
    ranked = pareto.customer_pareto(star.fact_orders, partitions=partitions).collect()
    assert {r.customer_id: r.cumulative_revenue_pct for r in ranked} == {k: v[7] for k, v in RFM_EXPECTED.items()}
    assert sorted(r.customer_rank for r in ranked) == list(range(1, 9))
    same(pareto.pareto_concentration(star.fact_orders, partitions=partitions), [(8, 4, 50.0)])


def test_rfm_summary(star):
    summary = rfm.rfm_segment_summary(rfm.rfm_segments(rfm.rfm_scores_exact(star.fact_orders)))
    same(summary, [("Champions", 1, 11.0, 2.0, 500.0, D("500.00")),
                   ("Potential Loyalists", 2, 45.5, 1.5, 150.0, D("299.99")),
                   ("Loyal / Active", 1, 30.0, 1.0, 100.0, D("100.00")),
                   ("New Customers", 2, 10.5, 1.0, 30.01, D("60.02")),
                   ("At Risk", 2, 80.0, 1.0, 25.0, D("50.00"))])
    same(rfm.rfm_base(star.fact_orders).where("customer_id = 'c4'"), [("c4", None, 1, D("50.00"))])


def test_quality_checks(star, spark):
    raw = fixture_raw(spark)
    assert quality.duplicate_order_ids(raw.orders).count() == 0
    assert quality.duplicate_customer_ids(star.dim_customers).count() == 0
    assert quality.duplicate_product_ids(star.dim_products).count() == 0
    counts = {r.check_name: r.violations for r in quality.quality_checks(raw.orders, star).collect()}
    assert counts == {"duplicate_order_ids": 0, "duplicate_customer_ids": 0, "duplicate_product_ids": 0,
                      "missing_customers": 0, "missing_products": 0, "missing_orders": 0,
                      "null_payments": 2, "negative_delivery_days": 1}
    assert {r.constraint: r.violations for r in quality.check_constraints(star).collect()} == {
        "dim_customers_pk": 0, "dim_products_pk": 0, "fact_orders_pk": 0, "fact_orders_customer_fk": 0,
        "fact_order_items_order_fk": 0, "fact_order_items_product_fk": 0}
    assert quality.constraint_violation_rows(star).count() == 0


def test_timestamp_parse_failures(spark):
    raw = fixture_raw(spark)
    same(quality.timestamp_parse_failures(raw.orders), [
        ("order_purchase_timestamp", 14, 1), ("order_approved_at", 2, 0),
        ("order_delivered_customer_date", 11, 2), ("order_estimated_delivery_date", 14, 0)])
