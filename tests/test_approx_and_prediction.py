"""Bounded-memory estimates stay within their promised error; the spend model beats a constant."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketstar.operators import customers, operations, prediction
from marketstar.operators.cleaning import build_fact_orders
from marketstar.functions import month_start
from marketstar.operators.revenue import paid_orders
from marketstar.sources.raw import read_raw_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def fact(request, spark, data_dir):
    base = str(data_dir / request.param)
    return build_fact_orders(read_raw_table(spark, base, "raw_orders"), read_raw_table(spark, base, "raw_payments"))


def rank_ok(values, v, q):
    n = len(values)
    at_most = sum(1 for x in values if x <= v) / n
    at_least = sum(1 for x in values if x >= v) / n
    return at_most >= q - 0.01 and at_least >= 1 - q - 0.01


def test_approx_delivery_percentiles(fact):
    days = [r[0] for r in fact.where("delivery_time_days IS NOT NULL").select("delivery_time_days").collect()]
    row = operations.approx_delivery_percentiles(fact).first()
    assert rank_ok(days, row.median_delivery_days, 0.5)
    assert rank_ok(days, row.p90_delivery_days, 0.9)


def test_approx_clv_deciles(fact):
    spend = [r.spend for r in customers.customer_spend(fact).collect()]
    got = customers.approx_clv_deciles(fact).collect()
    assert [r.decile for r in got] == list(range(1, 10))
    for r in got:
        assert rank_ok(spend, r.spend, r.decile / 10)


def test_approx_monthly_active_customers(fact):
    exact = {r[0]: r[1] for r in paid_orders(fact)
             .groupBy(month_start(F.col("order_purchase_timestamp")).alias("m"))
             .agg(F.count_distinct("customer_id")).collect()}
    got = {r.month: r.active_customers for r in customers.approx_monthly_active_customers(fact).collect()}
    assert set(got) == set(exact)
    for month, estimate in got.items():
        assert abs(estimate - exact[month]) <= max(0.05 * exact[month], 5)


def test_clv_model_beats_a_constant_on_held_out_customers(spark, data_dir):
    base = str(data_dir / "sf0.01")
    fact = build_fact_orders(read_raw_table(spark, base, "raw_orders"), read_raw_table(spark, base, "raw_payments"))
    training = prediction.training_set(fact)
    train, held_out = training.randomSplit([0.7, 0.3], seed=7)
    model = prediction.fit_clv_model(train)
    mean = train.agg(F.avg("label")).first()[0]
    scores = model.transform(held_out).agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("constant")).first()
    assert scores.model < scores.constant
    predicted = prediction.predict_customer_lifetime_value(fact)
    assert predicted.where("predicted_spend < 0").count() == 0
    assert predicted.count() == fact.select("customer_id").distinct().count()


FACT = "customer_id string, order_purchase_timestamp timestamp_ntz, payment_value decimal(18,2)"


def test_every_customer_gets_a_prediction_from_a_short_history(spark):
    first = dt.datetime(2022, 3, 1)
    orders = [(f"c{i % 9}", first + dt.timedelta(days=i), Decimal(10 + i)) for i in range(28)]
    orders += [("undated", None, Decimal(5)), ("unpaid", first, None), ("neither", None, None)]
    got = {r.customer_id: r for r in prediction.predict_customer_lifetime_value(spark.createDataFrame(orders, FACT)).collect()}
    assert set(got) == {o[0] for o in orders}
    assert all(r.predicted_spend is not None and r.predicted_spend >= 0 for r in got.values())
    assert (got["undated"].frequency, got["undated"].monetary, got["undated"].recency_days) == (1, 5, 27)
    assert (got["unpaid"].frequency, got["unpaid"].monetary, got["unpaid"].avg_order_value) == (0, 0, 0)


@pytest.mark.parametrize("orders", [
    [], [("c1", dt.datetime(2022, 3, 1), Decimal(10))], [("c1", None, Decimal(10)), ("c2", None, None)]])
def test_a_history_without_time_predicts_nothing(spark, orders):
    got = prediction.predict_customer_lifetime_value(spark.createDataFrame(orders, FACT)).collect()
    assert sorted((r.customer_id, r.predicted_spend) for r in got) == [(o[0], 0) for o in orders]
