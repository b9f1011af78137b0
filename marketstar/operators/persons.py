"""Persons behind the customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions import money


def build_person_profiles(raw_customers: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Accounts, orders, paid spend and first and last purchase of every person.

    A person may hold several accounts and an account may belong to several
    persons; its orders then count for each of them. Orders are summed per
    account first, so a busy account reaches the join as one row.
    """
    links = raw_customers.where("customer_unique_id IS NOT NULL").select("customer_unique_id", "customer_id").distinct()
    accounts = fact_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("payment_value").alias("_spend"),
        F.min("order_purchase_timestamp").alias("_first"), F.max("order_purchase_timestamp").alias("_last"))
    return links.join(accounts, "customer_id", "left").groupBy("customer_unique_id").agg(
        F.count("customer_id").alias("accounts"), F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"),
        money(F.sum("_spend")).alias("lifetime_value"), F.min("_first").alias("first_purchase"), F.max("_last").alias("last_purchase"))
