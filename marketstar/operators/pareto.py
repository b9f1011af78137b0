"""Customer revenue concentration (Pareto analysis)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions import money, money_share_pct, percent
from marketstar.operators.customers import customer_spend
from marketstar.operators.ranking import global_rank


def ranked_customers(fact_orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """Paying customers by revenue, highest first, with exact running and total revenue.

    Columns: customer_id, revenue (exact), customer_rank, running_revenue,
    total_revenue, customers.
    """
    spend = customer_spend(fact_orders).select("customer_id", F.col("spend").alias("revenue"))
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    return global_rank(spend, order, rank_col="customer_rank", measure="revenue",
                       running_col="running_revenue", total_col="total_revenue",
                       count_col="customers", partitions=partitions)


def customer_pareto(fact_orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every paying customer's revenue rank and cumulative share of total revenue."""
    return ranked_customers(fact_orders, partitions).select(
        "customer_id",
        money(F.col("revenue")).alias("revenue"),
        F.col("customer_rank").cast("bigint").alias("customer_rank"),
        money_share_pct(F.col("running_revenue"), F.col("total_revenue")).alias("cumulative_revenue_pct"),
    )


def pareto_concentration(fact_orders: DataFrame, share: float | str = "0.8",
                         partitions: int | None = None) -> DataFrame:
    """How many top customers make up ``share`` of paid revenue, and what fraction that is.

    The threshold test is exact: running revenue >= share * total revenue,
    in decimals.
    """
    threshold = F.lit(Decimal(str(share)))
    ranked = ranked_customers(fact_orders, partitions)
    reached = (F.col("total_revenue") != 0) & (F.col("running_revenue") >= F.col("total_revenue") * threshold)
    summary = ranked.agg(
        F.count(F.lit(1)).alias("customers"),
        F.min(F.when(reached, F.col("customer_rank"))).cast("bigint").alias("customers_for_share"),
    )
    return summary.select(
        "customers", "customers_for_share",
        percent(F.col("customers_for_share"), F.col("customers")).alias("customer_share_pct"))
