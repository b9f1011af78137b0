"""RFM (recency, frequency, monetary) scoring and segmentation of paying customers.

Scores are quartiles: customers are sorted, cut into four consecutive groups
whose sizes differ by at most one, larger groups first, and scored 5 minus the
group number, so 4 is best. Ties are always broken by customer id, ascending
with NULL last, which makes the scores reproducible. The sorts are global and
run through ``global_rank``, never through a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions import money, money_mean, rounded_ratio, whole_days_between
from marketstar.operators.customers import customer_spend
from marketstar.operators.ranking import global_rank, tile_of_rank

SCORE_TILES = 4

# Segment rules, checked in this order; the first that holds names the customer.
# Each is (label, minimum or exact scores): r, f and m are the three scores.
SEGMENT_RULES = (
    ("Champions", "r_score >= 3 AND f_score >= 3 AND m_score >= 3"),
    ("Loyal / Active", "r_score >= 3 AND f_score >= 2"),
    ("New Customers", "r_score >= 3 AND f_score = 1"),
    ("Potential Loyalists", "r_score = 2 AND f_score >= 2"),
    ("At Risk", "r_score = 1 AND f_score >= 2"),
)
DEFAULT_SEGMENT = "Others"


def _rfm_exact(fact_orders: DataFrame, spend: DataFrame | None) -> DataFrame:
    """Per paying customer: recency days, frequency and exact monetary spend."""
    anchor = fact_orders.agg(F.max("order_purchase_timestamp")).scalar()
    return (customer_spend(fact_orders) if spend is None else spend).select(
        "customer_id",
        whole_days_between(F.col("last_paid_purchase"), anchor).alias("recency_days"),
        F.col("paid_orders").alias("frequency"),
        F.col("spend").alias("monetary"),
    )


def rfm_base(fact_orders: DataFrame, spend: DataFrame | None = None) -> DataFrame:
    """Recency, frequency and spend per paying customer.

    Recency counts whole days from the customer's last paid purchase to the
    latest purchase among all orders, paid or not. ``spend`` is the
    ``customer_spend`` of these orders, if it is at hand.
    """
    return _rfm_exact(fact_orders, spend).select(
        "customer_id", "recency_days", "frequency", money(F.col("monetary")).alias("monetary_total"))


def rfm_scores_exact(fact_orders: DataFrame, partitions: int | None = None, spend: DataFrame | None = None) -> DataFrame:
    """Scores with the exact monetary sum kept for later aggregation.

    One global order serves all three scores: each customer takes part once per
    measure, and the measures follow each other in it. ``spend`` is the
    ``customer_spend`` of these orders, if it is at hand.
    """
    base = _rfm_exact(fact_orders, spend)
    exact = lambda column: column.cast("decimal(38,2)").alias("value")
    measures = {"recency_days": F.col("recency_days"), "frequency": -F.col("frequency"), "monetary": -F.col("monetary")}
    entries = base.select("customer_id", F.inline(F.array(*[
        F.struct(F.lit(i).alias("measure"), exact(value)) for i, value in enumerate(measures.values())])))
    order = [F.col("measure"), F.col("value").asc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    ranked = global_rank(entries, order, rank_col="rank", count_col="entries", partitions=partitions)
    customers = ranked.withColumn("customers", F.expr(f"entries div {len(measures)}")).withColumn(
        "rank", F.col("rank") - F.col("measure") * F.col("customers"))
    scored = customers.withColumn("score", (F.lit(SCORE_TILES + 1) - tile_of_rank("rank", "customers", SCORE_TILES)).cast("int"))
    of = lambda i, name: F.max(F.when(F.col("measure") == i, F.col(name)))
    kinds = {f.name: f.dataType for f in base.schema.fields}
    return scored.groupBy("customer_id").agg(
        of(0, "value").cast(kinds["recency_days"]).alias("recency_days"), (-of(1, "value")).cast(kinds["frequency"]).alias("frequency"),
        (-of(2, "value")).cast(kinds["monetary"]).alias("monetary"),
        of(0, "score").alias("r_score"), of(1, "score").alias("f_score"), of(2, "score").alias("m_score"))


def rfm_scores(fact_orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """Recency, frequency and monetary quartile scores for every paying customer."""
    return rfm_scores_exact(fact_orders, partitions).withColumn("monetary", money(F.col("monetary")))


def segment_of(rules=SEGMENT_RULES, default: str = DEFAULT_SEGMENT):
    """The first matching segment rule as a column expression."""
    label = None
    for name, condition in rules:
        label = (F.when(F.expr(condition), F.lit(name)) if label is None
                 else label.when(F.expr(condition), F.lit(name)))
    return label.otherwise(F.lit(default))


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Scored customers labelled with their RFM segment."""
    return scores.withColumn("segment", segment_of())


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Size, means and total spend of each segment, largest total first.

    Expects exact ``monetary`` values (``rfm_scores_exact``), so the means and
    total are computed from exact sums.
    """
    return (segments.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("recency_days").alias("_recency"),
                 F.count("recency_days").alias("_with_recency"),
                 F.sum("frequency").alias("_orders"),
                 F.sum("monetary").alias("_spend"))
            .select("segment", "customers",
                    rounded_ratio(F.col("_recency"), F.col("_with_recency")).alias("avg_recency_days"),
                    rounded_ratio(F.col("_orders"), F.col("customers")).alias("avg_orders"),
                    money_mean(F.col("_spend"), F.col("customers")).alias("avg_spend"),
                    money(F.col("_spend")).alias("total_spend"))
            .orderBy(F.col("total_spend").desc_nulls_last(), F.col("segment")))
