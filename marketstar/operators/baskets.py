"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of an order that are paired in one piece.
PIECE = 256


def _pairs(baskets: DataFrame, piece: int) -> DataFrame:
    """Each pair of products of an order once, as (product_a, product_b).

    The products of a large order are dealt into pieces, and each two pieces
    are paired on their own, so an order of thousands of products is spread
    over many tasks. Orders of one product have no pairs and go no further.
    """
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")).where("products > 1")
    dealt = baskets.join(sizes, "order_id").select(
        "order_id", "product_id", F.ceil(F.col("products") / piece).alias("pieces")).withColumn(
        "own", F.pmod(F.xxhash64("product_id"), "pieces"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))
    left = dealt.select("order_id", F.col("product_id").alias("product_a"), F.col("own").alias("piece_a"), others.alias("piece_b"))
    right = dealt.select("order_id", F.col("product_id").alias("product_b"), others.alias("piece_a"), F.col("own").alias("piece_b"))
    return left.join(right, ["order_id", "piece_a", "piece_b"]).where("product_a < product_b").select("product_a", "product_b")


def products_bought_together(fact_order_items: DataFrame, piece: int = PIECE) -> DataFrame:
    """Pairs of products that orders hold together, with their number of orders and lift.

    Lift compares the orders that hold both products with what chance would
    give: above 1 they attract each other. Several lines of one product in an
    order count once; lines without a product or an order don't count.
    """
    lines = fact_order_items.where("product_id IS NOT NULL AND order_id IS NOT NULL")
    baskets = lines.select("order_id", "product_id").distinct()
    pairs = _pairs(baskets, piece).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    orders = baskets.agg(F.count_distinct("order_id").cast("double")).scalar()
    popular = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("holding"))
    with_a = popular.select(F.col("product_id").alias("product_a"), F.col("holding").alias("holding_a"))
    with_b = popular.select(F.col("product_id").alias("product_b"), F.col("holding").alias("holding_b"))
    return pairs.join(with_a, "product_a").join(with_b, "product_b").select(
        "product_a", "product_b", "orders", (F.col("orders") * orders / (F.col("holding_a") * F.col("holding_b"))).alias("lift"))
