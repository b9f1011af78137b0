"""Customer lifetime value prediction: expected paid spend over the next horizon.

The model learns from the order history itself. A calibration cutoff is set
one horizon before the latest purchase; features describe each customer's
orders up to the cutoff, and the label is what that customer paid after it. A
regression fitted on those pairs is then applied to features computed over the
whole history, predicting spend in the horizon after the latest purchase. A
history shorter than two horizons is cut in the middle, and what was paid after
the cut is scaled up to a whole horizon. Features and fitting are Spark jobs
(Spark ML), so both scale with the number of customers.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions import whole_days_between
from marketstar.runtime import checkpoint_root

HORIZON_DAYS = 180
#: How far coefficients are drawn to zero, in units of the label's spread. Most customers buy once, so the signal is weak:
#: with 1, the fit beat a constant in all of 60 random splits, and without it in 4 of 5.
SHRINKAGE = 1.0
FEATURES = ("recency_days", "frequency", "monetary", "avg_order_value", "tenure_days")


def placed_orders(fact_orders: DataFrame) -> tuple[DataFrame, datetime, datetime]:
    """Orders as (customer_id, placed_at, payment_value), with the first and the latest purchase time.

    An order without a readable time counts as placed at the first purchase, so
    that its customer is not taken for a recent buyer.
    """
    first, latest = fact_orders.agg(F.min("order_purchase_timestamp"), F.max("order_purchase_timestamp")).first()
    first, latest = first or datetime(1970, 1, 1), latest or datetime(1970, 1, 1)
    at = F.coalesce("order_purchase_timestamp", F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz"))
    return fact_orders.select("customer_id", at.alias("placed_at"), "payment_value"), first, latest


def history_features(placed: DataFrame, cutoff: datetime) -> DataFrame:
    """Per customer with an order before ``cutoff``: RFM-style features at that time.

    Recency and tenure run from the last and first paid order, or from the last
    and first order of a customer who has paid for none.
    """
    end = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    paid_at = F.when(F.col("payment_value").isNotNull(), F.col("placed_at"))
    per_customer = placed.where(F.col("placed_at") < end).groupBy("customer_id").agg(
        F.count("payment_value").alias("frequency"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast("double").alias("monetary"),
        F.coalesce(F.max(paid_at), F.max("placed_at")).alias("_last"),
        F.coalesce(F.min(paid_at), F.min("placed_at")).alias("_first"),
    )
    return per_customer.select(
        "customer_id",
        whole_days_between(F.col("_last"), end).cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        "monetary",
        (F.col("monetary") / F.greatest("frequency", F.lit(1))).alias("avg_order_value"),
        whole_days_between(F.col("_first"), end).cast("double").alias("tenure_days"),
    )


def training_set(fact_orders: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Features at the calibration cutoff with the spend of a horizon after it (0 when none).

    Empty if all orders were placed at one time.
    """
    placed, first, latest = placed_orders(fact_orders)
    horizon = timedelta(days=horizon_days)
    after = min(horizon, (latest - first) / 2)
    cutoff = latest - after
    features = history_features(placed, cutoff)
    later = placed.where(F.col("placed_at") >= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    scale = horizon / after if after else 1.0
    labels = later.groupBy(F.col("customer_id").alias("buyer")).agg(
        (F.sum("payment_value").cast("double") * scale).alias("label"))
    return (features.join(labels, features["customer_id"].eqNullSafe(labels["buyer"]), "left").drop("buyer")
            .withColumn("label", F.coalesce("label", F.lit(0.0))))


class ClvModel:
    """A fitted spend regression together with the feature assembly it expects."""

    def __init__(self, assembler: VectorAssembler, regression):
        self.assembler = assembler
        self.regression = regression

    def transform(self, features: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows holding the five history features."""
        return self.regression.transform(self.assembler.transform(features))


def fit_clv_model(training: DataFrame) -> ClvModel:
    """Fit the spend regression on a training set from ``training_set``.

    Spend varies more the more a customer orders, so a row weighs less by its
    number of orders. One account with very many orders then can't bend the fit.
    """
    weighted = training.withColumn("weight", 1 / F.greatest("frequency", F.lit(1.0)))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    spread = training.agg(F.stddev("label")).first()[0] or 0.0
    regression = LinearRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                  regParam=SHRINKAGE * spread, elasticNetParam=0.0, standardization=True)
    return ClvModel(assembler, regression.fit(assembler.transform(weighted)))


def predict_customer_lifetime_value(fact_orders: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Predicted paid spend in the next ``horizon_days`` for every customer with an order, paid or not.

    Columns: customer_id, the five history features at the latest purchase,
    and predicted_spend (never negative), rounded to cents. A history of a
    single moment teaches nothing, and every prediction is then 0. The order
    facts feed several passes, so they are checkpointed once first.
    """
    checkpoint_root(fact_orders.sparkSession)
    needed = fact_orders.select("customer_id", "order_purchase_timestamp", "payment_value")
    fact_orders = needed.checkpoint(eager=True)
    placed, _, latest = placed_orders(fact_orders)
    features = history_features(placed, latest + timedelta(seconds=1))
    training = training_set(fact_orders, horizon_days)
    if training.isEmpty():
        scored = features.withColumn("prediction", F.lit(0.0))
    else:
        scored = fit_clv_model(training).transform(features)
    return scored.select(
        "customer_id", *FEATURES,
        F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 2).cast("decimal(38,2)").alias("predicted_spend"),
    )
