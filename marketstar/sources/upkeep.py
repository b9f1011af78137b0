"""Changes to stored tables and reports: erasing persons, and refreshing only the months that changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions import money
from marketstar.runtime import scratch_folder

_REPORT = "month timestamp_ntz, revenue decimal(38,2), orders bigint"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What is stored at ``path``, or no rows if nothing is."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def rewrite_table(spark: SparkSession, folder: str, name: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the table stored at ``<folder>/<name>`` by ``change`` of it.

    The new rows are written beside the table first, and a flag says that they are
    complete. If a stop leaves the table half replaced, the next call finds the flag
    and finishes that replacement before it makes its own change.
    """
    table, copy, flag = f"{folder}/{name}", f"{folder}/changes/{name}", f"{folder}/changes/{name}_complete"

    def replace() -> None:
        spark.read.parquet(copy).write.mode("overwrite").parquet(table)
        spark.range(0).write.mode("overwrite").parquet(flag)

    if not _stored(spark, flag, "id bigint").isEmpty():
        replace()
    change(spark.read.parquet(table)).write.mode("overwrite").parquet(copy)
    spark.range(1).write.mode("overwrite").parquet(flag)
    replace()


def persons_with_accounts(raw_customers: DataFrame, least: int = 4) -> DataFrame:
    """Persons who hold at least so many accounts."""
    accounts = raw_customers.where("customer_unique_id IS NOT NULL").groupBy("customer_unique_id").agg(
        F.countDistinct("customer_id").alias("accounts"))
    return accounts.where(F.col("accounts") >= least).select("customer_unique_id")


def erase_persons(spark: SparkSession, folder: str, raw_customers: DataFrame, persons: DataFrame) -> DataFrame:
    """Erase the accounts of ``persons`` from the star stored in ``folder``; the stored orders afterwards.

    Their rows leave ``dim_customers``, and their orders stay in ``fact_orders``
    without an account, so no total changes. An account that other persons
    share is erased too. Unknown persons and a rerun change nothing, and a rerun
    after a stop completes the erasure.
    """
    erased = raw_customers.join(persons, "customer_unique_id", "left_semi").where("customer_id IS NOT NULL").select(
        F.col("customer_id").alias("_erased")).distinct()

    def without_account(orders: DataFrame) -> DataFrame:
        # Orders without an account are dealt by their own id, not all to one task.
        found = orders.join(erased, F.coalesce("customer_id", "order_id") == F.col("_erased"), "left")
        return found.withColumn("customer_id", F.when(F.col("_erased").isNull(), F.col("customer_id"))).select(*orders.columns)

    rewrite_table(spark, folder, "dim_customers", lambda customers: customers.join(
        erased, F.col("customer_id") == F.col("_erased"), "left_anti"))
    rewrite_table(spark, folder, "fact_orders", without_account)
    return spark.read.parquet(f"{folder}/fact_orders")


def read_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stored monthly revenue, as (month, revenue, orders). A month that lost all its orders is stored with none."""
    return _stored(spark, folder, _REPORT).where("orders > 0").select("month", "revenue", "orders")


def refresh_monthly_report(spark: SparkSession, folder: str, current: DataFrame) -> DataFrame:
    """Bring the monthly revenue stored in ``folder`` up to ``current``; the months that changed, before and after.

    Each month is a partition of its own and only changed ones are rewritten. A
    rerun after a stop rewrites those that still differ.
    """
    sides = {"before": read_monthly_report(spark, folder), "after": current}
    rows = [report.select("month", "orders", "revenue", F.lit(side).alias("side")) for side, report in sides.items()]
    of = lambda name, side: F.max(F.when(F.col("side") == side, F.col(name)))
    months = rows[0].unionByName(rows[1]).groupBy("month").agg(
        *[F.coalesce(of("orders", side), F.lit(0)).alias(f"orders_{side}") for side in sides],
        *[money(of("revenue", side)).alias(f"revenue_{side}") for side in sides])
    same = F.col("orders_before").eqNullSafe(F.col("orders_after")) & F.col("revenue_before").eqNullSafe(F.col("revenue_after"))
    kept = scratch_folder(spark, "changed-months")
    months.where(~same).write.parquet(kept)
    changed = spark.read.parquet(kept)
    changed.select(
        "month", F.col("revenue_after").alias("revenue"), F.col("orders_after").alias("orders"),
        F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("none")).alias("part"),
    ).repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(folder)
    return changed
