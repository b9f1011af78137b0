"""Loading the star into catalog tables and laying it out for access.

Catalog tables over Parquet enforce neither keys nor a transaction across
tables, so a refresh validates the keys first and writes nothing when they
fail. Writes replace whole tables, dimensions before facts, which makes a
rerun after a stop give the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketstar.operators.cleaning import Star
from marketstar.operators.quality import check_constraints
from marketstar.sources.star_io import STAR_SCHEMAS, STAR_TABLES


def _ddl(name: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STAR_SCHEMAS[name].fields)


def create_star_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Drop the four star tables (facts first) and recreate them empty with fixed types."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for name in reversed(STAR_TABLES):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    for name in STAR_TABLES:
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({_ddl(name)}) USING parquet")


def ensure_star_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database and any missing star table with its fixed types; keep existing ones."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for name in STAR_TABLES:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(name)}) USING parquet")


def refresh_star(spark: SparkSession, star: Star, database: str, location: str | None = None) -> DataFrame:
    """Replace the contents of the four tables of ``database`` by the star, or refuse the whole load.

    The six key constraints are checked first (their result is six counts,
    the only data brought to the Spark driver). With any violation nothing is
    written and every table is reported 'refused' with 0 rows loaded.
    Otherwise each table's contents are overwritten, parents first, and
    reported 'loaded' with the row count observed during the write.
    """
    violations = {r["constraint"]: r["violations"] for r in check_constraints(star).collect()}
    if any(violations.values()):
        results = [(name, "refused", 0) for name in STAR_TABLES]
        return spark.createDataFrame(results, "table_name string, status string, rows_loaded bigint")
    ensure_star_tables(spark, database, location)
    results = []
    for name, df in star.tables().items():
        seen = Observation(f"loaded_{name}")
        columns = STAR_SCHEMAS[name].fieldNames()
        (df.select(*columns).observe(seen, F.count(F.lit(1)).alias("rows"))
         .write.insertInto(f"`{database}`.`{name}`", overwrite=True))
        results.append((name, "loaded", int(seen.get["rows"])))
    return spark.createDataFrame(results, "table_name string, status string, rows_loaded bigint")


def write_star_layout(star: Star, folder: str, files: int | None = None) -> None:
    """Write the star laid out for time and key access.

    ``fact_orders`` is partitioned by ``order_month`` (a NULL month gets its
    own partition), so a filter on the month reads only matching folders.
    Rows are range-partitioned by month, customer and purchase time first:
    a busy month is spread over many tasks and files instead of one, and each
    file covers a contiguous customer range, so Parquet min/max statistics
    skip files for lookups by customer. ``fact_order_items`` is range-clustered
    by ``order_id`` the same way, so each file holds one contiguous id range.
    Dimensions are written plainly. ``files`` sets the number of ranges
    (default: the session's shuffle partition count).
    """
    base = folder.rstrip("/")
    star.dim_customers.write.mode("overwrite").parquet(f"{base}/dim_customers")
    star.dim_products.write.mode("overwrite").parquet(f"{base}/dim_products")

    def ranged(df: DataFrame, *cols: str) -> DataFrame:
        spread = df.repartitionByRange(files, *cols) if files else df.repartitionByRange(*cols)
        return spread.sortWithinPartitions(*cols)

    (ranged(star.fact_orders, "order_month", "customer_id", "order_purchase_timestamp")
     .write.mode("overwrite").partitionBy("order_month").parquet(f"{base}/fact_orders"))
    (ranged(star.fact_order_items, "order_id", "product_id")
     .write.mode("overwrite").parquet(f"{base}/fact_order_items"))


def layout_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders stored under each ``order_month`` partition of a laid-out star."""
    orders = spark.read.parquet(f"{folder.rstrip('/')}/fact_orders")
    return (orders.groupBy(F.col("order_month").cast("string").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("rows")))


LINE_KEYS = ("product_id", "seller_id")


def write_lines_for_lookup(fact_order_items: DataFrame, folder: str) -> None:
    """Store order lines twice, clustered by product and by seller.

    Each file covers a short range of ids, so a lookup by either key skips the
    others by their Parquet statistics. The order id is part of the range, which
    spreads a seller or product with very many lines over many files.
    """
    for key in LINE_KEYS:
        ranged = fact_order_items.repartitionByRange(key, "order_id").sortWithinPartitions(key, "order_id")
        ranged.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/by_{key}")


def lookup_order_lines(
    spark: SparkSession, folder: str, product_ids: Sequence[str] = (), seller_ids: Sequence[str] = ()
) -> DataFrame:
    """All stored lines of the given products or sellers; a line of both comes once.

    Ids match exactly, NULL never does, and an empty list matches nothing.
    """
    by_product, by_seller = (spark.read.parquet(f"{folder.rstrip('/')}/by_{key}") for key in LINE_KEYS)
    wanted = F.col("product_id").isin(*product_ids)
    others = by_seller.where(F.col("seller_id").isin(*seller_ids) & ~F.coalesce(wanted, F.lit(False)))
    return by_product.where(wanted).unionByName(others)


def busiest_id(fact_order_items: DataFrame, key: str) -> list[str]:
    """The id with the most order lines, the smallest among equals; empty if there is none."""
    counts = fact_order_items.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    return [row[key] for row in counts.orderBy(F.desc("lines"), key).limit(1).collect()]
