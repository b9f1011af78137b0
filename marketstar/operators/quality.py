"""Data-quality checks over raw exports and the star schema.

Three generic helpers do the work: keys that occur more than once, child rows
whose reference has no parent, and predicate counts. Child rows are counted
per key before the anti join, so a key carried by a large share of rows
(one busy account, one best-selling product) reaches the join as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.functions import parse_timestamp
from marketstar.operators.cleaning import ORDER_TIME_COLUMNS, Star, drop_duplicate_rows, parse_order_times

# The six key constraints of the star: primary keys are unique and non-NULL;
# non-NULL foreign keys must name an existing parent.
PRIMARY_KEYS = (
    ("dim_customers_pk", "dim_customers", "customer_id"),
    ("dim_products_pk", "dim_products", "product_id"),
    ("fact_orders_pk", "fact_orders", "order_id"),
)
FOREIGN_KEYS = (
    ("fact_orders_customer_fk", "fact_orders", "customer_id", "dim_customers"),
    ("fact_order_items_order_fk", "fact_order_items", "order_id", "fact_orders"),
    ("fact_order_items_product_fk", "fact_order_items", "product_id", "dim_products"),
)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring in more than one row, with their row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def orphan_count(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None,
                 include_null: bool = True) -> DataFrame:
    """One row: child rows whose ``key`` matches no parent (NULL keys count if ``include_null``)."""
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    if not include_null:
        per_key = per_key.where(F.col(key).isNotNull())
    parents = parent.select(F.col(parent_key or key).alias(key))
    return per_key.join(parents, key, "left_anti").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphans"))


def count_where(df: DataFrame, condition: Column, name: str) -> DataFrame:
    """One row: number of rows meeting ``condition``."""
    return df.agg(F.count_if(condition).cast("bigint").alias(name))


def duplicate_order_ids(raw_orders: DataFrame) -> DataFrame:
    """Order ids with more than one distinct (parsed) raw row, before versions are resolved."""
    return duplicate_keys(drop_duplicate_rows(parse_order_times(raw_orders)), "order_id")


def duplicate_customer_ids(dim_customers: DataFrame) -> DataFrame:
    """Customer ids occurring in more than one dimension row."""
    return duplicate_keys(dim_customers, "customer_id")


def duplicate_product_ids(dim_products: DataFrame) -> DataFrame:
    """Product ids occurring in more than one dimension row (lookup fan-out included)."""
    return duplicate_keys(dim_products, "product_id")


def missing_customers(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders whose customer is NULL or absent from the customer dimension."""
    return orphan_count(fact_orders, "customer_id", dim_customers).withColumnRenamed(
        "orphans", "missing_customers")


def missing_products(fact_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Order lines whose product is NULL or absent from the product dimension."""
    return orphan_count(fact_order_items, "product_id", dim_products).withColumnRenamed(
        "orphans", "missing_products")


def missing_orders(fact_order_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Order lines whose order is NULL or absent from the order facts."""
    return orphan_count(fact_order_items, "order_id", fact_orders).withColumnRenamed(
        "orphans", "missing_orders")


def null_payments(fact_orders: DataFrame) -> DataFrame:
    """Orders without any payment row."""
    return count_where(fact_orders, F.col("payment_value").isNull(), "null_payment_value")


def negative_delivery_days(fact_orders: DataFrame) -> DataFrame:
    """Orders recorded as delivered before they were placed."""
    return count_where(fact_orders, F.col("delivery_time_days") < 0, "negative_delivery_days")


def _pk_violations(df: DataFrame, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    bad = F.col(key).isNull() | (F.col("_rows") > 1)
    return per_key.agg(F.coalesce(F.sum(F.when(bad, F.col("_rows"))), F.lit(0)).cast("bigint").alias("violations"))


def check_constraints(star: Star) -> DataFrame:
    """Violations of each of the six key constraints; always six rows."""
    tables = star.tables()
    parts = []
    for name, table, key in PRIMARY_KEYS:
        parts.append(_pk_violations(tables[table], key).select(F.lit(name).alias("constraint"), "violations"))
    for name, table, key, parent in FOREIGN_KEYS:
        orphans = orphan_count(tables[table], key, tables[parent], include_null=False)
        parts.append(orphans.select(F.lit(name).alias("constraint"), F.col("orphans").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_violation_rows(star: Star) -> DataFrame:
    """Every star row breaking a key constraint, with the constraint and its key value.

    Rows with a shared primary key are found by a semi join against the set
    of shared keys, so the output is streamed row by row; a heavily repeated
    key is split by adaptive skew handling rather than gathered in memory.
    """
    tables = star.tables()
    parts = []
    for name, table, key in PRIMARY_KEYS:
        df = tables[table].select(key)
        shared = duplicate_keys(df.where(F.col(key).isNotNull()), key).select(key)
        offending = df.join(shared, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
        parts.append(offending.select(F.lit(name).alias("constraint"), F.col(key).alias("key_value")))
    for name, table, key, parent in FOREIGN_KEYS:
        child = tables[table].select(key).where(F.col(key).isNotNull())
        parents = tables[parent].select(key)
        orphans = child.join(parents, key, "left_anti")
        parts.append(orphans.select(F.lit(name).alias("constraint"), F.col(key).alias("key_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_checks(raw_orders: DataFrame, star: Star) -> DataFrame:
    """The eight data-quality checks, one count per check; always eight rows."""
    def rows_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")

    def value_of(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.col(df.columns[0]).cast("bigint").alias("violations"))

    parts = [
        rows_of("duplicate_order_ids", duplicate_order_ids(raw_orders)),
        rows_of("duplicate_customer_ids", duplicate_customer_ids(star.dim_customers)),
        rows_of("duplicate_product_ids", duplicate_product_ids(star.dim_products)),
        value_of("missing_customers", missing_customers(star.fact_orders, star.dim_customers)),
        value_of("missing_products", missing_products(star.fact_order_items, star.dim_products)),
        value_of("missing_orders", missing_orders(star.fact_order_items, star.fact_orders)),
        value_of("null_payments", null_payments(star.fact_orders)),
        value_of("negative_delivery_days", negative_delivery_days(star.fact_orders)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def timestamp_parse_failures(raw_orders: DataFrame, columns: tuple[str, ...] = ORDER_TIME_COLUMNS) -> DataFrame:
    """Per order time column: non-NULL texts and how many of them fail to parse.

    One scan and one global aggregate for all columns; the result is unpivoted
    into one row per column.
    """
    aggs = []
    for c in columns:
        text = F.col(c)
        aggs.append(F.count(text).alias(f"{c}__non_null"))
        aggs.append(F.count_if(text.isNotNull() & parse_timestamp(text).isNull()).alias(f"{c}__unparsed"))
    wide = raw_orders.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__non_null`, `{c}__unparsed`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stacked}) AS (column_name, non_null, unparsed)").select(
        "column_name", F.col("non_null").cast("bigint"), F.col("unparsed").cast("bigint"))


def raw_dedup_summary(raw) -> DataFrame:
    """Rows of each raw input before and after removing whole-row repeats.

    Orders are compared after parsing their time texts, as the cleaning does.
    """
    inputs = {
        "raw_orders": (raw.orders, parse_order_times(raw.orders)),
        "raw_payments": (raw.payments, raw.payments),
        "raw_order_items": (raw.order_items, raw.order_items),
        "raw_customers": (raw.customers, raw.customers),
        "raw_products": (raw.products, raw.products),
    }
    parts = []
    for name, (as_given, compared) in inputs.items():
        rows_out = drop_duplicate_rows(compared).agg(F.count(F.lit(1))).scalar()
        parts.append(as_given.agg(F.count(F.lit(1)).alias("rows_in")).select(
            F.lit(name).alias("table_name"), "rows_in", rows_out.alias("rows_out")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
