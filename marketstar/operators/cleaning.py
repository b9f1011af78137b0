"""Cleaning and modelling: raw exports to the four-table star schema.

Order of work follows the data's rules: parse the order times first, then
remove whole-row repeats, then project. Two rows that differ only in
unparseable time text become equal after parsing and collapse; two payment or
item rows that differ only in a column dropped later both survive.

Shuffles: each de-duplication hashes on the whole row, so a hot key (one seller
with a tenth of all lines, one account with 1% of orders) never lands in a
single task. Per-order work hashes on ``order_id`` with map-side partial
aggregation, and the payment totals join the orders on the same key, so that
join needs no further exchange.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.functions import month_label, parse_timestamp, whole_days_between

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

FACT_ORDERS_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_month",
    "payment_value",
    "delivery_time_days",
)
FACT_ORDER_ITEMS_COLUMNS = ("order_id", "product_id", "seller_id", "price", "freight_value")
DIM_CUSTOMERS_COLUMNS = ("customer_id", "customer_city", "customer_state")
DIM_PRODUCTS_COLUMNS = (
    "product_id",
    "product_category_name_english",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

UNKNOWN_CATEGORY = "unknown"


@dataclass(frozen=True)
class Star:
    """The cleaned star schema: two dimensions and two facts."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_orders: DataFrame
    fact_order_items: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Tables by name, parents before children (the load order)."""
        return {
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "fact_orders": self.fact_orders,
            "fact_order_items": self.fact_order_items,
        }


def parse_order_times(orders: DataFrame, columns: tuple[str, ...] = ORDER_TIME_COLUMNS) -> DataFrame:
    """Replace the order time texts by zone-free timestamps; bad text becomes NULL."""
    return orders.withColumns({c: parse_timestamp(F.col(c)) for c in columns})


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULL equals NULL)."""
    return df.dropDuplicates()


def latest_order_versions(parsed_orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: the version with the latest ``extracted_at``.

    Each column is picked on its own, so a report reads and shuffles only the
    columns that it uses. Rows equal in ``order_id`` and ``extracted_at`` are
    copies, so all columns come from the same version. The partial aggregate
    runs before the exchange, and exact repeats collapse here too.
    """
    others = [c for c in parsed_orders.columns if c not in ("order_id", "extracted_at")]
    return parsed_orders.groupBy("order_id").agg(
        F.max("extracted_at").alias("extracted_at"), *[F.max_by(c, "extracted_at").alias(c) for c in others])


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Total payment per order from de-duplicated payment rows.

    Rows without an order id are ignored; a group whose amounts are all NULL
    sums to 0 (paid), which is different from an order with no payment row.
    Orders unknown to the order table are kept. Rows are dealt by order once,
    which serves the de-duplication and the sum.
    """
    return (payments.where(F.col("order_id").isNotNull())
            .repartition("order_id")
            .dropDuplicates()
            .groupBy("order_id")
            .agg(F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(18,2)").alias("payment_value")))


def order_facts(latest_orders: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Attach payment totals and derive month and delivery days (one row per order)."""
    joined = latest_orders.join(payment_totals, "order_id", "left")
    return joined.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        month_label(F.col("order_purchase_timestamp")).alias("order_month"),
        F.col("payment_value"),
        whole_days_between(F.col("order_purchase_timestamp"),
                           F.col("order_delivered_customer_date")).alias("delivery_time_days"),
    )


def build_fact_orders(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """The order fact table: one row per order, latest version, with its payment total."""
    latest = latest_order_versions(parse_order_times(raw_orders))
    return order_facts(latest, payments_per_order(raw_payments))


def fact_orders_as_of(raw_orders: DataFrame, raw_payments: DataFrame, as_of) -> DataFrame:
    """The order fact table as it stood at export time ``as_of``.

    Only order rows extracted at or before ``as_of`` take part; a literal
    ``as_of`` is pushed into the Parquet scan. Payments are taken whole. A
    datetime or text is a time without a zone, whatever the session's zone.
    """
    if isinstance(as_of, datetime):
        as_of = as_of.replace(tzinfo=None).isoformat(sep=" ")
    cutoff = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    return build_fact_orders(raw_orders.where(F.col("extracted_at") <= cutoff), raw_payments)


def build_fact_order_items(raw_items: DataFrame) -> DataFrame:
    """Order lines after removing whole-row repeats; equal projected lines both stay."""
    return drop_duplicate_rows(raw_items).select(*FACT_ORDER_ITEMS_COLUMNS)


def build_dim_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers after removing whole-row repeats; text is kept exactly as given."""
    return drop_duplicate_rows(raw_customers).select(*DIM_CUSTOMERS_COLUMNS)


def translate_categories(products: DataFrame, lookup: DataFrame, default: str = UNKNOWN_CATEGORY) -> DataFrame:
    """Add the English category by exact name match.

    The lookup is used as given: a name listed k times gives k rows. A product
    with no match, or no category, gets ``default``. The lookup is small, so
    the planner broadcasts it from its measured size; nothing forces it.
    """
    names = lookup.select(
        F.col("product_category_name").alias("_lookup_name"),
        F.col("product_category_name_english"),
    )
    joined = products.join(names, products["product_category_name"] == names["_lookup_name"], "left")
    return joined.drop("_lookup_name").withColumn(
        "product_category_name_english",
        F.coalesce(F.col("product_category_name_english"), F.lit(default)),
    )


def build_dim_products(raw_products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Products after removing whole-row repeats, with English category names."""
    deduped = drop_duplicate_rows(raw_products)
    return translate_categories(deduped, category_translation).select(*DIM_PRODUCTS_COLUMNS)


def build_star(raw) -> Star:
    """All four star tables from the six raw exports (a ``RawTables``)."""
    return Star(
        dim_customers=build_dim_customers(raw.customers),
        dim_products=build_dim_products(raw.products, raw.category_translation),
        fact_orders=build_fact_orders(raw.orders, raw.payments),
        fact_order_items=build_fact_order_items(raw.order_items),
    )
