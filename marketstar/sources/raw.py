"""Raw marketplace exports: declared schemas and readers.

Every raw table is read by column name and cast to its declared type, so a file
whose columns come in another order, or carry extra columns, still binds
correctly. Extra columns are kept: whole-row de-duplication looks at them.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.StringType()),
        T.StructField("order_approved_at", T.StringType()),
        T.StructField("order_delivered_customer_date", T.StringType()),
        T.StructField("order_estimated_delivery_date", T.StringType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]),
    "raw_order_items": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("freight_value", MONEY),
    ]),
    "raw_payments": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_sequential", T.IntegerType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("payment_installments", T.IntegerType()),
        T.StructField("payment_value", MONEY),
    ]),
    "raw_customers": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("customer_zip_code_prefix", T.IntegerType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
    ]),
    "raw_products": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_name_length", T.IntegerType()),
        T.StructField("product_description_length", T.IntegerType()),
        T.StructField("product_photos_qty", T.IntegerType()),
        T.StructField("product_weight_g", T.DoubleType()),
        T.StructField("product_length_cm", T.DoubleType()),
        T.StructField("product_height_cm", T.DoubleType()),
        T.StructField("product_width_cm", T.DoubleType()),
    ]),
    "category_translation": T.StructType([
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_category_name_english", T.StringType()),
    ]),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Text a CSV export uses for a missing value; read as NULL.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "None", "null", "nan", "n/a", "<NA>")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the declared columns by name, keep any extra columns after them.

    A missing declared column is an error. Casts to the type a column already
    has are removed by the optimizer, so Parquet scans keep their pushdown.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*declared, *extra)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder or URI ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table stored as Parquet at ``<base>/<name>.parquet``."""
    return conform(spark.read.parquet(table_path(base, name)), RAW_SCHEMAS[name])


def read_raw_csv(spark: SparkSession, path: str, name: str, multi_line: bool = False) -> DataFrame:
    """Read one headered CSV export by header name.

    Every field is read as text first, the usual missing-value tokens become
    NULL, and only then are columns cast by name. Integers pass through a double
    so that ``8.0`` written by other tools still reads as 8. ``multi_line``
    allows quoted line breaks at the cost of file splitting. Without it such a
    row is an error, as is any row with too few or too many fields.
    """
    df = (spark.read.option("header", True).option("escape", '"')
          .option("multiLine", multi_line).option("mode", "FAILFAST").option("inferSchema", False).csv(path))
    cleaned = []
    for c in df.columns:
        col = F.when(F.trim(F.col(c)).isin(*MISSING_TOKENS), F.lit(None)).otherwise(F.col(c))
        cleaned.append(col.alias(c))
    df = df.select(*cleaned)
    schema = RAW_SCHEMAS[name]
    casts = []
    for f in schema.fields:
        col = F.col(f.name)
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            col = col.cast("double")
        casts.append(col.cast(f.dataType).alias(f.name))
    extra = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*casts, *extra)


@dataclass(frozen=True)
class RawTables:
    """The six raw exports the cleaning job receives."""

    orders: DataFrame
    order_items: DataFrame
    payments: DataFrame
    customers: DataFrame
    products: DataFrame
    category_translation: DataFrame


def read_raw_csv_tables(spark: SparkSession, paths: dict[str, str], multi_line: bool = False) -> RawTables:
    """Read the six CSV exports, given as a path per raw table name (``raw_orders`` ...)."""
    def read(name: str) -> DataFrame:
        return read_raw_csv(spark, paths[name], name, multi_line)

    return RawTables(
        orders=read("raw_orders"),
        order_items=read("raw_order_items"),
        payments=read("raw_payments"),
        customers=read("raw_customers"),
        products=read("raw_products"),
        category_translation=read("category_translation"),
    )


def read_raw_tables(spark: SparkSession, base: str) -> RawTables:
    """Read all six raw Parquet tables found under ``base``."""
    def read(name: str) -> DataFrame:
        return read_raw_table(spark, base, name)

    return RawTables(
        orders=read("raw_orders"),
        order_items=read("raw_order_items"),
        payments=read("raw_payments"),
        customers=read("raw_customers"),
        products=read("raw_products"),
        category_translation=read("category_translation"),
    )
