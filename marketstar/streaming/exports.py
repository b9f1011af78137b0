"""Keep every version of every order in one compact store while exports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstar.sources.raw import RAW_SCHEMAS
from marketstar.streaming.versions import BATCH, read_store, run_until_caught_up, store_writer


def compact_order_exports(order_stream: DataFrame, target: str, checkpoint: str):
    """Add all streamed order rows to the store at ``target``, each distinct row once.

    Rows that were seen in any earlier batch are dropped by Spark's checkpointed
    state. Merged segments are ordered by order id, so a reader of few orders
    skips most of their files.
    """
    merge = lambda rows: rows.repartitionByRange("order_id", "extracted_at").sortWithinPartitions("order_id", "extracted_at")
    distinct = order_stream.select(*RAW_SCHEMAS["raw_orders"].fieldNames()).dropDuplicates()
    return run_until_caught_up(distinct.writeStream.foreachBatch(store_writer(target, merge)), checkpoint)


def read_order_exports(spark: SparkSession, target: str) -> DataFrame:
    """All stored order rows, in the form of the raw table."""
    return read_store(spark, target, RAW_SCHEMAS["raw_orders"]).drop(BATCH)
