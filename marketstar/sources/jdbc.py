"""Appending the star to an existing relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketstar.operators.cleaning import Star

INSERT_BATCH_ROWS = 5_000


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = INSERT_BATCH_ROWS, max_connections: int | None = None) -> int:
    """Append ``df`` to an existing table in insert batches of ``batch_size`` rows.

    Executors write in parallel, one connection per partition; ``max_connections``
    caps that by coalescing first. Returns the number of rows appended. A
    retried task can repeat its rows, as with any non-transactional append.
    """
    seen = Observation(f"append_{table}")
    df = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    if max_connections:
        df = df.coalesce(max_connections)
    (df.write.mode("append")
     .option("batchsize", batch_size)
     .jdbc(url, table, properties=dict(properties or {})))
    return int(seen.get["rows"])


def append_star_jdbc(spark: SparkSession, star: Star, url: str, properties: dict[str, str] | None = None,
                     table_names: dict[str, str] | None = None, batch_size: int = INSERT_BATCH_ROWS,
                     max_connections: int | None = None) -> DataFrame:
    """Append the four star tables, parents before children; one row per table appended."""
    names = table_names or {}
    results = []
    for name, df in star.tables().items():
        n = append_jdbc(df, url, names.get(name, name), properties, batch_size, max_connections)
        results.append((name, n))
    return spark.createDataFrame(results, "table_name string, rows_appended bigint")
