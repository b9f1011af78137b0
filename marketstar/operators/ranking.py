"""Global ranking without a single-partition window.

A window with ``ORDER BY`` and no ``PARTITION BY`` moves every row into one
task. Ranking customers that way does not survive a large customer base, so
ranks are computed in three distributed steps instead:

1. Range-partition the rows by the full sort key and sort each partition.
   The key always ends in a unique column, so heavy ties still spread evenly.
   The result is checkpointed: range bounds come from a sample, and both later
   passes must see exactly the same partitions.
2. Count rows (and sum a measure) per partition. That table has one row per
   partition, a size fixed by the partition count, so it is safe to broadcast;
   a running total over it gives each partition's offset.
3. Each row's rank is its partition's offset plus its position inside the
   partition, which ``monotonically_increasing_id`` encodes in its low bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.runtime import checkpoint_root, default_partitions

_POSITION_BITS = 33


def global_rank(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "row_rank",
    measure: str | None = None,
    running_col: str | None = None,
    total_col: str | None = None,
    count_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based rank following ``order``, which must be a total order.

    With ``measure``, also add the running sum of that column up to and
    including the row (``running_col``) and the grand total (``total_col``).
    ``count_col`` adds the number of rows. Ranks are unique and consecutive.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or default_partitions(spark)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)

    positioned = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS))

    aggs = [F.count(F.lit(1)).alias("_n")]
    if measure:
        aggs.append(F.sum(measure).alias("_s"))
    per_part = positioned.groupBy("_part").agg(*aggs)

    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offset_cols = [
        F.col("_part"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_n").over(everything).alias("_rows_total"),
    ]
    if measure:
        offset_cols.append(F.sum("_s").over(before).alias("_sum_before"))
        offset_cols.append(F.sum("_s").over(everything).alias("_sum_total"))
    offsets = per_part.select(*offset_cols)

    ranked = positioned.join(F.broadcast(offsets), "_part")
    ranked = ranked.withColumn(rank_col, F.col("_rows_before") + F.col("_local") + F.lit(1))
    if count_col:
        ranked = ranked.withColumn(count_col, F.col("_rows_total"))
    if measure:
        within = Window.partitionBy("_part").orderBy("_local").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        running = F.sum(measure).over(within)
        ranked = ranked.withColumn(
            running_col or "running_sum",
            F.when(F.col("_sum_before").isNull(), running).otherwise(F.col("_sum_before") + running),
        )
        if total_col:
            ranked = ranked.withColumn(total_col, F.col("_sum_total"))
    return ranked.drop("_part", "_mono", "_local", "_rows_before", "_rows_total", "_sum_before", "_sum_total")


def tile_of_rank(rank: str, total: str, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based rank among ``total`` rows, as SQL's NTILE assigns it.

    Groups are consecutive, differ in size by at most one, larger groups first.
    """
    i = f"({rank} - 1)"
    q = f"({total} div {tiles})"
    r = f"({total} % {tiles})"
    big = f"({r} * ({q} + 1))"
    return F.expr(
        f"CAST(CASE WHEN {i} < {big} THEN {i} div ({q} + 1) + 1 "
        f"ELSE {r} + ({i} - {big}) div greatest({q}, 1) + 1 END AS INT)"
    )
