"""Distributed global ranking equals a single-partition window, whatever the partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketstar.operators.ranking import global_rank, tile_of_rank


@pytest.mark.parametrize("partitions", [1, 2, 5, 16])
def test_rank_and_running_sum_match_native_window(spark, partitions):
    # Heavy ties on the metric: one value carries about a third of all rows.
    rows = [(f"k{i:04d}", 7 if i % 3 == 0 else i % 11, float(i % 5)) for i in range(600)]
    rows.append((None, 7, 1.0))
    df = spark.createDataFrame(rows, "id string, metric int, amount double").repartition(7)
    order = [F.col("metric").desc(), F.col("id").asc_nulls_last()]
    ranked = global_rank(df, order, rank_col="r", measure="amount", running_col="run",
                         total_col="total", count_col="n", partitions=partitions)
    native_window = Window.orderBy(*order)
    native = df.select("id", F.row_number().over(native_window).alias("r"),
                       F.sum("amount").over(native_window.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    got = {(r.id, r.r, r.run, r.total, r.n) for r in ranked.collect()}
    total = sum(a for _, _, a in rows)
    assert got == {(r.id, r.r, r.run, total, len(rows)) for r in native.collect()}


@pytest.mark.parametrize("tiles", [4, 5])
def test_tile_formula_matches_ntile(spark, tiles):
    sizes = spark.range(1, 61).select(F.col("id").alias("n"))
    df = sizes.select("n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"))
    w = Window.partitionBy("n").orderBy("i")
    got = (df.select("n", F.row_number().over(w).alias("r"), F.ntile(tiles).over(w).alias("native"))
           .select("n", tile_of_rank("r", "n", tiles).alias("mine"), "native").collect())
    assert len(got) == 60 * 61 // 2
    assert [r.n for r in got if r.mine != r.native] == []


def test_six_tied_customers_spread_over_tiles(spark):
    df = spark.createDataFrame([(f"c{i}", 1) for i in range(6)], "id string, v int")
    ranked = global_rank(df, [F.col("v").desc(), F.col("id")], rank_col="r", count_col="n", partitions=3)
    tiles = sorted(r[0] for r in ranked.select(tile_of_rank("r", "n", 4)).collect())
    assert tiles == [1, 1, 2, 2, 3, 4]
