"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.runtime import scratch_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node is connected to, as (node, component), from links (a, b).

    In each turn a node takes the least label among its neighbours', then the
    label of the node that its label names, which halves long paths. A node with
    very many links is summed up where its links lie before they meet.
    """
    spark = links.sparkSession
    folder = scratch_folder(spark, "components")
    both = links.select("a", "b").union(links.select("b", "a")).where("a IS NOT NULL AND b IS NOT NULL")
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels, turn = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), 0
    while True:
        labels.write.parquet(f"{folder}/labels-{turn}")
        labels = spark.read.parquet(f"{folder}/labels-{turn}")
        if turn and not labels.where("changed").limit(1).count():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        joined = labels.join(near, labels["node"] == near["a"]).select("node", "component", F.least("component", "near").alias("least"))
        onward = labels.select(F.col("node").alias("least"), F.col("component").alias("onward"))
        least = F.least("least", F.coalesce("onward", "least"))
        labels = joined.join(onward, "least", "left").select(
            "node", least.alias("component"), (least != F.col("component")).alias("changed"))
        turn += 1
