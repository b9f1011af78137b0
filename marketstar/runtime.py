"""Session-level helpers: where durable intermediate data goes.

Lineage is cut with reliable checkpoints, written to the shared folder the
cluster names in ``spark.checkpoint.dir``. A session without that setting uses
a folder in its SQL warehouse, which executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _is_remote(spark: SparkSession) -> bool:
    return ".connect." in type(spark).__module__


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed.

    A Spark Connect session has no local SparkContext; the server's setting
    applies there and must be present.
    """
    if _is_remote(spark):
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        return configured
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    sc.setCheckpointDir(f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job's written output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def default_partitions(spark: SparkSession) -> int:
    """Partition count for shuffles the job sizes itself."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
