"""Streaming building blocks: sources, and stores that stay cheap to read.

A store is a set of Parquet segments and a manifest that names the current ones.
Each micro-batch adds a segment. Whenever ``FANOUT`` segments of a size class have
gathered, they are merged into one of the next class, so a reader opens a few
segments however many batches there were, and each row is rewritten only once per
class. Readers follow the newest manifest, which is written last: they see a
micro-batch and its merges at once or not at all.

A batch that is replayed after a stop is skipped if the manifest already has it,
and otherwise overwrites what its first attempt left. With the checkpointed offsets
and state this gives exactly-once results. A store therefore belongs to one
checkpoint. Merged segments stay on disk, where readers may still use them.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.sources.raw import RAW_SCHEMAS, conform, table_path

BATCH = "batch_id"
#: Segments of a size class that are merged into one.
FANOUT = 8
_MANIFEST = "number long, last_batch long, segments array<string>"


def stream_raw_table(spark: SparkSession, tables_dir: str, name: str,
                     files_per_batch: int | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``tables_dir`` as a file stream with its declared schema, or another one.

    A table stored as a folder of Parquet files is streamed file by file; a
    table stored as a single file is streamed from its folder with a file-name
    filter. ``files_per_batch`` caps how many new files each micro-batch takes.
    """
    path, schema = table_path(tables_dir, name), schema or RAW_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        reader = reader.option("pathGlobFilter", os.path.basename(local))
        return conform(reader.parquet(os.path.dirname(local)), schema)
    return conform(reader.parquet(path), schema)


@dataclass(frozen=True)
class Manifest:
    """The current segments of a store, as paths below its folder that start with their size class."""

    number: int = -1
    last_batch: int = -1
    segments: tuple[str, ...] = ()


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """The newest manifest of a store; an empty one if nothing was written yet.

    Two slots are written in turn, so the newest is never being replaced. The other may vanish while it is read.
    """
    reader = spark.read.schema(_MANIFEST).option("ignoreMissingFiles", True)
    try:
        slots = reader.parquet(f"{folder.rstrip('/')}/manifest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return Manifest()
    newest = slots.orderBy(F.desc("number")).first()
    return Manifest(newest["number"], newest["last_batch"], tuple(newest["segments"])) if newest else Manifest()


def store_writer(folder: str, merge: Callable[[DataFrame], DataFrame], fanout: int | None = None):
    """A ``foreachBatch`` function that adds each micro-batch to the store at ``folder``.

    Rows get their batch in ``batch_id``. ``merge`` turns the rows of several
    segments into those of one; merging in any order must give the same store.
    """
    base, fanout = folder.rstrip("/"), fanout or FANOUT

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        manifest = read_manifest(spark, base)
        if batch_id <= manifest.last_batch:
            return
        segments = [*manifest.segments, f"segments/0/{batch_id}"]
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{base}/{segments[-1]}")
        size = lambda segment: int(segment.split("/")[1])
        while len(segments) >= fanout and size(segments[-fanout]) == size(segments[-1]):
            merged = f"segments/{size(segments[-1]) + 1}/{batch_id}"
            parts = spark.read.parquet(*[f"{base}/{segment}" for segment in segments[-fanout:]])
            merge(parts).write.mode("overwrite").parquet(f"{base}/{merged}")
            segments[-fanout:] = [merged]
        number = manifest.number + 1
        row = spark.createDataFrame([(number, batch_id, segments)], _MANIFEST)
        row.coalesce(1).write.mode("overwrite").parquet(f"{base}/manifest/slot={number % 2}")

    return write


def read_store(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows of the current segments with the batch that wrote them; empty when nothing was written yet."""
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    segments = read_manifest(spark, folder).segments
    if not segments:
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(*[f"{folder.rstrip('/')}/{segment}" for segment in segments])


def run_until_caught_up(query_builder, checkpoint: str):
    """Start a query with an available-now trigger and wait until all input is consumed."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
