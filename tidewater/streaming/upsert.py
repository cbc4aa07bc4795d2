"""Micro-batch last-write-wins upsert into a partitioned Parquet table.

Each micro-batch is reduced to its latest row per key, merged with the
target rows of the partitions it touches, materialised in a staging folder
and then swapped in with a dynamic partition overwrite.  The streaming
checkpoint records a batch only after its write, so a replayed batch merges
again into the same result: restarts neither lose nor double rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.merge import latest_per_key
from tidewater.sources.tables import path_exists, remove_own_path


def merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    keys: Sequence[str],
    order: Sequence[Column],
    partition_col: str,
    staging: str,
) -> None:
    """Merge one batch of rows (already carrying ``partition_col``) into ``target``."""
    if batch.isEmpty():
        return
    batch = latest_per_key(batch, keys, order)
    merged = batch
    if path_exists(spark, target):
        existing = spark.read.schema(batch.schema).parquet(target)
        touched = existing.join(batch.select(partition_col).distinct(), partition_col, "left_semi")
        merged = latest_per_key(touched.unionByName(batch), keys, order)
    merged.write.mode("overwrite").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(target))
    remove_own_path(spark, staging)


def stream_upsert(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    keys: Sequence[str],
    order: Sequence[Column],
    partition_col: str,
    prepare: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]],
    quarantine: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start a streaming upsert of ``stream`` into ``target``.

    ``prepare(batch) -> (rows, rejected)`` decodes a micro-batch; rows must
    include ``keys``, the ordering columns and ``partition_col``.  Rejected
    rows are written under ``quarantine/batch_id=N`` (replaced on replay).
    Returns the started ``StreamingQuery``.
    """

    def run(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_df = batch_df.persist()
        try:
            rows, rejected = prepare(batch_df)
            if quarantine is not None and rejected is not None:
                (rejected.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine))
            merge_batch(spark, rows, target, keys, order, partition_col, f"{target}_staging/{batch_id}")
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
