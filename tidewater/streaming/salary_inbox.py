"""Continuous or one-pass ingestion of salary files dropped into an inbox folder.

The file stream source hands every new file to exactly one micro-batch and
records it in the checkpoint after the batch's writes; the inbox ingest below
also keeps its own processed-file log, so a restart between the two neither
loses a file nor counts one twice.  Unreadable files are recorded by name in
the quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans.football import DEFAULT_AS_OF, ingest_salary_inbox
from tidewater.sources.buckets import BucketedTables
from tidewater.sources.inbox import line_inbox_stream


def start_salary_inbox(spark: SparkSession, inbox: str, folder: str, as_of: str = DEFAULT_AS_OF,
                       available_now: bool = True, processing_time: str | None = None,
                       max_files_per_trigger: int | None = None):
    """Start ingesting ``inbox`` into the salary table under ``folder``; returns the ``StreamingQuery``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                ingest_salary_inbox(batch.sparkSession, batch, folder, as_of)
        finally:
            batch.unpersist()

    stream = line_inbox_stream(spark, inbox, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{folder}/checkpoint")
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """The salary table kept by the inbox ingest."""
    return BucketedTables(spark, folder, "source_file").read("salaries")
