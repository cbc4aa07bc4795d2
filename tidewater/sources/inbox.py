"""File inboxes read as lines: ``(source_file, line_no, line)`` per line of every file.

Each file is read whole into one row and split into numbered lines inside
that row, so line order survives without any global sort.  Inbox files (such
as daily salary CSVs) are small; many of them spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(files: DataFrame) -> DataFrame:
    numbered = files.select(F.col("_file").alias("source_file"),
                            F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("_pos", "line"))
    return numbered.select("source_file", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def read_line_inbox(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Every matching file below ``folder`` as numbered lines (a batch read)."""
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).text(folder, wholetext=True)
    return _lines(files.withColumn("_file", F.col("_metadata.file_path")))


def line_inbox_stream(spark: SparkSession, folder: str, glob: str = "*.csv",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New files arriving in ``folder`` as numbered lines (a stream; each file is taken once)."""
    reader = spark.readStream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines(reader.text(folder, wholetext=True).withColumn("_file", F.col("_metadata.file_path")))
