"""Landed tables, mart writes and the audit log sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write a mart as Parquet: a full rebuild by default, or an append.

    With ``partition_by`` and overwrite mode only the partitions present in
    ``df`` are replaced (dynamic partition overwrite), so a refresh that
    touches a few dates rewrites only those dates.
    """
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def processing_log(outcomes: DataFrame, run_id: str, logged_ts=None) -> DataFrame:
    """Audit rows ``(document_id, stage, status, message, run_id, logged_ts)``.

    ``outcomes`` carries ``document_id, stage, status, message``; the log is
    append-only, so callers write it with ``write_table(..., mode='append')``.
    """
    ts = F.lit(logged_ts).cast("timestamp") if logged_ts is not None else F.current_timestamp()
    return outcomes.select(
        F.col("document_id").cast("bigint"),
        F.col("stage").cast("string"),
        F.col("status").cast("string"),
        F.col("message").cast("string"),
        F.lit(run_id).cast("string").alias("run_id"),
        ts.alias("logged_ts"),
    )
