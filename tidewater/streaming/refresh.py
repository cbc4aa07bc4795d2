"""Incremental refresh of date-partitioned marts from newly landed files.

A refresh takes the files it has not processed, merges their points into the
staged point table for the dates they touch, and recomputes the mart for
exactly those dates.  Processed files are logged by name and modified time; a
newest time alone would miss files that land late.  Untouched dates are never rewritten, and the
result equals a full rebuild whatever order files arrive in, late files for
old dates included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from tidewater.operators.merge import unseen
from tidewater.sources.tables import path_exists, remove_own_path


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str, partition_col: str, staging: str) -> None:
    """Materialise ``df`` in ``staging``, then replace only its partitions of ``path``.

    Staging first means a job may read the partitions it is about to replace.
    """
    df.write.mode("overwrite").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    remove_own_path(spark, staging)


class DatePartitionedRefresh:
    """A staged point table, a mart over it and a log of processed files, all under ``folder``.

    ``points_of(files)`` turns landed files into distinct points carrying a
    ``date`` column; ``mart_of(points)`` aggregates points into mart rows
    carrying ``date``; ``modified`` is the files' modified instant and
    ``file_key`` the column that names a file.
    """

    def __init__(self, spark: SparkSession, folder: str, points_of: Callable[[DataFrame], DataFrame],
                 mart_of: Callable[[DataFrame], DataFrame], modified: Callable[[], Column], file_key: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.points_of, self.mart_of, self.modified, self.file_key = points_of, mart_of, modified, file_key

    @property
    def points_path(self) -> str:
        return f"{self.folder}/points"

    @property
    def mart_path(self) -> str:
        return f"{self.folder}/table"

    @property
    def log_path(self) -> str:
        return f"{self.folder}/processed"

    def _unprocessed(self, landed: DataFrame) -> DataFrame:
        """The landed files, with ``_modified``, that are not in the log."""
        files = landed.withColumn("_modified", self.modified())
        if not path_exists(self.spark, self.log_path):
            return files
        log = self.spark.read.schema(files.select(self.file_key, "_modified").schema).parquet(self.log_path)
        return unseen(files, log, [self.file_key, "_modified"])

    def refresh(self, landed: DataFrame, run_tag: str = "run") -> None:
        """Process the files of ``landed`` that were not processed before; the log is written last."""
        staged = f"{self.folder}/_staging_new_{run_tag}"
        new_files = self._unprocessed(landed)
        self.points_of(new_files.drop("_modified")).write.mode("overwrite").parquet(staged)
        new_points = self.spark.read.parquet(staged)
        dates, merged = new_points.select("date").distinct(), new_points
        if path_exists(self.spark, self.points_path):
            old = self.spark.read.schema(new_points.schema).parquet(self.points_path)
            merged = old.join(dates, "date", "left_semi").unionByName(new_points).distinct()
        overwrite_partitions(self.spark, merged, self.points_path, "date", f"{self.folder}/_staging_points_{run_tag}")
        touched = self.spark.read.schema(new_points.schema).parquet(self.points_path).join(dates, "date", "left_semi")
        overwrite_partitions(self.spark, self.mart_of(touched), self.mart_path, "date", f"{self.folder}/_staging_mart_{run_tag}")
        self._unprocessed(landed).select(self.file_key, "_modified").write.mode("append").parquet(self.log_path)
        remove_own_path(self.spark, staged)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.mart_path)
