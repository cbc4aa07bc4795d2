"""Tables kept between runs: every write is a new version, and the newest complete version counts.

A version is complete once its ``_SUCCESS`` marker exists, so a run that dies leaves the last table as it was, and a
reader of an older version is never disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.tables import path_exists


class StandingTables:
    """Named tables below one shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _versions(self, name: str) -> list[str]:
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, path):
            return []
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        file_system = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(entry.getPath().getName() for entry in file_system.listStatus(hadoop_path))

    def read(self, name: str) -> DataFrame | None:
        """The newest complete version, or None if the table was never written."""
        for version in reversed(self._versions(name)):
            if path_exists(self.spark, f"{self.folder}/{name}/{version}/_SUCCESS"):
                return self.spark.read.parquet(f"{self.folder}/{name}/{version}")
        return None

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df``, which may read the current version, as the next version."""
        versions = self._versions(name)
        path = f"{self.folder}/{name}/{int(versions[-1]) + 1 if versions else 0:010d}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)
