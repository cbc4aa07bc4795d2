"""Global positions in a sort order, computed without moving every row into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import run_folder

_ROW_BITS = 33  # monotonically_increasing_id keeps the row within its partition in the lower 33 bits


def number_in_order(df: DataFrame, order: list[str], out_col: str) -> DataFrame:
    """Add a 1-based position in the global ``order`` without moving all rows into one task.

    The rows are range-partitioned and sorted once and written to the shared folder with their place in their
    partition.  Counts and rows are then read from the same files, so they always agree; partitioning the rows twice
    could cut them at different places.
    """
    spark, cols = df.sparkSession, df.columns
    folder = f"{run_folder(spark, 'ordering')}/sorted"
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    placed.write.parquet(folder)
    rows = spark.read.schema(placed.schema).parquet(folder).withColumn("_part", F.shiftright("_id", _ROW_BITS))
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return rows.join(starts, "_part").withColumn(out_col, (F.col("_start") + place + 1).cast("bigint")).select(out_col, *cols)
