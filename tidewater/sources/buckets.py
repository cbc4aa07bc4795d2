"""Tables kept between runs in buckets of their key: a run writes only the buckets that its keys fall into.

A small standing table lists where each bucket's newest rows lie.  It is written last, so a run that dies leaves the table as
it was, and a reader of an older list is never disturbed.  The list also has the columns; files of an older layout give NULL
for columns that came later.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.standing import StandingTables

BUCKET = "table_bucket"
Merge = Callable[[DataFrame, DataFrame], DataFrame]


class BucketedTables:
    """Named tables below one shared folder, all bucketed by the same column.

    ``buckets`` counts for tables written from now on; a table keeps the number it began with.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, buckets: int = 32):
        self.spark, self.folder, self.key, self.buckets = spark, folder.rstrip("/"), key, buckets
        self.lists = StandingTables(spark, self.folder)

    def _places(self, name: str) -> tuple[dict[int, str | None], T.StructType | None]:
        """Folder of each bucket, None for an empty one, and the columns."""
        known = self.lists.read(f"{name}-buckets")
        rows = known.collect() if known is not None else []
        layout = T.StructType.fromJson(json.loads(rows[0]["layout"])) if rows else None
        return {r["bucket"]: r["place"] for r in rows}, layout

    def _rows(self, places: list[str | None], layout: T.StructType) -> DataFrame:
        paths = [f"{self.folder}/{place}" for place in places if place]
        return self.spark.read.schema(layout).parquet(*paths) if paths else self.spark.createDataFrame([], layout)

    def read(self, name: str) -> DataFrame | None:
        """All rows, or None if the table was never written."""
        places, layout = self._places(name)
        return self._rows(list(places.values()), layout) if places else None

    def change(self, name: str, batch: DataFrame, merge: Merge, keys: DataFrame | None = None) -> DataFrame:
        """Bring a batch into a table and return the whole table.

        A new table is the batch.  Else the buckets of ``keys`` (those of the batch by default) are rewritten: ``merge`` gets
        their present rows and the batch, and returns what they should hold.  Without keys nothing is written.
        """
        places, layout = self._places(name)
        count = len(places) or self.buckets
        bucket: Column = F.pmod(F.xxhash64(self.key), F.lit(count)).cast("int")
        rows, touched = batch, set(range(count))
        if places:
            if keys is None:  # computed once: its keys are needed before its rows
                keys = batch = self._stored(batch, f"{name}-batches/{uuid.uuid4().hex}")
            touched = {r[0] for r in keys.select(bucket).distinct().collect()}
            if not touched:
                return self._rows(list(places.values()), layout)
            rows = merge(self._rows([places[b] for b in touched], layout), batch)
        written = f"{name}-rows/{uuid.uuid4().hex}"
        # the hint lets Spark split a large bucket into several files and merge small tasks
        split = rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET)
        files = self._stored(split, written, BUCKET).inputFiles()
        filled = {int(part.split("=")[1]) for file in files for part in file.split("/") if part.startswith(f"{BUCKET}=")}
        if filled - touched:
            raise ValueError(f"{name}: rows outside the buckets of the given keys")
        places = places | dict.fromkeys(touched) | {b: f"{written}/{BUCKET}={b}" for b in filled}
        layout = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
        listed = [(b, place, layout.json()) for b, place in places.items()]
        self.lists.write(f"{name}-buckets", self.spark.createDataFrame(listed, "bucket int, place string, layout string").coalesce(1))
        return self._rows(list(places.values()), layout)

    def _stored(self, df: DataFrame, place: str, *parts: str) -> DataFrame:
        df.write.partitionBy(*parts).parquet(f"{self.folder}/{place}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{place}")
