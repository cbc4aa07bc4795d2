"""Keyed merge and incremental refresh on plain Parquet tables.

Every operator is pure: it takes the current target and a batch as
DataFrames and returns the next state of the target.  Writers materialise the
result before replacing anything they read (see ``streaming.upsert``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o).desc_nulls_last() if isinstance(o, str) else o for o in order]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first under ``order`` (strings mean descending, NULL last).

    ``order`` must make the choice total (end it with a unique column such as
    a message offset) so that the winner never depends on partitioning.  The
    ``row_number() = 1`` form lets Spark insert a partial group limit before
    the shuffle, so heavily revised keys are thinned map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    update_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Insert new keys and overwrite ``update_cols`` of existing keys, NULL included.

    The batch is first reduced to its latest row per key.  Columns outside
    ``update_cols`` (such as a first-seen time) keep the target's value when
    the key already exists.  Replaying the same batch gives the same table.
    """
    batch = latest_per_key(batch, keys, order)
    cols = [c for c in target.columns]
    update = set(update_cols if update_cols is not None else [c for c in batch.columns if c not in keys])
    t = target.withColumn("_in_target", F.lit(True))
    b = batch.withColumn("_in_batch", F.lit(True))
    joined = t.alias("t").join(b.alias("b"), on=list(keys), how="full_outer")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in update and c in batch.columns:
            out.append(F.when(F.col("b._in_batch"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in batch.columns:
            out.append(F.when(F.col("t._in_target"), F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def replace_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop target rows whose key is in the batch, then append the whole batch."""
    kept = target.join(batch.select(*keys).distinct(), on=list(keys), how="left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def replace_groups(target: DataFrame, batch: DataFrame, group_ids: DataFrame, group_col: str) -> DataFrame:
    """Replace every child row of the reprocessed parents in ``group_ids``.

    A parent listed in ``group_ids`` with no rows in ``batch`` ends up empty.
    """
    kept = target.join(group_ids.select(group_col).distinct(), on=group_col, how="left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def after_high_water(
    src: DataFrame,
    target: DataFrame | None,
    col: str,
    inclusive: bool = False,
    by: Sequence[str] | None = None,
    target_col: str | None = None,
) -> DataFrame:
    """Rows of ``src`` past the target's high-water mark of ``col``.

    ``inclusive`` recomputes the last value (``>=``); ``by`` keeps one mark per
    group so that a slow group is not cut off by a fast one.  An empty or
    missing target lets every row through.
    """
    if target is None:
        return src
    tcol = target_col or col
    by = list(by or [])
    marks = target.groupBy(*by).agg(F.max(tcol).alias("_hw"))
    if by:
        joined = src.join(marks, on=by, how="left")
    else:
        joined = src.crossJoin(F.broadcast(marks))
    cmp = F.col(col) >= F.col("_hw") if inclusive else F.col(col) > F.col("_hw")
    return joined.filter(F.col("_hw").isNull() | cmp).drop("_hw")


def unseen(src: DataFrame, done: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``src`` whose key has not been processed yet."""
    return src.join(done.select(*keys).distinct(), on=list(keys), how="left_anti")


def sync_columns(target: DataFrame, batch: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Union in the batch's column layout: new columns appear, removed ones go.

    Target rows get ``defaults[c]`` (or NULL) for a column they never had.
    """
    defaults = defaults or {}
    cols = batch.columns
    t = target
    for c in cols:
        if c not in t.columns:
            t = t.withColumn(c, F.lit(defaults.get(c)).cast(batch.schema[c].dataType))
    return t.select(*cols).unionByName(batch)


def intern_payloads(df: DataFrame, json_col: str, hash_col: str = "payload_hash") -> tuple[DataFrame, DataFrame]:
    """Store each JSON payload once under the MD5 of its canonical text.

    The canonical text has sorted keys and no insignificant blanks, so equal
    documents with different key order or spacing share one hash.  Returns
    ``(df with hash_col and without the payload, payload table)``.
    """
    from tidewater.functions.jsontext import canonical_json

    canon = canonical_json(F.col(json_col))
    with_hash = df.withColumn("_canon", canon).withColumn(hash_col, F.md5("_canon"))
    payloads = with_hash.select(hash_col, F.col("_canon").alias("payload")).dropDuplicates([hash_col])
    return with_hash.drop("_canon", json_col), payloads
