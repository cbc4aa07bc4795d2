"""Exact k-nearest neighbours by Euclidean distance through an index of pivots.

Every row belongs to its nearest pivot.  Rows are numbered by pivot and distance from it and cut into blocks of bounded
size, so a block is a ring around one pivot.  By the triangle inequality a ring can only hold a row within distance ``r``
of a query if it comes within ``r`` of the query's own distance to that pivot.  Each query first searches its own block;
the distance of its k-th find there is its ``r``, and only blocks that can hold something nearer are searched after that.
All tasks compare one block with another, and only k candidates per query row and block leave a task.

Rows that share their vector with more than k earlier ones need no search: those are their neighbours, and no one else's
result can hold the rows themselves.  So a vector that very many rows share costs no more than k + 1 of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.ordering import number_in_order
from tidewater.session import run_folder

MAX_PIVOTS = 256
MAX_BLOCKS = 65_536
SEARCHED = "id long, since double, vector array<double>, block long, reachable array<long>, nb_ids array<long>, distances array<double>"


def choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """Up to ``count`` distinct vectors far from each other, from a sample of at most 20 times as many.

    Pivots only decide how rows are grouped, never what is found, so a sample will do.
    """
    sample = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(20 * count).collect()
    points = np.unique(np.array([r["vector"] for r in sample]), axis=0)
    chosen = [0]
    gaps = ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(points)):
        chosen.append(int(gaps.argmax()))
        gaps = np.minimum(gaps, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * a @ b.T, 0))


def _nearest_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of each query's k nearest rows, and their distances; ties go to the smaller id.

    Only rows of a smaller ``since`` count where both sides have one.  Matrix distances are off by rounding, so all rows
    within a margin of the k-th stay, and their distances are taken anew by subtraction: equal ones come out equal.
    """
    qv, rv = np.vstack(queries["vector"]), np.vstack(rows["vector"])
    q2, r2 = (qv * qv).sum(axis=1), (rv * rv).sum(axis=1)
    squares = q2[:, None] + r2[None, :] - 2.0 * (qv @ rv.T)
    squares[queries["id"].to_numpy()[:, None] == rows["id"].to_numpy()[None, :]] = np.inf
    if queries["since"].notna().any():
        squares[~(rows["since"].to_numpy()[None, :] < queries["since"].to_numpy()[:, None])] = np.inf
    last = min(k, squares.shape[1]) - 1
    margin = 1e-12 * qv.shape[1] * (q2 + r2.max())
    near = squares <= (np.partition(squares, last, axis=1)[:, last] + margin)[:, None]
    q, r = np.nonzero(near & np.isfinite(squares))
    gap = qv[q] - rv[r]
    distance = np.sqrt((gap * gap).sum(axis=1))
    order = np.lexsort((rows["id"].to_numpy()[r], distance, q))
    q, r, distance = q[order], r[order], distance[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], r[rank < k], distance[rank < k]


def index_blocks(rows: DataFrame, pivots: np.ndarray, rows_per_block: int) -> DataFrame:
    """``rows`` (``id``, ``vector`` and more) with the pivot, the distance from it and the block of each."""

    @F.pandas_udf("pivot int, radius double")
    def place(vectors: pd.Series) -> pd.DataFrame:
        gaps = _distances(np.vstack(vectors), pivots)
        pivot = gaps.argmin(axis=1)
        return pd.DataFrame({"pivot": pivot, "radius": gaps[np.arange(len(gaps)), pivot]})

    placed = rows.withColumn("_at", place("vector")).select(*rows.columns, "_at.*")
    numbered = number_in_order(placed, ["pivot", "radius", "id"], "_place")
    # a ring lies around one pivot: its block number moves on at each pivot
    return numbered.withColumn("block", F.floor((F.col("_place") - 1) / rows_per_block) + F.col("pivot")).drop("_place")


def blocks_in_reach(queries: pd.DataFrame, reach: np.ndarray, pivots: np.ndarray, rings: pd.DataFrame) -> list[np.ndarray]:
    """For each query, the blocks that may hold a row within its ``reach``, its own block left out.

    A little is added to each reach, as distances to pivots are rounded.
    """
    gaps = _distances(np.vstack(queries["vector"]), pivots)[:, rings["pivot"].to_numpy()]
    slack = 1e-6 * (1 + gaps.max(axis=1, initial=0))
    bound = np.maximum(gaps - rings["outer"].to_numpy(), rings["inner"].to_numpy() - gaps)
    seen = (bound <= (reach + slack)[:, None]) & (rings["block"].to_numpy()[None, :] != queries["block"].to_numpy()[:, None])
    if "since" in rings:
        seen &= rings["since"].to_numpy()[None, :] < queries["since"].to_numpy()[:, None]
    return [rings["block"].to_numpy()[row] for row in seen]


def _answer_copies(rows: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Rows that must be searched for, and the neighbours of those that are copies of more than k earlier rows."""
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    firsts = rows.select("vector", "id", "since").withColumn("rank", rank).where(F.col("rank") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list(F.struct("id", "since"))).alias("firsts")).where(F.size("firsts") > k)
    known = rows.join(firsts, "vector", "left")
    past = F.col("since").isNull() | (F.col("firsts")[k - 1]["since"] < F.col("since"))
    is_copy = F.coalesce((F.col("id") > F.col("firsts")[k]["id"]) & past, F.lit(False))
    neighbours = F.explode(F.slice("firsts", 1, k)["id"])
    copies = known.where(is_copy).select("id", neighbours.alias("nb_id"), F.lit(0.0).alias("distance"))
    return known.where(~is_copy).select(rows.columns), copies


def search_own_block(blocks: DataFrame, pivots: np.ndarray, k: int) -> DataFrame:
    """One row per query: its k nearest rows in its own block, and the other blocks that may hold nearer ones."""
    rings = blocks.groupBy("block").agg(F.first("pivot").alias("pivot"), F.min("radius").alias("inner"), F.max("radius").alias("outer"),
                                        F.min("since").alias("since")).toPandas()
    if rings["since"].isna().all():
        rings = rings.drop(columns="since")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        q, r, distance = _nearest_in_block(rows, rows, k)
        cuts = np.searchsorted(q, np.arange(len(rows) + 1))
        full = np.diff(cuts) == k
        reach = np.full(len(rows), np.inf)
        reach[full] = distance[cuts[1:][full] - 1]
        return rows[["id", "since", "vector", "block"]].assign(
            reachable=blocks_in_reach(rows, reach, pivots, rings), nb_ids=np.split(rows["id"].to_numpy()[r], cuts[1:-1]),
            distances=np.split(distance, cuts[1:-1]))

    return blocks.groupBy("block").applyInPandas(search, SEARCHED)


def search_reachable(searched: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The k nearest rows of each query in each further block that it can reach."""
    queries = searched.select("id", "since", "vector", "block", F.explode("reachable").alias("other"))
    pairs = queries.select("block", "other").distinct().toDF("asking", "asked")
    others = blocks.select(F.col("block").alias("asked"), "id", "since", "vector").join(pairs, "asked")

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        q, r, distance = _nearest_in_block(queries, rows, k)
        return pd.DataFrame({"id": queries["id"].to_numpy()[q], "nb_id": rows["id"].to_numpy()[r], "distance": distance})

    return queries.groupBy("block", "other").cogroup(others.groupBy("asking", "asked")).applyInPandas(
        search, "id long, nb_id long, distance double")


def nearest(
    df: DataFrame,
    key_cols: Sequence[str],
    vec_cols: Sequence[str],
    k: int,
    payload_cols: Sequence[str] = (),
    order_col: str | None = None,
    rows_per_block: int = 2048,
) -> DataFrame:
    """For every row, its ``k`` nearest other rows (ties by the neighbour's ``order_col``, then key, ascending).

    With ``order_col`` (a number, date or time) only rows with a strictly smaller value qualify, for example earlier dates,
    so an estimate never looks into the future.  Keys are unique; NULL vector components count as 0.  Returns the query
    key, ``nb_`` prefixed neighbour key and payload, ``distance`` and ``neighbour_rank``.

    The driver holds the pivots and one line per block; ``rows_per_block`` grows where there would be over ``MAX_BLOCKS``.
    """
    keys, payload = list(key_cols), [c for c in payload_cols if c not in key_cols]
    since = F.lit(None)
    if order_col:
        kind = df.schema[order_col].dataType
        since = F.unix_date(order_col) if isinstance(kind, T.DateType) else F.unix_micros(order_col) if isinstance(kind, T.TimestampType) else F.col(order_col)
    vector = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in vec_cols])
    named = df.select(*keys, *payload, vector.alias("_vector"), since.cast("double").alias("_since"))
    named = number_in_order(named, ["_since", *keys] if order_col else keys, "_row")
    rows = named.select(F.col("_row").alias("id"), F.col("_vector").alias("vector"), F.col("_since").alias("since"))
    to_search, copies = _answer_copies(rows, k)

    count = rows.count()
    size = max(rows_per_block, -(-count // MAX_BLOCKS))
    if not count:
        found = copies
    else:
        folder = run_folder(df.sparkSession, "neighbours")
        pivots = choose_pivots(rows, min(max(count // size, 1), MAX_PIVOTS))
        blocks = _written(index_blocks(to_search, pivots, size), f"{folder}/blocks")
        searched = _written(search_own_block(blocks, pivots, k), f"{folder}/searched")
        own = searched.select("id", F.inline(F.arrays_zip("nb_ids", "distances"))).toDF("id", "nb_id", "distance")
        found = copies.unionByName(own).unionByName(search_reachable(searched, blocks, k))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "nb_id"))
    best = found.withColumn("neighbour_rank", rank).where(F.col("neighbour_rank") <= k).toDF("_row", "_found", "distance", "neighbour_rank")
    theirs = named.select(F.col("_row").alias("_found"), *[F.col(c).alias(f"nb_{c}") for c in [*keys, *payload]])
    return best.join(named.select("_row", *keys), "_row").join(theirs, "_found").select(
        *keys, *[f"nb_{c}" for c in [*keys, *payload]], "distance", "neighbour_rank")


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
