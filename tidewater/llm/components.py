"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import run_folder


def store(df: DataFrame, folder: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, which cuts its lineage."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``, both bigint); nodes of a component share a root.

    In each round every node moves to the neighbour (or itself) that comes first in an order drawn anew for the
    round, and links are renamed accordingly.  The expected number of nodes falls by a constant factor a round, so
    long chains take logarithmically many rounds.  A node's neighbours are only ever reduced to a minimum, with
    partial aggregation, so a node with very many links is no hot group.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    left = store(links.where("a <> b").distinct(), f"{folder}/links-0")
    moves: list[DataFrame] = []
    while not left.isEmpty():
        n = len(moves)
        order = lambda c: F.struct(F.xxhash64(F.lit(n), F.col(c)), F.col(c).alias("id"))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("best"))
        move = store(first.select("node", F.least("best", order("node")).getField("id").alias("to")), f"{folder}/moves-{n}")
        moves.append(move)
        renamed = (left.join(move.toDF("a", "x"), "a").join(move.toDF("b", "y"), "b")
                   .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
        left = store(renamed.where("a <> b").distinct(), f"{folder}/links-{n + 1}")
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves[0].select("node", F.col("to").alias("root"))
    for move in moves[1:]:
        step = move.select(F.col("node").alias("root"), "to")
        roots = roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    return roots
