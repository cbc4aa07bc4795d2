"""Balanced shards through a fixed number of virtual slots.

Records hash into slots for good.  A small versioned map says which shard holds each slot; balancing or adding a
shard edits the map and moves whole slots, never single records.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import state_folder
from tidewater.sources.standing import StandingTables
from tidewater.sources.tables import read_table

SLOTS = 8192
SHARDS = 24
RECORD_BYTES = 8
MAP_SCHEMA = "version int, virtual_slot int, shard int, first_row bigint"


def virtual_slot(*key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record key of one or more columns; only records equal in all of them are sure to share one."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_totals(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot of ``records`` (``virtual_slot``, ``size``); at most as many entries as slots."""
    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n_rows"))
    return {r["virtual_slot"]: (r["size"], r["n_rows"]) for r in totals.collect()}


def spread_slots(totals: dict[int, tuple[int, int]], shards: int) -> dict[int, int]:
    """A first map: slots from the largest down, each into the shard with the fewest bytes so far."""
    load, placed = [(0, s) for s in range(shards)], {}
    for slot in sorted(totals, key=lambda s: (-totals[s][0], s)):
        size, shard = heapq.heappop(load)
        placed[slot] = shard
        heapq.heappush(load, (size + totals[slot][0], shard))
    return placed


def rebalance(placed: dict[int, int], totals: dict[int, tuple[int, int]], shards: int) -> dict[int, int]:
    """An edited map for new totals or more shards: slots move from the fullest to the emptiest shard while that helps.

    A slot unknown to the old map goes to the emptiest shard; all others stay unless they are moved.
    """
    placed, load, held = {s: p for s, p in placed.items() if p < shards}, [0] * shards, [set() for _ in range(shards)]
    for slot, shard in placed.items():
        load[shard] += totals.get(slot, (0, 0))[0]
        held[shard].add(slot)

    def move(slot: int, to: int) -> None:
        if slot in placed:
            load[placed[slot]] -= totals.get(slot, (0, 0))[0]
            held[placed[slot]].discard(slot)
        placed[slot] = to
        load[to] += totals.get(slot, (0, 0))[0]
        held[to].add(slot)

    for slot in sorted(totals.keys() - placed.keys(), key=lambda s: (-totals[s][0], s)):
        move(slot, load.index(min(load)))
    for _ in range(len(placed)):
        full, low = load.index(max(load)), load.index(min(load))
        room = load[full] - load[low]
        fitting = [s for s in held[full] if 0 < totals.get(s, (0, 0))[0] < room]
        if not fitting:
            break
        move(min(fitting, key=lambda s: (abs(2 * totals[s][0] - room), s)), low)
    return placed


def update_map(spark: SparkSession, totals: dict[int, tuple[int, int]], shards: int, folder: str) -> DataFrame:
    """The slot map kept below ``folder``, edited for new totals or more shards and stored as its next version.

    The first run makes the map; a later one moves only the slots it must, and an unchanged map is not stored again.
    ``first_row`` is the place of a slot's first record in its shard, slots of a shard lying one after the other.
    """
    tables = StandingTables(spark, folder)
    stored = tables.read("slots")
    known = sorted(stored.select(*(c.split()[0] for c in MAP_SCHEMA.split(", "))).collect()) if stored is not None else []
    old = {r["virtual_slot"]: r["shard"] for r in known}
    placed = rebalance(old, totals, shards) if old else spread_slots(totals, shards)
    version, rows, filled = known[0]["version"] if known else 0, [], {}
    for slot in sorted(placed):
        first = filled.get(placed[slot], 0)
        rows.append((slot, placed[slot], first))
        filled[placed[slot]] = first + totals.get(slot, (0, 0))[1]
    if stored is not None and rows == [tuple(r)[1:] for r in known]:
        return stored
    return tables.write("slots", spark.createDataFrame([(version + 1, *row) for row in rows], MAP_SCHEMA).coalesce(1))


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` with their ``shard`` and ``slot``: the place in the shard, counted from 0 without gaps.

    Places are counted within virtual slots, so no task sees a whole shard.  The map has one row per virtual slot and
    is broadcast.
    """
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32"))
    known = slot_map.select("virtual_slot", "shard", "first_row")
    return (records.withColumn("within", within).join(F.broadcast(known), "virtual_slot")
            .withColumn("slot", F.col("first_row") + F.col("within") - 1).drop("within", "first_row"))


def job_shard_records(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every document's shard (0 to 23) under the law ``bytes``: shards of nearly equal size.

    The slot map stays in ``folder`` (by default one for each ``root``), so documents added later move few others.  A
    null text has no bytes and the checksum of an empty one.  Ids may be missing or repeat: the text takes part in
    choosing the slot, so only rows equal in both share one.
    """
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    records = sized.withColumn("virtual_slot", virtual_slot(F.col("doc_id"), F.col("size"), F.col("text_crc32")))
    slot_map = update_map(spark, slot_totals(records.select("virtual_slot", "size")), SHARDS, folder or state_folder(spark, "slot_map", root))
    return place_records(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
