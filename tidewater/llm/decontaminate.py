"""Verbatim benchmark passages in training documents, found with suffix arrays over the documents.

Each Arrow batch of documents is a shard with a word-level suffix array of its own.  Every suffix of a benchmark
item is looked up in it by binary search; the matching range gives the documents and word positions where it occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20
SHARD_WORDS = 1 << 20
MATCHES = "n_words bigint, hits array<struct<first:int, last:int>>, items array<string>, longest_match int"

# A-Z becomes a-z; digits, small letters and the bytes of longer characters stay; the rest separates words.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a whole text."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class ItemBlock:
    """Benchmark windows as rows of word numbers: ``windows`` is padded with 0 to the full window length."""

    vocabulary: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    item_ids: list[str]


def build_block(items: list[tuple[str, str | None]], window: int = WINDOW_WORDS) -> ItemBlock:
    """Number the words of some items and list their windows; an item of fewer words is one window of its own."""
    vocabulary: dict[bytes, int] = {}
    rows, lengths, owners, places = [], [], [], []
    for owner, (_, text) in enumerate(items):
        ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
        size = min(window, len(ids))
        for place in range(len(ids) - size + 1 if size else 0):
            rows.append(ids[place : place + size] + [0] * (window - size))
            lengths.append(size)
            owners.append(owner)
            places.append(place)
    shape = np.array(rows, ">u4").reshape(-1, window)
    return ItemBlock(vocabulary, shape, np.array(lengths, np.int64), np.array(owners, np.int64), np.array(places, np.int64), [i for i, _ in items])


def item_blocks(benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> Iterator[ItemBlock]:
    """The benchmark in blocks of bounded text size, read one after the other."""
    rows, size = [], 0
    for r in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        rows.append((r[0] or "", r[1]))
        size += len(r[1] or "")
        if size >= block_bytes:
            yield build_block(rows, window)
            rows, size = [], 0
    if rows:
        yield build_block(rows, window)


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian word numbers as byte strings, which sort like the rows."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1] * 4}").ravel()


def search_shard(ids: np.ndarray, block: ItemBlock) -> tuple[np.ndarray, np.ndarray]:
    """``(position, window)`` of every occurrence of a benchmark window in a shard.

    ``ids`` holds the word numbers of the documents, 0 for words outside the benchmark and between documents.  A
    window can only start where enough benchmark words follow each other; the suffix array holds those positions.
    """
    none = np.zeros(0, np.int64)
    if not len(block.windows):
        return none, none
    depth = block.windows.shape[1]
    stops = np.flatnonzero(ids == 0)
    at = np.flatnonzero(ids)
    run = np.append(stops, len(ids))[np.searchsorted(stops, at)] - at
    at, run = at[run >= block.lengths.min()], run[run >= block.lengths.min()]
    if not len(at):
        return none, none
    padded = np.append(ids, np.zeros(depth, ids.dtype))
    suffixes = padded[at[:, None] + np.arange(depth)]
    suffixes[np.arange(depth) >= run[:, None]] = 0
    keys = _sortable(suffixes.astype(">u4"))
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    last = np.where(np.arange(depth) < block.lengths[:, None], block.windows, 0xFFFFFFFF).astype(">u4")
    lo = np.searchsorted(keys, _sortable(block.windows), "left")
    count = np.searchsorted(keys, _sortable(last), "right") - lo
    found = np.repeat(np.arange(len(lo)), count)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return at[lo[found] + within], found


def _runs(first: np.ndarray, last: np.ndarray) -> list[dict[str, int]]:
    """Sorted, merged spans ``[first, last)``."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    new = np.append(True, first[1:] > reach[:-1])
    return [{"first": int(a), "last": int(b)} for a, b in zip(first[new], reach[np.append(new[1:], True)])]


def _longest(position: np.ndarray, window: np.ndarray, block: ItemBlock) -> int:
    """Most consecutive words that a document shares with one item."""
    place, owner = block.places[window], block.owners[window]
    order = np.lexsort((position, position - place, owner))
    p, shift, owner = position[order], (position - place)[order], owner[order]
    new = np.append(True, (np.diff(p) != 1) | (np.diff(shift) != 0) | (np.diff(owner) != 0))
    run = np.diff(np.append(np.flatnonzero(new), len(p)))
    return int((run - 1 + block.lengths[window][order][new]).max())


def match_texts(texts: list[str | None], block: ItemBlock) -> list[tuple]:
    """Word count, hit spans, items and longest match of each text, for one shard."""
    number, parts, starts, at = block.vocabulary.get, [], [], 0
    for text in texts:
        words = words_of(text)
        parts.append(np.fromiter(map(number, words, repeat(0)), np.int64, len(words)))
        starts.append(at)
        at += len(words) + 1
    ids = np.zeros(at, np.int64)
    for start, part in zip(starts, parts):
        ids[start : start + len(part)] = part
    position, window = search_shard(ids, block)
    doc = np.searchsorted(starts, position, "right") - 1
    order = np.argsort(doc, kind="stable")
    hits: dict[int, np.ndarray] = defaultdict(lambda: order[:0])
    cuts = np.flatnonzero(np.diff(doc[order])) + 1
    for own in np.split(order, cuts) if len(order) else []:
        hits[int(doc[own[0]])] = own
    out = []
    for i, part in enumerate(parts):
        own = hits[i]
        if not len(own):
            out.append((len(part), [], [], 0))
            continue
        p, w = position[own] - starts[i], window[own]
        items = sorted({block.item_ids[o] for o in np.unique(block.owners[w])})
        out.append((len(part), _runs(p, p + block.lengths[w]), items, _longest(p, w, block)))
    return out


def _matches(spark: SparkSession, block: ItemBlock, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(block)

    @F.pandas_udf(MATCHES)
    def match(texts: pd.Series) -> pd.DataFrame:
        rows, shard, size = [], [], 0
        for text in texts:
            shard.append(text)
            size += len(text or "")
            if size >= 8 * SHARD_WORDS:
                rows += match_texts(shard, shared.value)
                shard, size = [], 0
        rows += match_texts(shard, shared.value) if shard else []
        return pd.DataFrame(rows, columns=["n_words", "hits", "items", "longest_match"])

    return match(text)


def benchmark_matches(text: Column, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> Column:
    """Struct ``(n_words, hits, items, longest_match)`` of a text column against every benchmark item.

    ``hits`` are the maximal runs of word positions inside occurring windows, ``items`` the ids of the items.  The
    benchmark is broadcast in blocks of at most ``block_bytes`` of text plus one item; a larger benchmark takes more
    blocks, all matched in the same pass over the documents.
    """
    spark = benchmark.sparkSession
    found = [_matches(spark, b, text) for b in item_blocks(benchmark, window, block_bytes)] or [_matches(spark, build_block([], window), text)]
    if len(found) == 1:
        return found[0]
    empty = F.array().cast("array<struct<first:int, last:int>>")

    def merge(done: Column, span: Column) -> Column:
        top = F.element_at(done, -1)
        joined = F.struct(top["first"].alias("first"), F.greatest(top["last"], span["last"]).alias("last"))
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["last"] < span["first"])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))

    hits = F.aggregate(F.array_sort(F.concat(*[m["hits"] for m in found])), empty, merge)
    items = F.array_sort(F.array_distinct(F.concat(*[m["items"] for m in found])))
    return F.struct(found[0]["n_words"].alias("n_words"), hits.alias("hits"), items.alias("items"),
                    F.greatest(*[m["longest_match"] for m in found]).alias("longest_match"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark window; columns and repeated rows stay as they are."""
    return docs.where(F.size(benchmark_matches(F.col("text"), benchmark, window)["hits"]) == 0)


def job_benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words in every document.

    A null or empty text has no words.  An item without words matches nothing; items that repeat an id count once.
    An empty benchmark leaves every document clean.
    """
    docs, benchmark = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    found = docs.select("doc_id", benchmark_matches(F.col("text"), benchmark).alias("m")).select("doc_id", "m.*")
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "longest_match")
