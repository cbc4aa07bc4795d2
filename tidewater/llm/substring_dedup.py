"""Removing passages of many words that occur more than once anywhere, with prefix-partitioned suffix trees.

The suffixes of a group of text pieces are split by prefixes of as many words as it takes to make every group fit a
memory bound.  Each group grows a subtree from the top down; its internal nodes as deep as a window are the repeats.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.repeats import ALWAYS, Tokens, Windows, mark_repeats, mix, runs_of
from tidewater.sources.tables import read_table

MIN_WORDS = 35
GRAM_WORDS = 4
SUBTREE_SUFFIXES = 1 << 20


def word_tokens(text: str | None) -> Tokens:
    """The words between ASCII white space, unchanged, and a hash of the words from each one on."""
    words = (text or "").encode("utf-8", "replace").split()
    ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
    starts = np.append(0, ends[:-1] + 1) if words else ends
    single = mix(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    grams = single[: max(len(words) - GRAM_WORDS + 1, 0)].copy()
    for i in range(1, GRAM_WORDS):
        grams = mix(grams + single[i : i + len(grams)])
    return Tokens(b" ".join(words), starts, ends, grams)


def _groups(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and the number of each row's group in that order."""
    order = np.lexsort(keys)
    differ = np.zeros(max(len(order) - 1, 0), bool)
    for k in keys:
        differ |= np.diff(k[order]) != 0
    return order, np.cumsum(np.append(True, differ))[: len(order)]


def prefix_groups(words: np.ndarray, suffixes: np.ndarray, most: int, depth: int) -> list[tuple[int, np.ndarray]]:
    """Suffixes split by prefixes of variable length: ``(prefix words, suffixes)`` with at most ``most`` suffixes.

    A group is larger only if its suffixes share all ``depth`` words.
    """
    done, large = [], [(0, suffixes)]
    while large:
        size, rows = large.pop()
        if len(rows) <= most or size == depth:
            done.append((size, rows))
            continue
        rows = rows[np.argsort(words[rows + size], kind="stable")]
        cuts = np.flatnonzero(np.diff(words[rows + size])) + 1
        small: list[np.ndarray] = []
        for group in np.split(rows, cuts):
            if len(group) > most:
                large.append((size + 1, group))
            else:
                if sum(map(len, small)) + len(group) > most:
                    done.append((size, np.concatenate(small)))
                    small = []
                small.append(group)
        if small:
            done.append((size, np.concatenate(small)))
    return done


def deep_nodes(words: np.ndarray, suffixes: np.ndarray, prefix: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of the subtree's nodes at ``depth`` words, and the node of each.

    All suffixes share ``prefix`` words or none is known of them.  A node splits by its suffixes' next words, two at a
    time; suffixes alone in a node are leaves and are left where they are.
    """
    node = np.zeros(len(suffixes), np.int64)
    active, at, next_node = np.arange(len(suffixes)), prefix, 1
    while at < depth and len(active):
        step = min(2, depth - at)
        edge = words[suffixes[active] + at]
        edge = (edge << 32) | words[suffixes[active] + at + 1] if step == 2 else edge
        order, group = _groups([edge, node[active]])
        active = active[order]
        node[active] = next_node + group
        next_node += len(active) + 1
        size = np.bincount(group)
        active, at = active[size[group] > 1], at + step
    order = np.argsort(node, kind="stable")
    return suffixes[order], node[order]


def repeated_windows(pieces: list[bytes], times: np.ndarray, least: np.ndarray, most: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Windows of each piece that start at more than one place in all documents."""
    numbers: dict[bytes, int] = {}
    split = [p.split(b" ") for p in pieces]
    words = np.array([numbers.setdefault(w, len(numbers)) for ws in split for w in ws], np.int64)
    sizes = np.array([len(ws) for ws in split])
    begin, count = np.cumsum(sizes) - sizes, sizes - MIN_WORDS + 1
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    suffixes, found = np.repeat(begin, count) + place, []
    for prefix, group in prefix_groups(words, suffixes, SUBTREE_SUFFIXES, MIN_WORDS):
        order, node = deep_nodes(words, group, prefix, MIN_WORDS)
        owner = np.searchsorted(begin, order, "right") - 1
        head = np.append(True, np.diff(node) != 0)
        total = np.add.reduceat(times[owner], np.flatnonzero(head))[np.cumsum(head) - 1]
        found.append(order[total > 1])
    hits = np.sort(np.concatenate(found))
    owner = np.searchsorted(begin, hits, "right") - 1
    return runs_of(owner, hits - begin[owner], np.full(len(hits), ALWAYS), len(pieces))


def _repeated(times: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return times > 1, np.full(len(times), ALWAYS)


def _finish(text: str | None, tokens: Tokens, covered: np.ndarray) -> tuple:
    n = len(tokens.starts)
    gone = covered[:n]
    if not gone.any():
        return n, 0, tokens.data
    words = tokens.data.split(b" ")
    return n, int(gone.sum()), b" ".join([w for w, g in zip(words, gone.tolist()) if not g])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` of every row.

    Words inside a run of ``MIN_WORDS`` words that also starts anywhere else, in the same document too, are removed;
    ``kept`` has the others, joined by one blank.  A null text has no words; repeated rows repeat their passages.
    """
    windows = Windows(word_tokens, MIN_WORDS, GRAM_WORDS, repeated_windows, _repeated)
    return mark_repeats(docs, windows, _finish, "n_words bigint, n_removed bigint, kept binary")


def job_substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that repeat, as word counts and a checksum."""
    left = without_repeated_passages(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
