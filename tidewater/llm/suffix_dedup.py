"""Removing byte strings that an earlier document already has, with suffix arrays.

The suffixes of a group of text pieces are sorted deep-shallow: a multikey quicksort on machine words orders them to
a shallow depth, and blind tries order the groups that still share a long prefix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.repeats import Tokens, Windows, mark_repeats, mix, runs_of
from tidewater.sources.tables import read_table

MIN_BYTES = 50
GRAM_BYTES = 28
SHALLOW_WORDS = 2


def byte_tokens(text: str | None) -> Tokens:
    """Every byte is a token; its n-gram is made of the machine words that start there."""
    data = (text or "").encode("utf-8", "replace")
    words = words_at(data, "<u8")
    grams = mix(words[: max(len(data) - GRAM_BYTES + 1, 0)])
    for at in [*range(8, GRAM_BYTES - 8, 8), GRAM_BYTES - 8]:
        grams = mix(grams + words[at : at + len(grams)])
    return Tokens(data, None, None, grams)


def words_at(data: bytes, kind: str = ">u8") -> np.ndarray:
    """The 8 bytes from each position on as an integer."""
    out = np.zeros(max(len(data) - 7, 0), np.uint64)
    for shift in range(min(8, len(out))):
        out[shift::8] = np.frombuffer(data, kind, (len(data) - shift) // 8, shift)
    return out


def sort_suffixes(data: bytes, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by their first ``depth`` bytes, and numbers that equal prefixes of that length share.

    Every suffix needs ``depth`` bytes, at least 8.
    """
    words, raw = words_at(data), np.frombuffer(data, np.uint8)
    order, group = starts.copy(), np.zeros(len(starts), np.int64)
    shallow = min(SHALLOW_WORDS * 8, depth // 8 * 8)
    for at in range(0, shallow, 8):
        tied = _tied(group)
        rows = order[tied]
        by = np.lexsort((words[rows + at], group[tied])) if at else np.argsort(words[rows], kind="stable")
        order[tied] = rows = rows[by]
        cut = np.ones(len(order), bool)
        cut[1:] = np.diff(group) != 0
        new = np.append(True, np.diff(words[rows + at]) != 0)
        cut[tied] |= new
        group = np.cumsum(cut)
    _blind_tries(words, raw, order, group, shallow, depth)
    ends = [*range(shallow, depth - 7, 8), depth - 8]
    same = np.ones(max(len(order) - 1, 0), bool)
    for at in [*range(0, shallow, 8), *ends]:
        w = words[order + at]
        same &= w[1:] == w[:-1]
    return order, np.cumsum(np.append(True, ~same))[: len(order)]


def _tied(group: np.ndarray) -> np.ndarray:
    """Places whose group has more than one member."""
    edge = np.append(True, np.append(np.diff(group) != 0, True))
    return np.flatnonzero(~(edge[:-1] & edge[1:]))


def _blind_tries(words: np.ndarray, raw: np.ndarray, order: np.ndarray, group: np.ndarray, known: int, depth: int) -> None:
    """Order groups that share ``known`` bytes, in place; all groups advance together.

    A leaf of each group is the guide.  Every other suffix leaves the guide's path at the first byte that differs, and
    only that branch byte is looked at: suffixes below the guide come first, those that branch off deeper nearer to it.
    Suffixes that take the same branch form a smaller group with a guide of its own.
    """
    places = _tied(group)
    group = group[places]
    while len(places):
        rows = order[places]
        guide = rows[np.append(True, np.diff(group) != 0)][np.cumsum(np.append(True, np.diff(group) != 0)) - 1]
        shared = np.full(len(rows), depth)
        open_rows = np.arange(len(rows))
        for at in [*range(known, depth - 7, 8), depth - 8]:
            differ = words[rows[open_rows] + at] ^ words[guide[open_rows] + at]
            apart = differ != 0
            first = (differ[apart].astype(">u8").view(np.uint8).reshape(-1, 8) != 0).argmax(axis=1)
            shared[open_rows[apart]] = at + first
            open_rows = open_rows[~apart]
        branch = np.minimum(shared, depth - 1)
        side = np.sign(raw[rows + branch].astype(np.int64) - raw[guide + branch]) * (shared < depth)
        near = np.where(side < 0, shared, -shared)
        by = np.lexsort((raw[rows + branch], near, side, group))
        order[places] = rows[by]
        keys = np.stack([group[by], side[by], near[by], raw[rows + branch][by]])
        group = np.cumsum(np.append(True, (np.diff(keys) != 0).any(axis=0)))
        left = np.intersect1d(_tied(group), np.flatnonzero(side[by] != 0), assume_unique=True)
        places, group = places[left], group[left]


def earlier_windows(pieces: list[bytes], times: np.ndarray, least: np.ndarray, most: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Windows of each piece that more than one document has, with the smallest id that has them."""
    sizes = np.array([len(p) for p in pieces])
    begin = np.cumsum(sizes) - sizes
    count = sizes - MIN_BYTES + 1
    piece = np.repeat(np.arange(len(pieces)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    order, same = sort_suffixes(b"".join(pieces), begin[piece] + place, MIN_BYTES)
    owner = np.searchsorted(begin, order, "right") - 1
    head = np.flatnonzero(np.append(True, np.diff(same) != 0))
    first = np.minimum.reduceat(least[owner], head)[same - 1]
    last = np.maximum.reduceat(most[owner], head)[same - 1]
    hit = first < last
    owner, at, first = owner[hit], (order - begin[owner])[hit], first[hit]
    by = np.lexsort((at, owner))
    return runs_of(owner[by], at[by], first[by], len(pieces))


def _earlier(times: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return least < most, least


def _finish(text: str | None, tokens: Tokens, covered: np.ndarray) -> tuple:
    gone = covered[: len(tokens.data)]
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    kept = np.frombuffer(tokens.data, np.uint8)[~gone].tobytes() if runs else tokens.data
    return len(tokens.data), int(gone.sum()), runs, kept


def without_earlier_strings(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` of every row.

    Bytes inside a string of ``MIN_BYTES`` bytes that also starts in a document with a smaller id are removed; ``kept``
    has the others.  A null text is empty.  Rows with the same id do not remove each other's text.
    """
    windows = Windows(byte_tokens, MIN_BYTES, GRAM_BYTES, earlier_windows, _earlier)
    return mark_repeats(docs, windows, _finish, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def job_suffix_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings that earlier documents have, as sizes and a checksum."""
    left = without_earlier_strings(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
