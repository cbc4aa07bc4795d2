"""Finding where the windows of texts repeat, without shuffling every suffix.

Any window of ``length`` tokens names an anchor: the token n-gram in it with the smallest hash.  Equal windows have
equal anchors at the same place, so only text around anchors that occur more than once can repeat.  Documents are
dealt into parts of bounded size.  A part reports each anchor once, and later each piece of text around a repeated
anchor once, so that a passage found in a third of all documents costs one entry per part, not one per document.  What
a part reports to the same place travels as one compressed row.

Around an anchor that very many places have, such as a frequent short line, most pieces also carry words of their own
document.  Those pieces are not gathered by anchor: their windows are dealt out one by one by a digest, and a part
reports each window once, as how often it has it and the smallest and largest id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 8 << 20
BUCKET_BYTES = 64 << 20
ALWAYS = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max
CROWD = 1 << 14
WINDOW = np.dtype([("high", "<u8"), ("low", "<u8"), ("anchor", "<i8"), ("times", "<i8"), ("least", "<i8"), ("most", "<i8")])
VERDICT = np.dtype([("high", "<u8"), ("low", "<u8"), ("anchor", "<i8"), ("id", "<i8")])


@dataclass(frozen=True)
class Tokens:
    """A text as bytes, where each token starts and ends in them, and a hash of the n-gram starting at each token."""

    data: bytes
    starts: np.ndarray | None
    ends: np.ndarray | None
    hashes: np.ndarray

    def piece(self, first: int, last: int) -> bytes:
        """The bytes of the tokens ``first`` to ``last`` (exclusive)."""
        return self.data[first:last] if self.starts is None else self.data[self.starts[first] : self.ends[last - 1]]


@dataclass(frozen=True)
class Windows:
    """How texts become tokens, how long a window and an anchor are, and which windows of a group of pieces repeat.

    ``repeats`` gets pieces of text, how often each occurs and the smallest and largest id that has it.  For each
    piece it returns runs ``(first, last, id)`` of window places; a document is hit if its id is larger than ``id``.
    ``rule`` decides the same for single windows: which of them repeat, and the ``id`` of each.  Windows are dealt out
    singly around anchors that more than about ``crowd`` places have.
    """

    split: Callable[[str | None], Tokens]
    length: int
    gram: int
    repeats: Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray], list[list[tuple[int, int, int]]]]
    rule: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    crowd: int = CROWD


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def anchors(tokens: Tokens, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, first, last)``: the n-gram hash that the windows starting at ``first`` to ``last`` share."""
    width = windows.length - windows.gram + 1
    n = len(tokens.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = (tokens.hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(tokens.hashes), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    low = np.minimum(low[:n], low[width - reach :][:n])
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.append(0, np.flatnonzero(np.diff(at)) + 1)
    return tokens.hashes[at[first]].view(np.int64), first, np.append(first[1:], n) - 1


def _deal(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Rows dealt into parts of about ``PART_BYTES`` of text; the numbers of parts and of anchor buckets."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = int(size // PART_BYTES) + 1
    known = F.col("doc_id").isNotNull()
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), known.alias("known"), "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int").alias("part")), count, int(size // BUCKET_BYTES) + 1


def _keys(anchor: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each anchor in the upper half, 32 bits of its hash in the lower half."""
    values = anchor.view(np.uint64)
    return ((values >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (values & np.uint64(0xFFFFFFFF))


def _packed(keys: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Sorted keys as one row per bucket, their lower halves packed."""
    cuts = np.flatnonzero(np.diff(keys >> np.uint64(32))) + 1
    for group in np.split(keys, cuts) if len(keys) else []:
        yield int(group[0] >> np.uint64(32)), group.astype(np.uint32).tobytes()


def _logarithmic(keys: np.ndarray) -> np.ndarray:
    """Sorted keys with fewer copies of each: two for 2 or 3, three for 4 to 7, and one more for each doubling."""
    head = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    nth = np.arange(1, len(keys) + 1) - np.repeat(head, np.diff(np.append(head, len(keys))))
    return keys[nth & (nth - 1) == 0]


def _shared_anchors(bucket: pd.DataFrame, crowd: int) -> pd.DataFrame:
    """Per part, the anchors of a bucket that all parts together have more than once, and which of them are crowded."""
    reports = [np.frombuffer(a, np.uint32) for a in bucket["anchors"]]
    anchor, source = np.concatenate(reports), np.repeat(np.arange(len(reports), dtype=np.int32), [len(r) for r in reports])
    order = np.argsort(anchor, kind="stable")
    anchor, source = anchor[order], source[order]
    equal = anchor[1:] == anchor[:-1]
    again = np.append(False, equal) | np.append(equal, False)
    anchor, source = anchor[again], source[again]
    own = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (source[1:] != source[:-1]))[: len(anchor)])
    places = 2.0 ** (np.diff(np.append(own, len(anchor))) - 1)
    anchor, source = anchor[own], source[own]
    number = np.cumsum(np.append(False, anchor[1:] != anchor[:-1])[: len(anchor)])
    crowded = np.bincount(number, places)[number] > crowd if len(anchor) else np.zeros(0, bool)

    def by_source(chosen: np.ndarray) -> list[bytes]:
        by = np.argsort(source[chosen], kind="stable")
        rows = np.split(anchor[chosen][by], np.searchsorted(source[chosen][by], np.arange(1, len(reports))))
        return [r.tobytes() for r in rows]

    out = bucket[["part", "bucket"]].assign(anchors=by_source(~crowded), crowded=by_source(crowded))
    return out[(out["anchors"].str.len() > 0) | (out["crowded"].str.len() > 0)]


def _unpacked(buckets: pd.Series, packed: pd.Series) -> np.ndarray:
    """The sorted keys that ``_packed`` made rows of."""
    lists = [np.frombuffer(a, np.uint32) | (np.uint64(b) << np.uint64(32)) for b, a in zip(buckets, packed)]
    return np.sort(np.concatenate(lists)) if lists else np.zeros(0, np.uint64)


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are among the sorted ``known`` ones."""
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys if len(known) else np.zeros(len(keys), bool)


def _digests(tokens: Tokens, first: int, last: int, length: int) -> bytes:
    """The 128-bit digests of the windows starting at ``first`` to ``last``."""
    return b"".join([xxhash.xxh3_128_digest(tokens.piece(at, at + length)) for at in range(first, last + 1)])


def _merged(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct window once, its counts added up and its ids reduced; and the place of every given one in them."""
    order = np.lexsort((windows["low"], windows["high"]))
    rows = windows[order]
    new = np.append(True, (rows["high"][1:] != rows["high"][:-1]) | (rows["low"][1:] != rows["low"][:-1]))[: len(rows)]
    head, place = np.flatnonzero(new), np.empty(len(rows), np.int64)
    place[order] = np.cumsum(new) - 1
    out = rows[head]
    if len(head):
        for name, reduce in (("times", np.add), ("least", np.minimum), ("most", np.maximum)):
            out[name] = reduce.reduceat(rows[name], head)
    return out, place


def _pack(pieces: list[bytes], facts: np.ndarray) -> bytes:
    """Pieces of text and a row of numbers for each, compressed together."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    raw = lengths.tobytes() + facts.T.tobytes() + b"".join(pieces)
    return np.array([len(pieces), len(raw)]).tobytes() + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> tuple[list[bytes], np.ndarray]:
    """What ``_pack`` was given."""
    count, size = np.frombuffer(packed, np.int64, 2).tolist()
    raw = pa.decompress(packed[16:], decompressed_size=size, codec="zstd", asbytes=True)
    table = np.frombuffer(raw, np.int64, 4 * count).reshape(4, count)
    ends = (32 * count + np.cumsum(table[0])).tolist()
    return [raw[a:b] for a, b in zip([32 * count, *ends], ends)], table[1:].T


def mark_repeats(docs: DataFrame, windows: Windows, finish: Callable[[str | None, Tokens, np.ndarray], tuple], schema: str) -> DataFrame:
    """``finish(text, tokens, covered)`` for every row, ``covered`` telling which tokens lie in a repeated window.

    Returns ``doc_id`` and the columns of ``schema``.  Repeated rows come out as often as they came in; a null id
    counts as larger than any other.
    """
    texts, parts, buckets = _deal(docs)

    def rows(part: pd.DataFrame) -> Iterator[tuple[int, str | None, Tokens]]:
        for doc_id, text in zip(part["doc_id"].tolist(), part["text"]):
            yield doc_id, text, windows.split(text)

    def report_anchors(part: pd.DataFrame) -> pd.DataFrame:
        keys = np.sort(_keys(np.concatenate([anchors(tokens, windows)[0] for _, _, tokens in rows(part)]), buckets))
        out = pd.DataFrame(list(_packed(_logarithmic(keys))), columns=["bucket", "anchors"])
        return out.assign(part=part["part"].iloc[0])

    def report_pieces(part: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        known, crowded = (_unpacked(repeated["bucket"], repeated[c]) for c in ("anchors", "crowded"))
        seen: dict[bytes, list[int]] = {}
        single: dict[bytes, list[int]] = {}
        digests: list[bytes] = []
        for doc_id, _, tokens in rows(part) if len(known) or len(crowded) else ():
            anchor, first, last = anchors(tokens, windows)
            keys = _keys(anchor, buckets)
            alone = _among(keys, crowded)
            for i in np.flatnonzero(_among(keys, known) | alone):
                piece = tokens.piece(first[i], last[i] + windows.length)
                place = single if alone[i] else seen
                old = place.get(piece)
                if old is not None:
                    old[1:] = old[1] + 1, min(old[2], doc_id), max(old[3], doc_id)
                    continue
                place[piece] = [int(anchor[i]) if alone[i] else int(anchor[i]) % parts, 1, doc_id, doc_id]
                if alone[i]:
                    digests.append(_digests(tokens, first[i], last[i], windows.length))
        out = deal_pieces(list(seen), np.array(list(seen.values()), np.int64).reshape(-1, 4))
        if single:
            out = pd.concat([out, deal_windows(np.array(list(single.values()), np.int64), digests)], ignore_index=True)
        return out.assign(part=part["part"].iloc[0] if len(part) else 0)

    def deal_pieces(pieces: list[bytes], facts: np.ndarray) -> pd.DataFrame:
        """Whole pieces as one row per bucket."""
        by = np.argsort(facts[:, 0], kind="stable")
        groups = np.split(by, np.flatnonzero(np.diff(facts[by, 0])) + 1) if len(by) else []
        packed = [_pack([pieces[i] for i in g.tolist()], facts[g, 1:]) for g in groups]
        return pd.DataFrame({"bucket": np.array([facts[g[0], 0] for g in groups], np.int64), "pieces": packed})

    def deal_windows(pieces: np.ndarray, digests: list[bytes]) -> pd.DataFrame:
        """The windows of pieces, each once, as one row per bucket; these buckets come after those of whole pieces."""
        found = np.zeros(sum(map(len, digests)) // 16, WINDOW)
        found["high"], found["low"] = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T
        for name, column in zip(("anchor", "times", "least", "most"), pieces.T):
            found[name] = np.repeat(column, [len(d) // 16 for d in digests])
        found, _ = _merged(found)
        bucket = (found["low"] % np.uint64(parts)).astype(np.int64) + parts
        by = np.argsort(bucket, kind="stable")
        found, bucket = found[by], bucket[by]
        head = np.flatnonzero(np.append(True, np.diff(bucket) != 0))
        packed = [g.tobytes() for g in np.split(found, head[1:])]
        return pd.DataFrame({"bucket": bucket[head], "pieces": packed})

    def judge(bucket: pd.DataFrame) -> pd.DataFrame:
        if bucket["bucket"].iloc[0] >= parts:
            return judge_windows(bucket)
        packs = [_unpack(p) for p in bucket["pieces"]]
        reports = pd.DataFrame(np.concatenate([facts for _, facts in packs]), columns=["times", "least", "most"])
        reports["piece"] = [p for pieces, _ in packs for p in pieces]
        reports["part"] = np.repeat(bucket["part"].to_numpy(), [len(pieces) for pieces, _ in packs])
        whole = reports.groupby("piece", sort=False).agg(times=("times", "sum"), least=("least", "min"), most=("most", "max"))
        pieces = whole.index.tolist()
        runs = windows.repeats(pieces, *(whole[c].to_numpy() for c in ("times", "least", "most")))
        hit = {p: np.array(r, np.int64).tobytes() for p, r in zip(pieces, runs) if r}
        named = reports[reports["piece"].isin(hit)]
        key = [xxhash.xxh3_64_intdigest(p) - (1 << 63) for p in named["piece"]]
        return pd.DataFrame({"part": named["part"], "piece": np.array(key, np.int64), "runs": [hit[p] for p in named["piece"]], "single": False})

    def judge_windows(bucket: pd.DataFrame) -> pd.DataFrame:
        """For each part, those of its windows that repeat, in one row."""
        found = np.frombuffer(b"".join(bucket["pieces"]), WINDOW)
        whole, place = _merged(found)
        hit, ids = windows.rule(whole["times"], whole["least"], whole["most"])
        out = np.zeros(len(found), VERDICT)
        for name in ("high", "low", "anchor"):
            out[name] = found[name]
        out["id"] = ids[place]
        ends = np.cumsum([len(p) // WINDOW.itemsize for p in bucket["pieces"]])
        runs = [o[h].tobytes() for o, h in zip(np.split(out, ends[:-1]), np.split(hit[place], ends[:-1]))]
        rows = pd.DataFrame({"part": bucket["part"], "piece": 0, "runs": runs, "single": True})
        return rows[rows["runs"].str.len() > 0]

    def cover(part: pd.DataFrame, verdicts: pd.DataFrame) -> pd.DataFrame:
        whole, out = verdicts[~verdicts["single"].astype(bool)], []
        runs = dict(zip(whole["piece"], whole["runs"]))
        single = np.frombuffer(b"".join(verdicts["runs"][verdicts["single"].astype(bool)]), VERDICT)
        single = single[np.lexsort((single["low"], single["high"]))]
        crowded = set(single["anchor"].tolist())

        def runs_of_windows(tokens: Tokens, a: int, b: int) -> bytes:
            high, low = np.frombuffer(_digests(tokens, a, b, windows.length), "<u8").reshape(-1, 2).T
            at = np.minimum(np.searchsorted(single["high"], high), len(single) - 1)
            while (later := (single["high"][at] == high) & (single["low"][at] < low) & (at < len(single) - 1)).any():
                at = at + later
            places = np.flatnonzero((single["high"][at] == high) & (single["low"][at] == low))
            return np.array(runs_of(np.zeros(len(places), np.int64), places, single["id"][at[places]], 1)[0], np.int64).tobytes()

        for doc_id, text, tokens in rows(part):
            anchor, first, last = anchors(tokens, windows)
            edges = np.zeros(len(tokens.hashes) + windows.gram + windows.length, np.int64)
            for key, a, b in zip(anchor.tolist(), first.tolist(), last.tolist()) if runs or crowded else ():
                piece = xxhash.xxh3_64_intdigest(tokens.piece(a, b + windows.length)) - (1 << 63)
                found = runs.get(piece)
                if found is None and key in crowded:
                    found = runs[piece] = runs_of_windows(tokens, a, b)
                for x, y, smaller in np.frombuffer(found, np.int64).reshape(-1, 3).tolist() if found else ():
                    if smaller < doc_id:
                        edges[a + x] += 1
                        edges[a + y + windows.length] -= 1
            out.append(finish(text, tokens, np.cumsum(edges) > 0))
        return pd.DataFrame(out, columns=names).assign(doc_id=part["doc_id"], known=part["known"])

    names = [c.split()[0] for c in schema.split(", ")]
    by_part = texts.groupBy("part")
    reports = by_part.applyInPandas(report_anchors, "bucket bigint, anchors binary, part int")
    shared = reports.groupBy("bucket").applyInPandas(
        lambda bucket: _shared_anchors(bucket, windows.crowd), "part int, bucket bigint, anchors binary, crowded binary")
    pieces = by_part.cogroup(shared.groupBy("part")).applyInPandas(
        report_pieces, "bucket bigint, pieces binary, part int")
    verdicts = pieces.groupBy("bucket").applyInPandas(judge, "part int, piece bigint, runs binary, single boolean")
    marked = by_part.cogroup(verdicts.groupBy("part")).applyInPandas(cover, f"doc_id bigint, known boolean, {schema}")
    return marked.select(F.when(F.col("known"), F.col("doc_id")).alias("doc_id"), *names)


def runs_of(pieces: np.ndarray, places: np.ndarray, ids: np.ndarray, count: int) -> list[list[tuple[int, int, int]]]:
    """Repeated windows, sorted by piece and place, as runs of neighbours with the same id, for each piece."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]
    if len(pieces):
        new = np.append(True, (np.diff(pieces) != 0) | (np.diff(places) != 1) | (np.diff(ids) != 0))
        end = np.append(np.flatnonzero(new)[1:], len(pieces)) - 1
        for p, a, b, i in zip(pieces[new].tolist(), places[new].tolist(), places[end].tolist(), ids[new].tolist()):
            out[p].append((a, b, i))
    return out
