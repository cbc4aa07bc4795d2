"""Near duplicates by SimHash fingerprints within a Hamming distance.

Links are found with the generalised pigeonhole principle.  The 64 bits are dealt into parts, bits that rise and
fall together into the same part; part ``i`` gets a threshold ``t_i`` (-1 leaves the part out) with
``sum(t_i + 1) = distance + 1``.  Two fingerprints within the distance then differ by at most ``t_i`` bits in some
part ``i``: otherwise they would differ by ``distance + 1`` bits or more in total.  Dynamic programming picks the
thresholds with the least expected work, probes look up near values of a part, and the full distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, inf

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components, store
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
PIECE_WORDS = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a whole text as a signed 64-bit integer; 0 when it has no words.

    A-Z is lower-cased and words are split at ASCII white space.  A bit is 1 if more than half of the shingle
    hashes have it; repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, k = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - k + 1].tolist()
    ends = ends[k - 1 :].tolist()
    digest, seed, ones = xxhash.xxh64_intdigest, HASH_SEED, np.zeros(BITS, np.int64)
    for i in range(0, len(starts), PIECE_WORDS):
        hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts[i : i + PIECE_WORDS], ends[i : i + PIECE_WORDS])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view(np.int64)[0])


def simhash_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as bigint."""

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint(text)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and the 64 x 64 counts of fingerprints in which both bits are set.

    Counted over all rows: each task sends one matrix of fixed size, and Spark adds them up.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch["fp"].to_numpy("int64").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), n)})

    cells = prints.select("fp").mapInPandas(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for r in cells:
        flat[r["cell"]] = r["n"]
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of nearly equal size, each bit beside those it correlates with most."""
    free, groups = set(range(BITS)), []
    for p in range(parts):
        size, rest = len(free) // (parts - p), list(free)
        group = [max(free, key=lambda b: (correlation[b, rest].sum(), -b))]
        free.discard(group[0])
        while len(group) < size:
            best = max(free, key=lambda b: (correlation[b, group].sum(), -b))
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def expected_work(n: int, differ: np.ndarray, most: int) -> list[float]:
    """Probes plus expected candidates of a part for the thresholds -1, 0, ..., ``most``.

    ``differ`` has each bit's chance to differ between two fingerprints; the number of differing bits is summed
    bit by bit.
    """
    chance = np.zeros(len(differ) + 1)
    chance[0] = 1
    for p in differ:
        chance[1:] = chance[1:] * (1 - p) + chance[:-1] * p
        chance[0] *= 1 - p
    work = [0.0]
    for t in range(most + 1):
        probes = n * (1 + sum(comb(len(differ), k) for k in range(t + 1)))
        work.append(probes + n * n / 2 * float(chance[: t + 1].sum()))
    return work


def allocate(work: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds ``t_i`` with ``sum(t_i + 1) = distance + 1`` and the least total work."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for costs in work:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for t in range(-1, distance - used + 1):
                option = (total + costs[t + 1], [*chosen, t])
                if option < step.get(used + t + 1, (inf, [])):
                    step[used + t + 1] = option
        best = step
    return best[distance + 1]


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts to probe, each with its threshold, for ``n`` fingerprints with the given bit counts."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    correlation = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    differ, plans = 2 * p * (1 - p), []
    for parts in range(1, distance + 3):
        groups = group_bits(correlation, parts)
        cost, thresholds = allocate([expected_work(n, differ[g], distance) for g in groups], distance)
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of the distinct fingerprints ``fp`` that differ in at most ``distance`` bits."""

    def flipped(part: int, value: Column, masks: list[int]) -> Column:
        return F.transform(F.array(*map(F.lit, masks)), lambda m: F.struct(F.lit(part).alias("part"), value.bitwiseXOR(m).alias("value")))

    keys, probes = [], []
    for i, (bits, threshold) in enumerate(plan_parts(*bit_statistics(prints), distance)):
        value = F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        flips = [_signed(sum(1 << b for b in chosen)) for t in range(threshold + 1) for chosen in combinations(bits, t)]
        keys.append(F.struct(F.lit(i).alias("part"), value.alias("value")))
        probes.append(flipped(i, value, flips))
    index = prints.select(F.col("fp").alias("b"), F.explode(F.array(*keys)).alias("key")).select("b", "key.*")
    asked = prints.select(F.col("fp").alias("a"), F.explode(F.concat(*probes)).alias("key")).select("a", "key.*")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return asked.join(index, ["part", "value"]).where(close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fp, component_id)`` of every row: its fingerprint and the smallest id reachable over links.

    Equal fingerprints count once, so a large group of copies costs no pairs.  A null ``doc_id`` keeps its row but
    never names a component unless no member has an id.  Repeated rows come out as often as they came in.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    marked = store(docs.select("doc_id", simhash_of(F.col("text"), shingle_words).alias("fp")), f"{folder}/marked")
    prints = store(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), f"{folder}/prints")
    roots = connected_components(near_fingerprints(prints, distance)).withColumnRenamed("node", "fp")
    placed = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(named, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def fingerprint_text(fp: Column) -> Column:
    """A bigint fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def job_simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document; a null or empty text has fingerprint zero."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", fingerprint_text(F.col("fp")).alias("fingerprint"), "component_id")
