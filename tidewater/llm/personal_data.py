"""Personal data in texts: fixed formats by rule, and look-alikes by a linear-chain conditional random field.

The field labels words by their shapes (digits, letters and punctuation) and those of their neighbours.  It is trained
on a small labelled table and decoded with the Viterbi algorithm over many sequences at once.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["none", *KINDS]
SHAPES = 1 << 14
CONTEXT_WORDS = 3
LONGEST = 64
SAMPLE_ROWS = 3000
SPANS = "array<struct<first:int, kind:int, last:int, base:boolean>>"

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_EDGE = "()[]{}<>,;:!?\"'"


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """``(first, kind, last)`` of every e-mail address, IP address, card number and phone number, sorted."""
    found, at, done = [], text.find("@"), 0
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        first = done + len(text[done:at].rstrip(_LOCAL))
        done = at + 1
        if domain and first < at:
            found.append((first, 0, domain.end()))
            done = domain.end()
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups()):
            found.append((m.start(), 1, m.end()))
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


@lru_cache(1 << 16)
def shape(word: str) -> int:
    """A word's shape as a number below ``SHAPES``: letter runs become ``x``, digit runs their length."""
    word = re.sub(r"[^\W\d_]+", "x", word[:200])
    return zlib.crc32(re.sub(r"[0-9]+", lambda m: f"d{min(len(m[0]), 20)}", word).encode("utf-8", "replace")) % SHAPES


def marked_words(text: str) -> Iterator[list[tuple[int, int]]]:
    """Sequences of word positions around every word with a digit or ``@``, each with some words of context."""
    at = 0
    for line in text.splitlines(keepends=True):
        if _MARK.search(line):
            words = [m.span() for m in _WORD.finditer(line)]
            near = sorted({j for i, (a, b) in enumerate(words) if _MARK.search(line, a, b)
                           for j in range(max(i - CONTEXT_WORDS, 0), min(i + CONTEXT_WORDS + 1, len(words)))})
            start = 0
            for i in range(1, len(near) + 1):
                if i == len(near) or near[i] != near[i - 1] + 1 or i - start == LONGEST:
                    yield [(at + words[j][0], at + words[j][1]) for j in near[start:i]]
                    start = i
        at += len(line)


@dataclass
class ChainField:
    """Weights of each label for the shapes before, at and after a word, and for each step between labels."""

    shapes: np.ndarray
    steps: np.ndarray

    def scores(self, sequences: np.ndarray) -> np.ndarray:
        """Label scores of each word; a sequence is a row of shapes, filled up with -1."""
        edge = np.full((len(sequences), 1), -1)
        views = np.stack([np.hstack([edge, sequences[:, :-1]]), sequences, np.hstack([sequences[:, 1:], edge])])
        return sum(np.where(v[..., None] >= 0, self.shapes[i][v], 0) for i, v in enumerate(views))

    def decode(self, sequences: np.ndarray) -> np.ndarray:
        """The best labels of all sequences, by the Viterbi algorithm."""
        scores, used = self.scores(sequences), sequences >= 0
        best, back = scores[:, 0], []
        for t in range(1, sequences.shape[1]):
            ways = best[:, :, None] + self.steps
            back.append(np.where(used[:, t, None], ways.argmax(axis=1), np.arange(len(LABELS))))
            best = np.where(used[:, t, None], ways.max(axis=1) + scores[:, t], best)
        labels = [best.argmax(axis=1)]
        for pointers in reversed(back):
            labels.append(pointers[np.arange(len(sequences)), labels[-1]])
        return np.stack(labels[::-1], axis=1)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def fill_up(rows: list[list[int]]) -> np.ndarray:
    """Rows of unequal length as a matrix filled up with -1."""
    out = np.full((len(rows), max(map(len, rows), default=1)), -1, np.int64)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


def fit_field(sequences: np.ndarray, labels: np.ndarray, rounds: int = 80, rate: float = 0.2, decay: float = 1e-4) -> ChainField:
    """Fit the weights to labelled sequences by gradient ascent on the conditional likelihood (forward-backward)."""
    k, used, n = len(LABELS), sequences >= 0, max(int((sequences >= 0).sum()), 1)
    field = ChainField(np.zeros((3, SHAPES, k)), np.zeros((k, k)))
    squares = [np.full_like(field.shapes, 1e-8), np.full_like(field.steps, 1e-8)]
    edge, truth = np.full((len(sequences), 1), -1), np.eye(k)[np.maximum(labels, 0)] * used[..., None]
    views = [np.hstack([edge, sequences[:, :-1]]), sequences, np.hstack([sequences[:, 1:], edge])]
    for _ in range(rounds if len(sequences) else 0):
        scores, length = field.scores(sequences), sequences.shape[1]
        forward, backward = [scores[:, 0]], [np.zeros((len(sequences), k))]
        for t in range(1, length):
            ahead = _log_sum(forward[-1][:, :, None] + field.steps, 1) + scores[:, t]
            forward.append(np.where(used[:, t, None], ahead, forward[-1]))
            u = length - t
            behind = _log_sum(field.steps + (scores[:, u] + backward[0])[:, None, :], 2)
            backward.insert(0, np.where(used[:, u, None], behind, backward[0]))
        total = _log_sum(forward[-1], 1)
        expected = np.exp(np.stack(forward, 1) + np.stack(backward, 1) - total[:, None, None]) * used[..., None]
        steps = np.zeros((k, k))
        for t in range(1, length):
            pair = forward[t - 1][:, :, None] + field.steps + (scores[:, t] + backward[t])[:, None, :] - total[:, None, None]
            steps += truth[:, t - 1].T @ truth[:, t] - (np.exp(pair) * used[:, t, None, None]).sum(axis=0)
        shapes = np.zeros_like(field.shapes)
        for i, view in enumerate(views):
            there = (view >= 0) & used
            np.add.at(shapes[i], view[there], (truth - expected)[there])
        for weights, gradient, square in zip((field.shapes, field.steps), (shapes / n, steps / n), squares):
            gradient -= decay * weights
            square += gradient**2
            weights += rate * gradient / np.sqrt(square)
    return field


def label_words(text: str) -> Iterator[tuple[list[int], list[int]]]:
    """Shapes and labels of the marked sequences of a text, labelled by the fixed formats."""
    spans = fixed_formats(text)
    for words in marked_words(text):
        kinds = [next((k + 1 for a, k, b in spans if a < last and first < b), 0) for first, last in words]
        yield [shape(text[a:b]) for a, b in words], kinds


def labelled_words(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """A small labelled table ``(shapes, labels)``: up to ``rows`` sequences of texts that have digits or ``@``.

    The texts are those with the smallest hashes, so the choice does not depend on the file layout, and copies count
    once.  A first pass counts the texts; the second keeps a range of hashes with about twice as many texts as needed,
    so only those are ever moved.
    """
    marked = docs.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("pick"))
    known = marked.agg(F.approx_count_distinct("pick")).first()[0]
    reach = min((2 * rows << 64) // max(known, 1), (1 << 64) - 1) - (1 << 63)
    some = marked.where(F.col("pick") <= F.lit(reach)).distinct().orderBy("pick", "text").select("text").limit(rows)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([s for t in batch["text"] for s in label_words(t)], columns=["shapes", "labels"])

    return some.mapInPandas(label, "shapes array<int>, labels array<int>").limit(rows)


def train(labelled: DataFrame) -> ChainField:
    """Fit the field to a small labelled table of ``shapes`` and ``labels``, which is read to the driver."""
    rows = sorted((list(r["shapes"]), list(r["labels"])) for r in labelled.collect())
    return fit_field(fill_up([r[0] for r in rows]), fill_up([r[1] for r in rows]))


def find_spans(texts: list[str | None], field: ChainField) -> list[list[tuple[int, int, int, bool]]]:
    """All spans of some texts: the fixed formats, and what the field labels beside them."""
    base = [fixed_formats(t) if t and _MARK.search(t) else [] for t in texts]
    out = [[(*s, True) for s in spans] for spans in base]
    sequences = [(i, words) for i, t in enumerate(texts) if t for words in marked_words(t)]
    for start in range(0, len(sequences), 20_000):
        block = sequences[start : start + 20_000]
        labels = field.decode(fill_up([[shape(texts[i][a:b]) for a, b in words] for i, words in block]))
        hits = np.flatnonzero(labels.any(axis=1))
        for row in hits.tolist():
            i, words = block[row]
            for span in _joined(texts[i], words, labels[row].tolist()):
                if not any(a < span[2] and span[0] < b for a, _, b in base[i]):
                    out[i].append((*span, False))
    return [sorted(set(spans)) for spans in out]


def _joined(text: str, words: list[tuple[int, int]], labels: list[int]) -> Iterator[tuple[int, int, int]]:
    """Neighbouring words with the same label as one span, without brackets and punctuation at its ends."""
    start = 0
    for i in range(1, len(words) + 1):
        if i == len(words) or labels[i] != labels[start]:
            a, b = words[start][0], words[i - 1][1]
            inner = text[a:b].strip(_EDGE + ".")
            if labels[start] and _MARK.search(inner):
                a += text[a:b].index(inner)
                yield a, labels[start] - 1, a + len(inner)
            start = i


def personal_data_of(spark: SparkSession, field: ChainField, text: Column) -> Column:
    """Spans of personal data in a text column; ``base`` marks those found by a fixed format."""
    shared = spark.sparkContext.broadcast(field)

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        names = ("first", "kind", "last", "base")
        return pd.Series([[dict(zip(names, s)) for s in spans] for spans in find_spans(texts.tolist(), shared.value)], dtype=object)

    return find(text)


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["first"], s["last"])), ",")


def job_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and a checksum of the fixed formats, and all spans.

    A null text is empty.  Spans of different kinds may overlap; the field adds none that touches a fixed format.
    """
    docs = read_table(spark, root, "documents")
    field = train(labelled_words(docs))
    found = docs.select("doc_id", personal_data_of(spark, field, F.col("text")).alias("spans"))
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("bigint")

    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
