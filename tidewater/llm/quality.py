"""Document quality scores: ridge regression on random Fourier features of text statistics, calibrated by isotonic steps.

A text becomes a few statistics (shares of letters, symbols, repeated words and the like).  Cosines of random projections
of these approximate a Gaussian kernel, so a linear model on them can bend.  Its normal equations are sums over rows:
every partition adds up its own, and the driver only sees their total, whose size is fixed.  Sums are kept per fold, so
that subtracting one fold gives a model that never saw it; the scores of such models fit the calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tidewater.llm.components import store
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

PIECE_CHARS = 4096
WAVES = 256
FOLDS = 4
RIDGE = 1e-3
SCORE_BINS = 2048
KEEP_FROM = 0.3

# Byte classes of UTF-8 text: letters a-z, A-Z, digits, blanks, plain punctuation, other ASCII characters, parts of longer characters.
_CLASSES = np.array([6 if b >= 0x80 else 0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57
                     else 3 if b in b" \t\r\n" else 4 if b in b".,;:'\"?()-" else 5 for b in range(256)])
PIECE_STATISTICS = 12


def _piece_statistics(piece: str) -> tuple[list[float], int]:
    """Statistics of a stretch of text, each within a fixed range, and its number of words."""
    data = np.frombuffer(piece.encode("utf-8", "replace"), np.uint8)
    seen = np.bincount(data, minlength=256)
    classes = np.bincount(_CLASSES, seen, minlength=7) / len(data)
    share = seen[seen > 0] / len(data)
    words = piece.split()
    n = max(len(words), 1)
    again = sum(a == b for a, b in zip(words, words[1:])) / n
    letterless = sum(not any(map(str.isalpha, w)) for w in words if len(w) < 4) / n
    return [*classes, float(-(share * np.log2(share)).sum()) / 8, len(set(words)) / n, again, letterless,
            min(len(data) / n, 40.0) / 40], len(words)


def statistics_of(text: str | None) -> np.ndarray:
    """Statistics of a whole text: means over its pieces, the extremes among them, and its length.

    Pieces have a fixed length, so neither memory nor the share of distinct words depends on how long the text is.  A
    null text is an empty one, and all its statistics are zero.
    """
    found = np.zeros(3 * PIECE_STATISTICS + 1)
    if not text:
        return found
    total, weight, low, high, words = 0.0, 0, np.inf, -np.inf, 0
    for start in range(0, len(text), PIECE_CHARS):
        piece = text[start : start + PIECE_CHARS]
        values, n = _piece_statistics(piece)
        values = np.array(values)
        total, weight, words = total + values * len(piece), weight + len(piece), words + n
        if len(piece) == PIECE_CHARS or start == 0:  # a short rest is no measure of extremes
            low, high = np.minimum(low, values), np.maximum(high, values)
    return np.concatenate([total / weight, low, high, [np.log1p(words) / 10]])


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    """Column form of :func:`statistics_of`."""
    return pd.Series([statistics_of(t) for t in texts], dtype=object)


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the statistics, random waves, one weight vector and the steps from raw scores to probabilities."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def fourier(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant, one row per text."""
        angles = ((statistics - self.mean) / self.scale).clip(-8, 8) @ self.waves + self.shifts
        return np.hstack([np.cos(angles) * np.sqrt(2 / len(self.shifts)), np.ones((len(statistics), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated probability (0 to 1) that a text is of good quality."""
        return np.interp(self.fourier(statistics) @ self.weights, self.raw, self.probability)


def isotonic(values: np.ndarray, hits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The closest rising steps to hit rates at ascending ``values``: mean value and rate of each step."""
    steps: list[list[float]] = []
    for value, hit, count in zip(values, hits, counts):
        steps.append([value * count, hit, count])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    sums = np.array(steps)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def _normal_equations(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """Sums of feature products per fold (folds x features x features + 1), the last column being with the label."""
    size = WAVES + 1

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            x = model.fourier(np.stack(batch["statistics"]))
            xy = np.hstack([x, batch[["label"]].to_numpy()])
            for fold in range(FOLDS):
                mine = (batch["fold"] == fold).to_numpy()
                sums[fold] += x[mine].T @ xy[mine]
        yield pd.DataFrame({"place": np.arange(FOLDS * size), "sums": list(sums.reshape(FOLDS * size, -1))})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"place": parts["place"].iloc[:1], "sums": [np.sum(np.stack(parts["sums"]), axis=0)]})

    form = "place int, sums array<double>"
    merged = rows.mapInPandas(add_up, form).groupBy("place").applyInPandas(merge, form).collect()
    return np.array([r["sums"] for r in sorted(merged)]).reshape(FOLDS, size, size + 1)


def _solve(sums: np.ndarray) -> np.ndarray:
    """Ridge weights from summed normal equations."""
    square = sums[:, :-1] + RIDGE * max(sums[-1, -2], 1) / WAVES * np.eye(len(sums))
    return np.linalg.solve(square, sums[:, -1])


def train(rows: DataFrame) -> QualityModel:
    """Fit a model on ``rows`` (``statistics``, ``label`` 0 or 1, ``fold`` 0 to 3).

    All rows take part; the driver receives sums of fixed size and at most ``SCORE_BINS`` rates.  Without rows every text
    scores 0.5, and with labels of one kind every text scores that label.
    """
    width = 3 * PIECE_STATISTICS + 1
    at = [F.col("statistics")[i] for i in range(width)]
    sums = rows.agg(F.count("label"), F.avg("label"), *map(F.avg, at), *map(F.stddev_pop, at)).first()
    n, share = sums[0], sums[1]
    mean, scale = np.zeros(width), np.ones(width)
    if n:
        mean, scale = np.array(sums[2 : 2 + width]), np.array(sums[2 + width :])
        scale = np.where(scale > 1e-9, scale, 1.0)
    rng = np.random.default_rng(7)
    waves, shifts = rng.normal(size=(width, WAVES)) / np.sqrt(2 * width), rng.uniform(0, 2 * np.pi, WAVES)
    fixed = 0.5 if not n else float(share)
    flat = QualityModel(mean, scale, waves, shifts, np.zeros(WAVES + 1), np.zeros(1), np.array([fixed]))
    if fixed in (0.0, 1.0) or not n:
        return flat
    folds = _normal_equations(rows, flat)
    total = folds.sum(axis=0)
    unseen = np.stack([_solve(total - fold) for fold in folds], axis=1)

    @F.pandas_udf("int")
    def score_bin(statistics: pd.Series, fold: pd.Series) -> pd.Series:
        raw = (flat.fourier(np.stack(statistics)) @ unseen)[np.arange(len(fold)), fold]
        return pd.Series(((raw.clip(-0.5, 1.5) + 0.5) / 2 * (SCORE_BINS - 1)).round().astype(int))

    binned = rows.select(score_bin("statistics", "fold").alias("bin"), "label")
    rates = np.array(sorted(binned.groupBy("bin").agg(F.sum("label"), F.count("label")).collect()), float)
    raw, probability = isotonic(rates[:, 0] / (SCORE_BINS - 1) * 2 - 0.5, rates[:, 1], rates[:, 2])
    return QualityModel(mean, scale, waves, shifts, _solve(total), raw, probability)


def quality_score(spark: SparkSession, model: QualityModel, statistics: Column) -> Column:
    """Score column (0 to 1) of a column of text statistics; the broadcast model has a fixed size."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.stack(values)))

    return score(statistics)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from training: a fifth of all ids, chosen by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def job_quality_score(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that are not held out.

    Statistics are taken from the texts once and written; training and scoring read those.  A null text is an empty one
    and has a score too.  Labels without an id or value are ignored, repeated ones count once by their mean, rounded.
    Repeated documents are scored one by one.
    """
    docs = read_table(spark, root, "documents").select("doc_id", text_statistics("text").alias("statistics"))
    docs = store(docs, f"{run_folder(spark, 'quality')}/statistics")
    labels = read_table(spark, root, "labels").where("quality is not null").groupBy("doc_id").agg(
        F.round(F.avg("quality")).alias("label"))
    known = docs.where(~held_out(F.col("doc_id"))).join(labels, "doc_id")
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")
    model = train(known.select("statistics", "label", fold.alias("fold")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(spark, model, F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
