"""Language identification with error-correcting output codes.

Each language owns a codeword of +1/-1 bits.  One binary byte-trigram classifier per bit says on which side of the
bit a text falls; decoding picks the codeword with the least weighted loss over all bits, so a few wrong bits do
not change the answer.  The gap to the second codeword is the confidence, and a small gap marks a text ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

GRAM_BITS = 14
GRAMS = 1 << GRAM_BITS
SAMPLE_ROWS = 4000
LISTED_LANGUAGES = 10_000
AMBIGUOUS_BELOW = 0.02
UNKNOWN = "und"
PIECE_BYTES = 1 << 20
PREDICTION = "lang_pred string, score double, ambiguous boolean"

# Letters of the folded text stay, every other ASCII byte becomes a blank; bytes of longer characters stay.
_FOLD = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (languages x bits) and the trigram weights of each bit (trigrams x bits)."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray


def codewords(classes: int) -> np.ndarray:
    """One +1/-1 codeword per class: every two-way split for few classes, else fixed pseudo-random splits."""
    if classes <= 5:
        splits = np.arange(1, 1 << max(classes - 1, 0))
        bits = (splits[None, :] >> np.arange(classes)[:, None]) & 1
        return np.where(bits == 1, 1, -1).astype(np.float32)
    rng = np.random.default_rng(classes)
    width = int(np.ceil(10 * np.log2(classes)))
    while True:
        codes = rng.choice([-1.0, 1.0], size=(classes, width)).astype(np.float32)
        mixed = np.abs(codes.sum(axis=0)) < classes
        if mixed.all() and len(np.unique(codes, axis=0)) == classes:
            return codes


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Hashed byte trigrams of the lower-cased letters of a whole text, in pieces of bounded size."""
    data = b" " + text.lower().encode("utf-8", "replace").translate(_FOLD) + b" "
    for start in range(0, len(data) - 2, PIECE_BYTES):
        b = np.frombuffer(data, np.uint8, min(PIECE_BYTES + 2, len(data) - start), start).astype(np.uint32)
        grams = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
        grams = grams[(b[:-2] != 32) | (b[1:-1] != 32)]
        yield (grams * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def has_letter(text: str) -> bool:
    """Whether any character of the text is a letter."""
    return text.isalpha() or any(map(str.isalpha, text))


def _count_grams(rows: pd.DataFrame) -> pd.DataFrame:
    counts = np.zeros(GRAMS)
    for text in rows["text"]:
        for grams in trigrams(text):
            counts += np.bincount(grams, minlength=GRAMS)
    return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "counts": [counts]})


def labelled_sample(labelled: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` distinct labelled texts, as many of each language, picked by a hash of the text.

    A first pass counts the distinct texts of each language by their hashes; the second keeps a hash range of each
    language.  The ranges are listed first, one small row per language, and filter the texts where they are read, so
    only texts of the sample are ever moved.  More than ``LISTED_LANGUAGES`` languages are joined by a shuffle instead.
    The range always has a language's smallest hash, so that no language is lost, and copies count once.
    """
    pick = F.pmod(F.xxhash64("text"), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", pick.alias("pick"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("pick").alias("n_lang"), F.min("pick").alias("least"))
    each = F.greatest(F.lit(1), F.floor(F.lit(rows) / F.count(F.lit(1)).over(Window.partitionBy())))
    shares = sizes.withColumn("most", each).withColumn("reach", F.greatest("least", 2 * F.col("most") / F.col("n_lang")))
    shares = shares.select("lang", "most", "reach")
    listed = shares.limit(LISTED_LANGUAGES + 1).collect()
    if len(listed) <= LISTED_LANGUAGES:
        shares = F.broadcast(labelled.sparkSession.createDataFrame(listed, shares.schema))
    near = known.join(shares, "lang").where(F.col("pick") <= F.col("reach")).select("lang", "text", "pick", "most").distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    return near.withColumn("place", place).where(F.col("place") <= F.col("most")).select("lang", "text")


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit the bit classifiers on at most ``sample_rows`` rows of ``labelled`` (``lang``, ``text``).

    Trigram counts are summed where the texts are; the driver gets one count vector per language.  Each bit weighs
    a trigram by its log-likelihood ratio between the languages on either side, every language counting alike.
    """
    grouped = labelled_sample(labelled, sample_rows).groupBy("lang")
    found = sorted(grouped.applyInPandas(_count_grams, "lang string, counts array<double>").collect())
    languages = [r["lang"] for r in found]
    if len(languages) < 2:
        empty = np.zeros((len(languages), 0), np.float32)
        return LanguageModel(languages, empty, np.zeros((GRAMS, 0), np.float32), np.zeros(0, np.float32))
    counts = np.array([r["counts"] for r in found]) + 0.05
    share = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    plus, minus = codes > 0, codes < 0
    weights = np.log((share.T @ plus) / plus.sum(axis=0)) - np.log((share.T @ minus) / minus.sum(axis=0))
    expected = share @ weights
    weights -= (np.where(plus, expected, np.inf).min(axis=0) + np.where(minus, expected, -np.inf).max(axis=0)) / 2
    margin = np.abs(share @ weights).min(axis=0).clip(1e-6)
    return LanguageModel(languages, codes, (weights / margin).astype(np.float32), (margin / margin.sum()).astype(np.float32))


def decode(model: LanguageModel, text: str | None) -> tuple[str, float, bool]:
    """Language, confidence (0 to 1) and ambiguity of one whole text."""
    if not text or not model.languages or not has_letter(text):
        return UNKNOWN, 0.0, False
    if len(model.languages) == 1:
        return model.languages[0], 1.0, False
    total, n = np.zeros(model.codes.shape[1]), 0
    for grams in trigrams(text):
        total += model.weights[grams].sum(axis=0, dtype=np.float64)
        n += len(grams)
    margins = total / max(n, 1)
    losses = np.logaddexp(0, -2 * model.codes * margins) @ model.bit_weights
    first, second = np.argsort(losses, kind="stable")[:2]
    score = float((losses[second] - losses[first]) / max(losses[second] + losses[first], 1e-12))
    return model.languages[first], min(max(score, 0.0), 1.0), score < AMBIGUOUS_BELOW


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct column ``(lang_pred, score, ambiguous)`` of a text column.

    The model has a fixed number of trigrams and one column per bit, so its broadcast does not grow with the data.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([decode(shared.value, t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from training: a quarter of all ids, chosen by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def job_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents that are not held out.

    A null text, an empty one and one without letters give ``und`` with score 0.  With no labelled rows every text
    is ``und``; with one known language every text with letters has it.  Repeated rows are predicted one by one.
    """
    docs = read_table(spark, root, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    guess = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language_of(spark, model, F.col("text")).alias("guess"))
    return guess.select("doc_id", "held_out", "guess.lang_pred", "guess.score", "guess.ambiguous")
