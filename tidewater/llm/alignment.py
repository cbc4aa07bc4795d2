"""Alignment of two tokenizers over the same texts.

Both encodings of a text cover the same bytes.  An as-of merge keyed by document finds, for the start of each token, the
other side's token that covers it; both directions together are all overlaps.  Where tokens of both sides end together,
the text falls into groups that carry the same bytes.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidewater.llm.byte_bpe import SPLIT_PATTERN
from tidewater.llm.components import store
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SLICE_CHARS = 1 << 18
OVERLAPS = "a_place long, b_place long, a_id int, b_id int, together boolean"
SUMMARY = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, link_a array<int>, link_b array<int>, link_n array<int>"


def byte_level_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, turned round."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer (A) and a sentence-piece one (B), with the bytes of every token.

    A's merges are in the order of its ids, so its vocabulary alone says how it encodes; added tokens are left out, and their
    strings in a text are ordinary text.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        letters, vocabulary = byte_level_letters(), json.loads(byte_level)
        added = {token["content"] for token in vocabulary["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary["model"]["vocab"].items() if token not in added}
        self.a = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for piece in [self.b.id_to_piece(i)]]
        self.sizes = [np.array([len(t) for t in side]) for side in (a_bytes, self.b_bytes)]
        # Token ids as text with the sign that follows them: within a group, and at its end on either side.
        self.inner = [np.array([f"{i}," for i in range(len(side))], object) for side in self.sizes]
        self.last = [np.array([f"{i}{end}" for i in range(len(side))], object) for side, end in zip(self.sizes, "|;")]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Token ids of both sides; none for an empty text and where a side does not spell a blank and the text."""
        found = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            want = b" " + text.encode("utf-8", "replace")
            a = self.a.encode_to_numpy(f" {text}", disallowed_special=()) if text else ()
            # Byte-level tokens always spell their text; pieces may stand for a rewritten one.
            same = text and want == b"".join(map(self.b_bytes.__getitem__, b))
            found.append((np.asarray(a, np.int64), np.array(b, np.int64)) if same else (np.zeros(0, np.int64),) * 2)
        return found


def _tokens(ids: list[np.ndarray], starts: np.ndarray, side: str) -> pd.DataFrame:
    """Tokens of several documents in a row: document, start and place; starts run on across documents."""
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(i) for i in ids]), "start": starts, side: np.arange(len(starts))})


def overlaps(encoded: list[tuple[np.ndarray, np.ndarray]], sizes: list[np.ndarray]) -> pd.DataFrame:
    """Every pair of tokens that share bytes; places count over all the documents given.

    A pair whose tokens start together is found from both sides and kept once.
    """
    ids = [np.concatenate([e[side] for e in encoded]) for side in (0, 1)]
    ends = [np.cumsum(size[i]) for size, i in zip(sizes, ids)]
    starts = [end - size[i] for end, size, i in zip(ends, sizes, ids)]
    a, b = (_tokens([e[side] for e in encoded], starts[side], name) for side, name in enumerate(("a_place", "b_place")))
    from_a, from_b = pd.merge_asof(a, b, on="start", by="doc"), pd.merge_asof(b, a, on="start", by="doc")
    from_b = from_b[starts[0][from_b["a_place"]] < from_b["start"]]
    doc, a_place, b_place = (np.concatenate([from_a[c], from_b[c]]) for c in ("doc", "a_place", "b_place"))
    return pd.DataFrame({"doc": doc, "a_place": a_place, "b_place": b_place, "a_id": ids[0][a_place], "b_id": ids[1][b_place],
                         "together": ends[0][a_place] == ends[1][b_place]}, copy=False)


@lru_cache(maxsize=2)
def _pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


def slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Stretches of a batch with a bounded number of characters; a longer text has one to itself."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > SLICE_CHARS:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def summarize(pair: TokenizerPair, texts: list[str | None]) -> pd.DataFrame:
    """One row per text: token, group and link counts, a checksum of its groups, and its links counted by id pair."""
    encoded = pair.encode([t or "" for t in texts])
    pairs = overlaps(encoded, pair.sizes)
    together = pairs["together"].to_numpy()
    doc, a_last, b_last = (np.sort(pairs[c].to_numpy()[together], kind="stable") for c in ("doc", "a_place", "b_place"))
    n_a, n_b = (np.array([len(e[side]) for e in encoded]) for side in (0, 1))
    n_links = np.bincount(doc, minlength=len(texts))
    # Groups are written one after the other, A's ids before B's: a token moves by the other side's tokens before it.
    a_ids, b_ids = (np.concatenate([e[side] for e in encoded]) for side in (0, 1))
    a_group, b_group = (np.repeat(np.arange(len(last)), np.diff(last, prepend=-1)) for last in (a_last, b_last))
    written = np.empty(len(a_ids) + len(b_ids), object)
    a_at = np.arange(len(a_ids)) + np.concatenate([[0], b_last + 1])[a_group]
    b_at = np.arange(len(b_ids)) + (a_last + 1)[b_group]
    written[a_at], written[b_at] = pair.inner[0][a_ids], pair.inner[1][b_ids]
    written[a_at[a_last]], written[b_at[b_last]] = pair.last[0][a_ids[a_last]], pair.last[1][b_ids[b_last]]
    ends = np.cumsum(n_a + n_b)
    digests = ["" if not n else hashlib.sha256("".join(written[end - n : end].tolist())[:-1].encode()).hexdigest()
               for end, n in zip(ends, n_a + n_b)]
    # One number for document, A id and B id counts equal links of a document in one sort.
    many_a, many_b = map(len, pair.sizes)
    key, count = np.unique((doc * many_a + a_ids[a_last]) * many_b + b_ids[b_last], return_counts=True)
    cuts = np.searchsorted(key, np.arange(1, len(texts)) * many_a * many_b)
    links = {"link_a": key // many_b % many_a, "link_b": key % many_b, "link_n": count}
    return pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": n_links, "n_links": n_links, "groups_sha256": digests}
                        | {name: pd.Series(np.split(values.astype(np.int32), cuts), dtype=object) for name, values in links.items()})


def read_pair(folder: str) -> tuple[str, bytes]:
    """Both tokenizer files of a folder, read once by the driver so that tasks need no such folder."""
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return a.read(), b.read()


def token_overlaps(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row per document (``doc_id``, ``text``) and pair of overlapping tokens, places counting from 0 in each document."""
    files = spark.sparkContext.broadcast(read_pair(folder))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = _pair(*files.value)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = overlaps(pair.encode([text or ""]), pair.sizes)
                yield found.assign(doc_id=doc_id)[["doc_id", "a_place", "b_place", "a_id", "b_id", "together"]]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(align, f"doc_id {id_type}, {OVERLAPS}")


def aligned_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row per document with its token, group and link counts, and how common its links are in the whole corpus.

    A link is a pair of tokens that end together.  ``n_best`` counts the links whose id pair is the most frequent one of
    its B id, ``count_sum`` adds up the frequencies of all links.  Null and empty texts have no tokens, nor have texts that
    a tokenizer rewrites, so that its tokens do not spell them.  Repeated documents count as often as they occur.

    Texts are encoded once; their links, counted by id pair, are written and read again for the corpus-wide counts.
    """
    files = spark.sparkContext.broadcast(read_pair(folder))

    def summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = _pair(*files.value)
        for batch in batches:
            texts = batch["text"].tolist()
            for i, j in slices(texts):
                yield pd.concat([batch[["doc_id"]].iloc[i:j].reset_index(drop=True), summarize(pair, texts[i:j])], axis=1)

    written, id_type = run_folder(spark, "alignment"), docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInPandas(summary, f"doc_id {id_type}, {SUMMARY}")
    rows = store(rows.withColumn("row", F.monotonically_increasing_id()), f"{written}/documents")
    links = rows.select("row", F.inline(F.arrays_zip("link_a", "link_b", "link_n"))).toDF("row", "a_id", "b_id", "n")
    counts = store(links.groupBy("a_id", "b_id").agg(F.sum("n").alias("count")), f"{written}/counts")
    best = counts.groupBy("b_id").agg(F.max("count").alias("most"))
    ranked = counts.join(best, "b_id").select("a_id", "b_id", "count", (F.col("count") == F.col("most")).alias("is_best"))
    shares = links.join(ranked, ["a_id", "b_id"]).groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return rows.drop("link_a", "link_b", "link_n").join(shares, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row")


def job_tokenizer_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Alignment of every document's tokens under both tokenizers of a folder, by default the one TOKENIZER_DIR names."""
    found = aligned_documents(spark, read_table(spark, root, "documents"), folder or os.environ["TOKENIZER_DIR"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
