"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a piece exactly one token can end its BPE encoding.  Storing that last token for each prefix
gives the encoding by walking back from the end, lets text be appended without encoding the start again, and limits
the work after an edit to the bytes behind it.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from math import inf

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

# How the vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# In text of these characters alone, the same pieces in the syntax of the standard module, which lacks \p{..}.
LATIN_TEXT = re.compile(r"[\t-\r -~À-ÖØ-öø-ɏ]*")
LATIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
RANKS_FILE = "byte_bpe_50k.tiktoken"
KEPT_PIECES = 400_000
KEPT_PIECE_BYTES = 64
KEPT_PAIRS = 1_000_000


class BytePairs:
    """A vocabulary of ranked byte strings and the rule that says which tokens may follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.halves = {i: h for t, i in ranks.items() if (h := self._halves_of(t, i))}
        self.made = {t: i for t, i in ranks.items() if len(t) == 1 or i in self.halves}
        self.fits: dict[tuple[int, int], bool] = {}
        sizes: dict[bytes, set[int]] = {}
        for token in self.made:
            if len(token) > 2:
                sizes.setdefault(token[-3:], set()).add(len(token))
        self.sizes = {end: (*sorted(known, reverse=True), 2, 1) for end, known in sizes.items()}

    def _halves_of(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes a token; none if merging never arrives at it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merges = [self.ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            low = min(merges)
            if low >= rank:
                return None
            i = merges.index(low)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` as they are when they stand side by side.

        The merges of both are undone from the latest to the earliest.  If the tokens then facing each other could
        merge earlier than the merge undone last, BPE would have joined them across the border.
        """
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= KEPT_PAIRS:
                self.fits.clear()
            known = self.fits[left, right] = self._may_follow(left, right)
        return known

    def _may_follow(self, left: int, right: int) -> bool:
        tokens, ranks, halves = self.tokens, self.ranks, self.halves
        before = inf  # merges of a rank below this happen before the border is settled
        on_right = False
        while True:
            merged = ranks.get(tokens[left] + tokens[right])
            # Of equal ranks the leftmost pair merges first, so a tie with a merge on the right joins across the border.
            if merged is not None and (merged < before or merged == before and on_right):
                return False
            a, b = halves.get(left), halves.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and left > right:
                before, on_right, left = left, False, a[1]
            else:
                before, on_right, right = right, True, b[0]

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, the last token of each prefix of ``data``, from the prefixes already there."""
        find, sizes, fits, known = self.made.get, self.sizes.get, self.may_follow, self.fits.get
        for end in range(len(last) + 1, len(data) + 1):
            for size in sizes(data[max(end - 3, 0) : end], (2, 1)):
                start = end - size
                if start < 0 or (token := find(data[start:end])) is None:
                    continue
                if not start or ((fit := known((before := last[start - 1], token))) or fit is None and fits(before, token)):
                    last.append(token)
                    break
            else:
                raise ValueError(f"the vocabulary lacks the byte {data[end - 1]}")
        return last

    def walk(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes stand for."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of split text."""
        token = self.ranks.get(piece)
        return [token] if token is not None else self.walk(self.extend(piece, []))

    def edit(self, old: bytes, last: list[int], new: bytes) -> list[int]:
        """Last tokens for ``new``, keeping those of the prefixes it shares with ``old``."""
        return self.extend(new, last[: len(os.path.commonprefix([old, new]))])

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Encoded(dict):
    """Ids of pieces as little-endian 32-bit integers, encoded when first asked for; of bounded size."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        ids = np.array(self.pairs.encode_piece(data), "<u4").tobytes()
        if len(data) <= KEPT_PIECE_BYTES:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class TextCodec:
    """Encodes and decodes whole texts; each piece of the split pattern on its own."""

    def __init__(self, pairs: BytePairs, pattern: str = SPLIT_PATTERN):
        self.pairs, self.pattern, self.encoded = pairs, regex.compile(pattern), _Encoded(pairs)

    def split(self, text: str) -> list[str]:
        """The pieces of a text; the standard module, where it agrees with the pattern, is faster."""
        plain = self.pattern.pattern == SPLIT_PATTERN and LATIN_TEXT.fullmatch(text)
        return (LATIN_SPLIT if plain else self.pattern).findall(text)

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text as little-endian 32-bit integers; a null text has none."""
        return b"".join(map(self.encoded.__getitem__, self.split(text or "")))

    def decode(self, ids: bytes) -> bytes:
        """The bytes of a text from such ids."""
        return self.pairs.decode(np.frombuffer(ids, "<u4").tolist())


def tokens_of(spark: SparkSession, text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Struct ``(ids, decoded)`` of a text column: token ids as 32-bit integers and the bytes decoded from them.

    The rank file is read once and broadcast; its size is that of the vocabulary.
    """
    shared = spark.sparkContext.broadcast(BytePairs(read_ranks(ranks_path)))

    @F.pandas_udf("ids binary, decoded binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = TextCodec(shared.value, pattern)
        for texts in batches:
            ids = [codec.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return encode(text)


def token_ids(spark: SparkSession, text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column as an integer array."""
    shared = spark.sparkContext.broadcast(BytePairs(read_ranks(ranks_path)))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = TextCodec(shared.value, pattern)
        for texts in batches:
            yield pd.Series([np.frombuffer(codec.encode(t), "<i4") for t in texts], dtype=object)

    return encode(text)


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def job_bpe_round_trip(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and checksums of the ids and of the decoded bytes of every document; a null text is empty."""
    coded = tokens_of(spark, F.col("text"), ranks_path or default_ranks())
    found = read_table(spark, root, "documents").select("doc_id", coded.alias("t"))
    return found.select("doc_id", (F.octet_length("t.ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("t.ids", 256).alias("ids_sha256"), F.sha2("t.decoded", 256).alias("decoded_sha256"))
