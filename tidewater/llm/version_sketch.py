"""Fingerprints of documents that tell how many paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup sketch: every paragraph digest is added, by exclusive or, to one cell of
each third of the sketch.  Subtracting two sketches cancels what the versions share.  Peeling then takes out the cells
that hold a single digest, which leaves others alone in their cells, until all differing digests are known.  Peeling
that gets stuck is tried again with a larger sketch.

A long text's digests are dealt by their leading bits into blocks with a sketch of their own, so the work and the size
of a fingerprint grow with the text and not with its square.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_DIGESTS = 10
# Cells of each third of a sketch: of a fingerprint, and of the larger ones that are tried when peeling gets stuck.
WIDTHS = (8, 16, 32, 64)
PEEL_ROUNDS = 10
MOST_LEVELS = 31

SHORT_CHARS = 40
LONG_CHARS = 100
WORDS_A_CUT = 10
CHARS_A_CUT = 64
WORD_CHARS = 32
SENTENCES = rf"(?s).{{{SHORT_CHARS},}}?(?:[.!?؟।]\s|[。！？])|(?s).+"

CHECK_BITS = 24
CHECK_MASK = (1 << CHECK_BITS) - 1


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sealed(hashed: Column) -> Column:
    """A hash whose last bits check the others, so that a cell shows whether it holds a single digest."""
    return hashed.bitwiseAND(F.lit(~CHECK_MASK)).bitwiseOR(_check(hashed))


def _check(digest: Column) -> Column:
    return F.xxhash64(F.shiftright(digest, CHECK_BITS)).bitwiseAND(F.lit(CHECK_MASK))


def _stretch_hashes(stretch: Column) -> Column:
    """Hashes of the pieces of a long stretch without sentence ends, cut after words (or characters) that say so."""

    def pieces(units: Column, chosen) -> Column:
        inner = F.filter(F.sequence(F.lit(1), F.size(units)), lambda i: chosen(units, i) & (i < F.size(units)))
        return _with(F.concat(F.array(F.lit(0)), inner, F.array(F.size(units))), lambda at: F.transform(
            F.slice(at, 2, F.size(at) - 1), lambda end, k: F.xxhash64(F.slice(units, F.get(at, k) + 1, end - F.get(at, k)))))

    def after_word(units: Column, i: Column) -> Column:
        return F.pmod(F.xxhash64(F.get(units, i - 1)), F.lit(WORDS_A_CUT)) == 0

    def after_chars(units: Column, i: Column) -> Column:
        return F.pmod(F.xxhash64(*[F.get(units, i - k) for k in range(1, 4)]), F.lit(CHARS_A_CUT)) == 0

    def cut(words: Column) -> Column:
        return F.when(F.size(words) * WORD_CHARS >= F.length(stretch), pieces(words, after_word)).otherwise(
            _with(F.split(stretch, ""), lambda chars: pieces(chars, after_chars)))

    return _with(F.split(stretch, r"(?<=\s)"), cut)


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs; an empty text has one.

    A paragraph is a line.  Longer lines are cut at sentence ends and long sentences where their words say so, so that
    an edit changes only the digests near it.
    """

    def whole_or(part: Column, most: int, smaller: Column) -> Column:
        return F.when(F.length(part) <= most, F.array(F.xxhash64(part))).otherwise(smaller)

    def sentences(line: Column) -> Column:
        return F.flatten(F.transform(F.regexp_extract_all(line, F.lit(SENTENCES), F.lit(0)), lambda s: whole_or(s, LONG_CHARS, _stretch_hashes(s))))

    hashes = F.flatten(F.transform(F.split(text, "\n"), lambda line: whole_or(line, SHORT_CHARS, sentences(line))))
    return F.array_distinct(F.transform(hashes, _sealed))


def _placed(digests: Column) -> Column:
    """Digests beside the hash that chooses their cells."""
    return F.transform(digests, lambda d: F.struct(d.alias("key"), F.xxhash64(d).alias("at")))


def sketch(placed: Column, width: int) -> Column:
    """The ``3 * width`` cells of a sketch: each the exclusive or of its digests.  Each width reads bits of its own."""
    bits = width.bit_length() - 1
    first = 3 * sum(w.bit_length() - 1 for w in WIDTHS if w < width)

    def third(t: int) -> Column:
        def cell(i: Column) -> Column:
            return F.aggregate(placed, F.lit(0).cast("bigint"), lambda sum_, d: F.when(
                F.shiftright(d["at"], first + t * bits).bitwiseAND(F.lit(width - 1)) == i, sum_.bitwiseXOR(d["key"])).otherwise(sum_))

        return F.transform(F.array(*[F.lit(i).cast("bigint") for i in range(width)]), cell)

    return F.concat(third(0), third(1), third(2))


def subtract(left: Column, right: Column) -> Column:
    """The sketch of the digests that only one of two sketches has."""
    return F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b))


def peel(difference: Column, width: int) -> Column:
    """How many digests a subtracted sketch holds; null if peeling gets stuck."""

    def step(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(state["cells"], lambda c: (c != 0) & (_check(c) == c.bitwiseAND(F.lit(CHECK_MASK)))))
        return _with(single, lambda keys: F.when(F.size(keys) == 0, state).otherwise(F.struct(
            _with(_placed(keys), lambda placed: subtract(state["cells"], sketch(placed, width))).alias("cells"),
            (state["found"] + F.size(keys)).alias("found"))))

    def finish(state: Column) -> Column:
        return F.when(F.forall(state["cells"], lambda c: c == 0), state["found"])

    start = F.struct(difference.alias("cells"), F.lit(0).alias("found"))
    return F.aggregate(F.array(*map(F.lit, range(PEEL_ROUNDS))), start, step, finish)


def levels(digests: Column) -> Column:
    """How often the digests are halved to leave at most about ``BLOCK_DIGESTS`` in a block."""
    return F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(F.size(digests), F.lit(1)) / F.lit(BLOCK_DIGESTS)))).cast("int")


def block_sketches(digests: Column, halvings: Column) -> Column:
    """The blocks of a text's digests, ``(placed, cells)`` each, after ``halvings`` halvings by their leading bits."""

    def halve(blocks: Column, level: Column) -> Column:
        def half(block: Column, bit: int) -> Column:
            return F.filter(block, lambda d: F.getbit(d["key"], F.lit(64) - level) == bit)

        return F.flatten(F.transform(blocks, lambda b: F.array(half(b, 0), half(b, 1))))

    order = F.slice(F.array(*[F.lit(i) for i in range(1, MOST_LEVELS)]), F.lit(1), halvings)
    blocks = F.aggregate(order, F.array(_placed(digests)), halve)
    return F.transform(blocks, lambda b: F.struct(b.alias("placed"), sketch(b, WIDTHS[0]).alias("cells")))


def fingerprint(digests: Column, blocks: Column) -> Column:
    """A sketch as text: the number of digests, and the cells of all blocks in base 64."""
    cells = F.transform(F.flatten(F.transform(blocks, lambda b: b["cells"])), lambda c: F.lpad(F.hex(c), 16, "0"))
    return F.concat_ws(":", F.size(digests).cast("string"), F.base64(F.unhex(F.array_join(cells, ""))))


def differing(left: Column, right: Column) -> Column:
    """How many digests only one of two texts has, from their block sketches of equal number.

    The sketches of the fingerprints are subtracted and peeled.  A block that gets stuck is sketched again larger; one
    stuck at every width, less than one in a billion, counts as sharing nothing.
    """

    def recover(a: Column, b: Column) -> Column:
        def larger(width: int) -> Column:
            return peel(subtract(sketch(a["placed"], width), sketch(b["placed"], width)), width)

        return F.coalesce(peel(subtract(a["cells"], b["cells"]), WIDTHS[0]), *map(larger, WIDTHS[1:]), F.size(a["placed"]) + F.size(b["placed"]))

    return F.aggregate(F.zip_with(left, right, recover), F.lit(0), lambda total, n: total + n)


def likeness(left: str, right: str) -> Column:
    """Shared paragraphs as a part of all paragraphs of two texts, from 0 to 1.

    ``left`` and ``right`` name columns of digests, with their halvings and blocks in ``<name>_levels`` and
    ``<name>_blocks``.  The text with fewer blocks gets a larger sketch, with as many as the other.
    """

    def matched(own: str, other: str) -> Column:
        return F.when(F.col(f"{own}_levels") < F.col(f"{other}_levels"), block_sketches(F.col(own), F.col(f"{other}_levels"))).otherwise(F.col(f"{own}_blocks"))

    both, differ = F.size(left) + F.size(right), differing(matched(left, right), matched(right, left))
    return _with(differ, lambda d: (both - d) / (both + d))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and how much ``text`` is like ``edited`` and like ``next_text``.

    Null texts are empty; an empty text is one empty paragraph.  Repeated rows are compared one by one, and other
    columns are left out.
    """
    sides = {"own": "text", "new": "edited", "next": "next_text"}
    texts = versions.select("doc_id", *[F.coalesce(c, F.lit("")).alias(c) for c in sides.values()])
    digests = texts.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                           *[paragraph_digests(F.col(c)).alias(side) for side, c in sides.items()])
    sized = digests.withColumns({f"{side}_levels": levels(F.col(side)) for side in sides})
    blocks = sized.withColumns({f"{side}_blocks": block_sketches(F.col(side), F.col(f"{side}_levels")) for side in sides})
    return blocks.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own"), F.col("own_blocks")).alias("fingerprint"),
        fingerprint(F.col("new"), F.col("new_blocks")).alias("edited_fingerprint"),
        likeness("own", "new").alias("near_edited"), likeness("own", "next").alias("near_next"))
