"""Secrets in texts, found by regular expressions behind a trigram index.

Every rule's expression is turned into a Boolean query over the trigrams that any match must contain.  A document's
entry in the index lists which of those trigrams its text has; a rule is only matched against texts whose entry
satisfies its query.  A rule without mandatory trigrams scans every text.  Everything runs on built-in functions.
"""

from __future__ import annotations

import re._constants as op
import re._parser as expression
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

MASK = "[secret]"
SPANS = "array<struct<first:int, place:int, last:int>>"


@dataclass(frozen=True)
class Rule:
    """An expression, and how many characters its match (or the given group) needs at least."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


# Keys assigned in configuration, access key ids and long hexadecimal strings.
BASE_RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
]
# Published formats of common service tokens and key files.
MORE_RULES = [
    Rule("github", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]
RULES = BASE_RULES + MORE_RULES


def trigram_query(pattern: str) -> list[list[str]]:
    """Sets of lower-cased trigrams, one set of which every match contains in full; an empty set means any text."""

    def both(left: set[frozenset[str]], right: set[frozenset[str]]) -> set[frozenset[str]]:
        return {a | b for a in left for b in right}

    def of(items) -> set[frozenset[str]]:
        found, run = {frozenset()}, ""
        for kind, value in [*items, (None, None)]:
            if kind is op.LITERAL:
                run += chr(value).lower()
                continue
            found, run = both(found, {frozenset(run[i : i + 3] for i in range(len(run) - 2))}), ""
            if kind is op.SUBPATTERN:
                found = both(found, of(value[3]))
            elif kind is op.BRANCH:
                found = both(found, set().union(*map(of, value[1])))
            elif kind in (op.MAX_REPEAT, op.POSSESSIVE_REPEAT) and value[0] > 0:
                found = both(found, of(value[2]))
        return found

    sets = of(expression.parse(pattern))
    return sorted(sorted(s) for s in sets if not any(other < s for other in sets))


def index_entry(text: Column, rules: list[Rule]) -> Column:
    """The trigrams of the rules' queries that occur in a text, letters in either case."""
    grams = sorted({g for r in rules for needed in trigram_query(r.pattern) for g in needed})
    if not grams:
        return F.array().cast("array<string>")
    return F.filter(F.array(*map(F.lit, grams)), lambda g: F.contains(text, g))


def may_match(entry: Column, rule: Rule) -> Column:
    """Whether an index entry satisfies the trigram query of a rule."""
    def has(needed: list[str]) -> Column:
        return F.size(F.array_intersect(entry, F.array(*map(F.lit, needed)))) == len(needed) if needed else F.lit(True)

    return reduce(Column.__or__, map(has, trigram_query(rule.pattern)))


def _locate(text: Column, matches: Column, rule: Rule, place: int) -> Column:
    """Spans of the matches that are long enough, from the lengths of the matches and of the text between them."""
    pattern = F.lit(rule.pattern)
    long_enough = lambda m: F.length(F.regexp_extract(m, rule.pattern, rule.group) if rule.group else m) >= rule.least
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(matches)), matches, lambda gap, m: F.struct(
        F.length(gap).alias("gap"), F.length(m).alias("size"), long_enough(m).alias("keep")))

    def step(state: Column, s: Column) -> Column:
        first = state["at"] + s["gap"]
        last = first + s["size"]
        span = F.struct(first.alias("first"), F.lit(place).alias("place"), last.alias("last"))
        return F.struct(last.alias("at"), F.when(s["keep"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(steps, start, step, lambda s: s["spans"])).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` as a struct ``row``, its text without nulls, and ``spans``: all matches sorted by start, then rule.

    A span has the code point positions ``first`` and ``last`` (exclusive) and the place of its rule in ``rules``.
    Keeping the input in one struct lets it have columns of any name.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    entries = rows.select("*", F.lower("text").alias("folded")).select("row", "text", index_entry(F.col("folded"), rules).alias("entry"))
    none = F.array().cast("array<string>")
    matched = entries.select("row", "text", *[
        F.when(may_match(F.col("entry"), r), F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))).otherwise(none).alias(r.kind)
        for r in rules])
    spans = [_locate(F.col("text"), F.col(r.kind), r, i) for i, r in enumerate(rules)]
    return matched.select("row", "text", F.array_sort(F.concat(*spans)).alias("spans"))


def without_secrets(docs: DataFrame, rules: list[Rule] = RULES, mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other columns, texts and rows stay as they are."""
    text = F.col("text")

    def step(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, s["first"] - state["at"])
        new = s["first"] >= state["at"]
        return F.struct(F.greatest(state["at"], s["last"]).alias("at"),
                        F.when(new, F.concat(state["out"], kept, F.lit(mask))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, rest)).otherwise(F.col("row.text"))
    found = find_secrets(docs, rules).select("row", clean.alias("clean"))
    return found.select(*[F.col("clean" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns])


def _listed(spans: Column, rules: list[Rule]) -> Column:
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["place"]], s["first"], s["last"])), ",")


def job_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and a checksum of the base kinds, and all spans as ``kind:start:end``.

    A null text is empty.  Spans of different kinds may overlap; those of one kind do not.
    """
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text")).select("row.doc_id", "spans")

    def count(place: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["place"] == place)).cast("bigint")

    counts = [count(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)]
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(_listed(base, RULES), 256).alias("base_sha256"), _listed(F.col("spans"), RULES).alias("spans"))
