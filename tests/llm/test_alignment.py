"""Tokenizer alignment against a plain comparison of token ends, on texts made up for the test."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from tidewater.llm import alignment

TEXTS = ["The cat sat on the mat.", "  two  blanks\n\nand lines ", "Straße, œuvre, 日本語 and 🙂🙂", "", None, "x", "<|endoftext|> <s> plain text",
         "The cat sat on the mat.", "\t", "ﬁne ligature", "a" * 5000, "nul \x00 byte"]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def token_ends(ids, sizes):
    end, found = 0, []
    for i in ids:
        end += int(sizes[i])
        found.append(end)
    return found


def test_documents_match_a_plain_version(spark, folder):
    pair = alignment.TokenizerPair(*alignment.read_pair(folder))
    want, counts = {}, Counter()
    for i, text in enumerate(TEXTS):
        a, b = (ids.tolist() for ids in pair.encode([text or ""])[0])
        a_ends, b_ends = token_ends(a, pair.sizes[0]), token_ends(b, pair.sizes[1])
        links, groups, x, y = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            p, q = a_ends.index(end) + 1, b_ends.index(end) + 1
            links.append((a[p - 1], b[q - 1]))
            groups.append(f"{','.join(map(str, a[x:p]))}|{','.join(map(str, b[y:q]))}")
            x, y = p, q
        counts.update(links)
        want[i] = (a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    rows = {r["doc_id"]: r for r in alignment.aligned_documents(spark, docs, folder).collect()}
    assert len(rows) == len(TEXTS)
    for i, (a, b, links, digest) in want.items():
        r = rows[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(a), len(b), len(links), len(links)), TEXTS[i]
        assert r["groups_sha256"] == digest
        assert r["n_best"] == sum(counts[p] == best[p[1]] for p in links)
        assert r["count_sum"] == sum(counts[p] for p in links)
    assert rows[0]["n_a"] > 0 and rows[3]["n_a"] == rows[4]["n_a"] == 0


def test_overlaps_are_all_pairs_that_share_bytes(spark, folder):
    pair = alignment.TokenizerPair(*alignment.read_pair(folder))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    found = {(r["doc_id"], r["a_place"], r["b_place"], r["together"]) for r in alignment.token_overlaps(spark, docs, folder).collect()}
    want = set()
    for i, text in enumerate(TEXTS):
        a, b = pair.encode([text or ""])[0]
        a_ends, b_ends = token_ends(a, pair.sizes[0]), token_ends(b, pair.sizes[1])
        for x, (s, e) in enumerate(zip([0, *a_ends], a_ends)):
            want |= {(i, x, y, e == f) for y, (t, f) in enumerate(zip([0, *b_ends], b_ends)) if s < f and t < e}
    assert found == want


def test_ids_are_those_of_the_tokenizer_file(folder):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL_FILE))
    whole.encode_special_tokens = True
    pair = alignment.TokenizerPair(*alignment.read_pair(folder))
    for text in filter(None, TEXTS):
        ids = pair.encode([text])[0][0].tolist()
        assert ids in ([], whole.encode(f" {text}", add_special_tokens=False).ids)


def test_slices_keep_order_and_bound_size(monkeypatch):
    monkeypatch.setattr(alignment, "SLICE_CHARS", 10)
    texts = ["abc", None, "defgh", "x" * 50, "", "yz"]
    cuts = list(alignment.slices(texts))
    assert [i for a, b in cuts for i in range(a, b)] == list(range(6)) and (3, 4) in cuts


def test_no_documents(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.aligned_documents(spark, docs, folder).count() == 0
