"""Statement chunks: offsets, the stated length examples, and chunks that reassemble to the redacted text."""

from __future__ import annotations

import pytest

from tidewater.functions.pii import redact
from tidewater.plans import mail


@pytest.mark.parametrize("length, chunks", [(0, 0), (3850, 1), (3851, 2), (4000, 2), (7701, 3)])
def test_chunk_counts(spark, length, chunks):
    df = spark.createDataFrame([(1, "x" * length)], "id long, t string")
    assert mail.chunk_text(df, "t").count() == chunks


def test_chunks_of_statements(spark, data_root):
    root = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{root}/mail_documents.parquet")
    enr = mail.job_parse_enrichments(spark, root)
    ids = {r.document_id for r in enr.filter("parse_ok AND document_type = 'statement'").collect()}
    texts = {r.id: r.redacted_text for r in redact(docs.filter("length(raw_text) > 0").select("id", "raw_text"),
                                                   "raw_text").collect() if r.id in ids}
    expected = {(i, n, s, t[s:s + 4000]) for i, t in texts.items() for n, s in enumerate(range(0, len(t), 3850))}
    got = {tuple(r) for r in mail.job_statement_chunks(spark, root).collect()}
    assert got == expected and len(got) > 0
    for i, t in texts.items():
        parts = sorted((r for r in got if r[0] == i), key=lambda r: r[1])
        rebuilt = "".join(p[3][: 3850] if k + 1 < len(parts) else p[3] for k, p in enumerate(parts))
        assert rebuilt == t


def test_enrichment_requests_redact_then_cut(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/mail_documents.parquet")
    ok = docs.filter("extraction_status = 'complete'").select("id", "raw_text")
    redacted = {r.id: r.redacted_text for r in redact(ok, "raw_text").collect()}
    texts = {r.id: r.raw_text for r in ok.collect()}
    expected = {i: (t[:6000], min(len(t), 6000), len(t) > 6000) for i, t in redacted.items()
                if texts[i] is not None and texts[i].strip()}
    got = {r.id: (r.text, r.chars_sent, r.was_truncated) for r in mail.job_enrichment_requests(spark, small_dir).collect()}
    assert got == expected and any(v[2] for v in got.values())
