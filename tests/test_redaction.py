"""Redaction laws: no dashed SSN and no run of nine or more digits survives; e-mail addresses stay."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tidewater.functions.pii import redact
from tidewater.plans import mail

DASHED_SSN = re.compile(r"\d{3}-\d{2}-\d{4}")
LONG_RUN = re.compile(r"\d{9,}")


def test_laws_hold_on_documents(spark, data_root):
    for folder in ("sf0.1", "odd"):
        rows = mail.job_redact_pii(spark, f"{data_root}/{folder}").collect()
        assert rows
        for r in rows:
            assert not DASHED_SSN.search(r.redacted_text) and not LONG_RUN.search(r.redacted_text), r.id


def test_built_examples(spark):
    # all personal data below is made up for the test
    texts = [
        (1, "account 123456789"),
        (2, "SSN 925-20-8668 and 639-00-6142, mail ana.bee@example.com"),
        (3, "ref x١٢٣٤٥٦٧٨٩ and 12345678901234567890"),
        (4, "DOB: 04/05/1980, card 4111111111111111"),
        (5, "nothing to see"),
    ]
    df = spark.createDataFrame(texts, "id long, raw_text string")
    got = {r.id: r for r in redact(df, "raw_text").collect()}
    assert got[1].redacted_text == "account [SSN REDACTED]" and got[1].labels == ["ssn(1)"]
    assert "925-20-8668" not in got[2].redacted_text and "ana.bee@example.com" in got[2].redacted_text
    assert got[2].labels == ["ssn(2)"]
    assert not re.search(r"\d{9,}", got[3].redacted_text)
    assert got[4].redaction_count == 2 and got[4].labels == ["credit_card(1)", "dob(1)"]
    assert got[5].redaction_count == 0 and got[5].labels == [] and got[5].redacted_text == "nothing to see"
    for r in got.values():
        assert not DASHED_SSN.search(r.redacted_text)


def test_counts_add_up(spark, small_dir):
    r = mail.job_redact_pii(spark, small_dir)
    per_label = F.aggregate(F.transform("labels", lambda x: F.regexp_extract(x, r"\((\d+)\)", 1).cast("int")),
                            F.lit(0), lambda a, b: a + b)
    assert r.filter(per_label != F.col("redaction_count")).count() == 0
