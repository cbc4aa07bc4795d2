"""Full-text postings against a brute-force Python tokenizer; search ranking on built documents."""

from __future__ import annotations

from collections import Counter

import regex

from tidewater.plans import mail

TERM = regex.compile(r"[\p{L}\p{N}]+")


def test_postings_match_brute_force(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/mail_documents.parquet").select("id", "raw_text").toPandas()
    stops = set(mail.STOP_WORDS)
    expected = {}
    for r in docs.itertuples():
        if not r.raw_text:
            continue
        for term, n in Counter(t for t in TERM.findall(r.raw_text.lower()) if t not in stops).items():
            expected[(term, r.id)] = n
    got = {(r.term, r.document_id): r.tf for r in mail.job_text_postings(spark, small_dir).collect()}
    assert got == expected
    assert {"the", "and", "of", "to", "a", "in", "is", "for"} <= stops


def test_keyword_search_rules(spark):
    postings = mail.text_postings(spark.createDataFrame([
        (1, "Water bill for the house, water usage high"),
        (2, "Electric bill"),
        (3, "Water notice"),
        (4, "Percent 100% sure"),
    ], "id long, raw_text string"))
    stg = spark.createDataFrame([
        (1, "City Water", "Water bill", "2025-01-05"), (2, "Power Co", "bill", "2025-01-06"),
        (3, "City Water", "notice", "2025-01-07"), (4, "Misc_Sender", "odd 100% case", "2025-01-01"),
    ], "id long, sender string, summary string, document_date string").selectExpr(
        "id", "sender", "summary", "CAST(document_date AS DATE) AS document_date")
    queries = spark.createDataFrame([(10, "water bill"), (11, "CITY WATER"), (12, "100%"), (13, "c_sender")],
                                    "query_id long, query string")
    got = {}
    for r in mail.keyword_search(postings, stg, queries).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.document_id, r.score))
    assert sorted(got[10]) == [(1, 1, 3)]  # every term in the postings; tf summed over terms
    assert sorted(got[11]) == [(1, 1, 2), (2, 3, 1)]  # substring of the sender; score from term matches
    assert sorted(got[12]) == [(1, 4, 1)]  # '%' is literal
    assert sorted(got[13]) == [(1, 4, 0)]  # '_' is literal, no term match gives score 0


def test_refresh_postings_redoes_changed_documents_only(spark):
    before = spark.createDataFrame([(1, "alpha beta"), (2, "gamma gamma"), (3, "delta")], "id long, raw_text string")
    after = spark.createDataFrame([(1, "alpha beta"), (2, "gamma epsilon"), (4, "zeta")], "id long, raw_text string")
    refreshed = mail.refresh_postings(mail.text_postings(before), after, mail.text_digests(before))
    rebuilt = mail.text_postings(after)
    kept_removed = refreshed.filter("document_id = 3")
    # document 3 vanished from the source but its postings are only dropped when it is reprocessed
    assert sorted(map(tuple, refreshed.subtract(kept_removed).collect())) == sorted(map(tuple, rebuilt.collect()))


def test_common_terms_bring_no_documents(spark):
    n = 60
    postings = spark.createDataFrame([(t, i, 2) for i in range(n) for t in (f"own{i}", "shared")], "term string, document_id long, tf int")
    stg = spark.createDataFrame([(i, "Pier", "Bill.", None) for i in range(n)], "id long, sender string, summary string, document_date date")
    queries = spark.createDataFrame([(i, f"own{i} shared") for i in range(n)], "query_id long, query string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = mail.keyword_search(postings, stg, queries)
        assert sorted(map(tuple, found.collect())) == [(i, 1, i, 4) for i in range(n)]
        nodes, most = [found._jdf.queryExecution().executedPlan()], 0
        while nodes:
            node = nodes.pop()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
            if "Join" in node.nodeName():
                most = max(most, node.metrics().apply("numOutputRows").value())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert 0 < most < n * n / 4, "a common term brings every document to every query"
