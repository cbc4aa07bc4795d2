"""Mail jobs against plain SQL over the test tables (amount lists compared by count and total)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tidewater.plans import mail, mail_sql


def _amounts_summary(df):
    total = F.aggregate("dollar_amounts", F.lit(0).cast("decimal(22,2)"),
                        lambda a, x: (a + F.coalesce(x["value"], F.lit(0))).cast("decimal(22,2)"))
    return df.withColumn("n_amounts", F.size("dollar_amounts")).withColumn(
        "amount_total", F.when(F.col("dollar_amounts").isNotNull(), total)).drop("dollar_amounts")


_SQL_SUMMARY = """SELECT * EXCLUDE (dollar_amounts), len(dollar_amounts) AS n_amounts,
    CASE WHEN dollar_amounts IS NOT NULL THEN CAST(coalesce(list_sum(list_transform(dollar_amounts,
        lambda x: coalesce(x.value, 0))), 0) AS DECIMAL(22, 2)) END AS amount_total FROM ({})"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["enrichments", "stage", "senders", "inbox", "transactions", "assemble", "route",
                                  "payees"])
def test_matches_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    if name == "enrichments":
        assert_same(_amounts_summary(mail.job_parse_enrichments(spark, root)), root,
                    _SQL_SUMMARY.format(mail_sql.PARSE_ENRICHMENTS_SQL))
    elif name == "stage":
        assert_same(_amounts_summary(mail.job_stage_mail(spark, root)), root, _SQL_SUMMARY.format(mail_sql.STAGE_MAIL_SQL))
    elif name == "senders":
        assert_same(mail.job_sender_rollup(spark, root), root, mail_sql.SENDER_ROLLUP_SQL)
    elif name == "inbox":
        assert_same(mail.job_action_inbox(spark, root), root, mail_sql.ACTION_INBOX_SQL)
    elif name == "transactions":
        assert_same(mail.job_parse_transactions(spark, root), root, mail_sql.PARSE_TRANSACTIONS_SQL)
    elif name == "assemble":
        assert_same(mail.job_assemble_text(spark, root), root, mail_sql.ASSEMBLE_TEXT_SQL)
    elif name == "route":
        assert_same(mail.job_route_extraction(spark, root), root, mail_sql.ROUTE_EXTRACTION_SQL)
    else:
        assert_same(mail.job_payee_totals(spark, root), root, mail_sql.PAYEE_TOTALS_SQL)


def test_mistyped_reply_fields_cost_only_themselves(spark):
    """Replies made up for the test."""
    from tidewater.plans import mail

    replies = ['{"document_type": "bill", "action_required": "yes", "dollar_amounts": [{"label": "due", "value": "n/a"}]}', "no JSON"]
    rows = [(i, "enrichment", "m", t, 5, 6, dt.datetime(2025, 1, 1)) for i, t in enumerate(replies)]
    got = mail.parse_enrichments(spark.createDataFrame(
        rows, "document_id long, kind string, model_used string, response_text string, input_tokens int, output_tokens int, responded_ts timestamp"))
    good, bad = sorted(got.collect(), key=lambda r: r.document_id)
    assert good.parse_ok and good.action_required and good.dollar_amounts[0].value is None and good.tokens_used == 11
    assert not bad.parse_ok and bad.tokens_used is None and bad.dollar_amounts is None
