"""Strict JSON and HTML entities, on texts made up for the test."""

from __future__ import annotations

import datetime as dt
import html
import json

import pytest
from pyspark.sql import functions as F

from tidewater.functions.entities import decode_entities
from tidewater.functions.jsontext import one_array, one_object
from tidewater.plans import mail, weather
from tidewater.plans.football import clean_text

OBJECT = '{"location_id":"pier","data_resolution":"hourly","observation_time":"2025-01-02T03:00","temperature_2m":4.5}'


@pytest.mark.parametrize("value, ok", [
    (OBJECT, True), (f" {OBJECT}\n", True), (f"{OBJECT} thanks", False), (OBJECT + OBJECT, False), (f"{OBJECT},{OBJECT}", False),
    (OBJECT.replace('"', "'"), False), (f"[{OBJECT}]", False), (f"{OBJECT}]", False), (OBJECT[:-1], False), ("", False), ("7", False)])
def test_only_whole_objects_are_messages(spark, value, ok):
    rows = spark.createDataFrame([(weather.TOPIC_OBSERVATIONS, bytearray(value.encode()), 0, 1)], "topic string, value binary, partition int, offset long")
    valid, rejected = weather.decode_messages(rows, "observations")
    assert valid.count() == int(ok)
    assert [r["reason"] for r in rejected.collect()] == ([] if ok else ["invalid_json"])


def replies(spark, kind, texts):
    return spark.createDataFrame([(i, 0, kind, "m", t, 1, 2, dt.datetime(2025, 1, 1)) for i, t in enumerate(texts)],
                                 "document_id long, chunk_no int, kind string, model_used string, response_text string, input_tokens int, "
                                 "output_tokens int, responded_ts timestamp")


def test_enrichments_need_one_object(spark):
    texts = ['{"document_type":"x"}', '```json\n{"document_type":"x"}\n```', "{'document_type':'x'}", '{"document_type":"x"} thanks', None]
    found = {r["document_id"]: (r["parse_ok"], r["document_type"]) for r in mail.parse_enrichments(replies(spark, "enrichment", texts)).collect()}
    assert found == {0: (True, "x"), 1: (True, "x"), 2: (False, None), 3: (False, None), 4: (False, None)}


def test_transactions_need_one_array(spark):
    item = '{"date":"2025-01-05","payee":"Pier Cafe","amount":4.50,"type":"debit"}'
    rows = replies(spark, "transactions", [f"[{item}]", f"[{item}] done", f"[7,{item}]", item, "[]"])
    assert {(r["document_id"], r["position"], str(r["amount"])) for r in mail.parse_transactions(rows).collect()} == {(0, 0, "4.50"), (2, 1, "4.50")}
    assert {r["document_id"] for r in mail.transaction_reply_errors(rows).collect()} == {1, 3}


def test_one_object_and_one_array_agree_with_json(spark):
    texts = ['{"a":"x"}', '{"a":"x","b":[1,{}]}', '{"a":"x"}]', "{}", "[]", '["x",1]', '["x"],["y"]', "null", '{"a":"x",}', "[1,]"]
    schema = spark.createDataFrame([], "a string").schema
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, is_object, is_array in df.select("t", one_object(F.col("t"), schema).isNotNull(), one_array(F.col("t")).isNotNull()).collect():
        try:
            value = json.loads(text)
        except ValueError:
            value = None
        assert (is_object, is_array) == (isinstance(value, dict), isinstance(value, list)), text


def test_entities_are_decoded_once(spark):
    texts = ["O&#8217;Neil &eacute;t&eacute; &#x27;x&#X27;", "&amp;lt; &lt; &amp;amp;", "AT&T; &nosuch; & &#; &", "&nbsp;a&#0;", "&hearts;&#128578;", "plain", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in df.select(decode_entities(F.col("t"))).collect()]
    assert found == [html.unescape(t) if t and "&#0;" not in t else t and t.replace("&nbsp;", "\xa0") for t in texts]
    cell = spark.createDataFrame([("<b>Jos&eacute;</b>&nbsp;\n&#8211; QB",)], "t string").select(clean_text(F.col("t"))).first()[0]
    assert cell == "José – QB"
