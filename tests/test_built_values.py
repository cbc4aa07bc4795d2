"""Workout summaries, answer contexts, log rows and export files, checked value by value on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewater.plans import health, mail
from tidewater.sources.exports import METRICS_SCHEMA, owner_of, read_exports
from tidewater.sources.tables import processing_log


def test_workout_summary(spark):
    at = lambda hour, minute: dt.datetime(2025, 1, 2, hour, minute)
    workouts = [
        ("a", "watch", "ann", "Run", at(8, 10), at(9, 10), 60.0, 900.0, 5.0),  # 15 kcal a minute: still a run
        ("a", "slow", "ann", "Run", at(10, 20), at(11, 20), 60.0, 600.0, 5.0),  # 10 kcal a minute: a hike
        ("a", "mill", "ann", "Walk", at(12, 0), at(13, 0), 60.0, 100.0, None),  # the treadmill's own sum, up to the adjusted end
        ("a", "copy", "ann", "Walk", at(12, 0), at(13, 0), 60.0, 100.0, None),  # the same start without a treadmill
    ]
    ws = spark.createDataFrame(workouts, "source_file string, workout_id string, person string, workout_type string, start_time timestamp_ntz, end_time timestamp_ntz, "
                                         "duration_mins double, calories double, intensity double")
    ends = spark.createDataFrame([("mill", at(12, 30)), ("slow", None)], "workout_id string, updated_end_time timestamp_ntz")
    sources = spark.createDataFrame([("watch", "Ann's Apple Watch Ultra", 1.0), ("mill", "iFIT Treadmill", 240.0), ("mill", "Apple Watch", 9.0)],
                                    "workout_id string, data_source string, total_kcal double")
    found = {r["workout_id"]: r for r in health.workout_summary(ws, ends, sources).collect()}
    assert set(found) == {"watch", "slow", "mill"}
    assert [found[i]["workout_type"] for i in ("watch", "slow", "mill")] == ["Run", "Hiking", "Walk"]
    assert [found[i]["data_source"] for i in ("watch", "slow", "mill")] == ["Apple Watch", None, "iFIT"]
    assert [found[i]["calories_per_minute"] for i in ("watch", "slow", "mill")] == [15.0, 10.0, 8.0]
    assert (found["mill"]["workout_end"], found["mill"]["duration_mins"], found["slow"]["workout_end"]) == (at(12, 30), 30.0, at(11, 20))


def test_answer_context(spark):
    results = spark.createDataFrame([(1, 2, 20), (1, 1, 10), (1, 11, 10), (2, 1, 30)], "query_id long, rank int, document_id long")
    staged = spark.createDataFrame(
        [(10, "bill", "Pier Power", dt.date(2025, 1, 5), "January power.", [("due", "12.50"), ("late", None)], True), (20, None, None, None, None, [], None)],
        "id long, document_type string, sender string, document_date date, summary string, dollar_amounts array<struct<label:string,value:string>>, action_required boolean")
    found = {r["query_id"]: (r["result_count"], r["context"].split("\n")) for r in mail.answer_context(results, staged).collect()}
    assert found[1][0] == 2 and found[2][0] == 1
    assert found[1][1][0] == "[1] bill from Pier Power dated 2025-01-05. January power. Amounts: due: $12.50; late. Action required: yes."
    assert found[1][1][1] == "[2] unknown from Unknown Sender dated unknown date.  Amounts: none. Action required: no."


def test_processing_log(spark):
    outcomes = spark.createDataFrame([("7", "intake", "admitted", None, 1)], "document_id string, stage string, status string, message string, more int")
    (row,) = processing_log(outcomes, "run-1", "2025-01-02 03:04:05").collect()
    assert tuple(row) == (7, "intake", "admitted", None, "run-1", dt.datetime(2025, 1, 2, 3, 4, 5))
    assert processing_log(outcomes, "run-1").where("logged_ts IS NOT NULL").count() == 1


@pytest.mark.parametrize("folder", ["landed", "landed (new) 1+1"])
def test_export_files(spark, tmp_path, folder):
    place = tmp_path / folder / "metrics" / "json" / "ann"
    place.mkdir(parents=True)
    (place / "day.json").write_text(json.dumps({"data": {"metrics": [{"name": "step_count", "data": [{"date": "2025-01-02 08:00:00 -0500", "qty": 12}]}]}}, indent=1))
    (row,) = read_exports(spark, str(tmp_path / folder), METRICS_SCHEMA).withColumn("person", owner_of(F.col("_ab_source_file_url"))).collect()
    assert row["_ab_source_file_url"] == "metrics/json/ann/day.json" and row["person"] == "ann"
    assert row["data"]["metrics"][0]["data"][0]["qty"] == 12.0
    assert dt.datetime.strptime(row["_ab_source_file_last_modified"], "%Y-%m-%d %H:%M:%S %z")


def test_invalid_replies_are_logged_once(spark, tmp_path):
    reply = "document_id long, chunk_no int, kind string, model_used string, response_text string, input_tokens int, output_tokens int, responded_ts timestamp"
    rows = [(i, None, "enrichment", "m", text, 1, 1, dt.datetime(2025, 1, 1)) for i, text in enumerate(["{}", "sorry", "[]"])]
    for _ in range(2):
        spark.createDataFrame(rows, reply).write.mode("overwrite").parquet(f"{tmp_path}/mail_responses.parquet")
        table = mail.job_parse_enrichments(spark, str(tmp_path), folder=str(tmp_path / "kept"))
        assert {r["document_id"]: r["parse_ok"] for r in table.collect()} == {r[0]: r[4] == "{}" for r in rows}
        logged = sorted(r["document_id"] for r in spark.read.parquet(f"{tmp_path}/kept/processing_log").collect())
        assert logged == [r[0] for r in rows if r[4] != "{}"]
        rows = [*rows, (7, None, "enrichment", "m", "no", 1, 1, dt.datetime(2025, 1, 2))]
