"""Archived responses replayed into the observation table, on messages and responses made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from tidewater.plans import weather


def test_the_latest_row_counts_wherever_it_comes_from(spark):
    def message(offset, hour, ingested, value):
        text = {"location_id": "pier", "data_resolution": "hourly", "observation_time": f"2025-01-02T{hour:02}:00", "temperature_2m": value}
        return weather.TOPIC_OBSERVATIONS, json.dumps(text | ({"ingested_at": ingested} if ingested else {})).encode(), 0, offset

    def response(fetched_hour, temperatures, times=("2025-01-02T00:00", "2025-01-02T01:00", "2025-01-02T02:00", "bad")):
        return "pier", "weather", dt.datetime(2025, 1, 3, fetched_hour), json.dumps({"hourly": {"time": times, "temperature_2m": temperatures}})

    messages = [message(1, 0, "2025-01-03T05:00:00Z", 1.0), message(2, 1, "2025-01-03T09:00:00Z", 2.0), message(3, 1, "2025-01-03T09:00:00Z", None),
                message(4, 4, None, 3.0)]
    responses = [response(6, [10.0, 11.0, 12.0]), response(9, [20.0, 21.0]), response(9, [30.0, 31.0]), response(2, [7.0, 8.0], ["2025-01-02T05:00"] * 2),
                 ("gone", *response(9, [1.0])[1:])]
    streamed = spark.createDataFrame(messages, "topic string, value binary, partition int, offset long")
    archived = spark.createDataFrame(responses, "location_id string, kind string, fetched_at timestamp, body string")
    places = spark.createDataFrame([("pier", "Pier", None)], "location_id string, name string, context string")
    found = {r["observation_time"].hour: (r["origin"], r["temperature_2m"]) for r in weather.replay_archive(
        streamed, archived, places, "observations").collect()}
    # 0: the archive is newer; of two fetches at once the greater body; 1: a tie goes to the stream's last message, NULL
    # included; 2: a gap, and the newest response has no value there; 4: only an undated message; 5: the later place
    assert found == {0: ("archive", 30.0), 1: ("stream", None), 2: ("archive", None), 4: ("stream", 3.0), 5: ("archive", 8.0)}
