"""Missing feed documents, payee spellings, recovery baselines and forest importances, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
import statistics

import pytest
from tidewater.plans import features, football, health, mail


def grams(text):
    return {text[i : i + 3] for i in range(len(text) - 2)}


def likeness(a, b):
    return 1.0 if a == b else len(grams(a) & grams(b)) / len(grams(a) | grams(b)) if min(len(a), len(b)) > 2 else 0.0


def test_payee_spellings(spark):
    payees = ["Pier Cafe"] * 5 + ["PIER  CAFÉ ", "pier caf", "pier caf", "Pier Cafes", "ab", "ab", "abc", "Corner Market #12", "corner market #1", None, " "]
    names = [" ".join(p.lower().split()) for p in payees if p and p.strip()]
    count = {n: names.count(n) for n in names}
    want = {}
    for n in count:
        likely = min((m for m in count if likeness(n, m) >= 0.7), key=lambda m: (-count[m], -len(m), m))
        want[n] = (count[n], likely, likeness(n, likely))
    found = mail.payee_spellings(spark.createDataFrame([(p,) for p in payees], "payee string")).collect()
    assert {r["spelling"]: tuple(r)[1:] for r in found} == want and len(found) == len(want)
    assert want["pier caf"][1] == "pier cafe"


def test_missing_documents(spark):
    event, other = "http://feed.test/events/5", "http://feed.test/events/6"
    plays = f"{event}/competitions/5/plays"
    ref = lambda url: {"$ref": url}
    play = {"id": "1", "participants": [{"athlete": ref("http://feed.test/athletes/9"), "statistics": ref(f"{plays}/1/statistics/0")}, {"type": "x"}]}
    docs = [
        (event, "event", 1, "{}"), (other, "event", 1, '{"id":"6"} cut'), (f"{plays}?page=1", "index", 1, json.dumps({"items": [ref(f"{plays}/9")], "pageCount": 9})),
        (f"{plays}?page=1", "index", 2, json.dumps({"items": [ref(f"{plays}/1"), ref(f"{plays}/2")], "pageCount": 3})),
        (f"{plays}/1", "play", 1, json.dumps(play)), (f"{plays}/3", "play", 1, json.dumps(play)), (f"{plays}/1/statistics/0", "stat", 1, "{}"),
    ]
    table = spark.createDataFrame([(u, k, dt.datetime(2025, 1, d), b) for u, k, d, b in docs], "doc_url string, kind string, fetched_at timestamp, body string")
    assert {tuple(r) for r in football.missing_documents(table).collect()} == {
        (f"{plays}?page=2", "index", 5, 1), (f"{plays}?page=3", "index", 5, 1), (f"{plays}/2", "play", 5, 1), ("http://feed.test/athletes/9", "athlete", None, 2)}
    assert football.missing_documents(table.limit(0)).count() == 0


def test_recovery_baselines(spark):
    rng, start = random.Random(2), dt.date(2025, 1, 1)
    days = {start + dt.timedelta(d): float(rng.randint(40, 60)) for d in rng.sample(range(80), 45)}
    flat = {start: 5.0, start + dt.timedelta(1): 5.0, start + dt.timedelta(2): 7.0}
    rows = [("a", d, "steps", v) for d, v in days.items()] + [("b", d, "steps", v) for d, v in flat.items()]
    found = {(r["person"], r["date"]): r for r in health.recovery_baselines(
        spark.createDataFrame(rows, "person string, date date, measure string, value double")).collect()}
    for d, value in days.items():
        past, r = [v for e, v in days.items() if 1 <= (d - e).days <= 28], found["a", d]
        assert r["baseline_days"] == len(past)
        assert r["baseline_mean"] == (pytest.approx(statistics.mean(past)) if past else None)
        assert r["baseline_sd"] == (pytest.approx(statistics.stdev(past)) if len(past) > 1 else None)
        usable = len(set(past)) > 1
        assert r["deviation"] == (pytest.approx((value - statistics.mean(past)) / statistics.stdev(past)) if usable else None)
    assert found["b", start + dt.timedelta(2)]["deviation"] is None and found["b", start + dt.timedelta(2)]["baseline_sd"] == 0


def test_forest_importances(spark):
    rng = random.Random(3)
    columns = [*features.FOREST_VARIANTS["knn"], features.TARGET, "split"]
    rows = [[*(rng.random() for _ in columns[:-2]), 0.0, "train"] for _ in range(60)]
    for row in rows:
        row[1], row[-2] = 4.0, 10 * row[0]
    table = spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"{c} {'string' if c == 'split' else 'double'}" for c in columns))
    found = features.forest_importances(table, trees=5).collect()
    assert len(found) == 27
    for variant, cols in features.FOREST_VARIANTS.items():
        mine = sorted((r for r in found if r["variant"] == variant), key=lambda r: r["importance_rank"])
        assert {r["feature"] for r in mine} == set(cols) and [r["importance_rank"] for r in mine] == list(range(1, len(cols) + 1))
        assert sum(r["importance"] for r in mine) == pytest.approx(1) and mine[0]["feature"] == cols[0]
        assert {r["feature"]: r["importance"] for r in mine}[cols[1]] == 0
    assert features.forest_importances(table.where("split = 'test'"), trees=5).count() == 0
