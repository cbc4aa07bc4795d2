"""The player board, weather at workouts, and correlations, against plain restatements."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from pyspark.sql import functions as F

from tidewater.functions.pii import redact
from tidewater.operators import stats
from tidewater.operators.neighbours import nearest
from tidewater.plans import mail, slates, weather_health

D = dt.date


def test_player_board(spark):
    teams = spark.createDataFrame([(1, "1", "KAT", "Katho Herons"), (2, "2", "REN", "Rendu Gulls")],
                                  "team_id long, feed_id string, abbreviation string, display_name string")
    salaries = spark.createDataFrame([
        (D(2024, 10, 10), "a", "7", 7, "Old Name", "QB", "QB", "kat"), (D(2024, 10, 1), "b", "7", 7, "Old Name", "QB", "QB", "KAT"),
        (D(2024, 10, 10), "a", "Bo", None, "Bo", "WR", "WR", None), (D(2024, 10, 20), "c", "8", 8, " bo zed", None, None, "KAT"),
    ], "slate_date date, source_file string, salary_key string, player_id long, name string, roster_position string, "
       "position string, team_abbrev string").withColumns({"salary": F.lit(1), "avg_points": F.lit(2)})
    profiles = spark.createDataFrame([(7, "Ana Uto"), (8, " ")], "athlete_id long, display_name string")
    pool = spark.createDataFrame([(7,)], "athlete_id long")
    depth = spark.createDataFrame([
        (D(2024, 10, 5), "Katho Herons", 3, "ANA UTO"), (D(2024, 10, 5), "Katho Herons", 2, "Ana Uto "),
        (D(2024, 10, 15), "Katho Herons", 1, "Bo Zed"), (D(2024, 10, 9), "Rendu Gulls", 1, "Ana Uto"),
    ], "slate_date date, team string, depth_rank int, player_name string")
    injuries = spark.createDataFrame([
        (D(2024, 10, 10), "Katho Herons", "Ana Uto", "Out"), (D(2024, 10, 10), "Katho Herons", "ana uto", "Doubtful"),
        (D(2024, 10, 10), "Katho Herons", "ana uto", "Out"), (D(2024, 10, 10), "Katho Herons", "Bo Zed", None),
    ], "slate_date date, team string, player_name string, status string")
    got = {(r.source_file, r.salary_key): (r.player_name, r.team, r.in_active_pool, r.depth_rank, r.injury_status)
           for r in slates.player_board(salaries, profiles, pool, depth, injuries, teams).collect()}
    assert got == {
        ("a", "7"): ("Ana Uto", "Katho Herons", True, 2, "Doubtful, Out"),
        ("b", "7"): ("Ana Uto", "Katho Herons", True, None, None),
        ("a", "Bo"): ("Bo", None, False, None, None),
        ("c", "8"): (" bo zed", "Katho Herons", False, 1, None),
    }


def test_workout_conditions(spark, data_root):
    root = f"{data_root}/sf0.1"
    got = weather_health.job_workout_conditions(spark, root).toPandas()
    hours = {}
    combined = weather_health._combined(spark, root).select("location_id", "hour", "us_aqi").toPandas()
    places = {r.location_id: (r.latitude, r.longitude) for r in spark.read.parquet(f"{root}/weather_locations.parquet").collect()}
    for r in combined.itertuples():
        hours.setdefault(r.hour, []).append(r.location_id)
    routes = {}
    for f in spark.read.parquet(f"{root}/workout_exports.parquet").orderBy("_ab_source_file_url").toLocalIterator():
        for w in f.data.workouts or []:
            points = [(p.latitude, p.longitude) for p in w.route or [] if p.latitude is not None and p.longitude is not None]
            routes.setdefault(w.id, points[0] if points else None)
    assert set(got.workout_id) == {k for k, v in routes.items() if v} and got.workout_id.is_unique
    found = 0
    for r in got.itertuples():
        here = hours.get(r.start_time.floor("h"), [])
        if not here:
            assert r.location_id is None
            continue
        lat, lon = map(math.radians, routes[r.workout_id])

        def km(name):
            a, b = map(math.radians, places[name])
            return 6371 * math.acos(min(1.0, math.sin(lat) * math.sin(a) + math.cos(lat) * math.cos(a) * math.cos(lon - b)))

        assert abs(km(r.location_id) - min(map(km, here))) < 1e-3 and abs(km(r.location_id) - r.distance_km) < 1e-3
        found += 1
    assert found > 0


def test_cross_correlations(spark):
    rng = np.random.default_rng(3)
    rows = [(float(a), None if i % 7 == 0 else float(a * 2 + b), 5.0, float(b) if i % 3 else None)
            for i, (a, b) in enumerate(rng.normal(size=(60, 2)))]
    df = spark.createDataFrame(rows, "a double, b double, same double, c double")
    got = {(r.left, r.right): (r.pair_count, r.correlation) for r in stats.cross_correlations(df, ["a", "b"], ["same", "c"]).collect()}
    pandas = df.toPandas()
    for left in ("a", "b"):
        both = pandas[[left, "c"]].dropna()
        assert got[left, "c"][0] == len(both) and abs(got[left, "c"][1] - both[left].corr(both["c"])) < 1e-12
        assert got[left, "same"] == (pandas[left].count(), None)
    assert {tuple(r)[2:] for r in stats.cross_correlations(df.limit(0), ["a"], ["b", "c"]).collect()} == {(0, None)}


def test_texts_containing_a_query(spark):
    texts = ["the water bill", "water", "wat er", "", "100% off", "a", "aa bb aab", "ünïcode water"]
    queries = ["water", "wa", "a", "er b", "%", "aab", "xyz", "", "the water bill and more", "ïc"]
    t = spark.createDataFrame(list(enumerate(texts)), "document_id long, h string")
    q = spark.createDataFrame(list(enumerate(queries)), "query_id long, q string")
    got = sorted(map(tuple, mail.containing_documents(t, q).collect()))
    assert got == [(i, j) for i, wanted in enumerate(queries) for j, text in enumerate(texts) if wanted and wanted in text]


def test_equal_vectors_are_at_distance_zero(spark):
    rng = np.random.default_rng(5)
    kinds = rng.normal(size=(4, 3)) * 1000
    df = spark.createDataFrame([(i, *map(float, kinds[i % 4])) for i in range(80)], "id long, a double, b double, c double")
    for r in nearest(df, ["id"], ["a", "b", "c"], 3, rows_per_block=9).collect():
        same = [i for i in range(r.id % 4, 80, 4) if i != r.id]
        assert r.distance == 0.0 and r.nb_id == same[r.neighbour_rank - 1]


def test_parted_card_numbers_are_redacted(spark):
    # invented numbers
    texts = ["card 1234 5678-9012 3456.", "no 1234 5678 9012 34567", "no 1234  5678 9012 3456"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.redacted_text for r in redact(df, "t").collect()] == ["card [CARD REDACTED].", *texts[1:]]
