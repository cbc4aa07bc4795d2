"""A player's form before a slate against plain sums, on games and salaries made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from tidewater.plans.slates import player_form


def test_form_counts_only_games_before_the_slate(spark):
    rng, start = random.Random(4), dt.datetime(2025, 1, 1, 18)
    events = {e: start + dt.timedelta(days=rng.randint(0, 9), hours=rng.choice([0, 3])) for e in range(1, 13)} | {99: None}
    plays = [(10 * e + i, e) for e in events for i in range(3)]
    stats = [(p, str(a), rng.choice(["statistics", "statistics", "playstatistics"]), "rushing", key, rng.choice([" 3 ", "-1.5", "7", "n/a", "NaN", None]))
             for p, _ in plays for a in (5, 6, "unknown") for key in ("yards", "tries") if rng.random() < 0.7]
    salaries = [(start.date() + dt.timedelta(days=d), a, s) for d in (0, 1, 4, 9, 30) for a, s in ((5, 100), (5, 300), (6, None), (7, 1), (None, 2))]
    found = {tuple(r)[:4]: tuple(r)[4:] for r in player_form(
        spark.createDataFrame(salaries, "slate_date date, player_id long, salary int"),
        spark.createDataFrame(stats, "play_id long, athlete_id string, stat_type string, category string, stat_key string, stat_value string"),
        spark.createDataFrame(plays, "play_id long, event_id long"),
        spark.createDataFrame(list(events.items()), "event_id long, game_date timestamp")).collect()}
    sums = defaultdict(lambda: defaultdict(float))
    for play, athlete, kind, category, key, value in stats:
        if kind == "statistics" and value not in ("n/a", "NaN", None) and athlete != "unknown":
            sums[int(athlete), category, key][play // 10] += float(value)
    want = {}
    for slate in {s[0] for s in salaries}:
        for (athlete, category, key), games in sums.items():
            past = [games[e] for e in sorted(games, key=lambda e: (str(events[e]), e)) if events[e] and events[e].date() < slate]
            if past:
                want[slate, athlete, category, key] = (len(past), sum(past), sum(past[-3:]), 300 if athlete == 5 else None)
    assert found == want and len(want) > 10
