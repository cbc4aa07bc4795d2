"""Jobs that keep tables between runs: a later run takes only what is new, and the tables equal a rebuild."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidewater.plans import features, football, mail, season, weather
from tidewater.sources.buckets import BucketedTables
from tidewater.sources.standing import StandingTables
from tidewater.streaming import weather_marts
from tidewater.streaming.refresh import DatePartitionedRefresh


def _rows(df, cols=None):
    return sorted(map(tuple, df.select(*(cols or df.columns)).collect()), key=str)


def test_standing_tables_skip_incomplete_versions(spark, tmp_path):
    tables = StandingTables(spark, str(tmp_path))
    assert tables.read("t") is None
    first = tables.write("t", spark.range(2))
    tables.write("t", tables.read("t").union(spark.range(5, 6)))
    broken = tmp_path / "t" / "0000000002"  # a run that died before it was complete
    broken.mkdir()
    assert _rows(tables.read("t")) == [(0,), (1,), (5,)] and first.count() == 2
    assert tables.write("t", spark.range(0)).count() == 0


def test_a_change_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    tables = BucketedTables(spark, str(tmp_path), "id", buckets=8)
    assert tables.read("t") is None
    rows = spark.range(100).withColumn("v", F.lit("old"))
    tables.change("t", rows, lambda *_: None)
    old = tables.read("t")
    files = set(old.inputFiles())
    one = spark.createDataFrame([(7, "new", 1.5)], "id long, v string, extra double")
    seen = []

    def merge(kept, batch):
        seen.append(kept.count())
        return kept.where("id <> 7").unionByName(batch, allowMissingColumns=True)

    new = tables.change("t", one, merge)
    assert 0 < seen[0] < 40 and len({f.rsplit("/", 2)[1] for f in set(new.inputFiles()) - files}) == 1
    assert _rows(new) == sorted([(i, "old", None) for i in range(100) if i != 7] + [(7, "new", 1.5)], key=str)
    assert old.count() == 100  # a reader of the older state is not disturbed
    assert tables.change("t", one.limit(0), lambda kept, _: kept).count() == 100
    assert tables.change("t", new, lambda kept, _: kept.limit(0)).count() == 0 and tables.read("t").columns == ["id", "v", "extra"]


def test_a_refresh_parses_only_new_documents_and_touched_plays(spark, tiny_dir, tmp_path, monkeypatch):
    docs, teams = spark.read.parquet(f"{tiny_dir}/sport_docs.parquet"), spark.read.parquet(f"{tiny_dir}/sport_teams.parquet")
    football.refresh_play_facts(spark, docs, teams, str(tmp_path))
    stat = docs.where("kind = 'stat'").orderBy("doc_url").limit(1)
    later = stat.withColumns({"fetched_at": F.col("fetched_at") + F.expr("interval 9 days"),
                              "body": F.regexp_replace("body", '"displayValue": ?"[^"]*"', '"displayValue": "77"')})
    every = docs.unionByName(later)
    parsed, whole = [], football._parsed_plays

    def counted(some):
        parsed.append(some.where("kind = 'play'").count())
        return whole(some)

    monkeypatch.setattr(football, "_parsed_plays", counted)
    refreshed = football.refresh_play_facts(spark, every, teams, str(tmp_path))
    assert len(parsed) == 2 and parsed[0] == 0 and 0 < parsed[1] <= 3
    for name, df in football.build_play_facts(every, teams).items():
        assert _rows(refreshed[name], df.columns) == _rows(df), name


def test_season_loaded_in_parts_equals_one_load(spark, tiny_dir, tmp_path):
    teams = spark.read.parquet(f"{tiny_dir}/sport_teams.parquet")
    docs = spark.read.parquet(f"{tiny_dir}/sport_docs.parquet").unionByName(spark.read.parquet(f"{tiny_dir}/sport_updates.parquet"))
    assert season.league_id(season.LEAGUES, "Pro") == 2 and season.league_id(season.LEAGUES, "none") is None
    excluded = season.excluded_statistics(season.STATISTIC_FLAGS)
    assert excluded == ["attempts"]
    late = F.xxhash64("doc_url") % 3 == 0
    for batch in (docs.filter(~late), docs.filter(late), docs):  # the last run finds nothing new
        season.load_games(spark, batch, teams, str(tmp_path / "parts"), 2, excluded)
    season.load_games(spark, docs, teams, str(tmp_path / "whole"), 2, excluded)
    parts, whole = (StandingTables(spark, str(tmp_path / name)) for name in ("parts", "whole"))
    assert _rows(parts.read("events"), whole.read("events").columns) == _rows(whole.read("events"))
    parts, whole = (BucketedTables(spark, str(tmp_path / name), "play_id") for name in ("parts", "whole"))
    for name in ("plays", "participants", "statistics"):
        cols = whole.read(name).columns
        assert _rows(parts.read(name), cols) == _rows(whole.read(name), cols), name
    assert whole.read("statistics").filter("stat_key = 'attempts'").isEmpty()
    report = season.season_report(spark, str(tmp_path / "parts"), 2024, 1, 18)
    plays = football.play_table(docs, teams).groupBy("event_id").count()
    assert _rows(report.select("event_id", "plays")) == _rows(
        report.select("event_id").join(plays, "event_id", "left").select("event_id", F.coalesce("count", F.lit(0))))


def test_jobs_resume_from_their_folder(spark, tiny_dir, tmp_path):
    jobs = [football.job_play_ingest, football.job_salary_ingest, mail.job_parse_enrichments, mail.job_parse_transactions,
            mail.job_text_postings]
    for i, job in enumerate(jobs):
        first = job(spark, tiny_dir, folder=str(tmp_path / str(i)))
        before = _rows(first)
        again = job(spark, tiny_dir, folder=str(tmp_path / str(i)))
        assert _rows(again, first.columns) == before == _rows(first), job.__name__


def test_late_files_are_refreshed(spark, tmp_path):
    files = spark.createDataFrame([("a", "2025-01-03", 1.0), ("b", "2025-01-01", 2.0), ("c", None, 4.0)],
                                  "file string, modified string, v double")

    def points(f):
        return f.select(F.lit("2025-01-01").cast("date").alias("date"), "file", "v").distinct()

    keeper = DatePartitionedRefresh(spark, str(tmp_path), points, lambda p: p.groupBy("date").agg(F.sum("v").alias("v")),
                                    lambda: F.try_to_timestamp("modified"), "file")
    keeper.refresh(files.filter("file = 'a'"))
    keeper.refresh(files)  # b is older than what was read before, c has no time
    keeper.refresh(files)
    assert [r.v for r in keeper.read().collect()] == [7.0]


def _message(offset: int, day: int, hour: int, pressure: float):
    """An invented observation of one location in message form."""
    time = dt.datetime(2025, 1, day, hour)
    value = {"location_id": "x", "observation_time": time.strftime("%Y-%m-%dT%H:%M"), "data_resolution": "15min",
             "ingested_at": "2025-01-01T00:00:00Z", "pressure_msl": pressure}
    return (weather.TOPIC_OBSERVATIONS, b"x", json.dumps(value).encode(), 0, offset, dt.datetime(2025, 2, 1))


def test_marts_after_a_gap_equal_a_rebuild(spark, tmp_path):
    schema = "topic string, key binary, value binary, partition int, offset long, timestamp timestamp"
    locations = spark.createDataFrame([("x", "X", 0.0, 0.0, "UTC", "home")],
                                      "location_id string, name string, latitude double, longitude double, timezone string, context string")
    late = [_message(0, 1, 22, 1000.0), _message(1, 1, 23, 1003.0)]
    batches = [[_message(2, 6, 0, 1017.0), _message(3, 6, 1, 1020.0), _message(4, 9, 5, 1001.0)], late, [_message(5, 12, 0, 990.0)]]
    folder = str(tmp_path / "marts")
    assert weather_marts.read_mart(spark, folder, "alerts", locations).count() == 0
    for i, rows in enumerate(batches):
        weather_marts.refresh_batch(spark, spark.createDataFrame(rows, schema), folder, locations, i)
    every = spark.createDataFrame([r for b in batches for r in b], schema)
    whole = weather.combined_hourly(weather.current_observations(every), weather.current_air_quality(every))
    cols = ["hour", "pressure_change_1h", "pressure_change_3h"]
    kept = weather_marts.read_mart(spark, folder, "combined", locations)
    assert _rows(kept, cols) == _rows(whole, cols)
    assert weather_marts.read_mart(spark, folder, "alerts", locations).count() == weather.weather_alerts(whole).count()


def test_evaluation_equals_plain_arithmetic(spark):
    rows = [("a", 1.0, 2.0), ("a", 2.0, 2.0), ("a", 6.0, 5.0), ("b", 1.0, 1.0)]
    got = {r.model: r for r in features.evaluate(spark.createDataFrame(rows, "model string, actual double, prediction double")).collect()}
    assert abs(got["a"].r2 - (1 - 2 / 14)) < 1e-12 and abs(got["a"].rmse - (2 / 3) ** 0.5) < 1e-12
    assert got["b"].r2 is None and got["b"].best and not got["a"].best
