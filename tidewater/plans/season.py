"""Load a season's games into standing tables as feed documents land, and report what each game has.

Events, plays, participants and statistics live from run to run below one folder, next to the documents they came
from.  A run adds the documents it has not seen, recomputes the plays that these touch and rewrites only the buckets that
hold those plays, so the tables always equal a rebuild from every document so far.
"""

from __future__ import annotations

from collections.abc import Sequence
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.merge import replace_groups, replace_keys, unseen
from tidewater.plans import football
from tidewater.session import state_folder
from tidewater.sources.buckets import BucketedTables
from tidewater.sources.standing import StandingTables
from tidewater.sources.tables import path_exists, read_table

DOCUMENT_KEY = ["doc_url", "fetched_at", "digest"]
UID_PREFIX = "s:20~l:28~e:"  # sport and league of the feed, for events that carry no uid

# Leagues (id, slug, abbreviation, name) and the statistics to keep (key, yes or no); unlisted keys are kept.
LEAGUES = ((4, "pro", "PF", "Pro Football"), (2, "second", "PRO", "Second League"))
STATISTIC_FLAGS = (("attempts", "no"), ("yards", "Y"))


def league_id(leagues: Sequence[tuple], league: str) -> int | None:
    """The lowest id of the leagues whose slug, abbreviation or name is ``league``, in any case."""
    wanted = league.lower()
    return min((row[0] for row in leagues if wanted in [str(text).lower() for text in row[1:]]), default=None)


def excluded_statistics(flags: Sequence[tuple]) -> list[str]:
    """The listed statistics whose flag does not say yes."""
    return [key for key, include in flags if str(include).strip().lower() not in football.TRUE_TEXT]


def load_games(spark: SparkSession, landed: DataFrame, teams: DataFrame, folder: str, league: int | None,
               excluded: Sequence[str] = ()) -> None:
    """Bring newly landed documents into the standing tables; documents seen before change nothing.

    The documents are stored last, so a run that dies is repeated in full.
    """
    tables, by_play, store = StandingTables(spark, folder), BucketedTables(spark, folder, "play_id"), f"{folder}/documents"
    landed = landed.select("doc_url", "kind", "fetched_at", "body").withColumn("digest", F.md5("body")).distinct()
    docs = landed
    if path_exists(spark, store):
        kept = spark.read.schema(landed.schema).parquet(store)
        work = f"{folder}/landed/{uuid.uuid4().hex}"
        unseen(landed, kept, DOCUMENT_KEY).select(landed.columns).write.parquet(work)
        landed = spark.read.parquet(work)
        if landed.isEmpty():
            return
        docs = kept.unionByName(landed)
    references, touched = football.add_references(spark, landed, folder)

    events = football.events_with_uid(docs, teams)
    uid = F.coalesce(football.blank_to_null(F.trim("uid")), F.concat(F.lit(UID_PREFIX), F.col("event_id")))
    events = events.withColumns({"uid": uid, "league_id": F.lit(league).cast("bigint")})
    known = tables.read("events")
    tables.write("events", events if known is None else replace_keys(known, events, ["event_id"]))

    mine = football.documents_of(docs, references, touched)
    plays = football.normalize_plays(football.chosen_plays(mine).join(touched, "play_id", "left_semi"), teams)
    participants = football.play_participants(plays)
    statistics = football.play_stats(participants, mine).filter(~F.col("stat_key").isin(list(excluded)))

    def merge(kept: DataFrame, batch: DataFrame) -> DataFrame:
        return replace_groups(kept, batch, touched, "play_id")

    by_play.change("plays", plays.select(*football.PLAY_COLUMNS), merge, touched)
    by_play.change("participants", participants.select(*football.PARTICIPANT_COLUMNS), merge, touched)
    by_play.change("statistics", statistics, merge, touched)
    landed.write.mode("append").parquet(store)


def season_report(spark: SparkSession, folder: str, season: int, week_from: int, week_to: int) -> DataFrame:
    """One row per regular-season game of those weeks, with the number of its plays, participants and statistics."""
    by_play = BucketedTables(spark, folder, "play_id")
    events = StandingTables(spark, folder).read("events").filter(
        (F.col("season") == season) & (F.col("season_slug") == "regular") & F.col("week").between(week_from, week_to))

    def per_play(name: str) -> DataFrame:
        return by_play.read(name).groupBy("play_id").agg(F.count(F.lit(1)).alias(name))

    games = by_play.read("plays").select("play_id", "event_id").join(per_play("participants"), "play_id", "left").join(
        per_play("statistics"), "play_id", "left").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("participants").alias("participants"), F.sum("statistics").alias("statistics"))
    return events.join(games, "event_id", "left").select(
        "event_id", "uid", "league_id", "week", "status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("plays", "participants", "statistics")])


def job_season_load(spark, root, season: int = football.DEFAULT_SEASON, week_from: int = 1, week_to: int = 18,
                    league: str = "pro", leagues: Sequence[tuple] = LEAGUES, flags: Sequence[tuple] = STATISTIC_FLAGS,
                    folder: str | None = None) -> DataFrame:
    """Load the landed documents, then the later batch on top of the tables that the first load left."""
    folder = folder or state_folder(spark, "season-games", f"{root.rstrip('/')}@{league}{leagues}{flags}")
    for batch in ("sport_docs", "sport_updates"):
        load_games(spark, read_table(spark, root, batch), read_table(spark, root, "sport_teams"), folder,
                   league_id(leagues, league), excluded_statistics(flags))
    return season_report(spark, folder, season, week_from, week_to)
