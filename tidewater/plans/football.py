"""Football and fantasy: landed feed documents, salary files and HTML pages to normalized tables.

Inputs are ``sport_docs`` (one row per fetched document: ``doc_url, kind,
fetched_at, body``), the team dimension ``sport_teams`` and the salary inbox
``salary_lines`` (one row per line of each CSV file).  Every document kind is
parsed with an explicit JSON schema inside the JVM; HTML pages are cut into
blocks, rows and cells with regular expressions and higher-order array
functions, so a page never leaves its row and no Python runs per row.

Feed references are ``{"$ref": url}``; a reference's id is the digits of the
URL's last path segment (before any query string).  Teams are referenced by
their feed id, which differs from ``team_id`` for some teams, so every team
reference is resolved through ``sport_teams.feed_id``.  The team dimension has
one row per club and does not grow with the feed; Spark broadcasts it on its
own measured size.
"""

from __future__ import annotations

from collections.abc import Callable
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.entities import decode_entities
from tidewater.functions.jsontext import one_object
from tidewater.functions.keys import surrogate_key
from tidewater.functions.timeparse import instant
from tidewater.operators.merge import intern_payloads, latest_per_key, replace_groups, replace_keys, sync_columns, unseen
from tidewater.operators.ordering import number_in_order
from tidewater.operators.quality import count_failures, quality_report
from tidewater.session import run_folder, state_folder
from tidewater.sources.buckets import BucketedTables
from tidewater.sources.standing import StandingTables
from tidewater.sources.tables import path_exists, read_table

REF = "STRUCT<`$ref`: STRING>"

EVENT_SCHEMA = (
    "id STRING, uid STRING, name STRING, shortName STRING, date STRING, attendance DOUBLE, "
    "season STRUCT<year: INT, type: INT>, week STRUCT<number: INT>, "
    "status STRUCT<type: STRUCT<name: STRING, state: STRING, detail: STRING>, displayClock: STRING>, "
    f"competitions ARRAY<STRUCT<id: STRING, venue: {REF}, competitors: ARRAY<STRUCT<homeAway: STRING, team: {REF}>>>>"
)
ATHLETE_SCHEMA = (
    "id STRING, firstName STRING, lastName STRING, fullName STRING, displayName STRING, "
    "position STRUCT<name: STRING, abbreviation: STRING>, jersey STRING, weight DOUBLE, age DOUBLE, "
    f"birthPlace STRUCT<city: STRING, state: STRING, country: STRING>, team {REF}, active STRING"
)
PLAY_SCHEMA = (
    "id STRING, sequenceNumber STRING, type STRUCT<id: STRING, text: STRING, abbreviation: STRING>, text STRING, "
    "period STRUCT<number: INT>, clock STRUCT<value: DOUBLE, displayValue: STRING>, wallclock STRING, "
    "modified STRING, homeScore INT, awayScore INT, scoringPlay STRING, scoreValue INT, statYardage INT, "
    f"team {REF}, teamParticipants ARRAY<STRUCT<type: STRING, team: {REF}>>, "
    "start STRUCT<down: INT, distance: INT, yardLine: INT, yardsToEndzone: INT>, "
    f"`end` STRUCT<down: INT, distance: INT, yardLine: INT, yardsToEndzone: INT, team: {REF}>, "
    "penalty STRUCT<yards: INT, type: STRUCT<text: STRING>, status: STRUCT<text: STRING>>, "
    f"participants ARRAY<STRUCT<type: STRING, `order`: INT, athlete: {REF}, statistics: {REF}, playStatistics: {REF}>>"
)
STAT_SCHEMA = (
    "splits STRUCT<categories: ARRAY<STRUCT<name: STRING, "
    "stats: ARRAY<STRUCT<name: STRING, displayValue: STRING, value: DOUBLE>>>>>"
)
INDEX_SCHEMA = f"items ARRAY<{REF}>, pageIndex INT, pageCount INT"

# Lenient boolean spellings of the play feed, compared lower-cased.
TRUE_TEXT = ["true", "t", "1", "yes", "y"]
FALSE_TEXT = ["false", "f", "0", "no", "n"]
# Participant roles credited to the offense and to the defense.
OFFENSE_ROLES = ["passer", "rusher", "receiver", "kicker", "punter", "returner", "holder", "snapper", "blocker", "scorer"]
DEFENSE_ROLES = ["tackler", "sackedBy", "interceptor", "forcedBy", "recoveredBy"]
# Fantasy position groups: kept as is, kicker spellings, and defense/special-teams unit spellings.
PLAIN_GROUPS = ["QB", "RB", "WR", "TE"]
KICKER_POSITIONS = ["PK", "K"]
DST_POSITIONS = ["DST", "D/ST", "DEF"]
# Normalized salary-file header names (lower case, blanks removed).
SALARY_HEADERS = {
    "position": "position", "name+id": "name_id", "name": "name", "id": "id", "rosterposition": "roster_position",
    "salary": "salary", "gameinfo": "game_info", "teamabbrev": "team_abbrev", "avgpointspergame": "avg_points",
}
PLAYER_HEADERS = ["name", "name+id", "id"]
NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

DEFAULT_SEASON = 2024
DEFAULT_SEASON_TYPE = 2
DEFAULT_AS_OF = "2025-01-01"


# --------------------------------------------------------------------------------------------
# Shared expressions
# --------------------------------------------------------------------------------------------

def ref_segment(url: Column) -> Column:
    """The last path segment of a URL, without query string or fragment."""
    return F.regexp_extract(url, r"/([^/?#]*)(?:[?#].*)?$", 1)


def ref_id(url: Column) -> Column:
    """A reference's numeric id: the last path segment if it is all digits, else NULL."""
    seg = ref_segment(url)
    return F.when(seg.rlike(r"^\d+$"), seg.try_cast("bigint"))


def url_events_id(url: Column) -> Column:
    """The id in a URL's ``/events/<id>`` segment."""
    seg = F.regexp_extract(url, r"/events/(\d+)", 1)
    return F.when(seg != "", seg.try_cast("bigint"))


def lenient_bool(text: Column) -> Column:
    """``true t 1 yes y`` / ``false f 0 no n`` in any case (JSON booleans arrive as text); else NULL."""
    t = F.lower(F.trim(text))
    return F.when(t.isin(TRUE_TEXT), F.lit(True)).when(t.isin(FALSE_TEXT), F.lit(False))


def blank_to_null(col: Column) -> Column:
    return F.when(F.length(F.trim(col)) > 0, col)


def clean_text(col: Column) -> Column:
    """HTML cell text: tags removed, entities decoded, blank runs collapsed, ends trimmed."""
    text = decode_entities(F.regexp_replace(col, r"<[^>]*>", " "))
    return F.regexp_replace(F.regexp_replace(text, r"(?U)\s+", " "), r"^ | $", "")


def latest_docs(docs: DataFrame, kind: str) -> DataFrame:
    """Documents of one kind, the latest fetch of each URL; of equally late ones, the one with the greatest body."""
    return latest_per_key(docs.filter(F.col("kind") == kind), ["doc_url"], ["fetched_at", "body"])


def _team_ids(teams: DataFrame, prefix: str) -> DataFrame:
    return teams.select(F.col("feed_id").alias(f"{prefix}_feed"), F.col("team_id").alias(f"{prefix}_team_id"))


def resolve_team(df: DataFrame, url: Column, out_col: str, teams: DataFrame) -> DataFrame:
    """Add ``out_col``: the team_id whose feed_id is the id of the team reference ``url`` (NULL if none)."""
    tag = f"_{out_col}"
    joined = df.withColumn(f"{tag}_ref", ref_segment(url)).join(
        _team_ids(teams, tag), F.col(f"{tag}_ref") == F.col(f"{tag}_feed"), "left")
    return joined.withColumnRenamed(f"{tag}_team_id", out_col).drop(f"{tag}_ref", f"{tag}_feed")


# --------------------------------------------------------------------------------------------
# Events, athletes and game selection
# --------------------------------------------------------------------------------------------

EVENT_COLUMNS = [
    "event_id", "name", "short_name", "game_date", "season", "season_slug", "week", "status", "detail", "clock",
    "attendance", "venue_id", "home_team_id", "away_team_id",
]


def game_events(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per event id from the latest fetch of each event document."""
    return events_with_uid(docs, teams).select(*EVENT_COLUMNS)


def events_with_uid(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """``game_events`` with the document's own ``uid``."""
    ev = latest_docs(docs, "event").select("doc_url", "fetched_at", F.from_json("body", EVENT_SCHEMA).alias("j"))
    j = F.col("j")
    status = F.coalesce(blank_to_null(F.col("j.status.type.name")), blank_to_null(F.col("j.status.type.state")), F.lit("UNKNOWN"))
    comp = F.get(j["competitions"], 0)
    competitors = comp["competitors"]

    def side(name: str) -> Column:
        return F.get(F.filter(competitors, lambda c: F.lower(c["homeAway"]) == name), 0)["team"]["$ref"]

    slug = F.when(F.col("j.season.type") == 1, "preseason").when(F.col("j.season.type") == 2, "regular").when(
        F.col("j.season.type") == 3, "postseason")
    flat = ev.select(
        F.coalesce(F.when(j["id"].rlike(r"^\d+$"), j["id"].try_cast("bigint")), ref_id(F.col("doc_url"))).alias("event_id"),
        j["uid"].alias("uid"), j["name"].alias("name"),
        F.coalesce(blank_to_null(j["shortName"]), j["name"]).alias("short_name"),
        instant(j["date"]).alias("game_date"),
        F.col("j.season.year").alias("season"),
        slug.alias("season_slug"),
        F.col("j.week.number").alias("week"),
        status.alias("status"),
        F.coalesce(blank_to_null(F.col("j.status.type.detail")), status).alias("detail"),
        F.coalesce(blank_to_null(F.col("j.status.displayClock")), F.lit("0:00")).alias("clock"),
        j["attendance"].cast("int").alias("attendance"),
        ref_id(comp["venue"]["$ref"]).alias("venue_id"),
        side("home").alias("_home_ref"),
        side("away").alias("_away_ref"),
        "fetched_at", "doc_url",
    ).filter(F.col("event_id").isNotNull())
    flat = latest_per_key(flat, ["event_id"], ["fetched_at", "doc_url"])
    flat = resolve_team(flat, F.col("_home_ref"), "home_team_id", teams)
    flat = resolve_team(flat, F.col("_away_ref"), "away_team_id", teams)
    return flat.select(*EVENT_COLUMNS, "uid")


def athlete_profiles(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """One profile row per athlete id; missing text is empty, ``active`` defaults to true."""
    ath = latest_docs(docs, "athlete").select("doc_url", "fetched_at", F.from_json("body", ATHLETE_SCHEMA).alias("j"))
    j = F.col("j")

    def text(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))

    place = F.concat_ws(", ", *[blank_to_null(F.col(f"j.birthPlace.{p}")) for p in ("city", "state", "country")])
    flat = ath.select(
        F.coalesce(F.when(j["id"].rlike(r"^\d+$"), j["id"].try_cast("bigint")), ref_id(F.col("doc_url"))).alias("athlete_id"),
        text(j["firstName"]).alias("first_name"),
        text(j["lastName"]).alias("last_name"),
        text(j["fullName"]).alias("full_name"),
        text(j["displayName"]).alias("display_name"),
        text(F.col("j.position.name")).alias("position_name"),
        text(F.col("j.position.abbreviation")).alias("position_abbr"),
        text(j["jersey"]).alias("jersey"),
        F.coalesce(lenient_bool(j["active"]), F.lit(True)).alias("active"),
        j["weight"].cast("int").alias("weight"),
        j["age"].cast("int").alias("age"),
        place.alias("birth_place"),
        j["team"]["$ref"].alias("_team_ref"),
        "fetched_at", "doc_url",
    ).filter(F.col("athlete_id").isNotNull())
    flat = latest_per_key(flat, ["athlete_id"], ["fetched_at", "doc_url"])
    flat = resolve_team(flat, F.col("_team_ref"), "team_id", teams)
    return flat.select(
        "athlete_id", "first_name", "last_name", "full_name", "display_name", "position_name", "position_abbr",
        "jersey", "active", "weight", "age", "birth_place", "team_id",
    )


def select_games(
    events: DataFrame,
    season: int = DEFAULT_SEASON,
    season_type: int = DEFAULT_SEASON_TYPE,
    week_from: int = 1,
    week_to: int = 18,
    limit: int | None = None,
) -> DataFrame:
    """Event ids of a season type and inclusive week range, numbered in (week, event_id) order.

    With ``limit`` only the first games are kept (a top-k, planned as one
    bounded sort).  Without it the ordinals come from a distributed sort and
    per-partition offsets, so no single task sees every game.
    """
    season_type_of = F.when(F.col("season_slug") == "preseason", 1).when(F.col("season_slug") == "regular", 2).when(
        F.col("season_slug") == "postseason", 3)
    chosen = events.filter(
        (F.col("season") == season) & (season_type_of == season_type)
        & F.col("week").between(week_from, week_to)
    ).groupBy("event_id").agg(F.min("week").alias("week"))
    if limit is not None:
        top = chosen.orderBy("week", "event_id").limit(limit)
        return top.select(F.row_number().over(Window.orderBy("week", "event_id")).cast("int").alias("ordinal"),
                          "event_id", "week")
    return number_in_order(chosen, ["week", "event_id"], "ordinal").select(
        F.col("ordinal").cast("int"), "event_id", "week")


# --------------------------------------------------------------------------------------------
# Plays, participants and statistics
# --------------------------------------------------------------------------------------------

def _parsed_plays(docs: DataFrame) -> DataFrame:
    """Play documents with a non-empty id, parsed; every fetch kept."""
    plays = docs.filter(F.col("kind") == "play").select(
        "doc_url", "fetched_at", "body", F.from_json("body", PLAY_SCHEMA).alias("j"))
    return plays.filter(F.length(F.trim(F.col("j.id"))) > 0).withColumn(
        "modified", instant(F.col("j.modified")))


def chosen_plays(docs: DataFrame) -> DataFrame:
    """Per play id, the document with the latest ``modified``, then the latest fetch."""
    plays = _parsed_plays(docs).withColumn(
        "play_id", F.when(F.col("j.id").rlike(r"^\d+$"), F.col("j.id").try_cast("bigint")))
    return latest_per_key(plays.filter(F.col("play_id").isNotNull()), ["play_id"], ["modified", "fetched_at", "doc_url", "body"])


def _last_team_of(parts: Column, kind: str) -> Column:
    return F.try_element_at(F.filter(parts, lambda p: F.lower(p["type"]) == kind), F.lit(-1))["team"]["$ref"]


def normalize_plays(chosen: DataFrame, teams: DataFrame) -> DataFrame:
    """The typed play table from the chosen play documents (keeps the parsed document as ``j``)."""
    j = F.col("j")
    seq = j["sequenceNumber"]
    flat = chosen.select(
        "play_id",
        url_events_id(F.col("doc_url")).alias("event_id"),
        F.when(seq.rlike(r"^\d+$"), seq.try_cast("bigint")).alias("sequence_number"),
        F.col("j.type.text").alias("play_type"),
        j["text"].alias("text"),
        F.col("j.period.number").alias("period"),
        F.col("j.clock.value").alias("clock_seconds"),
        instant(j["wallclock"]).alias("wallclock"),
        "modified",
        j["homeScore"].alias("home_score"),
        j["awayScore"].alias("away_score"),
        lenient_bool(j["scoringPlay"]).alias("scoring_play"),
        j["scoreValue"].alias("score_value"),
        j["statYardage"].alias("stat_yardage"),
        j["team"]["$ref"].alias("team_ref"),
        _last_team_of(j["teamParticipants"], "offense").alias("_off_ref"),
        _last_team_of(j["teamParticipants"], "defense").alias("_def_ref"),
        "j", "doc_url", "fetched_at", "body",
    )
    flat = resolve_team(flat, F.col("team_ref"), "team_id", teams)
    flat = resolve_team(flat, F.col("_off_ref"), "offense_team_id", teams)
    flat = resolve_team(flat, F.col("_def_ref"), "defense_team_id", teams)
    return flat.drop("_off_ref", "_def_ref")


PLAY_COLUMNS = [
    "play_id", "event_id", "sequence_number", "play_type", "text", "period", "clock_seconds", "wallclock", "modified",
    "home_score", "away_score", "scoring_play", "score_value", "stat_yardage", "team_id", "offense_team_id",
    "defense_team_id",
]


def play_table(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """The play table: one typed row per play id."""
    return normalize_plays(chosen_plays(docs), teams).select(*PLAY_COLUMNS)


def upsert_plays(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Last-write-wins upsert of play rows by play id: the newer ``modified`` wins, of equal ones the batch."""
    rows = batch.withColumn("_new", F.lit(1)).unionByName(current.withColumn("_new", F.lit(0)))
    return latest_per_key(rows, ["play_id"], ["modified", "_new"]).drop("_new")


def play_payloads(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(play_id, modified, payload_hash)`` per play version and the payload table keyed by hash.

    Every play document counts; a play id comes from the body, else from its
    URL.  The same (play, modified) fetched twice keeps its latest fetch.
    """
    plays = docs.filter(F.col("kind") == "play").select(
        F.coalesce(
            F.when(F.get_json_object("body", "$.id").rlike(r"^\d+$"), F.get_json_object("body", "$.id").try_cast("bigint")),
            ref_id(F.col("doc_url"))).alias("play_id"),
        instant(F.get_json_object("body", "$.modified")).alias("modified"),
        "fetched_at", "doc_url", "body",
    )
    plays = latest_per_key(plays, ["play_id", "modified"], ["fetched_at", "doc_url"])
    versions, payloads = intern_payloads(plays, "body")
    return versions.select("play_id", "modified", "payload_hash"), payloads


def play_participants(plays: DataFrame) -> DataFrame:
    """One row per participant of each normalized play (``plays`` must carry ``j``)."""
    exploded = plays.select(
        "play_id", "team_id", "offense_team_id", "defense_team_id",
        F.posexplode("j.participants").alias("_pos", "p"))
    p = F.col("p")
    athlete = ref_segment(p["athlete"]["$ref"])
    role = p["type"]
    role_team = (F.when(role.isin(OFFENSE_ROLES), F.col("offense_team_id"))
                 .when(role.isin(DEFENSE_ROLES), F.col("defense_team_id"))
                 .otherwise(F.col("team_id")))
    rows = exploded.select(
        "play_id",
        F.when(athlete.rlike(r"^\d+$"), athlete).otherwise(F.lit("unknown")).alias("athlete_id"),
        role.alias("role"),
        p["order"].alias("order"),
        "team_id",
        role_team.alias("role_team_id"),
        p["statistics"]["$ref"].isNotNull().alias("has_statistics"),
        p["playStatistics"]["$ref"].isNotNull().alias("has_play_statistics"),
        p["statistics"]["$ref"].alias("statistics_ref"),
        p["playStatistics"]["$ref"].alias("play_statistics_ref"),
        "_pos",
    )
    return latest_per_key(rows, ["play_id", "athlete_id", "role", "order"], [F.col("_pos").asc()])


PARTICIPANT_COLUMNS = ["play_id", "athlete_id", "role", "order", "team_id", "role_team_id", "has_statistics",
                       "has_play_statistics"]


def stat_type_of(url: Column) -> Column:
    """``statistics`` or ``playstatistics`` from a stat reference URL."""
    kind = F.lower(F.regexp_extract(url, r"/(statistics|playStatistics|playstatistics)/", 1))
    return F.when(kind != "", kind)


def play_stats(participants: DataFrame, docs: DataFrame) -> DataFrame:
    """Explode the stat documents referenced by participants into one row per stat entry.

    The participant refs and the stat documents meet in a shuffle join on the
    document URL; both sides grow with the feed.
    """
    refs = participants.select(
        "play_id", "athlete_id", "team_id", "_pos",
        F.explode(F.array(
            F.struct(F.lit(0).alias("k"), F.col("statistics_ref").alias("url")),
            F.struct(F.lit(1).alias("k"), F.col("play_statistics_ref").alias("url")),
        )).alias("r"),
    ).select("play_id", "athlete_id", "team_id", "_pos", F.col("r.k").alias("_ref"), F.col("r.url").alias("doc_url"))
    refs = refs.filter(F.col("doc_url").isNotNull())
    stats = latest_docs(docs, "stat").select("doc_url", F.from_json("body", STAT_SCHEMA).alias("s"))
    joined = refs.join(stats, "doc_url")
    cats = joined.select("*", F.posexplode("s.splits.categories").alias("_cpos", "c"))
    entries = cats.select("*", F.posexplode("c.stats").alias("_spos", "e")).filter(F.col("e.name").isNotNull())
    rows = entries.select(
        "play_id", "athlete_id", "team_id",
        stat_type_of(F.col("doc_url")).alias("stat_type"),
        F.col("c.name").alias("category"),
        F.col("e.name").alias("stat_key"),
        F.coalesce(F.col("e.displayValue"), F.col("e.value").cast("string")).alias("stat_value"),
        "_pos", "_ref", "_cpos", "_spos",
    )
    keys = ["play_id", "athlete_id", "stat_type", "category", "stat_key"]
    order = [F.col(c).desc() for c in ("_pos", "_ref", "_cpos", "_spos")]
    return latest_per_key(rows, keys, order).select(*keys[:2], "team_id", *keys[2:], "stat_value")


def staged_plays(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Down, distance, field position, ending team and penalty fields (``plays`` must carry ``j``)."""
    j = F.col("j")

    def fold(yard: Column) -> Column:
        return F.when(yard > 50, F.lit(100) - yard).otherwise(yard)

    flat = plays.select(
        "play_id",
        F.col("j.start.down").alias("start_down"),
        F.col("j.start.distance").alias("start_distance"),
        fold(F.col("j.start.yardLine")).alias("start_yard_line"),
        F.col("j.start.yardsToEndzone").alias("yards_to_endzone"),
        F.col("j.end.down").alias("end_down"),
        F.col("j.end.distance").alias("end_distance"),
        fold(F.col("j.end.yardLine")).alias("end_yard_line"),
        F.col("j.end.team")["$ref"].alias("_end_ref"),
        F.col("j.penalty.type.text").alias("penalty_type"),
        F.col("j.penalty.status.text").alias("penalty_status"),
        F.coalesce(F.col("j.penalty.yards"), F.lit(0)).alias("penalty_yards"),
    )
    flat = resolve_team(flat, F.col("_end_ref"), "end_team_id", teams)
    return flat.select(
        "play_id", "start_down", "start_distance", "start_yard_line", "yards_to_endzone", "end_down", "end_distance",
        "end_yard_line", "end_team_id", "penalty_type", "penalty_status", "penalty_yards",
    )


FACT_KEY = ["play_id", "athlete_id", "stat_type", "category", "stat_key"]


def play_stat_facts(stats: DataFrame, plays: DataFrame) -> DataFrame:
    """Statistics joined with their plays and labelled offense or defense."""
    p = plays.select("play_id", "event_id", "offense_team_id", "period")
    joined = stats.join(p, "play_id")
    team_type = F.when(F.col("team_id") == F.col("offense_team_id"), "offense").otherwise("defense")
    return joined.select(
        surrogate_key(*FACT_KEY).alias("fact_id"),
        "play_id", "event_id", "athlete_id", "team_id", team_type.alias("team_type"),
        "stat_type", "category", "stat_key", "stat_value", "period",
    )


def participant_stat_rows(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per-athlete statistics with position, for athletes that have a profile."""
    f = facts.filter(F.col("athlete_id").rlike(r"^\d+$")).withColumn("athlete_id", F.col("athlete_id").try_cast("bigint"))
    joined = f.join(profiles.select("athlete_id", "display_name", "position_abbr"), "athlete_id")
    return joined.select(
        "fact_id", "play_id", "event_id", "athlete_id", "display_name", "position_abbr", "stat_type", "category",
        "stat_key", "stat_value",
    )


def team_stat_totals(facts: DataFrame, by_play: bool = False) -> DataFrame:
    """Numeric statistics summed per game (or play), team, side and stat; NULL team_id is its own group."""
    value = F.trim(F.col("stat_value"))
    numeric = facts.filter(value.rlike(NUMBER_TEXT)).withColumn("_v", value.cast("double")).filter(F.abs("_v") < float("inf"))
    keys = ["event_id"] + (["play_id"] if by_play else []) + ["team_id", "team_type", "stat_type", "category", "stat_key"]
    return numeric.groupBy(*keys).agg(F.sum("_v").alias("total"), F.count(F.lit(1)).alias("fact_count"))


# --------------------------------------------------------------------------------------------
# Play index pages (resolve refs) and the play-fact refresh
# --------------------------------------------------------------------------------------------

def resolve_play_refs(docs: DataFrame) -> DataFrame:
    """Distinct play references of the index pages, with whether and when the play was landed."""
    idx = docs.filter(F.col("kind") == "index").select(
        url_events_id(F.col("doc_url")).alias("event_id"),
        F.explode(F.from_json("body", INDEX_SCHEMA)["items"]).alias("item"),
    ).select("event_id", F.col("item")["$ref"].alias("play_url")).filter(F.col("play_url").isNotNull())
    refs = idx.groupBy("play_url").agg(F.min("event_id").alias("event_id"))
    landed = docs.filter(F.col("kind") == "play").groupBy(F.col("doc_url").alias("play_url")).agg(
        F.max("fetched_at").alias("fetched_at"))
    out = refs.join(landed, "play_url", "left")
    return out.select("event_id", "play_url", F.col("fetched_at").isNotNull().alias("has_doc"), "fetched_at")


def build_play_facts(docs: DataFrame, teams: DataFrame, touched: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three play fact tables, optionally only for the plays in ``touched`` (``play_id``)."""
    chosen = chosen_plays(docs)
    if touched is not None:
        chosen = chosen.join(touched, "play_id", "left_semi")
    plays = normalize_plays(chosen, teams)
    stats = play_stats(play_participants(plays), docs)
    facts = play_stat_facts(stats, plays)
    return {
        "fact_play": plays.select(*PLAY_COLUMNS),
        "fact_participant_stat": facts,
        "fact_team_stat": team_stat_totals(facts, by_play=True),
    }


def missing_documents(docs: DataFrame) -> DataFrame:
    """Feed documents that landed documents lead to but that never landed, to be fetched again.

    An event leads to the first index page of its plays, an index page to all pages of its game and to its plays, and a play
    to the athlete and statistics of each participant.  The latest fetch of each URL counts; a body that is no JSON object
    leads nowhere.  URLs are compared exactly.
    """
    latest = latest_per_key(docs, ["doc_url"], ["fetched_at", "body"]).select("doc_url", "kind", "body")
    url = F.col("doc_url")

    def led(kind: str, fields: str, leads: Column) -> DataFrame:
        parsed = latest.where(F.col("kind") == kind).select("doc_url", one_object(F.col("body"), T.StructType.fromDDL(fields)).alias("j"))
        return parsed.where("j IS NOT NULL").select(F.col("doc_url").alias("source"), F.inline(leads))

    def lead(kind: str, to: Column) -> Column:
        return F.struct(to.alias("doc_url"), F.lit(kind).alias("kind"))

    def each(parts: Column, leads: Callable[[Column], Column]) -> Column:
        return F.coalesce(F.transform(parts, leads), F.array().cast("array<struct<doc_url:string,kind:string>>"))

    first_page = F.concat(url, F.lit("/competitions/"), F.substring_index(url, "/", -1), F.lit("/plays?page=1"))
    pages = F.when(F.col("j.pageCount") >= 1, F.sequence(F.lit(1), F.col("j.pageCount")))
    of_page = F.concat(each(pages, lambda n: lead("index", F.concat(F.substring_index(url, "?", 1), F.lit("?page="), n))),
                       each(F.col("j.items"), lambda item: lead("play", item["$ref"])))
    of_play = F.flatten(F.transform("j.participants", lambda p: F.array(
        lead("athlete", p["athlete"]["$ref"]), lead("stat", p["statistics"]["$ref"]), lead("stat", p["playStatistics"]["$ref"]))))
    leads = led("event", "id STRING", F.array(lead("index", first_page))).unionByName(led("index", INDEX_SCHEMA, of_page)).unionByName(
        led("play", PLAY_SCHEMA, of_play))
    missing = leads.where("doc_url IS NOT NULL").distinct().join(latest.select("doc_url"), "doc_url", "left_anti")
    return missing.groupBy("doc_url", "kind").agg(F.count(F.lit(1)).alias("referenced_by")).select(
        "doc_url", "kind", url_events_id(F.col("doc_url")).alias("event_id"), "referenced_by")


def play_references(docs: DataFrame) -> DataFrame:
    """``(doc_url, play_id)``: the plays that each document is about, play documents and the statistics they name alike.

    Every fetch counts, so a play keeps the documents that an earlier version named.
    """
    plays = _parsed_plays(docs).withColumn("play_id", F.when(F.col("j.id").rlike(r"^\d+$"), F.col("j.id").try_cast("bigint")))
    named = F.flatten(F.transform("j.participants", lambda p: F.array(p["statistics"]["$ref"], p["playStatistics"]["$ref"])))
    urls = F.explode(F.concat(F.array("doc_url"), F.coalesce(named, F.array().cast("array<string>"))))
    return plays.where("play_id IS NOT NULL").select(urls.alias("doc_url"), "play_id").where("doc_url IS NOT NULL").distinct()


def add_references(spark: SparkSession, landed: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Parse newly landed documents into the stored index; returns the index and the ids of the plays they touch.

    The index only ever grows by new pairs.  A pair appended twice, because a run was repeated, changes nothing.
    """
    index, touched = f"{folder}/references", f"{folder}/touched/{uuid.uuid4().hex}"
    play_references(landed).write.mode("append").parquet(index)
    references = spark.read.schema("doc_url string, play_id bigint").parquet(index)
    references.join(landed.select("doc_url").distinct(), "doc_url", "left_semi").select("play_id").distinct().write.parquet(touched)
    return references, spark.read.schema("play_id bigint").parquet(touched)


def documents_of(docs: DataFrame, references: DataFrame, touched: DataFrame) -> DataFrame:
    """The documents that some plays are built from, found by reference and not by parsing any."""
    urls = references.join(touched, "play_id", "left_semi").select("doc_url").distinct()
    return docs.join(urls, "doc_url", "left_semi")


def refresh_play_facts(spark: SparkSession, docs: DataFrame, teams: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Incremental refresh of the play facts kept under ``folder``.

    The keys of all documents used so far and an index from document to play are kept beside the facts.  Only documents
    not among the keys, however old, are parsed for references; only the plays they touch are recomputed, from their own
    documents, and replace every row of those plays in the touched buckets of the three facts.  Columns new in this run's
    layout are NULL in the kept rows.  The keys are written last, so a run that dies is repeated.
    """
    tables, facts = StandingTables(spark, folder), BucketedTables(spark, folder, "play_id")
    key, done = ["doc_url", "fetched_at", "digest"], tables.read("documents")
    landed = docs.where(F.col("kind").isin("play", "stat")).withColumn("digest", F.md5("body"))
    if done is not None:
        landed = unseen(landed, done, key)
    references, touched = add_references(spark, landed, folder)

    def merge(kept: DataFrame, batch: DataFrame) -> DataFrame:
        return replace_groups(sync_columns(kept, batch.limit(0)), batch, touched, "play_id")

    batches = build_play_facts(documents_of(docs, references, touched), teams, touched)
    out = {name: facts.change(name, batch, merge, touched) for name, batch in batches.items()}
    keys = landed.select(key).distinct()
    tables.write("documents", keys if done is None else done.unionByName(keys))
    return out


# --------------------------------------------------------------------------------------------
# Salary files
# --------------------------------------------------------------------------------------------

def _csv_fields(line: Column, width: int) -> Column:
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.from_csv(line, schema)
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def _lenient_decimal(text: Column) -> Column:
    t = F.replace(F.trim(text), F.lit(","), F.lit(""))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("decimal(38,12)"))


def slate_date_of(source_file: Column, as_of: str) -> Column:
    """The slate date in a file name (``_YYYYMMDD.csv`` or ``-YYYY-MM-DD.csv``), else ``as_of``."""
    compact = F.regexp_extract(source_file, r"(\d{8})\.csv$", 1)
    dashed = F.regexp_extract(source_file, r"(\d{4}-\d{2}-\d{2})\.csv$", 1)
    return F.coalesce(
        F.when(compact != "", F.try_to_date(compact, "yyyyMMdd")),
        F.when(dashed != "", F.try_to_date(dashed, "yyyy-MM-dd")),
        F.lit(as_of).cast("date"),
    )


def parse_salary_lines(lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Typed salary rows and the names of unreadable files.

    Each file's first non-empty line is its header; header names match
    case-insensitively with blanks removed.  Lines are read as wide as the
    widest header.  A file is unreadable when its header names none of ``ID``,
    ``Name`` and ``Name + ID``.  Returns ``(rows, quarantined)`` with
    ``quarantined = (source_file, reason)``.
    """
    body = lines.filter(F.length(F.trim(F.col("line"))) > 0)
    first = body.groupBy("source_file").agg(F.min("line_no").alias("_header_no"))
    with_no = body.join(first, "source_file")
    top = with_no.filter(F.col("line_no") == F.col("_header_no"))
    width = (top.agg(F.max(F.size(F.split("line", ",")))).first()[0] or 1)
    headers = top.select(
        "source_file",
        F.transform(_csv_fields(F.col("line"), width), lambda h: F.lower(F.regexp_replace(h, r"(?U)\s+", ""))).alias("_names"),
    )
    readable = F.arrays_overlap("_names", F.array(*map(F.lit, PLAYER_HEADERS)))
    quarantined = headers.filter(~F.coalesce(readable, F.lit(False))).select(
        "source_file", F.lit("no player column in header").alias("reason"))
    data = with_no.filter(F.col("line_no") > F.col("_header_no")).join(
        headers.filter(F.coalesce(readable, F.lit(False))), "source_file").withColumn("_f", _csv_fields(F.col("line"), width))

    def field(header: str) -> Column:
        pos = F.array_position(F.col("_names"), header)
        return F.when(pos > 0, F.trim(F.element_at(F.col("_f"), pos.cast("int"))))

    raw = {out: field(h) for h, out in SALARY_HEADERS.items()}
    name_id_text = blank_to_null(raw["name_id"])
    id_text = F.when(raw["id"].rlike(r"^\d+$"), raw["id"].try_cast("bigint"))
    trailing = F.regexp_extract(name_id_text, r"\((\d+)\)\s*$", 1)
    player_id = F.coalesce(id_text, F.when(trailing != "", trailing.try_cast("bigint")))
    name = F.coalesce(blank_to_null(raw["name"]),
                      blank_to_null(F.regexp_replace(name_id_text, r"\s*\(\d+\)\s*$", "")))
    name_id = F.coalesce(
        name_id_text,
        F.when(name.isNotNull() & player_id.isNotNull(), F.format_string("%s (%d)", name, player_id)),
        name,
        F.lit("UNKNOWN"),
    )
    rows = data.select(
        slate_date_of(F.col("source_file"), as_of).alias("slate_date"),
        "source_file",
        F.coalesce(player_id.cast("string"), name_id).alias("salary_key"),
        player_id.alias("player_id"),
        name.alias("name"),
        name_id.alias("name_id"),
        raw["position"].alias("position"),
        raw["roster_position"].alias("roster_position"),
        _lenient_decimal(raw["salary"]).alias("salary"),
        raw["game_info"].alias("game_info"),
        raw["team_abbrev"].alias("team_abbrev"),
        _lenient_decimal(raw["avg_points"]).alias("avg_points"),
        "line_no",
    )
    key = ["slate_date", "source_file", "salary_key", "roster_position", "position"]
    rows = latest_per_key(rows, key, ["line_no"]).drop("line_no")
    return rows, quarantined


SALARY_KEY = ["slate_date", "source_file", "salary_key", "roster_position", "position"]


def ingest_salary_inbox(spark: SparkSession, lines: DataFrame, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Process the inbox files not processed before into the salary table kept under ``folder``.

    The table lies in buckets of the file name, so a run rewrites only the
    buckets of its new files.  The processed-file log is appended only after
    that, so a run that dies in between processes those files again on
    restart, and the keyed upsert makes that replay harmless.  Unreadable
    files are recorded by name in ``folder/quarantine`` and counted as
    processed.
    """
    tables, done_path = BucketedTables(spark, folder, "source_file"), f"{folder}/processed"
    current = tables.read("salaries")
    new_lines = lines
    if current is not None and path_exists(spark, done_path):
        new_lines = unseen(lines, spark.read.schema("source_file string").parquet(done_path), ["source_file"])
        if new_lines.isEmpty():
            return current
    rows, quarantined = parse_salary_lines(new_lines, as_of)

    def upsert(present: DataFrame, batch: DataFrame) -> DataFrame:
        both = present.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
        return latest_per_key(both, SALARY_KEY, ["_new"]).drop("_new")

    merged = tables.change("salaries", rows, upsert, keys=new_lines.select("source_file"))
    quarantined.write.mode("append").parquet(f"{folder}/quarantine")
    new_lines.select("source_file").distinct().write.mode("append").parquet(done_path)
    return merged


# --------------------------------------------------------------------------------------------
# Team names, injury pages, depth charts and stat tables
# --------------------------------------------------------------------------------------------

def _squash(col: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(col, r"(?U)\s+", " "), r"^ | $", "")


def canonical_team_names(names: DataFrame, teams: DataFrame, col: str = "raw_name") -> DataFrame:
    """Map free-text team names to the team dimension.

    Tried in order, case-insensitively: display name, abbreviation, then both
    with dots removed.  All four tries are one equi-join on (form, key); the
    best try per name wins.  Unmatched names pass through cleaned.
    """
    base = names.select(F.col(col).alias("raw_name")).distinct().withColumn("_clean", _squash(F.col("raw_name")))
    probes = base.select("raw_name", "_clean", F.explode(F.array(
        F.struct(F.lit("plain").alias("form"), F.lower("_clean").alias("key")),
        F.struct(F.lit("nodot").alias("form"), F.lower(F.replace("_clean", F.lit("."), F.lit(""))).alias("key")),
    )).alias("p")).select("raw_name", "_clean", "p.form", "p.key")
    t = teams.select("team_id", "display_name", "abbreviation")
    tries = [("plain", F.lower("display_name"), 1), ("plain", F.lower("abbreviation"), 2),
             ("nodot", F.lower(F.replace("display_name", F.lit("."), F.lit(""))), 3),
             ("nodot", F.lower(F.replace("abbreviation", F.lit("."), F.lit(""))), 4)]
    lookup = None
    for form, key, prio in tries:
        part = t.select(F.lit(form).alias("form"), key.alias("key"), F.lit(prio).alias("_prio"), "team_id",
                        F.col("display_name").alias("team_name"), "abbreviation")
        lookup = part if lookup is None else lookup.unionByName(part)
    matched = probes.join(lookup, ["form", "key"], "left")
    best = latest_per_key(matched, ["raw_name"], [F.col("_prio").asc_nulls_last(), F.col("team_id").asc()])
    return best.select(
        "raw_name",
        F.coalesce(F.col("team_name"), F.col("_clean")).alias("team_name"),
        "abbreviation",
        "team_id",
    )


def _blocks(body: Column, class_name: str) -> Column:
    """The parts of a page after each opening ``<div>`` whose class list holds ``class_name``."""
    parts = F.split(body, rf'<div[^>]*class="(?:[^"]*\s)?{class_name}(?:\s[^"]*)?"[^>]*>')
    return F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))


def _first(text: Column, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 1)


def _slate_date(url: Column) -> Column:
    return F.try_to_date(F.regexp_extract(url, r"[?&]slate=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def _with_team_names(df: DataFrame, teams: DataFrame) -> DataFrame:
    names = canonical_team_names(df.select(F.col("_team_raw").alias("raw_name")).filter("raw_name is not null"), teams)
    joined = df.join(names.select(F.col("raw_name").alias("_team_raw"), "team_name"), "_team_raw", "left")
    return joined.withColumn("team", F.coalesce(F.col("team_name"), _squash(F.col("_team_raw")))).drop("team_name")


def _null_safe_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    out = df
    names = []
    for k in keys:
        out = out.withColumn(f"_k_{k}", F.coalesce(F.col(k).cast("string"), F.lit("")))
        names.append(f"_k_{k}")
    return out, names


def injury_reports(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """Injury rows of the landed injury pages, one per slate, team, player and status."""
    pages = docs.filter(F.col("kind") == "injury_html").select(
        "doc_url", "fetched_at", _slate_date(F.col("doc_url")).alias("slate_date"),
        F.posexplode(_blocks(F.col("body"), "Table__league-injuries")).alias("_bpos", "block"))
    span = clean_text(_first(F.col("block"), r'(?s)<span[^>]*class="[^"]*injuries__teamName[^"]*"[^>]*>(.*?)</span>'))
    logo = clean_text(_first(F.col("block"), r'<img[^>]*title="([^"]*)"'))
    blocks = pages.select(
        "doc_url", "fetched_at", "slate_date", "_bpos",
        F.coalesce(blank_to_null(span), blank_to_null(logo)).alias("_team_raw"),
        F.posexplode(F.regexp_extract_all(F.col("block"), F.lit(r"(?s)<tr[^>]*>(.*?)</tr>"), 1)).alias("_rpos", "tr"),
    )

    def cell(name: str) -> Column:
        return _first(F.col("tr"), rf'(?s)<td[^>]*class="[^"]*col-{name}[^"]*"[^>]*>(.*?)</td>')

    rows = blocks.select(
        "doc_url", "fetched_at", "slate_date", "_bpos", "_rpos", "_team_raw",
        clean_text(cell("name")).alias("player_name"),
        blank_to_null(clean_text(cell("pos"))).alias("position"),
        blank_to_null(clean_text(cell("date"))).alias("estimated_return"),
        blank_to_null(clean_text(cell("stat"))).alias("status"),
        blank_to_null(_first(cell("name"), r'href="([^"]*)"')).alias("player_link"),
    ).filter(F.length("player_name") > 0)
    rows = _with_team_names(rows, teams)
    key = ["slate_date", "team", "player_name", "status", "position", "estimated_return"]
    keyed, kcols = _null_safe_keys(rows, key)
    best = latest_per_key(keyed, kcols, ["fetched_at", "doc_url", "_bpos", "_rpos"])
    return best.select("slate_date", "team", "player_name", "status", "position", "estimated_return", "player_link")


def depth_charts(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """Depth-chart order per slate, team and position group from the landed depth pages."""
    sections = docs.filter(F.col("kind") == "depth_html").select(
        "doc_url", "fetched_at", _slate_date(F.col("doc_url")).alias("slate_date"),
        F.explode(_blocks(F.col("body"), "team-depth-chart-section")).alias("section"))
    title = clean_text(_first(F.col("section"), r'(?s)<div[^>]*class="(?:[^"]*\s)?title(?:\s[^"]*)?"[^>]*>(.*?)</div>'))
    team_raw = blank_to_null(F.regexp_replace(title, r"(?i)\s*depth chart$", ""))
    groups = sections.select(
        "doc_url", "fetched_at", "slate_date", team_raw.alias("_team_raw"),
        F.explode(_blocks(F.col("section"), "position-content")).alias("block"))
    names = F.regexp_extract_all(
        F.col("block"), F.lit(r'(?s)<div[^>]*class="(?:[^"]*\s)?player-name(?:\s[^"]*)?"[^>]*>(.*?)</div>'), 1)
    players = F.filter(
        F.transform(names, lambda h: F.struct(clean_text(h).alias("name"),
                                              F.regexp_extract(h, r'href="([^"]*)"', 1).alias("href"))),
        lambda p: F.length(p["name"]) > 0)
    ranked = groups.select(
        "doc_url", "fetched_at", "slate_date", "_team_raw",
        clean_text(_first(F.col("block"), r'(?s)<div[^>]*class="[^"]*position-title[^"]*"[^>]*>(.*?)</div>'))
        .alias("position_group"),
        F.posexplode(players).alias("_pos", "p"),
    )
    slug = F.regexp_extract(F.col("p.href"), r"/players/([^/?#]+)", 1)
    rows = ranked.select(
        "doc_url", "fetched_at", "slate_date", "_team_raw", "position_group",
        (F.col("_pos") + 1).cast("int").alias("depth_rank"),
        F.col("p.name").alias("player_name"),
        F.when(slug != "", slug).alias("player_slug"),
        F.lower(F.col("p.name")).alias("join_name"),
    )
    rows = _with_team_names(rows, teams)
    key = ["slate_date", "team", "position_group", "depth_rank", "player_name"]
    keyed, kcols = _null_safe_keys(rows, key)
    best = latest_per_key(keyed, kcols, ["fetched_at", "doc_url"])
    return best.select("slate_date", "team", "position_group", "depth_rank", "player_name", "player_slug", "join_name")


def stat_tables(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Rows of named cells from each page's stats table.

    The body table of a split header/body layout is preferred, else the first
    table.  Everything about one page stays inside its row: rows and cells are
    arrays, the width is the widest non-blank row.  The non-blank cells of a
    separate header table name the columns if their count equals that width; a
    table's own header cells never do.
    """
    html = F.col(html_col)
    wrapped = _first(html, r'(?s)<div[^>]*class="[^"]*el-table__body-wrapper[^"]*"[^>]*>.*?(<table.*?</table>)')
    table = F.when(wrapped != "", wrapped).otherwise(_first(html, r"(?s)(<table.*?</table>)"))
    header_html = _first(html, r'(?s)<div[^>]*class="[^"]*el-table__header-wrapper[^"]*"[^>]*>(.*?</table>)')
    headers = F.filter(F.transform(
        F.regexp_extract_all(header_html, F.lit(r"(?s)<th[^>]*>(.*?)</th>"), 1), clean_text), lambda h: F.length(h) > 0)
    tbody = _first(table, r"(?s)<tbody[^>]*>(.*)</tbody>")
    row_src = F.when(tbody != "", tbody).otherwise(table)
    rows = F.filter(
        F.transform(F.regexp_extract_all(row_src, F.lit(r"(?s)<tr[^>]*>(.*?)</tr>"), 1),
                    lambda tr: F.transform(F.regexp_extract_all(tr, F.lit(r"(?s)<td[^>]*>(.*?)</td>"), 1), clean_text)),
        lambda r: F.exists(r, lambda c: F.length(c) > 0))
    df = pages.select(F.col(id_col).alias("page_id"), rows.alias("_rows"), headers.alias("_headers")).filter(
        F.size("_rows") > 0)
    width = F.array_max(F.transform("_rows", F.size))
    names = F.when(F.size("_headers") == width, F.col("_headers")).otherwise(
        F.transform(F.sequence(F.lit(1), width), lambda i: F.concat(F.lit("col"), i.cast("string"))))
    df = df.select("page_id", "_rows", names.alias("_names"))
    per_row = df.select("page_id", "_names", F.posexplode("_rows").alias("_r", "_cells"))
    per_cell = per_row.select("page_id", (F.col("_r") + 1).cast("int").alias("row_no"), "_cells",
                              F.posexplode("_names").alias("_c", "column_name"))
    return per_cell.select("page_id", "row_no", "column_name", F.get(F.col("_cells"), F.col("_c")).alias("cell"))


# --------------------------------------------------------------------------------------------
# Player pool and checks
# --------------------------------------------------------------------------------------------

def active_player_pool(profiles: DataFrame, teams: DataFrame, season: int = DEFAULT_SEASON,
                       season_type: int = DEFAULT_SEASON_TYPE, week: int = 1) -> DataFrame:
    """Active (or unknown), named, positioned athletes with a known team, grouped by fantasy position."""
    pos = F.upper(F.trim(F.col("position_abbr")))
    group = (F.when(pos.isin(PLAIN_GROUPS), pos).when(pos.isin(KICKER_POSITIONS), "K")
             .when(pos.isin(DST_POSITIONS), "DST").otherwise("OTHER"))
    pool = profiles.filter(
        F.coalesce(F.col("active"), F.lit(True)) & (F.length(F.trim("display_name")) > 0)
        & (F.length(F.trim("position_abbr")) > 0)
    ).join(teams.select("team_id", F.col("abbreviation").alias("team_abbreviation")), "team_id")
    return pool.select(
        "athlete_id", F.lit(season).alias("season"), F.lit(season_type).alias("season_type"), F.lit(week).alias("week"),
        "display_name", "team_abbreviation", "position_abbr", group.alias("position_group"),
        F.lit(None).cast("int").alias("depth_rank"), F.lit(None).cast("string").alias("injury_status"),
    )


def sport_quality_checks(spark: SparkSession, plays_norm: DataFrame, staged: DataFrame, participants: DataFrame,
                         salaries: DataFrame) -> DataFrame:
    """Failing row counts of the football checks; NULL never fails a range check."""
    yard = F.col("start_yard_line")
    parts = [
        count_failures(staged, {"yards_to_endzone_range": yard.isNotNull() & ((yard < 0) | (yard > 50))}),
        count_failures(plays_norm, {
            "play_id_not_null": F.col("play_id").isNull(),
            "play_team_known": F.col("team_ref").isNotNull() & F.col("team_id").isNull(),
        }),
        count_failures(salaries, {"salary_positive": F.col("salary") <= 0}),
        count_failures(
            participants.join(plays_norm.select("play_id", F.lit(True).alias("_known")), "play_id", "left"),
            {"participant_play_exists": F.col("_known").isNull()}),
    ]
    return quality_report(spark, parts)


# --------------------------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------------------------

def _docs(spark, root):
    return read_table(spark, root, "sport_docs")


def _teams(spark, root):
    return read_table(spark, root, "sport_teams")


def _plays_norm(spark, root):
    return normalize_plays(chosen_plays(_docs(spark, root)), _teams(spark, root))


def job_game_events(spark, root):
    return game_events(_docs(spark, root), _teams(spark, root))


def job_athlete_profiles(spark, root):
    return athlete_profiles(_docs(spark, root), _teams(spark, root))


def job_select_games(spark, root, season: int = DEFAULT_SEASON, season_type: int = DEFAULT_SEASON_TYPE,
                     week_from: int = 1, week_to: int = 18, limit: int | None = None):
    return select_games(job_game_events(spark, root), season, season_type, week_from, week_to, limit)


def job_resolve_play_refs(spark, root):
    return resolve_play_refs(_docs(spark, root))


def job_play_ingest(spark, root, folder: str | None = None):
    """Upsert the landed plays into the standing play table, store their payloads once, and return the table."""
    docs, folder = _docs(spark, root), folder or state_folder(spark, "plays", root)
    _, payloads = play_payloads(docs)
    BucketedTables(spark, folder, "payload_hash").change(
        "payloads", payloads, lambda stored, batch: replace_keys(stored, batch, ["payload_hash"]))
    return BucketedTables(spark, folder, "play_id").change("plays", play_table(docs, _teams(spark, root)), upsert_plays)


def job_play_payload_store(spark, root):
    """Write the payload table keyed by hash and return the play-version to hash map."""
    versions, payloads = play_payloads(_docs(spark, root))
    folder = run_folder(spark, "play_payloads")
    payloads.write.mode("overwrite").parquet(f"{folder}/payloads")
    return versions


def job_play_participants(spark, root):
    return play_participants(_plays_norm(spark, root)).select(*PARTICIPANT_COLUMNS)


def job_play_stats(spark, root):
    return play_stats(play_participants(_plays_norm(spark, root)), _docs(spark, root))


def job_staged_plays(spark, root):
    return staged_plays(_plays_norm(spark, root), _teams(spark, root))


def _facts(spark, root):
    plays = _plays_norm(spark, root)
    return play_stat_facts(play_stats(play_participants(plays), _docs(spark, root)), plays)


def job_play_stat_facts(spark, root):
    return _facts(spark, root)


def job_participant_stat_rows(spark, root):
    return participant_stat_rows(_facts(spark, root), job_athlete_profiles(spark, root))


def job_team_stat_totals(spark, root):
    return team_stat_totals(_facts(spark, root))


def job_team_stat_facts(spark, root):
    """Team statistics per play."""
    return team_stat_totals(_facts(spark, root), by_play=True).select(
        "play_id", "event_id", "team_id", "team_type", "stat_type", "category", "stat_key", "total", "fact_count")


def job_salary_ingest(spark, root, as_of: str = DEFAULT_AS_OF, folder: str | None = None):
    """Bring the files not yet processed into the standing salary table, and return the table."""
    return ingest_salary_inbox(spark, read_table(spark, root, "salary_lines"),
                               folder or state_folder(spark, "salaries", f"{root.rstrip('/')}@{as_of}"), as_of)


def team_titles(docs: DataFrame) -> DataFrame:
    """Distinct raw team titles of the injury and depth pages."""
    inj = docs.filter(F.col("kind") == "injury_html").select(F.explode(_blocks(F.col("body"), "Table__league-injuries")).alias("b"))
    inj_names = inj.select(F.explode(F.array(
        _first(F.col("b"), r'(?s)<span[^>]*class="[^"]*injuries__teamName[^"]*"[^>]*>(.*?)</span>'),
        _first(F.col("b"), r'<img[^>]*title="([^"]*)"'))).alias("raw_name"))
    dep = docs.filter(F.col("kind") == "depth_html").select(
        F.explode(_blocks(F.col("body"), "team-depth-chart-section")).alias("s"))
    dep_names = dep.select(F.regexp_replace(
        clean_text(_first(F.col("s"), r'(?s)<div[^>]*class="(?:[^"]*\s)?title(?:\s[^"]*)?"[^>]*>(.*?)</div>')),
        r"(?i)\s*depth chart$", "").alias("raw_name"))
    both = inj_names.unionByName(dep_names)
    return both.filter(F.length(F.trim("raw_name")) > 0).distinct()


def job_team_name_canonical(spark, root):
    return canonical_team_names(team_titles(_docs(spark, root)), _teams(spark, root))


def job_injury_reports(spark, root):
    return injury_reports(_docs(spark, root), _teams(spark, root))


def job_depth_charts(spark, root):
    return depth_charts(_docs(spark, root), _teams(spark, root))


def job_stat_tables(spark, root):
    return stat_tables(read_table(spark, root, "stat_pages"))


def job_active_player_pool(spark, root, season: int = DEFAULT_SEASON, season_type: int = DEFAULT_SEASON_TYPE,
                           week: int = 1):
    return active_player_pool(job_athlete_profiles(spark, root), _teams(spark, root), season, season_type, week)


def job_sport_quality_checks(spark, root, as_of: str = DEFAULT_AS_OF):
    teams = _teams(spark, root)
    plays = _plays_norm(spark, root)
    salaries, _ = parse_salary_lines(read_table(spark, root, "salary_lines"), as_of)
    return sport_quality_checks(spark, plays, staged_plays(plays, teams), play_participants(plays), salaries)
