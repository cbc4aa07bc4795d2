"""Players as of a slate: the weekly board of status, depth-chart rank and injuries, and their form in the games before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.merge import latest_per_key
from tidewater.plans import football
from tidewater.session import state_folder
from tidewater.sources.standing import StandingTables
from tidewater.sources.tables import read_table

BOARD_COLUMNS = ["slate_date", "source_file", "salary_key", "roster_position", "position", "player_name", "team", "salary",
                 "avg_points", "in_active_pool", "depth_rank", "injury_status"]


def _name_key(name: Column) -> Column:
    return F.lower(F.trim(name))


def latest_slates(days: DataFrame, reports: DataFrame, out: str) -> DataFrame:
    """For each (team, slate_date) of ``days``, the latest slate of the team's ``reports`` up to that day, as ``out``.

    Both sides are merged by team and date and read in order, so days and slates are never paired with each other.
    """
    wanted = days.select("team", "slate_date", F.lit(None).cast("date").alias("_slate"))
    given = reports.select("team", "slate_date", F.col("slate_date").alias("_slate"))
    so_far = F.max("_slate").over(Window.partitionBy("team").orderBy("slate_date"))
    return wanted.unionByName(given).filter("team IS NOT NULL AND slate_date IS NOT NULL").distinct().withColumn(
        out, so_far).filter("_slate IS NULL").select("team", "slate_date", out)


def player_board(salaries: DataFrame, profiles: DataFrame, pool: DataFrame, depth: DataFrame, injuries: DataFrame,
                 teams: DataFrame) -> DataFrame:
    """One row per salary row.

    Players go by their profile's name, else by the name in the salary file.  Depth charts and injury reports count as of
    the team's latest slate up to the salary's slate; names match trimmed and in any case.
    """
    names = profiles.select(F.col("athlete_id").alias("player_id"), football.blank_to_null(F.col("display_name")).alias("_profile_name"))
    active = pool.select(F.col("athlete_id").alias("player_id"), F.lit(True).alias("_active")).distinct()
    clubs = teams.groupBy(F.lower("abbreviation").alias("_abbreviation")).agg(F.min_by("display_name", "team_id").alias("team"))
    board = salaries.join(names, "player_id", "left").join(active, "player_id", "left").join(
        clubs, F.lower("team_abbrev") == F.col("_abbreviation"), "left")
    board = board.withColumns({
        "player_name": F.coalesce("_profile_name", "name"),
        "in_active_pool": F.coalesce("_active", F.lit(False)),
    }).withColumn("_key", _name_key(F.col("player_name")))

    days = board.select("team", "slate_date").distinct()
    ranks = depth.groupBy("team", F.col("slate_date").alias("_depth_slate"), _name_key(F.col("player_name")).alias("_key")).agg(
        F.min("depth_rank").alias("depth_rank"))
    statuses = injuries.groupBy("team", F.col("slate_date").alias("_injury_slate"), _name_key(F.col("player_name")).alias("_key")).agg(
        F.nullif(F.array_join(F.array_sort(F.collect_set("status")), ", "), F.lit("")).alias("injury_status"))
    as_of = latest_slates(days, depth, "_depth_slate").join(
        latest_slates(days, injuries, "_injury_slate"), ["team", "slate_date"])
    return board.join(as_of, ["team", "slate_date"], "left").join(ranks, ["team", "_depth_slate", "_key"], "left").join(
        statuses, ["team", "_injury_slate", "_key"], "left").select(*BOARD_COLUMNS)


def player_form(salaries: DataFrame, stats: DataFrame, plays: DataFrame, events: DataFrame) -> DataFrame:
    """Each statistic of every salaried player over the games before the slate: all of them, and the last three.

    A game counts from the day after its UTC date on.  Only values that are finite decimal numbers count, summed over the
    game's plays.  Sums run along each player's games once, and each slate takes those of the last game before it.
    """
    listed = salaries.where("player_id IS NOT NULL AND slate_date IS NOT NULL").groupBy("slate_date", "player_id").agg(F.max("salary").alias("salary"))
    text = F.trim("stat_value")
    values = stats.where((F.col("stat_type") == "statistics") & text.rlike(football.NUMBER_TEXT)).select(
        "play_id", F.col("athlete_id").try_cast("bigint").alias("player_id"), "category", "stat_key", text.cast("double").alias("value"))
    games = values.where(F.abs("value") < float("inf")).join(plays.select("play_id", "event_id"), "play_id").groupBy(
        "player_id", "category", "stat_key", "event_id").agg(F.sum("value").alias("value"))
    dated = games.join(events.where("game_date IS NOT NULL").select("event_id", "game_date", F.to_date("game_date").alias("day")), "event_id")
    order = Window.partitionBy("player_id", "category", "stat_key").orderBy("game_date", "event_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    running = dated.select(
        "player_id", "category", "stat_key", "day", F.lead("day").over(order).alias("next_day"), F.count("value").over(so_far).alias("games"),
        F.sum("value").over(so_far).alias("total"), F.sum("value").over(order.rowsBetween(-2, 0)).alias("last_three_total"))
    latest = (F.col("slate_date") > F.col("day")) & (F.col("next_day").isNull() | (F.col("slate_date") <= F.col("next_day")))
    return listed.join(running, "player_id").where(latest).select(
        "slate_date", "player_id", "category", "stat_key", "games", "total", "last_three_total", "salary")


def job_player_form(spark: SparkSession, root: str, as_of: str = "2025-01-15") -> DataFrame:
    """Form of every salaried player, from all landed feed documents and salary files."""
    teams = read_table(spark, root, "sport_teams")
    docs = read_table(spark, root, "sport_docs").unionByName(read_table(spark, root, "sport_updates"))
    lines = read_table(spark, root, "salary_lines").unionByName(read_table(spark, root, "salary_drops"))
    plays = football.normalize_plays(football.chosen_plays(docs), teams)
    stats = football.play_stats(football.play_participants(plays), docs)
    return player_form(football.parse_salary_lines(lines, as_of)[0], stats, plays, football.game_events(docs, teams))


def job_slate_player_board(spark: SparkSession, root: str, as_of: str = "2025-01-15", folder: str | None = None) -> DataFrame:
    """Bring in new salary files, store depth charts, injuries and the player pool, and join them to the board."""
    folder = folder or state_folder(spark, "slates", f"{root.rstrip('/')}@{as_of}")
    teams, tables = read_table(spark, root, "sport_teams"), StandingTables(spark, folder)
    lines = read_table(spark, root, "salary_lines").unionByName(read_table(spark, root, "salary_drops"))
    salaries = football.ingest_salary_inbox(spark, lines, folder, as_of)
    docs = read_table(spark, root, "sport_docs").unionByName(read_table(spark, root, "sport_updates")).filter(
        F.col("kind").isin("athlete", "injury_html", "depth_html"))
    docs = latest_per_key(docs, ["doc_url"], ["fetched_at", "body"])
    profiles = tables.write("profiles", football.athlete_profiles(docs, teams))
    return player_board(
        salaries, profiles, tables.write("player_pool", football.active_player_pool(profiles, teams)),
        tables.write("depth_charts", football.depth_charts(docs, teams)),
        tables.write("injuries", football.injury_reports(docs, teams)), teams)
