"""Football jobs: comparisons with plain SQL over the test tables, and hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tidewater.plans import football
from tidewater.plans import football_sql as S

URL = "https://feeds.example.test/v2/sports/football/leagues/pro"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["events", "athletes", "plays", "staged", "refs", "pool", "participants", "stats",
                                  "facts", "totals", "games", "team_names", "injuries", "depth",
                                  "participant_rows"])
def test_matches_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    jobs = {
        "events": (football.job_game_events, S.GAME_EVENTS_SQL),
        "athletes": (football.job_athlete_profiles, S.ATHLETE_PROFILES_SQL),
        "plays": (lambda s, r: football.play_table(football._docs(s, r), football._teams(s, r)), S.PLAY_INGEST_SQL),
        "staged": (football.job_staged_plays, S.STAGED_PLAYS_SQL),
        "refs": (football.job_resolve_play_refs, S.RESOLVE_PLAY_REFS_SQL),
        "pool": (football.job_active_player_pool, S.ACTIVE_PLAYER_POOL_SQL),
        "participants": (football.job_play_participants, S.PLAY_PARTICIPANTS_SQL),
        "stats": (football.job_play_stats, S.PLAY_STATS_SQL),
        "facts": (lambda s, r: football.job_play_stat_facts(s, r).drop("fact_id"), S.PLAY_STAT_FACT_ROWS_SQL),
        "totals": (football.job_team_stat_totals, S.TEAM_STAT_TOTALS_SQL),
        "games": (football.job_select_games, S.SELECT_GAMES_SQL),
        "team_names": (football.job_team_name_canonical, S.TEAM_NAME_CANONICAL_SQL),
        "injuries": (football.job_injury_reports, S.INJURY_REPORTS_SQL),
        "depth": (football.job_depth_charts, S.DEPTH_CHARTS_SQL),
        "participant_rows": (lambda s, r: football.job_participant_stat_rows(s, r).drop("fact_id"),
                             S.PARTICIPANT_STAT_ROWS_SQL),
    }
    job, sql = jobs[name]
    assert_same(job(spark, root), root, sql)


def _teams(spark):
    return spark.createDataFrame(
        [(1, "1", "REN", "Rendu Gulls"), (2, "31", "KAT", "Katho Herons"), (3, "3", "N.Y", "New York Owls")],
        "team_id long, feed_id string, abbreviation string, display_name string")


def _docs(spark, rows):
    return spark.createDataFrame(
        [(u, k, dt.datetime(2024, 11, 1) + dt.timedelta(hours=h), b) for u, k, h, b in rows],
        "doc_url string, kind string, fetched_at timestamp, body string")


def _play(pid, modified, scoring, team_feed="1", seq="100", extra=""):
    return (
        f'{{"id":"{pid}","sequenceNumber":"{seq}","type":{{"text":"Rush"}},"text":"run",'
        f'"period":{{"number":2}},"clock":{{"value":61.0}},"wallclock":"2024-11-03T18:01Z",'
        f'"modified":"{modified}","homeScore":7,"awayScore":3,"scoringPlay":{scoring},"scoreValue":0,'
        f'"statYardage":4,"team":{{"$ref":"{URL}/seasons/2024/teams/{team_feed}"}},'
        f'"teamParticipants":[{{"type":"offense","team":{{"$ref":"{URL}/teams/3"}}}},'
        f'{{"type":"defense","team":{{"$ref":"{URL}/teams/31"}}}},{{"type":"offense","team":{{"$ref":"{URL}/teams/1"}}}}],'
        f'"start":{{"down":1,"distance":10,"yardLine":51,"yardsToEndzone":49}},'
        f'"end":{{"down":2,"distance":6,"yardLine":100,"team":{{"$ref":"{URL}/teams/31"}}}}{extra}}}'
    )


def test_play_choice_booleans_and_team_refs(spark):
    url = f"{URL}/events/77/competitions/77/plays/"
    docs = _docs(spark, [
        (url + "5", "play", 1, _play(5, "2024-11-03T18:02:00.000Z", '"yes"')),
        (url + "5", "play", 2, _play(5, "2024-11-03T18:01:00.000Z", '"N"')),  # older modification, later fetch
        (url + "6", "play", 1, _play(6, "2024-11-03T18:05Z", "true", team_feed="99", seq="12A")),
        (url + "7", "play", 1, _play("", "2024-11-03T18:05Z", "0")),  # empty id is skipped
    ])
    plays = {r.play_id: r for r in football.play_table(docs, _teams(spark)).collect()}
    assert set(plays) == {5, 6}
    assert plays[5].scoring_play is True and plays[5].event_id == 77
    assert plays[5].offense_team_id == 1  # the last offense entry wins
    assert plays[5].defense_team_id == 2  # feed id 31 is team 2
    assert plays[6].team_id is None and plays[6].sequence_number is None
    assert plays[6].wallclock == dt.datetime(2024, 11, 3, 18, 1)
    staged = {r.play_id: r for r in football.staged_plays(
        football.normalize_plays(football.chosen_plays(docs), _teams(spark)), _teams(spark)).collect()}
    assert staged[5].start_yard_line == 49 and staged[5].end_yard_line == 0
    assert staged[5].end_team_id == 2 and staged[5].penalty_yards == 0


def test_participants_stats_and_totals(spark):
    url = f"{URL}/events/77/competitions/77/plays/5"
    stat1 = f"{URL}/events/77/competitors/1/roster/10/statistics/0?play=5"
    stat2 = f"{URL}/events/77/competitors/1/roster/10/playStatistics/0?play=5"
    parts = (
        f',"participants":[{{"type":"rusher","order":1,"athlete":{{"$ref":"{URL}/athletes/10"}},'
        f'"statistics":{{"$ref":"{stat1}"}},"playStatistics":{{"$ref":"{stat2}"}}}},'
        f'{{"type":"tackler","order":2,"athlete":{{"$ref":"{URL}/athletes/xx"}}}},'
        f'{{"type":"tackler","order":2,"athlete":{{"$ref":"{URL}/athletes/xx"}}}}]'
    )
    stat_body = ('{"splits":{"categories":[{"name":"rushing","stats":[{"name":"yards","displayValue":"4","value":4.0},'
                 '{"name":"yards","displayValue":null,"value":5.0},{"name":null,"displayValue":"1"},'
                 '{"name":"long","displayValue":"1,004"}]}]}}')
    docs = _docs(spark, [
        (url, "play", 1, _play(5, "2024-11-03T18:02:00.000Z", "true", extra=parts)),
        (stat1, "stat", 1, stat_body),
        (stat2, "stat", 1, '{"splits":{"categories":[{"name":"general","stats":[{"name":"plays","value":1.0}]}]}}'),
    ])
    plays = football.normalize_plays(football.chosen_plays(docs), _teams(spark))
    participants = football.play_participants(plays)
    rows = participants.select(*football.PARTICIPANT_COLUMNS).orderBy("order").collect()
    assert [(r.athlete_id, r.role, r.role_team_id) for r in rows] == [("10", "rusher", 1), ("unknown", "tackler", 2)]
    stats = football.play_stats(participants, docs)
    got = {(r.stat_type, r.category, r.stat_key): r.stat_value for r in stats.collect()}
    # the later entry of a repeated name wins; a NULL displayValue falls back to the value as text
    assert got == {("statistics", "rushing", "yards"): "5.0", ("statistics", "rushing", "long"): "1,004",
                   ("playstatistics", "general", "plays"): "1.0"}
    facts = football.play_stat_facts(stats, plays)
    assert {r.team_type for r in facts.collect()} == {"offense"}
    assert facts.select("fact_id").distinct().count() == 3
    totals = {r.stat_key: (r.total, r.fact_count) for r in football.team_stat_totals(facts).collect()}
    assert totals == {"yards": (5.0, 1), "plays": (1.0, 1)}  # "1,004" is not a number


def test_canonical_team_names(spark):
    names = spark.createDataFrame([("  KATHO   HERONS. ",), ("ren",), ("NY",), ("Unknown  Club",)], "raw_name string")
    got = {r.raw_name: (r.team_name, r.abbreviation, r.team_id)
           for r in football.canonical_team_names(names, _teams(spark)).collect()}
    assert got["  KATHO   HERONS. "] == ("Katho Herons", "KAT", 2)
    assert got["ren"] == ("Rendu Gulls", "REN", 1)
    assert got["NY"] == ("New York Owls", "N.Y", 3)
    assert got["Unknown  Club"] == ("Unknown Club", None, None)


def test_injury_and_depth_pages(spark):
    injury = (
        '<html><body><div class="ResponsiveTable Table__league-injuries"><span class="injuries__teamName"> </span>'
        '<img title="Rendu Gulls"/><table><tbody><tr class="Table__TR"><td class="col-name">'
        '<a href="/player/_/id/7">Ana O&#39;Vell Jr.</a></td><td class="col-pos">WR</td><td class="col-date">Nov 25</td>'
        '<td class="col-stat">Out</td></tr><tr><td class="col-name"> </td><td class="col-pos">QB</td></tr></tbody>'
        '</table></div></body></html>')
    depth = (
        '<div class="team-depth-chart-section"><div class="team-depth-header"><div class="title">KATHO HERONS. Depth Chart'
        '</div></div><div class="position-content"><div class="position-title">WR</div><div class="player-names-section">'
        '<div class="player-name"> </div><div class="player-name"><a href="/players/bo-zed-12">Bo Zed</a></div>'
        '<div class="player-name"><a href="/players/cy-ut-13">Cy Üt</a></div></div></div></div>')
    docs = _docs(spark, [
        ("https://news.example.test/injuries?slate=2024-11-07&p=0", "injury_html", 1, injury),
        ("https://news.example.test/injuries?slate=2024-11-07&p=1", "injury_html", 2, injury),
        ("https://news.example.test/depth?slate=2024-11-07", "depth_html", 1, depth),
    ])
    inj = football.injury_reports(docs, _teams(spark)).collect()
    assert len(inj) == 1
    r = inj[0]
    assert (r.slate_date, r.team, r.player_name, r.position, r.estimated_return, r.status, r.player_link) == (
        dt.date(2024, 11, 7), "Rendu Gulls", "Ana O'Vell Jr.", "WR", "Nov 25", "Out", "/player/_/id/7")
    dep = sorted(football.depth_charts(docs, _teams(spark)).collect(), key=lambda x: x.depth_rank)
    assert [(d.team, d.position_group, d.depth_rank, d.player_name, d.player_slug, d.join_name) for d in dep] == [
        ("Katho Herons", "WR", 1, "Bo Zed", "bo-zed-12", "bo zed"),
        ("Katho Herons", "WR", 2, "Cy Üt", "cy-ut-13", "cy üt"),
    ]


def test_stat_tables(spark):
    pages = spark.createDataFrame([
        (1, "<table><thead><tr><th>Player</th><th>Yds</th></tr></thead><tbody><tr><td>A</td><td>12</td></tr>"
            "<tr><td> </td><td></td></tr><tr><td>B</td></tr></tbody></table>"),
        (2, '<div class="el-table__header-wrapper"><table><tr><th><div class="cell">X</div></th></tr></table></div>'
            '<div class="el-table__body-wrapper"><table class="el-table__body"><tbody><tr><td>1</td><td>2</td></tr>'
            '</tbody></table></div>'),
        (3, "<p>no table here</p>"),
        (4, '<div class="el-table__header-wrapper"><table><tr><th>X</th><th> </th></tr></table></div>'
            '<div class="el-table__body-wrapper"><table><tbody><tr><td>7</td></tr></tbody></table></div>'),
        (5, None),
    ], "page_id long, html string")
    got = sorted((r.page_id, r.row_no, r.column_name, r.cell) for r in football.stat_tables(pages).collect())
    assert got == [
        (1, 1, "col1", "A"), (1, 1, "col2", "12"), (1, 2, "col1", "B"), (1, 2, "col2", None),
        (2, 1, "col1", "1"), (2, 1, "col2", "2"), (4, 1, "X", "7"),
    ]


def test_salary_lines(spark):
    rows = [
        ("inbox/a/Salaries_20241017.csv", 1, "Position,Name + ID,Name,ID,Roster Position,Salary,Game Info,TeamAbbrev,AvgPointsPerGame"),
        ("inbox/a/Salaries_20241017.csv", 2, 'TE,Iulo Caltho (10028),Iulo Caltho,10028,TE/FLEX,"7,500",X@Y,WYF,8.25'),
        ("inbox/a/Salaries_20241017.csv", 3, "TE,Iulo Caltho (10028),Iulo Caltho,10028,TE/FLEX,n/a,X@Y,WYF,-"),
        ("inbox/a/Salaries_20241017.csv", 4, "   "),
        ("inbox/b/Salaries-2024-12-05.csv", 1, "position,name+id,name,roster position,salary"),
        ("inbox/b/Salaries-2024-12-05.csv", 2, "QB,Faris Talo (10125),Faris Talo,QB,4800"),
        ("inbox/b/Salaries-2024-12-05.csv", 3, "K,,Solo,K,"),
        ("inbox/c/Salaries.csv", 1, "position,salary"),
        ("inbox/c/Salaries.csv", 2, "QB,100"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    parsed, quarantined = football.parse_salary_lines(lines, as_of="2025-01-01")
    got = {(r.source_file, r.salary_key): r for r in parsed.collect()}
    assert len(got) == 3
    a = got[("inbox/a/Salaries_20241017.csv", "10028")]
    assert a.slate_date == dt.date(2024, 10, 17) and a.salary is None and a.avg_points is None  # the last line wins
    b = got[("inbox/b/Salaries-2024-12-05.csv", "10125")]
    assert b.slate_date == dt.date(2024, 12, 5) and b.player_id == 10125 and float(b.salary) == 4800.0
    c = got[("inbox/b/Salaries-2024-12-05.csv", "Solo")]
    assert c.player_id is None and c.name_id == "Solo"
    assert [r.source_file for r in quarantined.collect()] == ["inbox/c/Salaries.csv"]


def test_salary_inbox_processes_each_file_once(spark, tmp_path):
    lines = spark.createDataFrame([
        ("inbox/a/Salaries_20241017.csv", 1, "Name,ID,Roster Position,Position,Salary"),
        ("inbox/a/Salaries_20241017.csv", 2, "Ann Bee,5,QB,QB,100"),
    ], "source_file string, line_no int, line string")
    folder = str(tmp_path / "salaries")
    first = football.ingest_salary_inbox(spark, lines, folder).collect()
    again = football.ingest_salary_inbox(spark, lines, folder).collect()
    assert len(first) == 1 and sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_a_new_salary_file_rewrites_one_bucket(spark, tmp_path):
    def files(*numbers):
        rows = [(f"inbox/Salaries_202410{n:02d}.csv", i, line) for n in numbers
                for i, line in enumerate(("Name,ID,Roster Position,Position,Salary", f"Ann Bee,{n},QB,QB,{n}00"), 1)]
        return spark.createDataFrame(rows, "source_file string, line_no int, line string")

    folder = str(tmp_path / "salaries")
    before = set(football.ingest_salary_inbox(spark, files(*range(1, 20)), folder).inputFiles())
    table = football.ingest_salary_inbox(spark, files(*range(1, 21)), folder)
    assert {r.player_id for r in table.collect()} == set(range(1, 21)) and table.count() == 20
    assert len(set(table.inputFiles()) - before) == 1 and len(before - set(table.inputFiles())) <= 1


def test_select_games_order_and_limit(spark):
    events = spark.createDataFrame(
        [(e, 2024, "regular", w) for e, w in [(30, 2), (10, 2), (20, 1), (40, 19), (50, 3)]]
        + [(60, 2024, "preseason", 1)],
        "event_id long, season int, season_slug string, week int")
    full = [tuple(r) for r in football.select_games(events).orderBy("ordinal").collect()]
    assert full == [(1, 20, 1), (2, 10, 2), (3, 30, 2), (4, 50, 3)]
    top = [tuple(r) for r in football.select_games(events, limit=2).orderBy("ordinal").collect()]
    assert top == [(1, 20, 1), (2, 10, 2)]


def test_payloads_share_a_hash(spark):
    url = f"{URL}/events/77/competitions/77/plays/"
    docs = _docs(spark, [
        (url + "5", "play", 1, '{"id":"5","modified":"2024-11-03T18:02Z","a":1,"b":[1,2]}'),
        (url + "6", "play", 1, '{ "b" : [1, 2], "modified":"2024-11-03T18:02Z", "a":1, "id":"5"}'),
        (url + "7", "play", 1, '{"id":"7","modified":"2024-11-03T18:02Z"}'),
    ])
    versions, payloads = football.play_payloads(docs)
    assert versions.count() == 2 and payloads.count() == 2
    assert payloads.filter(F.col("payload").contains(" ")).count() == 0


def test_fact_ids_are_distinct_per_fact(spark, small_dir):
    facts = football.job_play_stat_facts(spark, small_dir)
    keys = facts.select(*football.FACT_KEY).distinct().count()
    assert facts.select("fact_id").distinct().count() == keys == facts.count()


def _salary_brute_force(lines, as_of):
    """The salary rules restated in plain Python with the csv module."""
    import csv
    import re
    from decimal import Decimal, InvalidOperation

    def number(text):
        t = (text or "").strip().replace(",", "")
        if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t):
            return None
        try:
            return Decimal(t).quantize(Decimal("0.000000000001"))
        except InvalidOperation:
            return None

    out = {}
    files = {}
    for f, no, line in lines:
        if line.strip():
            files.setdefault(f, []).append((no, line))
    for f, rows in files.items():
        rows.sort()
        header = [re.sub(r"\s+", "", h).lower() for h in next(csv.reader([rows[0][1]]))]
        if "name" not in header and "name+id" not in header:
            continue
        m = re.search(r"(\d{8})\.csv$", f) or re.search(r"(\d{4}-\d{2}-\d{2})\.csv$", f)
        slate = (dt.datetime.strptime(m.group(1), "%Y%m%d" if "-" not in m.group(1) else "%Y-%m-%d").date()
                 if m else dt.date.fromisoformat(as_of))
        for no, line in rows[1:]:
            cells = next(csv.reader([line]))

            def get(h):
                return cells[header.index(h)].strip() if h in header and header.index(h) < len(cells) else None

            name_id_text = get("name+id") or None
            pid = int(get("id")) if (get("id") or "").isdigit() else None
            if pid is None and name_id_text:
                t = re.search(r"\((\d+)\)\s*$", name_id_text)
                pid = int(t.group(1)) if t else None
            name = get("name") or (re.sub(r"\s*\(\d+\)\s*$", "", name_id_text) if name_id_text else None) or None
            name_id = name_id_text or (f"{name} ({pid})" if name and pid is not None else None) or name or "UNKNOWN"
            key = str(pid) if pid is not None else name_id
            row = (slate, f, key, pid, name, name_id, get("position"), get("rosterposition"), number(get("salary")),
                   get("gameinfo"), get("teamabbrev"), number(get("avgpointspergame")))
            out[(slate, f, key, row[7], row[6])] = row
    return sorted(out.values(), key=str)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_salary_parsing_matches_brute_force(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/salary_lines.parquet")
    parsed, _ = football.parse_salary_lines(lines, as_of="2025-01-01")
    got = sorted((tuple(r) for r in parsed.collect()), key=str)
    expected = _salary_brute_force([tuple(r) for r in lines.collect()], "2025-01-01")
    assert got == expected


def test_payload_hash_is_md5_of_canonical_text(spark, small_dir):
    import hashlib
    import json

    docs = spark.read.parquet(f"{small_dir}/sport_docs.parquet")
    versions, payloads = football.play_payloads(docs)
    stored = {r.payload_hash: r.payload for r in payloads.collect()}
    for h, text in stored.items():
        assert hashlib.md5(text.encode("utf-8")).hexdigest() == h
    bodies = [r.body for r in docs.filter("kind = 'play'").collect()]
    expected = {hashlib.md5(json.dumps(json.loads(b), separators=(",", ":"), sort_keys=True).encode()).hexdigest()
                for b in bodies}
    assert {r.payload_hash for r in versions.collect()} <= expected and set(stored) <= expected


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_quality_checks_count_independently(spark, data_root, folder):
    from oracle import duck

    root = f"{data_root}/{folder}"
    staged = duck(root, f"SELECT count(*) AS n FROM ({S.STAGED_PLAYS_SQL}) WHERE start_yard_line < 0 OR start_yard_line > 50")
    team_unknown = duck(root, f"""
        WITH {S._CHOSEN_PLAYS.strip()}
        SELECT count(*) AS n FROM plays p
        LEFT JOIN sport_teams t ON t.feed_id = regexp_extract(p.body->>'$.team."$ref"', '/([^/?#]*)(?:[?#].*)?$', 1)
        WHERE p.body->>'$.team."$ref"' IS NOT NULL AND t.team_id IS NULL""")
    lines = [tuple(r) for r in spark.read.parquet(f"{root}/salary_lines.parquet").collect()]
    salaries = _salary_brute_force(lines, football.DEFAULT_AS_OF)
    expected = {
        "yards_to_endzone_range": int(staged.n[0]),
        "play_id_not_null": 0,
        "play_team_known": int(team_unknown.n[0]),
        "salary_positive": sum(1 for r in salaries if r[8] is not None and r[8] <= 0),
        "participant_play_exists": 0,
    }
    got = {r.check_name: (r.failures, r.status) for r in football.job_sport_quality_checks(spark, root).collect()}
    assert got == {k: (v, "pass" if v == 0 else "fail") for k, v in expected.items()}


def test_name_match_priority_and_lenient_booleans(spark):
    teams = spark.createDataFrame(
        [(1, "1", "OWL", "Owls"), (2, "2", "OWLS", "Night Owls"), (3, "3", "N.O", "No.Go")],
        "team_id long, feed_id string, abbreviation string, display_name string")
    names = spark.createDataFrame([("owls",), ("NO",), ("nogo",)], "raw_name string")
    got = {r.raw_name: r.team_id for r in football.canonical_team_names(names, teams).collect()}
    # 'owls' is team 1's display name and team 2's abbreviation: the display name is tried first
    assert got == {"owls": 1, "NO": 3, "nogo": 3}
    words = spark.createDataFrame([(w,) for w in ["TRUE", " t ", "1", "Yes", "y", "false", "F", "0", "NO", "n", "maybe", None]],
                                  "w string")
    got = [r.b for r in words.select(football.lenient_bool(F.col("w")).alias("b")).collect()]
    assert got == [True] * 5 + [False] * 5 + [None, None]


def test_wide_nameless_and_long_id_salary_files(spark):
    """Salary lines made up for the test: 40 columns, no name column, an id beyond 64 bits."""
    wide = ["x"] * 38
    lines = spark.createDataFrame([
        ("a-2024-10-17.csv", 1, ",".join(["ID", *wide, "Salary"])), ("a-2024-10-17.csv", 2, ",".join(["7", *wide, "900"])),
        ("b.csv", 1, "ID,Name"), ("b.csv", 2, "12345678901234567890,Al"), ("c.csv", 1, "<html>"), ("c.csv", 2, "x"),
    ], "source_file string, line_no int, line string")
    parsed, quarantined = football.parse_salary_lines(lines)
    got = {(r.source_file, r.player_id, r.name_id, r.salary and int(r.salary)) for r in parsed.collect()}
    assert got == {("a-2024-10-17.csv", 7, "UNKNOWN", 900), ("b.csv", None, "Al", None)}
    assert [r.source_file for r in quarantined.collect()] == ["c.csv"]
