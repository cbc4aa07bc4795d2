"""Plain SQL statements of what several football jobs return, for DuckDB over the landed tables.

Each statement reads the tables under their own names (``sport_docs``,
``sport_teams``) and restates a job's result rule for rule, independently
of the DataFrame code, so tests can compare the two row for row.
"""

# Latest fetch of each document URL, per kind.
_LATEST_DOCS = """
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_url ORDER BY fetched_at DESC, body DESC) AS rn FROM sport_docs
    ) WHERE rn = 1
)"""

GAME_EVENTS_SQL = f"""
WITH {_LATEST_DOCS},
flat AS (
    SELECT
        doc_url, fetched_at,
        COALESCE(TRY_CAST(CASE WHEN regexp_matches(body->>'$.id', '^[0-9]+$') THEN body->>'$.id' END AS BIGINT),
                 TRY_CAST(NULLIF(regexp_extract(doc_url, '/([0-9]+)(?:[?#].*)?$', 1), '') AS BIGINT)) AS event_id,
        body->>'$.name' AS name,
        CASE WHEN length(trim(body->>'$.shortName')) > 0 THEN body->>'$.shortName' ELSE body->>'$.name' END AS short_name,
        CAST(strptime(body->>'$.date', ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS TIMESTAMP) AS game_date,
        CAST(body->>'$.season.year' AS INT) AS season,
        CASE CAST(body->>'$.season.type' AS INT) WHEN 1 THEN 'preseason' WHEN 2 THEN 'regular'
             WHEN 3 THEN 'postseason' END AS season_slug,
        CAST(body->>'$.week.number' AS INT) AS week,
        COALESCE(CASE WHEN length(trim(body->>'$.status.type.name')) > 0 THEN body->>'$.status.type.name' END,
                 CASE WHEN length(trim(body->>'$.status.type.state')) > 0 THEN body->>'$.status.type.state' END,
                 'UNKNOWN') AS status,
        body->>'$.status.type.detail' AS raw_detail,
        COALESCE(CASE WHEN length(trim(body->>'$.status.displayClock')) > 0 THEN body->>'$.status.displayClock' END,
                 '0:00') AS clock,
        CAST(CAST(body->>'$.attendance' AS DOUBLE) AS INT) AS attendance,
        TRY_CAST(NULLIF(regexp_extract(body->>'$.competitions[0].venue."$ref"', '/([0-9]+)(?:[?#].*)?$', 1), '')
                 AS BIGINT) AS venue_id,
        regexp_extract((SELECT c->>'$.team."$ref"' FROM unnest(CAST(body->'$.competitions[0].competitors' AS JSON[])) AS u(c)
                        WHERE lower(c->>'$.homeAway') = 'home' LIMIT 1), '/([^/?#]*)(?:[?#].*)?$', 1) AS home_ref,
        regexp_extract((SELECT c->>'$.team."$ref"' FROM unnest(CAST(body->'$.competitions[0].competitors' AS JSON[])) AS u(c)
                        WHERE lower(c->>'$.homeAway') = 'away' LIMIT 1), '/([^/?#]*)(?:[?#].*)?$', 1) AS away_ref
    FROM latest WHERE kind = 'event'
),
one AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, doc_url DESC) AS rn2
        FROM flat WHERE event_id IS NOT NULL
    ) WHERE rn2 = 1
)
SELECT event_id, name, short_name, game_date, season, season_slug, week, status,
       CASE WHEN length(trim(raw_detail)) > 0 THEN raw_detail ELSE status END AS detail,
       clock, attendance, venue_id, h.team_id AS home_team_id, a.team_id AS away_team_id
FROM one
LEFT JOIN sport_teams h ON h.feed_id = one.home_ref
LEFT JOIN sport_teams a ON a.feed_id = one.away_ref
"""

ATHLETE_PROFILES_SQL = f"""
WITH {_LATEST_DOCS},
flat AS (
    SELECT
        doc_url, fetched_at,
        COALESCE(TRY_CAST(CASE WHEN regexp_matches(body->>'$.id', '^[0-9]+$') THEN body->>'$.id' END AS BIGINT),
                 TRY_CAST(NULLIF(regexp_extract(doc_url, '/([0-9]+)(?:[?#].*)?$', 1), '') AS BIGINT)) AS athlete_id,
        COALESCE(body->>'$.firstName', '') AS first_name,
        COALESCE(body->>'$.lastName', '') AS last_name,
        COALESCE(body->>'$.fullName', '') AS full_name,
        COALESCE(body->>'$.displayName', '') AS display_name,
        COALESCE(body->>'$.position.name', '') AS position_name,
        COALESCE(body->>'$.position.abbreviation', '') AS position_abbr,
        COALESCE(body->>'$.jersey', '') AS jersey,
        CASE WHEN lower(trim(body->>'$.active')) IN ('false', 'f', '0', 'no', 'n') THEN false ELSE true END AS active,
        CAST(CAST(body->>'$.weight' AS DOUBLE) AS INT) AS weight,
        CAST(CAST(body->>'$.age' AS DOUBLE) AS INT) AS age,
        concat_ws(', ',
            CASE WHEN length(trim(body->>'$.birthPlace.city')) > 0 THEN body->>'$.birthPlace.city' END,
            CASE WHEN length(trim(body->>'$.birthPlace.state')) > 0 THEN body->>'$.birthPlace.state' END,
            CASE WHEN length(trim(body->>'$.birthPlace.country')) > 0 THEN body->>'$.birthPlace.country' END
        ) AS birth_place,
        regexp_extract(body->>'$.team."$ref"', '/([^/?#]*)(?:[?#].*)?$', 1) AS team_ref
    FROM latest WHERE kind = 'athlete'
),
one AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY fetched_at DESC, doc_url DESC) AS rn2
        FROM flat WHERE athlete_id IS NOT NULL
    ) WHERE rn2 = 1
)
SELECT one.athlete_id, one.first_name, one.last_name, one.full_name, one.display_name, one.position_name,
       one.position_abbr, one.jersey, one.active, one.weight, one.age, one.birth_place, t.team_id
FROM one LEFT JOIN sport_teams t ON t.feed_id = one.team_ref
"""

# The chosen document of each play: non-empty numeric id, latest modified, then latest fetch.
_CHOSEN_PLAYS = """
plays AS (
    SELECT * FROM (
        SELECT d.*,
               CAST(body->>'$.id' AS BIGINT) AS play_id,
               CAST(strptime(body->>'$.modified', ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%MZ'])
                    AS TIMESTAMP) AS modified_ts,
               row_number() OVER (
                   PARTITION BY CAST(body->>'$.id' AS BIGINT)
                   ORDER BY CAST(strptime(body->>'$.modified',
                                 ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%MZ']) AS TIMESTAMP)
                            DESC NULLS LAST,
                            fetched_at DESC, doc_url DESC, body DESC) AS rn
        FROM sport_docs d
        WHERE kind = 'play' AND regexp_matches(body->>'$.id', '^[0-9]+$')
    ) WHERE rn = 1
)"""

PLAY_INGEST_SQL = f"""
WITH {_CHOSEN_PLAYS},
flat AS (
    SELECT
        play_id,
        TRY_CAST(NULLIF(regexp_extract(doc_url, '/events/([0-9]+)', 1), '') AS BIGINT) AS event_id,
        CASE WHEN regexp_matches(body->>'$.sequenceNumber', '^[0-9]+$') THEN CAST(body->>'$.sequenceNumber' AS BIGINT)
        END AS sequence_number,
        body->>'$.type.text' AS play_type,
        body->>'$.text' AS text,
        TRY_CAST(body->>'$.period.number' AS INT) AS period,
        TRY_CAST(body->>'$.clock.value' AS DOUBLE) AS clock_seconds,
        CAST(strptime(body->>'$.wallclock', ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%S.%gZ'])
             AS TIMESTAMP) AS wallclock,
        modified_ts AS modified,
        TRY_CAST(body->>'$.homeScore' AS INT) AS home_score,
        TRY_CAST(body->>'$.awayScore' AS INT) AS away_score,
        CASE WHEN lower(trim(body->>'$.scoringPlay')) IN ('true', 't', '1', 'yes', 'y') THEN true
             WHEN lower(trim(body->>'$.scoringPlay')) IN ('false', 'f', '0', 'no', 'n') THEN false END AS scoring_play,
        TRY_CAST(body->>'$.scoreValue' AS INT) AS score_value,
        TRY_CAST(body->>'$.statYardage' AS INT) AS stat_yardage,
        regexp_extract(body->>'$.team."$ref"', '/([^/?#]*)(?:[?#].*)?$', 1) AS team_ref,
        regexp_extract((SELECT p->>'$.team."$ref"' FROM unnest(CAST(body->'$.teamParticipants' AS JSON[]))
                        WITH ORDINALITY AS u(p, i) WHERE lower(p->>'$.type') = 'offense' ORDER BY i DESC LIMIT 1),
                       '/([^/?#]*)(?:[?#].*)?$', 1) AS off_ref,
        regexp_extract((SELECT p->>'$.team."$ref"' FROM unnest(CAST(body->'$.teamParticipants' AS JSON[]))
                        WITH ORDINALITY AS u(p, i) WHERE lower(p->>'$.type') = 'defense' ORDER BY i DESC LIMIT 1),
                       '/([^/?#]*)(?:[?#].*)?$', 1) AS def_ref
    FROM plays
)
SELECT play_id, event_id, sequence_number, play_type, text, period, clock_seconds, wallclock, modified,
       home_score, away_score, scoring_play, score_value, stat_yardage,
       t.team_id AS team_id, o.team_id AS offense_team_id, x.team_id AS defense_team_id
FROM flat
LEFT JOIN sport_teams t ON t.feed_id = flat.team_ref
LEFT JOIN sport_teams o ON o.feed_id = flat.off_ref
LEFT JOIN sport_teams x ON x.feed_id = flat.def_ref
"""

STAGED_PLAYS_SQL = f"""
WITH {_CHOSEN_PLAYS}
SELECT
    play_id,
    TRY_CAST(body->>'$.start.down' AS INT) AS start_down,
    TRY_CAST(body->>'$.start.distance' AS INT) AS start_distance,
    CASE WHEN TRY_CAST(body->>'$.start.yardLine' AS INT) > 50 THEN 100 - TRY_CAST(body->>'$.start.yardLine' AS INT)
         ELSE TRY_CAST(body->>'$.start.yardLine' AS INT) END AS start_yard_line,
    TRY_CAST(body->>'$.start.yardsToEndzone' AS INT) AS yards_to_endzone,
    TRY_CAST(body->>'$.end.down' AS INT) AS end_down,
    TRY_CAST(body->>'$.end.distance' AS INT) AS end_distance,
    CASE WHEN TRY_CAST(body->>'$.end.yardLine' AS INT) > 50 THEN 100 - TRY_CAST(body->>'$.end.yardLine' AS INT)
         ELSE TRY_CAST(body->>'$.end.yardLine' AS INT) END AS end_yard_line,
    t.team_id AS end_team_id,
    body->>'$.penalty.type.text' AS penalty_type,
    body->>'$.penalty.status.text' AS penalty_status,
    COALESCE(TRY_CAST(body->>'$.penalty.yards' AS INT), 0) AS penalty_yards
FROM plays
LEFT JOIN sport_teams t ON t.feed_id = regexp_extract(body->>'$.end.team."$ref"', '/([^/?#]*)(?:[?#].*)?$', 1)
"""

RESOLVE_PLAY_REFS_SQL = """
WITH refs AS (
    SELECT item->>'$."$ref"' AS play_url,
           min(TRY_CAST(NULLIF(regexp_extract(doc_url, '/events/([0-9]+)', 1), '') AS BIGINT)) AS event_id
    FROM sport_docs, unnest(CAST(body->'$.items' AS JSON[])) AS u(item)
    WHERE kind = 'index' AND item->>'$."$ref"' IS NOT NULL
    GROUP BY 1
),
landed AS (
    SELECT doc_url AS play_url, max(fetched_at) AS fetched_at FROM sport_docs WHERE kind = 'play' GROUP BY 1
)
SELECT event_id, refs.play_url, landed.fetched_at IS NOT NULL AS has_doc, landed.fetched_at
FROM refs LEFT JOIN landed USING (play_url)
"""

ACTIVE_PLAYER_POOL_SQL = f"""
WITH profiles AS ({ATHLETE_PROFILES_SQL})
SELECT profiles.athlete_id, 2024 AS season, 2 AS season_type, 1 AS week, profiles.display_name,
       t.abbreviation AS team_abbreviation, position_abbr,
       CASE WHEN upper(trim(position_abbr)) IN ('QB', 'RB', 'WR', 'TE') THEN upper(trim(position_abbr))
            WHEN upper(trim(position_abbr)) IN ('PK', 'K') THEN 'K'
            WHEN upper(trim(position_abbr)) IN ('DST', 'D/ST', 'DEF') THEN 'DST'
            ELSE 'OTHER' END AS position_group,
       CAST(NULL AS INT) AS depth_rank, CAST(NULL AS VARCHAR) AS injury_status
FROM profiles JOIN sport_teams t ON t.team_id = profiles.team_id
WHERE active AND length(trim(profiles.display_name)) > 0 AND length(trim(position_abbr)) > 0
"""

PLAY_PARTICIPANTS_SQL = f"""
WITH {_CHOSEN_PLAYS},
typed AS ({PLAY_INGEST_SQL}),
parts AS (
    SELECT p.play_id, u.part, u.pos
    FROM plays p, unnest(CAST(p.body->'$.participants' AS JSON[])) WITH ORDINALITY AS u(part, pos)
),
rows AS (
    SELECT
        parts.play_id,
        CASE WHEN regexp_matches(regexp_extract(part->>'$.athlete."$ref"', '/([^/?#]*)(?:[?#].*)?$', 1), '^[0-9]+$')
             THEN regexp_extract(part->>'$.athlete."$ref"', '/([^/?#]*)(?:[?#].*)?$', 1) ELSE 'unknown' END AS athlete_id,
        part->>'$.type' AS role,
        TRY_CAST(part->>'$.order' AS INT) AS "order",
        t.team_id,
        CASE WHEN part->>'$.type' IN ('passer', 'rusher', 'receiver', 'kicker', 'punter', 'returner', 'holder',
                                      'snapper', 'blocker', 'scorer') THEN t.offense_team_id
             WHEN part->>'$.type' IN ('tackler', 'sackedBy', 'interceptor', 'forcedBy', 'recoveredBy')
             THEN t.defense_team_id
             ELSE t.team_id END AS role_team_id,
        part->>'$.statistics."$ref"' IS NOT NULL AS has_statistics,
        part->>'$.playStatistics."$ref"' IS NOT NULL AS has_play_statistics,
        pos
    FROM parts JOIN typed t ON t.play_id = parts.play_id
)
SELECT play_id, athlete_id, role, "order", team_id, role_team_id, has_statistics, has_play_statistics
FROM (
    SELECT *, row_number() OVER (PARTITION BY play_id, athlete_id, role, "order" ORDER BY pos) AS rn FROM rows
) WHERE rn = 1
"""

PLAY_STATS_SQL = f"""
WITH {_CHOSEN_PLAYS},
typed AS ({PLAY_INGEST_SQL}),
parts AS (
    SELECT p.play_id, u.part, u.pos
    FROM plays p, unnest(CAST(p.body->'$.participants' AS JSON[])) WITH ORDINALITY AS u(part, pos)
),
refs AS (
    SELECT parts.play_id,
           CASE WHEN regexp_matches(regexp_extract(part->>'$.athlete."$ref"', '/([^/?#]*)(?:[?#].*)?$', 1), '^[0-9]+$')
                THEN regexp_extract(part->>'$.athlete."$ref"', '/([^/?#]*)(?:[?#].*)?$', 1) ELSE 'unknown' END
               AS athlete_id,
           t.team_id, pos, r.k, r.url
    FROM parts JOIN typed t ON t.play_id = parts.play_id,
         (SELECT 0 AS k, part->>'$.statistics."$ref"' AS url UNION ALL
          SELECT 1, part->>'$.playStatistics."$ref"') AS r
    WHERE r.url IS NOT NULL
),
stat_docs AS (
    SELECT * FROM (
        SELECT doc_url, body, row_number() OVER (PARTITION BY doc_url ORDER BY fetched_at DESC, body DESC) AS rn
        FROM sport_docs WHERE kind = 'stat'
    ) WHERE rn = 1
),
entries AS (
    SELECT refs.play_id, refs.athlete_id, refs.team_id,
           lower(regexp_extract(refs.url, '/(statistics|playStatistics|playstatistics)/', 1)) AS stat_type,
           c.cat->>'$.name' AS category, s.st->>'$.name' AS stat_key,
           coalesce(s.st->>'$.displayValue', CAST(CAST(s.st->>'$.value' AS DOUBLE) AS VARCHAR)) AS stat_value,
           refs.pos, refs.k, c.cpos, s.spos
    FROM refs JOIN stat_docs d ON d.doc_url = refs.url,
         unnest(CAST(d.body->'$.splits.categories' AS JSON[])) WITH ORDINALITY AS c(cat, cpos),
         unnest(CAST(c.cat->'$.stats' AS JSON[])) WITH ORDINALITY AS s(st, spos)
    WHERE s.st->>'$.name' IS NOT NULL
)
SELECT play_id, athlete_id, team_id, stat_type, category, stat_key, stat_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY play_id, athlete_id, stat_type, category, stat_key
                                 ORDER BY pos DESC, k DESC, cpos DESC, spos DESC) AS rn
    FROM entries
) WHERE rn = 1
"""

# play_stat_facts without its text key (whose form is open); tests check the key's distinctness separately.
PLAY_STAT_FACT_ROWS_SQL = f"""
WITH stats AS ({PLAY_STATS_SQL}),
typed AS ({PLAY_INGEST_SQL})
SELECT s.play_id, t.event_id, s.athlete_id, s.team_id,
       CASE WHEN s.team_id = t.offense_team_id THEN 'offense' ELSE 'defense' END AS team_type,
       s.stat_type, s.category, s.stat_key, s.stat_value, t.period
FROM stats s JOIN typed t ON t.play_id = s.play_id
"""

TEAM_STAT_TOTALS_SQL = f"""
WITH facts AS ({PLAY_STAT_FACT_ROWS_SQL})
SELECT event_id, team_id, team_type, stat_type, category, stat_key,
       sum(CAST(trim(stat_value) AS DOUBLE)) AS total, count(*) AS fact_count
FROM facts
WHERE regexp_matches(trim(stat_value), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
GROUP BY event_id, team_id, team_type, stat_type, category, stat_key
"""

SELECT_GAMES_SQL = f"""
WITH e AS ({GAME_EVENTS_SQL}),
chosen AS (
    SELECT event_id, min(week) AS week FROM e
    WHERE season = 2024 AND season_slug = 'regular' AND week BETWEEN 1 AND 18 GROUP BY event_id
)
SELECT CAST(row_number() OVER (ORDER BY week, event_id) AS INT) AS ordinal, event_id, week FROM chosen
"""


def _clean(x: str) -> str:
    """HTML cell text: tags out, common entities decoded, blank runs collapsed, ends trimmed."""
    t = f"regexp_replace({x}, '<[^>]*>', ' ', 'g')"
    for entity, char in (("&nbsp;", " "), ("&#39;", "''"), ("&apos;", "''"), ("&quot;", '"'), ("&lt;", "<"),
                         ("&gt;", ">"), ("&amp;", "&")):
        t = f"replace({t}, '{entity}', '{char}')"
    return f"regexp_replace(regexp_replace({t}, '\\s+', ' ', 'g'), '^ | $', '', 'g')"


def _squash(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '\\s+', ' ', 'g'), '^ | $', '', 'g')"


_INJURY_BLOCK = "'<div[^>]*class=\"(?:[^\"]*\\s)?Table__league-injuries(?:\\s[^\"]*)?\"[^>]*>'"
_DEPTH_SECTION = "'<div[^>]*class=\"(?:[^\"]*\\s)?team-depth-chart-section(?:\\s[^\"]*)?\"[^>]*>'"
_POSITION_BLOCK = "'<div[^>]*class=\"(?:[^\"]*\\s)?position-content(?:\\s[^\"]*)?\"[^>]*>'"
_SPAN = "'(?s)<span[^>]*class=\"[^\"]*injuries__teamName[^\"]*\"[^>]*>(.*?)</span>'"
_LOGO = "'<img[^>]*title=\"([^\"]*)\"'"
_TITLE = "'(?s)<div[^>]*class=\"(?:[^\"]*\\s)?title(?:\\s[^\"]*)?\"[^>]*>(.*?)</div>'"


def _canonical(names_cte: str) -> str:
    """Best match per raw name: display name, abbreviation, then both without dots (case-insensitive)."""
    return f"""
probes AS (
    SELECT raw_name, {_squash("raw_name")} AS clean FROM {names_cte}
),
tries AS (
    SELECT p.raw_name, p.clean, t.team_id, t.display_name, t.abbreviation,
           CASE WHEN lower(p.clean) = lower(t.display_name) THEN 1 WHEN lower(p.clean) = lower(t.abbreviation) THEN 2
                WHEN lower(replace(p.clean, '.', '')) = lower(replace(t.display_name, '.', '')) THEN 3
                WHEN lower(replace(p.clean, '.', '')) = lower(replace(t.abbreviation, '.', '')) THEN 4 END AS prio
    FROM probes p LEFT JOIN sport_teams t
      ON lower(p.clean) IN (lower(t.display_name), lower(t.abbreviation))
      OR lower(replace(p.clean, '.', '')) IN (lower(replace(t.display_name, '.', '')),
                                               lower(replace(t.abbreviation, '.', '')))
),
canonical AS (
    SELECT raw_name, coalesce(display_name, clean) AS team_name, abbreviation, team_id FROM (
        SELECT *, row_number() OVER (PARTITION BY raw_name ORDER BY prio NULLS LAST, team_id) AS rn FROM tries
    ) WHERE rn = 1
)"""


TEAM_NAME_CANONICAL_SQL = f"""
WITH inj AS (
    SELECT u.block FROM sport_docs, unnest(string_split_regex(body, {_INJURY_BLOCK})[2:]) AS u(block)
    WHERE kind = 'injury_html'
),
dep AS (
    SELECT u.section FROM sport_docs, unnest(string_split_regex(body, {_DEPTH_SECTION})[2:]) AS u(section)
    WHERE kind = 'depth_html'
),
titles AS (
    SELECT DISTINCT raw_name FROM (
        SELECT regexp_extract(block, {_SPAN}, 1) AS raw_name FROM inj
        UNION ALL SELECT regexp_extract(block, {_LOGO}, 1) FROM inj
        UNION ALL SELECT regexp_replace({_clean(f"regexp_extract(section, {_TITLE}, 1)")}, '(?i)\\s*depth chart$', '')
        FROM dep
    ) WHERE length(trim(raw_name)) > 0
),
{_canonical("titles").strip()}
SELECT raw_name, team_name, abbreviation, team_id FROM canonical
"""

INJURY_REPORTS_SQL = f"""
WITH blocks AS (
    SELECT doc_url, fetched_at,
           TRY_CAST(regexp_extract(doc_url, '[?&]slate=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS slate_date,
           u.block, u.bpos
    FROM sport_docs, unnest(string_split_regex(body, {_INJURY_BLOCK})[2:]) WITH ORDINALITY AS u(block, bpos)
    WHERE kind = 'injury_html'
),
rows AS (
    SELECT b.*,
           coalesce(CASE WHEN length(trim({_clean(f"regexp_extract(block, {_SPAN}, 1)")})) > 0
                         THEN {_clean(f"regexp_extract(block, {_SPAN}, 1)")} END,
                    CASE WHEN length(trim({_clean(f"regexp_extract(block, {_LOGO}, 1)")})) > 0
                         THEN {_clean(f"regexp_extract(block, {_LOGO}, 1)")} END) AS team_raw,
           r.tr, r.rpos
    FROM blocks b, unnest(regexp_extract_all(block, '(?s)<tr[^>]*>(.*?)</tr>', 1)) WITH ORDINALITY AS r(tr, rpos)
),
cells AS (
    SELECT *,
        {_clean("regexp_extract(tr, '(?s)<td[^>]*class=\"[^\"]*col-name[^\"]*\"[^>]*>(.*?)</td>', 1)")} AS player_name,
        NULLIF({_clean("regexp_extract(tr, '(?s)<td[^>]*class=\"[^\"]*col-pos[^\"]*\"[^>]*>(.*?)</td>', 1)")}, '') AS position,
        NULLIF({_clean("regexp_extract(tr, '(?s)<td[^>]*class=\"[^\"]*col-date[^\"]*\"[^>]*>(.*?)</td>', 1)")}, '')
            AS estimated_return,
        NULLIF({_clean("regexp_extract(tr, '(?s)<td[^>]*class=\"[^\"]*col-stat[^\"]*\"[^>]*>(.*?)</td>', 1)")}, '') AS status,
        NULLIF(regexp_extract(regexp_extract(tr, '(?s)<td[^>]*class=\"[^\"]*col-name[^\"]*\"[^>]*>(.*?)</td>', 1),
                              'href=\"([^\"]*)\"', 1), '') AS player_link
    FROM rows
),
named AS (SELECT * FROM cells WHERE length(player_name) > 0),
names AS (SELECT DISTINCT team_raw AS raw_name FROM named WHERE team_raw IS NOT NULL),
{_canonical("names").strip()},
teamed AS (
    SELECT n.*, coalesce(c.team_name, {_squash("n.team_raw")}) AS team
    FROM named n LEFT JOIN canonical c ON c.raw_name = n.team_raw
)
SELECT slate_date, team, player_name, status, position, estimated_return, player_link FROM (
    SELECT *, row_number() OVER (
        PARTITION BY coalesce(CAST(slate_date AS VARCHAR), ''), coalesce(team, ''), player_name, coalesce(status, ''),
                     coalesce(position, ''), coalesce(estimated_return, '')
        ORDER BY fetched_at DESC, doc_url DESC, bpos DESC, rpos DESC) AS rn
    FROM teamed
) WHERE rn = 1
"""

DEPTH_CHARTS_SQL = f"""
WITH sections AS (
    SELECT doc_url, fetched_at,
           TRY_CAST(regexp_extract(doc_url, '[?&]slate=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS slate_date,
           u.section
    FROM sport_docs, unnest(string_split_regex(body, {_DEPTH_SECTION})[2:]) AS u(section)
    WHERE kind = 'depth_html'
),
groups AS (
    SELECT s.doc_url, s.fetched_at, s.slate_date,
           NULLIF(regexp_replace({_clean(f"regexp_extract(s.section, {_TITLE}, 1)")}, '(?i)\\s*depth chart$', ''), '')
               AS team_raw,
           u.block
    FROM sections s, unnest(string_split_regex(s.section, {_POSITION_BLOCK})[2:]) AS u(block)
),
players AS (
    SELECT g.*,
           {_clean("regexp_extract(g.block, '(?s)<div[^>]*class=\"[^\"]*position-title[^\"]*\"[^>]*>(.*?)</div>', 1)")}
               AS position_group,
           {_clean("p.h")} AS player_name, regexp_extract(p.h, 'href=\"([^\"]*)\"', 1) AS href, p.pos
    FROM groups g, unnest(regexp_extract_all(g.block,
        '(?s)<div[^>]*class=\"(?:[^\"]*\\s)?player-name(?:\\s[^\"]*)?\"[^>]*>(.*?)</div>', 1)) WITH ORDINALITY AS p(h, pos)
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY doc_url, fetched_at, team_raw, block ORDER BY pos) AS INT) AS depth_rank
    FROM players WHERE length(player_name) > 0
),
names AS (SELECT DISTINCT team_raw AS raw_name FROM ranked WHERE team_raw IS NOT NULL),
{_canonical("names").strip()},
teamed AS (
    SELECT r.*, coalesce(c.team_name, {_squash("r.team_raw")}) AS team
    FROM ranked r LEFT JOIN canonical c ON c.raw_name = r.team_raw
)
SELECT slate_date, team, position_group, depth_rank, player_name,
       NULLIF(regexp_extract(href, '/players/([^/?#]+)', 1), '') AS player_slug, lower(player_name) AS join_name
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY coalesce(CAST(slate_date AS VARCHAR), ''), coalesce(team, ''), coalesce(position_group, ''),
                     depth_rank, player_name
        ORDER BY fetched_at DESC, doc_url DESC) AS rn
    FROM teamed
) WHERE rn = 1
"""

# participant_stat_rows without its text key (whose form is open).
PARTICIPANT_STAT_ROWS_SQL = f"""
WITH f AS ({PLAY_STAT_FACT_ROWS_SQL}),
a AS ({ATHLETE_PROFILES_SQL})
SELECT f.play_id, f.event_id, CAST(f.athlete_id AS BIGINT) AS athlete_id, a.display_name, a.position_abbr,
       f.stat_type, f.category, f.stat_key, f.stat_value
FROM f JOIN a ON a.athlete_id = TRY_CAST(f.athlete_id AS BIGINT)
WHERE regexp_matches(f.athlete_id, '^[0-9]+$')
"""
