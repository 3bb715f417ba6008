WITH
-- include: landed_records
-- include: landed_schedule
-- include: landed_boxscores
schedule_feed AS (FROM landed_schedule QUALIFY row_number() OVER (PARTITION BY game_id, fetched_at) = 1),
boxscore_feed AS (
    SELECT id AS game_id, fetched_at, sides[1] AS home_batters, sides[2] AS away_batters, sides[3] AS home_pitchers,
           sides[4] AS away_pitchers
    FROM (
        SELECT *, [[{person_id: (e ->> 'personId')::BIGINT, field_position: e ->> 'position',
                     batting_order: e ->> 'battingOrder', ab: e ->> 'ab', r: e ->> 'r', h: e ->> 'h',
                     doubles: e ->> 'doubles', triples: e ->> 'triples', hr: e ->> 'hr', rbi: e ->> 'rbi',
                     sb: e ->> 'sb', bb: e ->> 'bb', k: e ->> 'k', lob: e ->> 'lob', bat_avg: e ->> 'avg',
                     obp: e ->> 'obp', slg: e ->> 'slg', ops: e ->> 'ops', ip: e ->> 'ip', er: e ->> 'er',
                     era: e ->> 'era', p: e ->> 'p', s: e ->> 's'}
                    FOR e IN json_extract(side, '$[*]')]
                   FOR side IN json_extract(
                       document, ['$.homeBatters', '$.awayBatters', '$.homePitchers', '$.awayPitchers'])] AS sides
        FROM checked_boxscores WHERE good
    )
),
-- include: latest_games
-- include: fetched_lines
-- include: incoming_lines
-- include: stored_lines
-- include: screened_lines
-- include: loaded_lines
-- include: fresh_facts
touched AS (
    SELECT log_name AS fact, player_id, year(game_date) AS season
    FROM fact_lines SEMI JOIN (FROM latest_games WHERE has_boxscore) USING (game_id)
)
SELECT fact, player_id, season, game_date, games_played, hits, ops, era, count(*) OVER own AS fact_rows
FROM fresh_facts SEMI JOIN touched USING (fact, player_id, season)
WINDOW own AS (PARTITION BY fact, player_id, season)
QUALIFY game_date = max(game_date) OVER own
