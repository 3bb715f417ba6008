WITH
-- include: latest_games
-- include: fetched_lines
-- include: incoming_lines
-- include: stored_lines
-- include: screened_lines
-- include: loaded_lines
-- include: fresh_facts
rebuilt AS (FROM fresh_facts WHERE fact = 'batting')
SELECT player_id, season, game_date, games_played, ab, runs, hits, doubles, triples, hr, rbi, sb, bb, k,
       bat_avg, obp, slg, ops
FROM rebuilt
