WITH
-- include: latest_games
-- include: fetched_lines
-- include: incoming_lines
-- include: stored_lines
-- include: screened_lines
-- include: loaded_lines
-- include: fresh_facts
rebuilt AS (FROM fresh_facts WHERE fact = 'pitching')
SELECT player_id, season, game_date, games_played, ip, hits, runs, earned_runs, bb, k, hr, pitches, strikes,
       era, whip, bb_percent, k_percent
FROM rebuilt
