WITH
-- include: latest_games
-- include: fetched_lines
-- include: incoming_lines
-- include: stored_lines
-- include: screened_lines
accepted AS (SELECT * FROM screened_lines WHERE log_name = 'pitching' AND reason IS NULL)
SELECT * FROM pitching_log
UNION ALL
SELECT player_id, game_date, game_id, team_id, opposing_team_id, is_home,
       ip, hits, runs, earned_runs, bb, k, hr, era, pitches, strikes
FROM accepted
