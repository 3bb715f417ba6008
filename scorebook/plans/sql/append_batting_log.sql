WITH
-- include: latest_games
-- include: fetched_lines
-- include: incoming_lines
-- include: stored_lines
-- include: screened_lines
accepted AS (SELECT * FROM screened_lines WHERE log_name = 'batting' AND reason IS NULL)
SELECT * FROM batting_log
UNION ALL
SELECT player_id, game_date, game_id, team_id, opposing_team_id, is_home, field_position, batting_order,
       ab, runs, hits, doubles, triples, hr, rbi, sb, bb, k, lob, bat_avg, obp, slg, ops
FROM accepted
