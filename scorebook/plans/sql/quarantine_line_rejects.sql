WITH
-- include: latest_games
-- include: fetched_lines
-- include: incoming_lines
-- include: stored_lines
-- include: screened_lines
refused AS (SELECT * FROM screened_lines WHERE reason IS NOT NULL)
SELECT log_name, game_id, is_home, line_no, player_id, reason FROM refused
