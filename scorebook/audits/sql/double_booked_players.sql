WITH
-- include: stored_lines
days AS (SELECT player_id, game_date, count(DISTINCT team_id) > 1 AS doubled FROM stored_lines GROUP BY ALL)
SELECT player_id, count(*) AS days_played, count(*) FILTER (doubled) AS days_doubled,
       min(game_date) FILTER (doubled) AS first_date, max(game_date) FILTER (doubled) AS last_date
FROM days
GROUP BY player_id
HAVING days_doubled > 0
