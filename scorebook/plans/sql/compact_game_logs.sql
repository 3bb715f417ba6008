WITH
-- include: stored_lines
dated AS (SELECT *, year(game_date)::INT AS season FROM stored_lines)
SELECT log_name, season, count(*) AS line_count, count(DISTINCT player_id) AS players, count(DISTINCT game_id) AS games,
       min(game_date) AS first_date, max(game_date) AS last_date, sum(hits)::BIGINT AS hits
FROM dated
GROUP BY ALL
