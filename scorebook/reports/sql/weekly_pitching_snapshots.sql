WITH
-- include: counted_lines
sundays AS (
    SELECT * FROM (
        SELECT player_id, season,
               unnest(generate_series(min(game_date), max(game_date) + 6, INTERVAL 1 DAY))::DATE AS week_end
        FROM pitching GROUP BY player_id, season)
    WHERE dayname(week_end) = 'Sunday'
)
SELECT player_id, season, week_end, max(game_date) AS last_game_date, count(*) AS games_played,
       count(*) FILTER (game_date > week_end - 7) AS games_in_week, sum(ip)::DOUBLE AS ip,
       sum(earned_runs)::BIGINT AS earned_runs, sum(k)::BIGINT AS k,
       9 * sum(earned_runs) / nullif(sum(ip), 0)::DOUBLE AS era
FROM sundays JOIN pitching USING (player_id, season)
WHERE game_date <= week_end
GROUP BY ALL
