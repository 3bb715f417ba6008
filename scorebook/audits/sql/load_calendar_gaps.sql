WITH
-- include: latest_games
games AS (
    SELECT game_date, true AS is_stored FROM dim_games
    UNION ALL
    SELECT game_date, false FROM latest_games ANTI JOIN dim_games USING (game_id)
),
days AS (
    SELECT game_date, count(*) FILTER (is_stored) AS stored_games, count(*) FILTER (NOT is_stored) AS waiting_games,
           CASE WHEN stored_games > 0 AND waiting_games > 0 THEN 'mixed' WHEN stored_games > 0 THEN 'loaded'
                WHEN waiting_games > 0 THEN 'waiting' ELSE 'empty' END AS state
    FROM (SELECT unnest(generate_series(min(game_date), max(game_date), INTERVAL 1 DAY))::DATE AS game_date FROM games)
    LEFT JOIN games USING (game_date)
    GROUP BY game_date
),
runs AS (
    SELECT *, count(*) FILTER (opens) OVER (ORDER BY game_date) AS run
    FROM (SELECT *, state <> lag(state) OVER (ORDER BY game_date) AS opens FROM days)
)
SELECT min(game_date) AS first_day, max(game_date) AS last_day, state, count(*) AS day_count,
       sum(stored_games)::BIGINT AS stored_games, sum(waiting_games)::BIGINT AS waiting_games
FROM runs
GROUP BY run, state
