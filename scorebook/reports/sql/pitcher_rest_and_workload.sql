WITH days AS (
    SELECT player_id, game_date, count(*) AS games, sum(coalesce(pitches, 0))::BIGINT AS pitches,
           game_date - (row_number() OVER (PARTITION BY player_id ORDER BY game_date))::INT AS run
    FROM pitching_log GROUP BY player_id, game_date
)
SELECT d.player_id, d.game_date, d.games, d.pitches, (d.game_date - max(e.game_date) - 1)::INT AS rest_days,
       (1 + count(*) FILTER (e.run = d.run))::INT AS days_in_a_row,
       coalesce(sum(e.pitches) FILTER (e.game_date >= d.game_date - 7), 0)::BIGINT AS pitches_prior_7,
       coalesce(sum(e.pitches) FILTER (e.game_date >= d.game_date - 28), 0)::BIGINT AS pitches_prior_28
FROM days d LEFT JOIN days e ON e.player_id = d.player_id AND e.game_date < d.game_date
GROUP BY d.player_id, d.game_date, d.games, d.pitches
