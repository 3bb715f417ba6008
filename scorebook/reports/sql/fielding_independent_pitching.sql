WITH lines AS (
    SELECT *, 3 * floor(ip)::BIGINT + round(10 * (ip - floor(ip)))::BIGINT AS outs
    FROM pitching_log SEMI JOIN dim_games USING (game_id)
),
seasons AS (
    SELECT player_id, year(game_date)::INT AS season, sum(outs)::BIGINT AS outs,
           sum(earned_runs)::BIGINT AS earned_runs, sum(hr)::BIGINT AS hr, sum(bb)::BIGINT AS bb, sum(k)::BIGINT AS k
    FROM lines WHERE outs >= 0 AND earned_runs >= 0 AND hr >= 0 AND bb >= 0 AND k >= 0
    GROUP BY ALL
)
SELECT *, 27 * earned_runs / nullif(outs, 0) AS era,
       (13 * hr + 3 * bb - 2 * k) / nullif(outs / 3, 0)
           + sum(9 * earned_runs - 13 * hr - 3 * bb + 2 * k) OVER league / nullif(sum(outs) OVER league / 3, 0) AS fip
FROM seasons
WINDOW league AS (PARTITION BY season)
