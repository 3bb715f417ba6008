WITH totals AS (
    SELECT DISTINCT player_id, year(game_date)::INT AS season, game_date, count(*) OVER so_far AS games_played,
           (sum(3 * floor(ip)::BIGINT + round(10 * (ip - floor(ip)))::BIGINT) OVER so_far)::BIGINT AS outs,
           (sum(COLUMNS('^(hits|earned_runs|bb|k)$')) OVER so_far)::BIGINT
    FROM pitching_log SEMI JOIN dim_games USING (game_id)
    WINDOW so_far AS (PARTITION BY player_id, year(game_date) ORDER BY game_date)
)
SELECT *, outs / 3 AS ip, 27 * earned_runs / nullif(outs, 0) AS era, 3 * (bb + hits) / nullif(outs, 0) AS whip,
       3 * bb / nullif(outs, 0) AS bb_percent, 3 * k / nullif(outs, 0) AS k_percent
FROM totals
