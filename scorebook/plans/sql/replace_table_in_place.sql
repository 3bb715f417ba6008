SELECT l.* EXCLUDE (era), year(l.game_date)::INT AS season, g.game_type_id,
       3 * floor(ip)::BIGINT + round(10 * (ip - floor(ip)))::BIGINT AS outs
FROM pitching_log l LEFT JOIN dim_games g USING (game_id)
