batting AS (
    SELECT l.*, year(l.game_date)::INT AS season, g.game_type_id, l.ab::BIGINT + l.bb AS pa
    FROM batting_log l JOIN dim_games g USING (game_id)
),
pitching AS (
    SELECT l.* REPLACE (l.ip::DECIMAL(38, 12) AS ip), year(l.game_date)::INT AS season, g.game_type_id
    FROM pitching_log l JOIN dim_games g USING (game_id)
)
