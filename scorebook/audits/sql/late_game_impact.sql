WITH
-- include: latest_games
-- include: fetched_lines
-- include: incoming_lines
-- include: counted_lines
candidates AS (
    SELECT player_id, game_id, game_date FROM batting_log
    UNION
    SELECT player_id, game_id, game_date FROM incoming_batting ANTI JOIN batting_log USING (player_id, game_id)
    WHERE is_latest AND fault IS NULL
),
seasons AS (
    SELECT player_id, year(game_date)::INT AS season, count(*) AS new_games, min(game_date) AS first_date,
           count(DISTINCT game_date) FILTER (published IS NULL) AS rows_added
    FROM candidates
    SEMI JOIN (FROM latest_games WHERE has_boxscore AND fault IS NULL) USING (game_id)
    ANTI JOIN batting USING (player_id, game_id)
    LEFT JOIN (SELECT DISTINCT player_id, game_date, true AS published FROM batting) USING (player_id, game_date)
    GROUP BY ALL
)
SELECT player_id, season, new_games, first_date,
       (SELECT count(DISTINCT game_date) FROM batting b
        WHERE b.player_id = s.player_id AND b.season = s.season AND b.game_date >= s.first_date) AS rows_restated,
       rows_added
FROM seasons s
