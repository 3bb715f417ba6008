sides AS (
    SELECT log_name, game_id, fetched_at, is_home, list(player_id) AS players,
           row_number() OVER (PARTITION BY log_name, game_id ORDER BY fetched_at, is_home DESC) AS turn
    FROM incoming WHERE fault IS NULL
    GROUP BY log_name, game_id, fetched_at, is_home
    HAVING count(*) = count(DISTINCT player_id)
),
turns AS (
    SELECT log_name, game_id, 0::BIGINT AS turn, false AS appended, list(player_id) AS logged
    FROM (FROM sides WHERE turn = 1) LEFT JOIN stored_lines USING (log_name, game_id) GROUP BY ALL
    UNION ALL
    SELECT s.log_name, s.game_id, s.turn, NOT list_has_any(logged, players),
           if(list_has_any(logged, players), logged, logged || players)
    FROM turns t JOIN sides s ON s.log_name = t.log_name AND s.game_id = t.game_id AND s.turn = t.turn + 1
),
appended_sides AS (SELECT * FROM sides SEMI JOIN (FROM turns WHERE appended) USING (log_name, game_id, turn)),
lines AS (
    FROM stored_lines
    UNION ALL BY NAME
    FROM incoming SEMI JOIN appended_sides USING (log_name, game_id, fetched_at, is_home) WHERE fault IS NULL
),
games AS (SELECT game_id FROM dim_games UNION SELECT game_id FROM latest_games WHERE has_boxscore AND fault IS NULL),
fact_lines AS (FROM lines SEMI JOIN games USING (game_id))
