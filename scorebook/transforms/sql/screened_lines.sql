side_checks AS (
    SELECT log_name, game_id, i.is_home, list(player_id) AS players,
           CASE WHEN count(*) > count(DISTINCT player_id) THEN 'repeated_player'
                WHEN count(s.is_home) > 0 THEN 'already_stored' END AS side_fault
    FROM incoming i LEFT JOIN stored_lines s USING (log_name, game_id, player_id)
    WHERE is_latest AND fault IS NULL
    GROUP BY ALL
),
side_outcomes AS (
    SELECT own.log_name, own.game_id, own.is_home,
           coalesce(own.side_fault, if(list_has_any(own.players, home.players), 'on_both_sides', NULL)) AS side_fault
    FROM side_checks own
    LEFT JOIN (SELECT * REPLACE (0 AS is_home) FROM side_checks WHERE is_home = 1 AND side_fault IS NULL) home
        USING (log_name, game_id, is_home)
),
screened_lines AS (
    SELECT incoming.*, coalesce(fault, side_fault) AS reason
    FROM incoming LEFT JOIN side_outcomes USING (log_name, game_id, is_home)
    WHERE is_latest
)
