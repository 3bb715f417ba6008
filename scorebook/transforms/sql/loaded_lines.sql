fact_lines AS (
    FROM (FROM stored_lines UNION ALL BY NAME FROM screened_lines WHERE reason IS NULL)
    WHERE game_id IN (SELECT game_id FROM dim_games
                      UNION SELECT game_id FROM latest_games WHERE has_boxscore AND fault IS NULL)
)
