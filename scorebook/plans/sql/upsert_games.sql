WITH
-- include: latest_games
accepted AS (
    SELECT game_id, home_team_id, away_team_id, home_score, away_score, game_type_id, game_date, innings, venue_id
    FROM latest_games WHERE has_boxscore AND fault IS NULL
)
SELECT * FROM accepted
UNION ALL
SELECT * FROM dim_games ANTI JOIN accepted USING (game_id)
