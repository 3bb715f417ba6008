WITH
-- include: latest_games
checks AS (
    SELECT game_id, 'game' AS target, if(has_boxscore, fault, 'no_boxscore') AS reason FROM latest_games
    UNION ALL
    SELECT DISTINCT game_id, 'game', 'no_schedule' FROM boxscore_feed ANTI JOIN schedule_feed USING (game_id)
    UNION ALL
    SELECT game_id, if(is_home = 1, 'home_team', 'away_team'),
           CASE WHEN team_id IS NULL THEN 'null_id' WHEN team_name IS NULL THEN 'null_name'
                WHEN length(team_name) > 50 THEN 'long_name' END
    FROM team_offers
    UNION ALL
    SELECT game_id, 'venue',
           CASE WHEN venue_id IS NULL THEN 'null_id' WHEN length(venue_name) > 100 THEN 'long_name' END
    FROM latest_games WHERE has_boxscore
)
SELECT * FROM checks WHERE reason IS NOT NULL
