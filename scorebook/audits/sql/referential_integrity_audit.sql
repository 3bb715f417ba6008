WITH
-- include: stored_lines
dangling (table_name, column_name, missing_id) AS (
    SELECT log_name || '_log', 'game_id', game_id FROM stored_lines ANTI JOIN dim_games USING (game_id)
    UNION ALL
    SELECT log_name || '_log', 'player_id', player_id FROM stored_lines ANTI JOIN dim_players USING (player_id)
    UNION ALL
    SELECT log_name || '_log', 'team_id', team_id FROM stored_lines ANTI JOIN dim_teams USING (team_id)
    UNION ALL
    SELECT log_name || '_log', 'opposing_team_id', opposing_team_id
    FROM stored_lines ANTI JOIN dim_teams t ON t.team_id = opposing_team_id
    UNION ALL
    SELECT 'dim_games', 'home_team_id', home_team_id FROM dim_games ANTI JOIN dim_teams ON team_id = home_team_id
    UNION ALL
    SELECT 'dim_games', 'away_team_id', away_team_id FROM dim_games ANTI JOIN dim_teams ON team_id = away_team_id
    UNION ALL
    SELECT 'dim_games', 'venue_id', venue_id FROM dim_games ANTI JOIN dim_venues USING (venue_id)
    UNION ALL
    SELECT 'dim_players', 'current_team_id', current_team_id
    FROM dim_players ANTI JOIN dim_teams ON team_id = current_team_id WHERE current_team_id <> 0
)
SELECT *, count(*) AS row_count FROM dangling GROUP BY ALL
