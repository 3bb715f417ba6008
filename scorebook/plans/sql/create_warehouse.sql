SELECT 'dim_game_types' AS table_name, 2 AS column_count, 3::BIGINT AS row_count
UNION ALL SELECT 'dim_games', 9, count(*) FROM dim_games
UNION ALL SELECT 'dim_teams', 3, count(*) FROM dim_teams
UNION ALL SELECT 'dim_venues', 2, count(*) FROM dim_venues
UNION ALL SELECT 'dim_players', 9, count(*) FROM dim_players
UNION ALL SELECT 'batting_log', 23, count(*) FROM batting_log
UNION ALL SELECT 'pitching_log', 16, count(*) FROM pitching_log
UNION ALL SELECT 'batting_fact', 18, 0
UNION ALL SELECT 'pitching_fact', 17, 0
