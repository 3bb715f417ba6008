WITH required AS (
    SELECT 'dim_games' AS table_name, count(*) AS rows_checked, count(COLUMNS(*)) FROM dim_games
    UNION ALL BY NAME
    SELECT 'dim_teams' AS table_name, count(*) AS rows_checked, count(COLUMNS('^team_')) FROM dim_teams
    UNION ALL BY NAME
    SELECT 'dim_venues' AS table_name, count(*) AS rows_checked, count(COLUMNS('venue_id')) FROM dim_venues
    UNION ALL BY NAME
    SELECT 'dim_players' AS table_name, count(*) AS rows_checked, count(COLUMNS('^player_')) FROM dim_players
    UNION ALL BY NAME
    SELECT 'batting_log' AS table_name, count(*) AS rows_checked, count(COLUMNS('_(id|date|home)$')) FROM batting_log
    UNION ALL BY NAME
    SELECT 'pitching_log' AS table_name, count(*) AS rows_checked, count(COLUMNS('_(id|date|home)$')) FROM pitching_log
),
widths (table_name, column_name, width) AS (
    VALUES ('dim_teams', 'team_name', 50), ('dim_venues', 'venue_name', 100), ('dim_players', 'player_name', 100),
           ('dim_players', 'player_name_first', 50), ('dim_players', 'player_name_last', 50),
           ('dim_players', 'field_position', 5), ('dim_players', 'bat_hand', 1), ('dim_players', 'throw_hand', 1),
           ('batting_log', 'field_position', 5)
),
texts (table_name, column_name, text) AS (
    SELECT 'dim_teams', 'team_name', team_name FROM dim_teams
    UNION ALL SELECT 'dim_venues', 'venue_name', venue_name FROM dim_venues
    UNION ALL SELECT 'dim_players', name, value FROM (UNPIVOT dim_players ON COLUMNS('name|position|hand'))
    UNION ALL SELECT 'batting_log', 'field_position', field_position FROM batting_log
),
keys (table_name, column_name) AS (
    VALUES ('dim_games', 'game_id'), ('dim_teams', 'team_id'), ('dim_venues', 'venue_id'), ('dim_players', 'player_id'),
           ('batting_log', 'player_id,game_id'), ('pitching_log', 'player_id,game_id'),
           ('stored_batting_fact', 'player_id,game_date'), ('stored_pitching_fact', 'player_id,game_date')
),
key_counts (table_name, copies) AS (
    SELECT 'dim_games', count(*) FROM dim_games GROUP BY game_id
    UNION ALL SELECT 'dim_teams', count(*) FROM dim_teams GROUP BY team_id
    UNION ALL SELECT 'dim_venues', count(*) FROM dim_venues GROUP BY venue_id
    UNION ALL SELECT 'dim_players', count(*) FROM dim_players GROUP BY player_id
    UNION ALL SELECT 'batting_log', count(*) FROM batting_log GROUP BY player_id, game_id
    UNION ALL SELECT 'pitching_log', count(*) FROM pitching_log GROUP BY player_id, game_id
    UNION ALL SELECT 'stored_batting_fact', count(*) FROM stored_batting_fact GROUP BY player_id, game_date
    UNION ALL SELECT 'stored_pitching_fact', count(*) FROM stored_pitching_fact GROUP BY player_id, game_date
)
SELECT table_name, 'not_null' AS rule_name, name AS column_name, rows_checked, rows_checked - value AS bad_rows,
       NULL::BIGINT AS worst
FROM (UNPIVOT required ON COLUMNS(* EXCLUDE (table_name, rows_checked)))
UNION ALL
SELECT table_name, 'max_length', column_name, any_value(rows_checked), count(*) FILTER (length(text) > width),
       max(length(text))
FROM widths JOIN required USING (table_name) LEFT JOIN texts USING (table_name, column_name)
GROUP BY table_name, column_name
UNION ALL
SELECT table_name, 'unique_key', column_name, coalesce(sum(copies), 0)::BIGINT,
       coalesce(sum(copies) FILTER (copies > 1), 0)::BIGINT, max(copies)
FROM keys LEFT JOIN key_counts USING (table_name)
GROUP BY table_name, column_name
