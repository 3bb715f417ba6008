WITH
-- include: latest_games
-- include: stored_lines
-- include: cleaned_profiles
missing_games AS (SELECT game_id, count(*) AS lines FROM stored_lines ANTI JOIN dim_games USING (game_id) GROUP BY ALL),
added_games AS (
    FROM schedule_records JOIN missing_games USING (game_id) WHERE fault IS NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY game_id)
),
all_games AS (FROM dim_games UNION ALL BY NAME FROM added_games),
missing_teams AS (
    (SELECT unnest([team_id, opposing_team_id]) AS team_id FROM stored_lines
     UNION SELECT unnest([home_team_id, away_team_id]) FROM all_games
     UNION SELECT current_team_id FROM dim_players WHERE current_team_id <> 0)
    EXCEPT SELECT team_id FROM dim_teams
),
added_teams AS (
    FROM (SELECT *, unnest([1, 0]) AS is_home, unnest([home_team_id, away_team_id]) AS team_id,
                 unnest([home_name, away_name]) AS team_name FROM schedule_records)
    SEMI JOIN missing_teams USING (team_id) WHERE length(team_name) <= 50
    QUALIFY 1 = row_number() OVER (
        PARTITION BY team_id ORDER BY game_date DESC NULLS LAST, fetched_at DESC, game_id DESC, is_home)
),
all_teams AS (FROM dim_teams UNION ALL BY NAME FROM added_teams),
missing (table_name, missing_id) AS (
    SELECT 'dim_games', game_id FROM missing_games
    UNION SELECT 'dim_teams', team_id FROM missing_teams
    UNION SELECT 'dim_venues', venue_id FROM all_games ANTI JOIN dim_venues USING (venue_id)
    UNION SELECT 'dim_players', player_id FROM stored_lines ANTI JOIN dim_players USING (player_id)
),
fetched (table_name, missing_id) AS (
    SELECT unnest(['dim_games', 'dim_teams', 'dim_teams', 'dim_venues']),
           unnest([game_id, home_id, away_id, venue_id]) FROM schedule_feed
    UNION SELECT 'dim_players', player_id FROM profile_feed
),
best AS (
    SELECT 'dim_games' AS table_name, game_id AS missing_id, fetched_at, game_date, lines FROM added_games
    UNION ALL BY NAME
    SELECT 'dim_teams' AS table_name, team_id AS missing_id, fetched_at, team_name AS stored_name FROM added_teams
    UNION ALL BY NAME
    SELECT 'dim_venues' AS table_name, venue_id AS missing_id, fetched_at, venue_name AS stored_name
    FROM schedule_records WHERE coalesce(length(venue_name), 0) <= 100
    QUALIFY 1 = row_number() OVER (
        PARTITION BY venue_id ORDER BY game_date DESC NULLS LAST, fetched_at DESC, game_id DESC)
    UNION ALL BY NAME
    SELECT 'dim_players' AS table_name, player_id AS missing_id, fetched_at, player_name AS stored_name,
           coalesce((SELECT min(team_id) FROM all_teams WHERE team_name = current_team), 0) AS current_team_id
    FROM cleaned_profiles JOIN (SELECT DISTINCT player_id, fetched_at, current_team FROM profile_feed)
        USING (player_id, fetched_at)
    WHERE fault IS NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY player_id)
)
SELECT table_name, missing_id,
       CASE WHEN fetched_at IS NOT NULL THEN 'added' WHEN fetched.missing_id IS NOT NULL THEN 'refused'
            ELSE 'not_fetched' END AS outcome,
       fetched_at, stored_name, game_date, current_team_id, coalesce(lines, 0) AS lines_recovered
FROM missing LEFT JOIN fetched USING (table_name, missing_id) LEFT JOIN best USING (table_name, missing_id)
