typed_schedule AS (
    SELECT game_id, home_id AS home_team_id, away_id AS away_team_id,
           try_cast(regexp_extract(home_score, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS home_score,
           try_cast(regexp_extract(away_score, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS away_score,
           CASE WHEN game_type = 'R' THEN 1 WHEN game_type IN ('F', 'D', 'L', 'W', 'P') THEN 2
                WHEN game_type = 'S' THEN 4 END AS game_type_id,
           CASE WHEN trim(game_date, ' ') >= '0001'
                THEN try_cast(regexp_extract(game_date, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS DATE) END
                    AS game_date,
           try_cast(regexp_extract(current_inning, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS innings,
           venue_id, home_name, away_name, venue_name, fetched_at
    FROM (SELECT DISTINCT * FROM schedule_feed)
),
schedule_records AS (
    SELECT *,
           CASE WHEN game_type_id IS NULL THEN 'game_type' WHEN game_date IS NULL THEN 'game_date'
                WHEN home_team_id IS NULL THEN 'home_id' WHEN away_team_id IS NULL THEN 'away_id'
                WHEN home_score IS NULL THEN 'home_score' WHEN away_score IS NULL THEN 'away_score'
                WHEN innings IS NULL THEN 'current_inning' WHEN venue_id IS NULL THEN 'venue_id' END AS fault
    FROM typed_schedule
),
latest_games AS (
    SELECT *, game_id IN (SELECT game_id FROM boxscore_feed) AS has_boxscore
    FROM schedule_records
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY game_id)
),
team_offers AS (
    SELECT game_id, game_date, fetched_at, 1 AS is_home, home_team_id AS team_id, home_name AS team_name
    FROM latest_games WHERE has_boxscore
    UNION ALL
    SELECT game_id, game_date, fetched_at, 0, away_team_id, away_name FROM latest_games WHERE has_boxscore
)
