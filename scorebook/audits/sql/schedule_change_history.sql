WITH fields AS (
    SELECT DISTINCT game_id, fetched_at, field_name, new_value
    FROM (SELECT * REPLACE (venue_id::VARCHAR AS venue_id) FROM schedule_feed)
    UNPIVOT INCLUDE NULLS (
        new_value FOR field_name IN (game_date, game_type, home_score, away_score, current_inning, venue_id))
)
SELECT game_id, fetched_at, field_name, lag(fetched_at) OVER history AS previous_at,
       lag(new_value) OVER history AS old_value, new_value
FROM fields
WINDOW history AS (PARTITION BY game_id, field_name ORDER BY fetched_at)
QUALIFY previous_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
