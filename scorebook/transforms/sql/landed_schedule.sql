checked_schedule AS (
    SELECT *, id IS NOT NULL AND fetched_at IS NOT NULL AND list_bool_and([
               coalesce(value, 'null') = 'null' OR try_cast(regexp_extract(value, '^-?[0-9]+$') AS BIGINT) IS NOT NULL
               FOR value IN json_extract(document, ['$.away_id', '$.home_id', '$.venue_id'])::VARCHAR[]]) AS good
    FROM landed_records WHERE feed = 'schedule' AND trim(payload, ' ') <> ''
),
landed_schedule AS (
    SELECT id AS game_id, document ->> 'game_date' AS game_date, document ->> 'game_type' AS game_type,
           document ->> 'away_name' AS away_name, document ->> 'home_name' AS home_name,
           (document ->> 'away_id')::BIGINT AS away_id, (document ->> 'home_id')::BIGINT AS home_id,
           document ->> 'away_score' AS away_score, document ->> 'home_score' AS home_score,
           document ->> 'current_inning' AS current_inning, (document ->> 'venue_id')::BIGINT AS venue_id,
           document ->> 'venue_name' AS venue_name, fetched_at
    FROM checked_schedule WHERE good
)
