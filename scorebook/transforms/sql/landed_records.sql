landed_objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS document
    FROM landed_lines
),
landed_records AS (
    SELECT *,
           try_cast(regexp_extract(if(feed = 'profile', json_extract(document, '$.player_id'),
                                      json_extract(document, '$.game_id'))::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS id,
           try_cast(regexp_extract(document ->> 'fetched_at',
                                   '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|\+00(:?00)?)$') AS TIMESTAMPTZ)
                                       AS fetched_at
    FROM landed_objects
)
