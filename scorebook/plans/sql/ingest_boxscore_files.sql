WITH
-- include: landed_records
-- include: landed_boxscores
totals AS (
    SELECT line_id, sum(value) FILTER (slot <= 2) AS hits, sum(value) FILTER (slot > 2) AS pitches
    FROM (SELECT *, try_cast(regexp_extract(if(slot <= 2, item ->> 'h', item ->> 'p'),
                                            '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS value FROM elements)
    WHERE place > 1 GROUP BY line_id
),
lengths AS (
    SELECT line_id, list(if(json_type(side) = 'ARRAY', json_array_length(side)::INT, NULL) ORDER BY slot) AS sizes
    FROM lists GROUP BY line_id
)
SELECT id AS game_id, fetched_at, sizes[1] AS home_batters, sizes[2] AS away_batters, sizes[3] AS home_pitchers,
       sizes[4] AS away_pitchers, coalesce(hits, 0)::BIGINT AS hits, coalesce(pitches, 0)::BIGINT AS pitches
FROM checked_boxscores JOIN lengths USING (line_id) LEFT JOIN totals USING (line_id) WHERE good
UNION ALL BY NAME
SELECT payload AS corrupt_text FROM checked_boxscores WHERE NOT good
