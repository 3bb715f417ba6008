lists AS (
    SELECT line_id, unnest([1, 2, 3, 4]) AS slot,
           unnest(json_extract(document, ['$.homeBatters', '$.awayBatters', '$.homePitchers', '$.awayPitchers']))
               AS side
    FROM landed_records WHERE feed = 'boxscore'
),
elements AS (
    SELECT line_id, slot, generate_subscripts(items, 1) AS place, unnest(items) AS item
    FROM (SELECT *, json_extract(side, '$[*]') AS items FROM lists)
),
ill_typed AS (
    SELECT line_id FROM lists WHERE json_type(side) NOT IN ('NULL', 'ARRAY')
    UNION
    SELECT line_id FROM elements
    WHERE json_type(item) NOT IN ('NULL', 'OBJECT')
       OR json_type(item, '$.personId') <> 'NULL'
          AND try_cast(regexp_extract(json_extract(item, '$.personId')::VARCHAR, '^-?[0-9]+$') AS BIGINT) IS NULL
),
checked_boxscores AS (
    SELECT *, id IS NOT NULL AND fetched_at IS NOT NULL AND line_id NOT IN (FROM ill_typed) AS good
    FROM landed_records WHERE feed = 'boxscore' AND trim(payload, ' ') <> ''
)
