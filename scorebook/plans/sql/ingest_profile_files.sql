WITH
-- include: landed_records
checked AS (
    SELECT *, id IS NOT NULL AND fetched_at IS NOT NULL
              AND coalesce(json_type(document, '$.active'), 'NULL') IN ('NULL', 'BOOLEAN') AS good
    FROM landed_records WHERE feed = 'profile' AND trim(payload, ' ') <> ''
)
SELECT id AS player_id, (document ->> 'active')::BOOLEAN AS active, document ->> 'first_name' AS first_name,
       document ->> 'last_name' AS last_name, document ->> 'current_team' AS current_team,
       document ->> 'position' AS field_position, document ->> 'bat_side' AS bat_side,
       document ->> 'pitch_hand' AS pitch_hand, fetched_at
FROM checked WHERE good
UNION ALL BY NAME
SELECT payload AS corrupt_text FROM checked WHERE NOT good
