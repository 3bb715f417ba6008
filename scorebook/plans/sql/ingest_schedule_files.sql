WITH
-- include: landed_records
-- include: landed_schedule
corrupt AS (SELECT payload AS corrupt_text FROM checked_schedule WHERE NOT good)
FROM landed_schedule
UNION ALL BY NAME
FROM corrupt
