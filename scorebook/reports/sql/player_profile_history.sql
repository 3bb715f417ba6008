WITH marked AS (
    SELECT *, [current_team, field_position, active::VARCHAR]
              IS DISTINCT FROM lag([current_team, field_position, active::VARCHAR]) OVER history AS opens
    FROM (SELECT DISTINCT * FROM profile_feed)
    WINDOW history AS (PARTITION BY player_id ORDER BY fetched_at)
),
versions AS (
    SELECT player_id, version_no, current_team, field_position, active, min(fetched_at) AS valid_from,
           count(*) AS fetches
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY player_id ORDER BY fetched_at) AS version_no FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (fetches), lead(valid_from) OVER (PARTITION BY player_id ORDER BY version_no) AS valid_to, fetches
FROM versions
