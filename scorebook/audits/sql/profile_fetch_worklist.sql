WITH
-- include: fetched_lines
-- include: cleaned_profiles
seen AS (
    SELECT person_id AS player_id, count(DISTINCT game_id) AS games, max(fetched_at) AS last_seen
    FROM (FROM raw_batters UNION ALL BY NAME FROM raw_pitchers)
    WHERE person_id IS NOT NULL GROUP BY ALL
)
SELECT player_id, games, last_seen, fetched_at AS profile_at,
       CASE WHEN fetched_at IS NULL THEN 'missing' WHEN fault IS NOT NULL THEN fault
            WHEN fetched_at < last_seen THEN 'stale' END AS reason
FROM seen LEFT JOIN (FROM cleaned_profiles WHERE is_latest) USING (player_id)
WHERE reason IS NOT NULL
