WITH fetches AS (
    SELECT game_id, fetched_at,
           try_cast(regexp_extract(current_inning, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS inning,
           fetched_at > lag(fetched_at) OVER (PARTITION BY game_id ORDER BY fetched_at) + INTERVAL 6 HOUR AS opens
    FROM schedule_feed
),
runs AS (
    SELECT game_id, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
           last(inning ORDER BY fetched_at) AS inning
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY game_id ORDER BY fetched_at) AS run FROM fetches)
    GROUP BY game_id, run
)
SELECT runs.*
FROM runs ANTI JOIN schedule_status s ON s.game_id = runs.game_id AND s.fetched_at = last_fetch AND status = 'final'
WHERE inning BETWEEN 1 AND 8 AND last_fetch + INTERVAL 6 HOUR < (SELECT max(fetched_at) FROM fetches)
