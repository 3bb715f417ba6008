WITH paused AS (
    SELECT *, epoch_us(requested_at)
              - epoch_us(lag(requested_at) OVER (PARTITION BY player_id, season ORDER BY requested_at)) AS pause
    FROM refresh_requests WHERE player_id IS NOT NULL AND season IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY player_id, season ORDER BY requested_at) AS burst
    FROM paused
)
SELECT player_id, season, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS requests,
       min(request_id) AS first_request_id
FROM numbered
GROUP BY player_id, season, burst
