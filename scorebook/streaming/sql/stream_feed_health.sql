WITH delivered (feed, id, fetched_at) AS (
    SELECT 'schedule', game_id, fetched_at FROM schedule_feed
    UNION ALL SELECT 'boxscore', game_id, fetched_at FROM boxscore_feed
    UNION ALL SELECT 'profile', player_id, fetched_at FROM profile_feed
)
SELECT feed, to_timestamp(floor(epoch_us(fetched_at) / 3600000000) * 3600) AS hour_start, count(*) AS deliveries,
       count(DISTINCT (id, fetched_at)) AS fetches, deliveries - fetches AS repeats, max(fetched_at) AS last_fetch
FROM delivered
GROUP BY feed, hour_start
