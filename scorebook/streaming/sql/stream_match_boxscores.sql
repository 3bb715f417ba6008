SELECT s.game_id, s.fetched_at AS scheduled_at, min(b.fetched_at) AS boxscore_at,
       epoch_us(boxscore_at) - epoch_us(s.fetched_at) AS wait_micros
FROM schedule_feed s
LEFT JOIN boxscore_feed b
    ON b.game_id = s.game_id AND epoch_us(b.fetched_at) - epoch_us(s.fetched_at) BETWEEN 0 AND 600000000
GROUP BY s.game_id, s.fetched_at
