WITH
-- include: latest_games
accepted AS (
    SELECT venue_id, first(venue_name ORDER BY game_date DESC NULLS LAST, fetched_at DESC, game_id DESC) AS venue_name
    FROM latest_games WHERE has_boxscore AND venue_id IS NOT NULL AND coalesce(length(venue_name), 0) <= 100
    GROUP BY venue_id
)
SELECT * FROM accepted
UNION ALL
SELECT * FROM dim_venues ANTI JOIN accepted USING (venue_id)
