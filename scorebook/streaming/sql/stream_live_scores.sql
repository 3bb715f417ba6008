WITH
-- include: latest_games
newest AS (
    SELECT * EXCLUDE (home_name, away_name, venue_name, fault) FROM schedule_records WHERE fault IS NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY game_id)
)
SELECT * FROM newest
UNION ALL BY NAME
SELECT * FROM dim_games ANTI JOIN newest USING (game_id)
