WITH
-- include: cleaned_profiles
newest AS (
    SELECT * EXCLUDE (is_latest, fault) FROM cleaned_profiles WHERE fault IS NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY player_id)
)
SELECT * FROM newest
UNION ALL BY NAME
SELECT * FROM dim_players ANTI JOIN newest USING (player_id)
