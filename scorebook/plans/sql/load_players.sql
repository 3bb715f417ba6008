WITH
-- include: fetched_lines
-- include: cleaned_profiles
appeared AS (
    SELECT person_id AS player_id
    FROM (FROM raw_batters UNION ALL BY NAME FROM raw_pitchers) SEMI JOIN schedule_feed USING (game_id)
    WHERE is_latest
),
accepted AS (
    SELECT * EXCLUDE (fetched_at, is_latest, fault)
    FROM cleaned_profiles SEMI JOIN appeared USING (player_id)
    WHERE is_latest AND fault IS NULL
)
SELECT * FROM accepted
UNION ALL
SELECT * FROM dim_players ANTI JOIN accepted USING (player_id)
