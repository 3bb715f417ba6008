typed_profiles AS (
    SELECT player_id, replace(first_name || ' ' || last_name, '''', '') AS player_name,
           replace(first_name, '''', '') AS player_name_first, replace(last_name, '''', '') AS player_name_last,
           coalesce((SELECT min(team_id) FROM dim_teams WHERE team_name = current_team), 0) AS current_team_id,
           field_position,
           if(bat_side IN ('Right', 'Left', 'Switch'), bat_side[1], NULL) AS bat_hand,
           if(pitch_hand IN ('Right', 'Left', 'Switch'), pitch_hand[1], NULL) AS throw_hand,
           active::INT AS is_active, fetched_at
    FROM (SELECT DISTINCT * FROM profile_feed)
),
cleaned_profiles AS (
    SELECT *, fetched_at = max(fetched_at) OVER (PARTITION BY player_id) AS is_latest,
           CASE WHEN player_name IS NULL THEN 'null_name'
                WHEN bat_hand IS NULL OR throw_hand IS NULL THEN 'bad_hand'
                WHEN length(player_name_first) > 50 OR length(player_name_last) > 50
                     OR length(player_name) > 100 OR length(field_position) > 5 THEN 'too_long' END AS fault
    FROM typed_profiles
)
