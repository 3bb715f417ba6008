WITH latest AS (
    SELECT current_team FROM profile_feed
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC) = 1
)
SELECT current_team, players, count(team_id) AS matches, coalesce(min(team_id), 0) AS team_id
FROM (SELECT current_team, count(*) AS players FROM latest GROUP BY ALL) LEFT JOIN dim_teams ON team_name = current_team
GROUP BY ALL
