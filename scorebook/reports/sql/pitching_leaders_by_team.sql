WITH
-- include: counted_lines
totals AS (
    SELECT season, team_id, player_id, sum(round(ip * 10)::HUGEINT) AS tenths, sum(earned_runs)::BIGINT AS earned_runs
    FROM pitching WHERE game_type_id = 1 AND ip >= 0 AND earned_runs >= 0
    GROUP BY ALL HAVING tenths >= 150
)
SELECT season, team_id, player_id, team_name, player_name, tenths / 10 AS ip, earned_runs,
       90 * earned_runs / tenths AS era,
       (rank() OVER (PARTITION BY season, team_id ORDER BY era))::INT AS place
FROM totals LEFT JOIN dim_teams USING (team_id) LEFT JOIN dim_players USING (player_id)
QUALIFY place <= 3
