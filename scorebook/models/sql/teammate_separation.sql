WITH RECURSIVE
-- include: stored_lines
players AS (SELECT player_id, count(DISTINCT game_id) AS games FROM stored_lines GROUP BY ALL),
rosters AS (
    SELECT player_id, team_id, year(game_date) AS season FROM stored_lines
           GROUP BY ALL HAVING count(DISTINCT game_id) >= 5
),
chains (player_id, separation) USING KEY (player_id) AS (
    (SELECT player_id, 0 FROM players ORDER BY games DESC, player_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT mate.player_id, chains.separation + 1
    FROM chains JOIN rosters own USING (player_id) JOIN rosters mate USING (team_id, season)
    WHERE mate.player_id NOT IN (SELECT player_id FROM recurring.chains)
)
SELECT player_id, separation FROM players LEFT JOIN chains USING (player_id)
