WITH appearances AS (
    SELECT player_id, game_id, coalesce(b.game_date, p.game_date) AS game_date,
           coalesce(b.team_id, p.team_id) AS team_id,
           b.team_id IS NOT NULL AS batted, p.team_id IS NOT NULL AS pitched
    FROM batting_log b FULL JOIN pitching_log p USING (player_id, game_id)
),
marked AS (SELECT *, lag(team_id) OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS came_from
    FROM appearances),
numbered AS (
    SELECT *, count(*) FILTER (came_from IS DISTINCT FROM team_id)
                  OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS stint_no
    FROM marked
)
SELECT player_id, stint_no, team_id, first(came_from ORDER BY game_date, game_id) AS previous_team_id,
       min(game_date) AS first_date, max(game_date) AS last_date, count(*) AS games,
       count(*) FILTER (batted) AS games_batted, count(*) FILTER (pitched) AS games_pitched
FROM numbered
GROUP BY ALL
