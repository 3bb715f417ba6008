WITH
-- include: latest_games
accepted AS (
    SELECT team_id, first(team_name ORDER BY game_date DESC NULLS LAST, fetched_at DESC, game_id DESC,
           is_home) AS team_name,
           DATE '2025-07-31' AS modified
    FROM team_offers WHERE team_id IS NOT NULL AND length(team_name) <= 50
    GROUP BY team_id
)
SELECT * FROM accepted
UNION ALL
SELECT * FROM dim_teams ANTI JOIN accepted USING (team_id)
