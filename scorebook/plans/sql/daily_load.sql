WITH
-- include: latest_games
-- include: fetched_lines
-- include: incoming_lines
-- include: stored_lines
-- include: screened_lines
today AS (SELECT * FROM latest_games WHERE game_date = DATE '2025-07-18'),
new_teams AS (
    SELECT team_id, first(team_name ORDER BY fetched_at DESC, game_id DESC, is_home) AS team_name
    FROM team_offers SEMI JOIN today USING (game_id)
    WHERE length(team_name) <= 50 GROUP BY team_id
),
new_venues AS (
    SELECT venue_id, first(venue_name ORDER BY fetched_at DESC, game_id DESC) AS venue_name
    FROM today WHERE has_boxscore AND coalesce(length(venue_name), 0) <= 100 GROUP BY venue_id
),
logged AS (
    SELECT game_id, count(*) FILTER (log_name = 'batting') AS batting_lines,
           count(*) FILTER (log_name = 'pitching') AS pitching_lines,
           (sum(hits) FILTER (log_name = 'batting'))::BIGINT AS hits, sum(pitches)::BIGINT AS pitches
    FROM (FROM stored_lines UNION ALL BY NAME FROM screened_lines WHERE reason IS NULL)
    GROUP BY game_id
)
SELECT t.game_id,
       CASE WHEN NOT has_boxscore THEN 'no_boxscore' WHEN fault IS NULL THEN 'loaded' ELSE 'rejected' END AS status,
       if(status = 'loaded', t.home_score, g.home_score) AS home_score,
       if(status = 'loaded', t.away_score, g.away_score) AS away_score,
       coalesce(nt.team_name, ot.team_name) AS home_name,
       if(nv.venue_id IS NULL, ov.venue_name, nv.venue_name) AS venue_name,
       coalesce(batting_lines, 0) AS batting_lines, coalesce(pitching_lines, 0) AS pitching_lines, hits, pitches
FROM today t
LEFT JOIN dim_games g ON g.game_id = t.game_id
LEFT JOIN new_teams nt ON nt.team_id = t.home_team_id
LEFT JOIN dim_teams ot ON ot.team_id = t.home_team_id
LEFT JOIN new_venues nv ON nv.venue_id = t.venue_id
LEFT JOIN dim_venues ov ON ov.venue_id = t.venue_id
LEFT JOIN logged l ON l.game_id = t.game_id
