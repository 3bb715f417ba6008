WITH hitting AS (
    SELECT game_id, (sum(hits) FILTER (is_home = 1))::BIGINT AS home_hits,
           (sum(hits) FILTER (is_home = 0))::BIGINT AS away_hits,
           first(player_id ORDER BY hits DESC, player_id) AS top_batter_id
    FROM batting_log WHERE hits IS NOT NULL GROUP BY game_id
)
SELECT game_id, year(game_date)::INT AS season, game_date,
       CASE game_type_id WHEN 1 THEN 'Regular Season' WHEN 2 THEN 'Postseason' WHEN 4 THEN 'Spring Training' END
           AS game_type,
       home.team_name AS home_name, away.team_name AS away_name, venue_name, home_score, away_score,
       home_hits, away_hits, top_batter_id, player_name AS top_batter_name
FROM dim_games
LEFT JOIN hitting USING (game_id)
LEFT JOIN dim_teams home ON home.team_id = home_team_id
LEFT JOIN dim_teams away ON away.team_id = away_team_id
LEFT JOIN dim_venues USING (venue_id)
LEFT JOIN dim_players ON player_id = top_batter_id
