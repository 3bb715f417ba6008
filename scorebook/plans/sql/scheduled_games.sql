WITH
-- include: latest_games
in_range AS (FROM latest_games WHERE game_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
SELECT game_date, game_id, game_type_id, home_team_id, home_name, away_team_id, away_name, venue_id, venue_name,
       home_score, away_score, innings, fetched_at, has_boxscore, fault AS reason
FROM in_range
