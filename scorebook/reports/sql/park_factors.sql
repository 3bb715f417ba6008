WITH games AS (
    SELECT *, home_score::BIGINT + away_score AS runs FROM dim_games
    WHERE game_type_id = 1 AND innings >= 9 AND home_team_id <> away_team_id
),
homes AS (
    SELECT venue_id, home_team_id AS team_id, venue_name, count(*) AS home_games, avg(runs) AS home_scoring
    FROM games LEFT JOIN dim_venues USING (venue_id) GROUP BY ALL HAVING home_games >= 10
)
SELECT h.venue_id, team_id, venue_name, home_games, count(runs) AS road_games, home_scoring, avg(runs) AS road_scoring,
       home_scoring / nullif(road_scoring, 0) AS park_factor
FROM homes h LEFT JOIN games g ON g.away_team_id = h.team_id AND g.venue_id <> h.venue_id
GROUP BY h.venue_id, team_id, venue_name, home_games, home_scoring
