WITH
-- include: team_results
known AS (
    SELECT game_id, team_id, count(*) OVER this_year AS games,
           count(*) FILTER (scored > allowed) OVER this_year AS wins,
           coalesce(sum(scored - allowed) OVER this_year, 0)::BIGINT AS margin,
           (game_date - max(game_date) OVER this_year - 1)::INT AS rest_days,
           count(*) OVER rivalry AS meetings, count(*) FILTER (scored > allowed) OVER rivalry AS meetings_won
    FROM team_results
    WINDOW this_year AS (PARTITION BY team_id, season ORDER BY game_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
           rivalry AS (PARTITION BY team_id, opponent_id ORDER BY game_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT g.game_id, h.games AS home_games, h.wins AS home_wins, h.margin AS home_margin, h.rest_days AS home_rest_days,
       a.games AS away_games, a.wins AS away_wins, a.margin AS away_margin, a.rest_days AS away_rest_days,
       h.meetings, h.meetings_won
FROM dim_games g
JOIN known h ON h.game_id = g.game_id AND h.team_id = g.home_team_id
JOIN known a ON a.game_id = g.game_id AND a.team_id = g.away_team_id
