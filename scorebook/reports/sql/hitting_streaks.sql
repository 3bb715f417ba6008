WITH
-- include: counted_lines
marked AS (
    SELECT *, count(*) FILTER (hits <= 0) OVER season_order AS blanks,
           lead(game_id) OVER season_order IS NULL AS is_last
    FROM batting WHERE ab > 0 AND hits IS NOT NULL
    WINDOW season_order AS (PARTITION BY player_id, season ORDER BY game_date, game_id)
)
SELECT player_id, season, first(game_id ORDER BY game_date, game_id) AS first_game_id, min(game_date) AS first_date,
       max(game_date) AS last_date, count(*) AS games, sum(hits)::BIGINT AS hits, bool_or(is_last) AS still_open
FROM marked WHERE hits > 0
GROUP BY player_id, season, blanks
HAVING games >= 5
